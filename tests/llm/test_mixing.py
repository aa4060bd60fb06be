import pytest

from tripyard.llm.mixing import copies, mix_sources


def fill(sizes, weights, total):
    """Targets by repeated sharing of what exceeds the caps."""
    targets, open_ = dict.fromkeys(sizes, 0.0), dict(weights)
    while open_:
        free = total - sum(targets[s] for s in sizes if s not in open_)
        share = {s: free * w / sum(open_.values()) for s, w in open_.items()}
        above = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not above:
            return targets | share
        for s in above:
            targets[s] = 2.0 * sizes[s]
            del open_[s]
    return targets


def test_targets_and_draws(spark):
    # Made-up documents: one hot source, a tiny one and one without a name.
    rows = [(i, "w " * (1 + i % 50), "big") for i in range(4000)]
    rows += [(5000 + i, "a b c", "tiny") for i in range(10)] + [(6000 + i, "x\ty " * (i % 9), None) for i in range(900)]
    rows += [(9000, None, "none"), (9001, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = copies(docs).collect()
    sizes = {s: sum(len((t or "").split()) for _, t, o in rows if o == s) for s in ("big", "none", "tiny", None)}
    want = fill(sizes, {"big": 3, "none": 1, "tiny": 2, None: 3}, 1.5 * sum(sizes.values()))
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], rel=0.02)
    assert sorted(got) == sorted(copies(docs.repartition(5)).collect())
    assert mix_sources(docs).count() == sum(r.copies for r in got)
    assert mix_sources(docs).columns == docs.columns


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, copies int")
    assert copies(docs).count() == 0 and mix_sources(docs).count() == 0


def test_documents_without_an_id_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(None, "a b c", "x"), (1, "a b c", "x")], "doc_id long, text string, source string")
    taken = {r.doc_id for r in copies(docs).where("copies > 0").collect()}
    assert None in taken and {r.doc_id for r in mix_sources(docs).collect()} == taken
