import random
from binascii import crc32

from tripyard.llm.toxicity import toxicity, without_toxic


def made_up(n, every=5):
    """Documents with made-up insults, one in ``every`` toxic, some insults disguised or in capitals."""
    draw = random.Random(4)
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(300)}x".replace("0", "o").replace("1", "i") for _ in range(draw.randrange(20, 120))]
        toxic = int(i % every == 0)
        for _ in range(4 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(("grumpf", "you grumpf", "GRUMPF!!", "gr|mpf", "zorkel", "zorkels")))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(1500)
    odd = [(9001, None), (9002, ""), (9003, "�\n" * 50_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, "x") for i, t in odd], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + 3
    truth = {i: x for i, _, x in rows}
    held = [r for r in got.values() if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in got.values())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert without_toxic(docs, labels).columns == docs.columns


def test_balanced_labels(spark):
    rows = made_up(800, every=2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    truth = {i: x for i, _, x in rows}
    got = toxicity(docs, labels).where("held_out").collect()
    assert sum(r.predicted == truth[r.doc_id] for r in got) >= 0.95 * len(got)


def test_other_features_count_without_a_lexicon(spark):
    # Made-up texts without a telling word: the toxic ones are in capitals.
    rows = [(i, t.upper() if i % 2 else t, i % 2) for i, t, _ in made_up(400, every=401) if i]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    got = toxicity(docs, labels).where("held_out").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got)
    few = labels.where("doc_id < 4")
    assert toxicity(docs, few).count() == len(rows)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity(docs, labels).collect()] == [(1, crc32(b"1") % 4 == 2, 0.0, 0)]
    assert toxicity(docs.limit(0), labels).count() == 0
