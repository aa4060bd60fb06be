import random

import numpy as np

from tripyard.llm.components import components
from tripyard.llm.jaccard_join import fine_ranges, may_be_similar, near_copies, without_near_copies


def by_hand(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sorted((i, len(sets[i]), top(i)) for i in sets)


def made_up_rows(seed):
    """Random words in groups of edited copies whose similarities lie around the limit."""
    draw = random.Random(seed)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B"), (6, "a b c d e"), (7, "a b c d e f")]
    boiler = [draw.choice("abcdefgh") * 3 for _ in range(12)]
    for group in range(14):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice((8, 40, 130)))] + boiler * (group % 2)
        for _ in range(draw.choice((1, 3, 12))):
            words = list(base)
            for _ in range(draw.randrange(0, 2 + len(base) // 40)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
            rows.append((draw.randrange(10**6) + 10, " ".join(words)))
    return list(dict(rows).items())


def test_components_match_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n long").repartition(3)
        want = by_hand(rows)
        assert sorted(map(tuple, near_copies(docs).collect())) == want
    left = without_near_copies(docs)
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, _, c in want if i == c)
    assert left.columns == docs.columns


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 150), (150, 150)]
    links = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in chain], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 150: 150, 200: 150}
    assert components(links.limit(0)).count() == 0


def test_no_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fine_ranges_keep_every_similar_pair_and_rule_out_others():
    draw = np.random.default_rng(5)
    for n in (1, 2, 7, 40, 300, 5000):
        x = np.unique(draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        for kept in (n, n - n // 9, n - n // 5):
            y = np.unique(np.r_[x[:kept], draw.integers(0, 1 << 63, n - n // 9 - kept if kept < n - n // 9 else 0, np.uint64)])
            both = len(np.intersect1d(x, y))
            if 100 * both >= 80 * (len(x) + len(y) - both):
                assert may_be_similar(fine_ranges(x), fine_ranges(y), 80)
        if n >= 300:
            other = np.unique(draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
            assert not may_be_similar(fine_ranges(x), fine_ranges(other), 80)
