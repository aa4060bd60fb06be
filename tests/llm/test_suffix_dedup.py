import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm.suffix_dedup import _anchor_keys, anchors, marked, recurring_marks, recurring_stretches, suffix_array, without_repeats


def test_suffix_array_matches_sorting():
    draw = random.Random(1)
    for text in (b"", b"a", b"aaaa", b"banana", b"mississippi", bytes(draw.choices(b"ab", k=500)), bytes(draw.choices(range(256), k=900))):
        got = suffix_array(np.frombuffer(text, np.uint8), len(text) + 1)
        assert got.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_only_stretches_that_recur_are_sorted():
    # Random letters; the third passage shares 55 bytes with the first, and the second shares too few.
    draw = random.Random(3)
    one, two, three = (bytes(draw.choices(b"abcdefgh", k=84)) for _ in range(3))
    passages = [one, two, three[:9] + one[20:75] + three[:20], one[:49], two[:49]]
    found = [x.tolist() for x in recurring_stretches(passages, 50)]
    assert found == [[0, 2], [20, 9], [75, 64]]
    assert [x.tolist() for x in recurring_stretches([], 50)] == [[], [], []]


def by_hand(rows, length=50):
    first = {}
    for i, t in rows:
        t = (t or "").encode()
        for k in range(len(t) - length + 1):
            first[t[k : k + length]] = min(i, first.get(t[k : k + length], i))
    out = []
    for i, t in rows:
        t = (t or "").encode()
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_match_a_direct_computation(spark):
    # Random letters with shared passages of 40 to 120 bytes, copies, runs of one letter and odd rows.
    draw = random.Random(8)
    shared = ["".join(draw.choices("abcdeé ", k=draw.randrange(40, 120))) for _ in range(12)] + ["z" * 70]
    rows = [(1000, None), (1001, ""), (1002, "z" * 49), (1003, "z" * 300), (1004, "short")]
    for i in range(120):
        parts = [draw.choice(shared) if draw.random() < 0.4 else "".join(draw.choices("abcdefgh", k=draw.randrange(60))) for _ in range(8)]
        rows.append((i * 7 % 131, "".join(parts)))
    rows += [(500 + i, rows[20][1]) for i in range(30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int").repartition(5)
    got = without_repeats(docs).drop("kept").collect()
    assert sorted(map(tuple, got)) == by_hand(rows)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_and_ids_with_several_texts(spark):
    a, b = "x" * 60 + "abc" * 9, "y" * 100
    rows = [(None, a), (1, a), (2, "short"), (2, b + a), (3, b), (3, b + "!"), (None, b), (4, a), (4, a)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    lost = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in got)
    assert lost == sorted([
        ("None", 87, 0), ("1", 87, 0), ("2", 5, 0), ("2", 187, 87), ("3", 100, 100), ("3", 101, 100), ("None", 100, 0),
        ("4", 87, 87), ("4", 87, 87),
    ])


def test_one_anchor_with_very_many_passages(spark, monkeypatch):
    from tripyard.llm import suffix_dedup

    monkeypatch.setattr(suffix_dedup, "CROWD", 20)
    monkeypatch.setattr(suffix_dedup, "PASSAGES", 50)
    # Random letters around one phrase; some documents share what stands before or after it.
    draw = random.Random(4)
    sides = ["".join(draw.choices("abcdefgh", k=30)) for _ in range(40)]
    rows = [(i, draw.choice(sides) + "the phrase that every text has, " + draw.choice(sides)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, without_repeats(docs).drop("kept").collect())) == by_hand(rows)


def test_anchors_are_counted_in_few_bytes_and_none_of_several_documents_is_missed(spark):
    # Random letters made up for the test; every third text shares a passage.
    draw = random.Random(12)
    shared = "".join(draw.choices("abcdefgh", k=200))
    texts = ["".join(draw.choices("abcdefgh", k=4000)) + shared * (i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    packed = docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).mapInArrow(_anchor_keys(50), "part int, keys binary")
    held = [np.unique(anchors(np.frombuffer(t.encode(), np.uint8))[1]) for t in texts]
    hashes, documents = np.unique(np.concatenate(held), return_counts=True)
    marks = recurring_marks(packed)
    assert marked(hashes[documents > 1], marks).all() and marked(hashes[documents == 1], marks).mean() < 0.01
    assert packed.agg(F.sum(F.octet_length("keys"))).first()[0] <= 4 * sum(map(len, held))
