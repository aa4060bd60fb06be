import os
from binascii import crc32
from collections import Counter
from math import exp, isclose, isfinite, log, log10

import pytest
from pyspark.sql import functions as F

from tripyard.llm.language_model import Lattice, score_texts


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_forward_sums_all_segmentations():
    scores = {"▁": log(0.3), "▁a": log(0.7), "a": log(0.1), "b": log(0.2), "ab": log(0.05), "ba": log(0.1)}
    lattice = Lattice(scores, [log(1e-4)] * 256, log(0.5))
    arcs = {p: exp(s) for p, s in scores.items()}

    def total(text, first=True):
        if not text:
            return 0.5
        found = sum(p * total(text[len(k) :], False) for k, p in arcs.items() if text.startswith(k))
        return found if first else found + 1e-4 * total(text[1:], False)

    assert isclose(exp(lattice.log_probability(b"abab")), total("▁abab"))
    used = Counter()
    lattice.expect(b"abab", used)
    assert isclose(sum(n * (1 if k is None or isinstance(k, int) else len(k)) for k, n in used.items()), 5)


def test_scores_match_a_direct_computation(spark, vocabulary):
    texts = ["The cat sat", "the  CAT ran\naway", None, "", "zq" * 3000, "naïve ﬂow 語 cat", "the the the"]
    rows = [(i, texts[i % 7], 1) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(4)
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    counts = Counter()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, _ in rows}
    for i in tokens:
        if crc32(str(i).encode()) % 7 != 2:
            counts.update(tokens[i])
    total = sum(counts.values())
    got = score_texts(docs, vocabulary, learns).collect()
    assert len(got) == 70
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 7 == 2)
        assert isclose(r.base_score, sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert isfinite(r.score) and r.score < 0


def test_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, vocabulary, F.col("doc_id") > 0).count() == 0
