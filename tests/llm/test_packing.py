import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripyard.llm.packing import Limits, default_vocabulary, pack_documents, pack_examples, word_encoder
from tripyard.llm.tokens import WordTokenizer

# Texts made up for the test: accents, contractions, digits, odd spaces, a special token's string.
TEXTS = [
    "Thé café's 12 cats' naps... don't!", None, "", "a b\x1cc d", "ΑΣ ΟΔΟΣ <|endoftext|> x", "été İx ½ Ⅷ",
    "T\u0308 te\u0301st", "word, word; word: (word) " * 9000, "lorem ipsum " * 700,
]


def test_pieces_cover_each_text_and_fill_sequences(spark):
    whole = Tokenizer.from_file(default_vocabulary())
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = pack_documents(docs, default_vocabulary()).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    for doc_id, text in rows:
        at, want = 0, ids[doc_id % len(TEXTS)]
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(want)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(want[r.start : at].tobytes())
        assert at == len(want)
    for rs in sequences.values():
        at = 0
        for r in sorted(rs, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096 and at & (at - 1) == 0


def test_uncut_examples_keep_all_three_limits(spark):
    rows = [(i, "a " * (i % 59), (i % 5) / 4) for i in range(500)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, loss_share double")
    limits = Limits(tokens=100, segments=3, loss_tokens=60)
    encoder = word_encoder(default_vocabulary(), 2)
    got = pack_examples(examples, encoder, limits).collect()
    assert sorted(r.doc_id for r in got) == list(range(500))
    sums = {}
    for r in got:
        t = sums.setdefault(r.sequence_id, [0, 0, 0])
        t[0] += r.length
        t[1] += 1
        t[2] += r.loss_tokens
    assert all(a <= 100 and b <= 3 and c <= 60 for a, b, c in sums.values())
    with pytest.raises(Exception, match="exceeds a sequence"):
        pack_examples(examples, encoder, Limits(tokens=50)).collect()


def test_no_rows(spark):
    assert "TOKENIZER_DIR" in os.environ
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, start int"), default_vocabulary()).count() == 0


def test_short_examples_leave_little_padding(spark):
    rows = [(i, "a b c d") for i in range(20_000)]
    examples = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for cut in (False, True):
        got = pack_examples(examples, word_encoder(default_vocabulary(), 2), cut=cut).groupBy("sequence_id").sum("length").collect()
        tokens = sum(r[1] for r in got)
        # A sequence of a power of two needs no padding.
        padding = sum(4096 - r[1] for r in got if r[1] & (r[1] - 1))
        assert tokens == 100_000 and padding <= (0 if cut else 4096)


def test_words_with_marks_are_spelled_without_the_whole_pipeline():
    class Counted:
        calls, whole = 0, Tokenizer.from_file(default_vocabulary())

        def encode(self, text, **options):
            self.calls += 1
            return self.whole.encode(text, **options)

    # Words made up for the test.
    text = " ".join(f"{a}{b}é{c}***" for a in "abcdefgh" for b in "klmnop" for c in "rstuv")
    words = WordTokenizer(default_vocabulary())
    words.whole = Counted()
    assert words.ids(text).tolist() == Counted.whole.encode(text, add_special_tokens=False).ids
    assert words.whole.calls == 1
