"""Scores of whole texts by a subword lattice, beside a smoothed word model.

A word's probability is the sum over all ways to spell it: by the pieces of an
existing vocabulary, and, if the training documents hold the word, by one arc
over the whole of it. A document's is the product over its words and a closing
token. Whole words have their discounted share of the training tokens; what
the discount frees goes to the spelled ones. The pieces' scores are learned
from the distinct training words: the vocabulary's own segmentation gives
first counts, which a pass of expected counts over all segmentations refines.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, inf, log, log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import stored, table

# The closing token; no word is empty.
END = b""
# A word with at least this share of all tokens is sent to every task; 500,000 words can have it at most.
FREQUENT = 2e-6
HELD_WORDS = 300_000
START = "▁"
# Uses that every byte has beside those seen, so that any text can be spelled.
LEAST = 0.1


def _tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the closing token."""
    return [*(text or b"").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its number in training documents, 0 for words of others alone."""
    counts: Counter = Counter()

    def rows():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )
        counts.clear()
        return batch

    for batch in batches:
        for learns, text in zip(*(c.to_pylist() for c in batch.columns)):
            tokens = _tokens(text)
            counts.update(tokens if learns else dict.fromkeys(tokens, 0))
            if len(counts) >= HELD_WORDS:
                yield rows()
    yield rows()


class Lattice:
    """All segmentations of a word into pieces, with log probabilities of the pieces."""

    def __init__(self, scores: dict[str, float], byte_scores: list[float], stop: float):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (piece, len(piece), score))
        if scores:
            self.pieces.make_automaton()
        self.found = self.pieces.iter if scores else lambda _: ()
        self.byte_scores, self.stop = byte_scores, stop

    def arcs(self, text: str) -> list[list[tuple]]:
        """For each end, the pieces that end there; every character can also be spelled in bytes."""
        scores = self.byte_scores
        ends = [[(None, 1, scores[ord(c)] if c < "\x80" else sum([scores[b] for b in c.encode("utf-8", "replace")]))] for c in text]
        ends[0] = []
        for end, arc in self.found(text):
            ends[end].append(arc)
        return ends

    def forward(self, ends: list[list[tuple]]) -> list[float]:
        reach = [0.0]
        for i, arcs in enumerate(ends, 1):
            if len(arcs) == 1:
                reach.append(reach[i - arcs[0][1]] + arcs[0][2])
                continue
            paths = [reach[i - n] + score for _, n, score in arcs]
            most = max(paths)
            reach.append(most + log(sum([exp(p - most) for p in paths])))
        return reach

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the sum over all segmentations into pieces, with the end of the word."""
        return self.forward(self.arcs(START + word.decode("utf-8", "replace")))[-1] + self.stop

    def expect(self, word: bytes, pieces: Counter) -> None:
        """Add the expected number of uses of each piece in ``word``."""
        text = START + word.decode("utf-8", "replace")
        ends = self.arcs(text)
        reach = self.forward(ends)
        rest = [-inf] * len(reach)
        rest[-1] = 0.0
        for i in range(len(ends), 0, -1):
            if rest[i] == -inf:
                continue
            for piece, size, score in ends[i - 1]:
                share = exp(min(0.0, reach[i - size] + score + rest[i] - reach[-1]))
                if piece is None:
                    for b in text[i - 1].encode("utf-8", "replace"):
                        pieces[b] += share
                else:
                    pieces[piece] += share
                a, b = rest[i - size], score + rest[i]
                rest[i - size] = b if a == -inf else max(a, b) + log(1 + exp(-abs(a - b)))


def _vocabulary(file: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=file)


def _piece_counts(model, lattice):
    """A task: uses of each piece in its words; without a lattice, by the vocabulary's own segmentation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter = Counter()
        spell = _vocabulary(model.value) if lattice is None else None
        known = None if lattice is None else Lattice(*lattice.value)
        for batch in batches:
            words = batch.column(0).to_pylist()
            if known:
                for word in words:
                    known.expect(word, used)
            else:
                texts = [w.decode("utf-8", "replace") for w in words]
                for pieces in spell.encode(texts, out_type=str, num_threads=1):
                    used.update(pieces)
        keys = [f"<0x{k:02X}>" if isinstance(k, int) else k for k in used]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(used.values(), pa.float64())], ["piece", "used"])

    return run


def learn_pieces(words: DataFrame, vocabulary: bytes, rounds: int = 1) -> tuple[dict, list, float]:
    """Log probabilities of the pieces, of the 256 bytes and of a word's end, from distinct words.

    Pieces that open a word share one distribution; all others, bytes and the
    end of the word share another. So all words' probabilities sum to 1.
    """
    context = words.sparkSession.sparkContext
    model = context.broadcast(vocabulary)
    n_words = words.count()
    fitted = None
    for _ in range(rounds + 1):
        lattice = None if fitted is None else context.broadcast(fitted)
        used = words.select("word").mapInArrow(_piece_counts(model, lattice), "piece string, used double")
        # One row for each piece of the vocabulary or byte at most.
        sums = {r[0]: r[1] for r in used.groupBy("piece").agg(F.sum("used")).collect()}
        spelled = [f"<0x{b:02X}>" for b in range(256)]
        opens = {p: n for p, n in sums.items() if p.startswith(START)} | {START: sums.get(START, 0.0) + 1.0}
        inner = {p: n for p, n in sums.items() if p not in opens and p not in spelled}
        first = log(sum(opens.values()))
        later = log(sum(inner.values()) + sum(sums.get(b, 0.0) + LEAST for b in spelled) + n_words + 1)
        scores = {p: log(n) - first for p, n in opens.items() if n > 0} | {p: log(n) - later for p, n in inner.items() if n > 0}
        fitted = scores, [log(sums.get(b, 0.0) + LEAST) - later for b in spelled], log(n_words + 1) - later
    return fitted


def _spell(model):
    """A task: adds to each word the natural logarithm of its probability when spelled in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*model.value)
        for batch in batches:
            found = [lattice.log_probability(w) if w else -inf for w in batch.column(0).to_pylist()]
            yield batch.append_column("spelled", pa.array(found, pa.float64()))

    return run


def _sums(frequent):
    """A task: a row with each document's sums over frequent words, and one for each of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = {w: x[0] for w, x in frequent.value.items()}
        either = {w: x[1] for w, x in frequent.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: tuple[list, ...] = ([], [], [], [], [], [], [])
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    tokens = _tokens(text)
                    words = Counter(tokens)
                    rare = [w for w in words if w not in plain]
                    times = [words.pop(w) for w in rare]
                    base = sum([n * plain[w] for w, n in words.items()])
                    score = sum([n * either[w] for w, n in words.items()])
                    rows[0].extend([doc_id] * (len(rare) + 1))
                    # A word has no space, so the document's own row meets none.
                    rows[1].extend([*rare, b" %d" % (doc_id or 0)])
                    rows[2].extend([*times, 0])
                    for column, value in zip(rows[3:], (len(tokens), len(tokens) - sum(times), base, score)):
                        column.extend([None] * len(rare))
                        column.append(value)
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                names = ["doc_id", "word", "times", "n_tokens", "n_known", "base", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    return run


def score_texts(docs: DataFrame, vocabulary: bytes, learns, rounds: int = 1) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of each document.

    ``learns`` is a condition on doc_id: both models learn from those rows
    alone. Scores are log10 probabilities of the whole text with its closing
    token. Null counts as empty. Rows that share a doc_id are scored as one
    document in several pieces. Without training rows every word is unknown.
    No rows give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    counted = texts.select(F.coalesce(learns, F.lit(False)), "text").mapInArrow(_count_words, "word binary, n long")
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(x) for x in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))
    ).first()
    # Absolute discounting: each known word gives up the same part of a count.
    less = once / (once + 2 * twice) if once and twice else 0.5
    freed = less * distinct / total if total else 1.0
    fitted = learn_pieces(counts.where((F.col("n") > 0) & (F.length("word") > 0)), vocabulary, rounds)
    share = F.greatest(F.col("n") - less, F.lit(0.0)) / max(total, 1)
    sum_of_both = share + freed * F.exp("spelled")
    # Where a very long word's probability is too small for a number, its logarithm isn't.
    either = F.when(sum_of_both > 1e-290, F.log10(sum_of_both)).otherwise(
        F.greatest(F.col("spelled"), F.lit(-1e9)) / log(10) + log10(freed)
    )
    spelled = counts.mapInArrow(_spell(spark.sparkContext.broadcast(fitted)), "word binary, n long, spelled double")
    words = stored(spelled.select("word", "n", F.log10(F.col("n") + 1).alias("plain"), either.alias("either")), "words")
    often = words.where((F.col("n") > 0) & (F.col("n") >= FREQUENT * total)).collect()
    frequent = spark.sparkContext.broadcast({bytes(r["word"]): (r["plain"], r["either"]) for r in often})
    parts = texts.mapInArrow(
        _sums(frequent), "doc_id long, word binary, times long, n_tokens long, n_known long, base double, score double"
    )

    def added(column: str, more):
        return F.sum(F.coalesce(column, F.lit(0)) + F.coalesce(F.col("times") * more, F.lit(0)))

    sums = (
        parts.join(words, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            added("n_known", (F.col("n") > 0).cast("long")).alias("n_known"),
            added("base", F.col("plain")).alias("base"),
            added("score", F.col("either")).alias("score"),
        )
    )
    return sums.select(
        "doc_id",
        (~learns).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        "score",
    )


def score_texts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents scored by models of six sevenths of them; ``vocabulary`` is a piece model's file."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(table(spark, folder, "documents"), pieces, learns)
