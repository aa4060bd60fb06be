"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned: words and word beginnings that occur in toxic
training documents far more often than in others. A document's features are
the densities of those terms, how close they stand to second-person words,
and its rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import SMALL_SIDE, stored, table
from tripyard.operators.lookups import bounded_broadcast

# Labelled rows that the lexicon, the trees and the calibration learn from, at most.
TRAINING_ROWS = 30_000
LEXICON_TERMS = 5_000
# Log-likelihood ratios from which a term counts as a strong or as a weak sign.
STRONG, WEAK = 30.0, 14.0
# How many times as common a term has to be in toxic documents as in others.
TIMES = 4
REJECT_FROM = 0.3
STEMS = (4, 5, 6)
NEAR = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos"
    " tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand for letters in disguised words.
PLAIN = str.maketrans("013457@$!|", "oieastasil")
DISGUISED = re.compile(r"[^\W\d_][\d@$!|*#._]+[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")
FEATURES = (
    "strong_density", "weak_density", "strong_hits", "weak_hits", "near_second_person", "capitals", "signs",
    "exclamations", "disguised", "log_words",
)
SEEN_WORDS = 300_000


def letters(word: str) -> str:
    """The word in lower case with disguises undone and everything but letters removed."""
    word = word.lower()
    return word if word.isalpha() else NOT_LETTERS.sub("", word.strip(".,;:!?\"'()").translate(PLAIN))


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, which stand for inflected forms."""
    core = letters(word)
    return [core, *(core[:n] + "*" for n in STEMS if len(core) > n)] if core else []


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training documents with each term, by label."""
    by_label = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            by_label[label].update({t for w in set((text or "").split()) for t in terms(w)})
    for label, counts in enumerate(by_label):
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array([label] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())],
            ["term", "label", "docs"],
        )


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents, with their log-likelihood ratios; both labels have to occur."""
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    toxic, clean = (F.sum(F.when(F.col("label") == x, F.col("docs")).otherwise(0)) for x in (1, 0))
    per_term = (
        training.select("text", "label")
        .mapInArrow(_count_terms, "term string, label int, docs long")
        .groupBy("term")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
    )
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("toxic") + F.col("clean")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / (both * expected))).otherwise(0.0)

    ratio = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    marks = (
        per_term.where(F.col("toxic") * sizes[0] > TIMES * F.col("clean") * sizes[1])
        .select("term", ratio.alias("ratio"))
        .where(F.col("ratio") >= WEAK)
        .orderBy(F.desc("ratio"), "term")
        .limit(LEXICON_TERMS)
    )
    return {r["term"]: r["ratio"] for r in marks.collect()}


class WordSigns(dict):
    """What a word tells, as bits: 1 strong term, 2 weak term, 4 second person, 8 disguised."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        ratio = max((self.lexicon.get(t, 0.0) for t in terms(word)), default=0.0)
        signs = (ratio >= STRONG) + 2 * (ratio >= WEAK) + 4 * (letters(word) in SECOND_PERSON)
        if not word.isalpha() and DISGUISED.search(word):
            signs += 8
        if len(self) >= SEEN_WORDS:
            self.clear()
        self[word] = signs
        return signs


def text_features(text: str, signs_of: WordSigns) -> list[float]:
    """The features of one whole text; an empty one has zeros."""
    words = text.split()
    signs = np.fromiter(map(signs_of.__getitem__, words), np.uint8, len(words))
    n, size = max(1, len(words)), max(1, len(text))
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    weak = np.flatnonzero(signs & 2)
    strong = int(np.count_nonzero(signs & 1))
    near = 0.0
    if len(weak):
        second = np.flatnonzero(signs & 4)
        near = float(np.mean(np.searchsorted(second, weak - NEAR) < np.searchsorted(second, weak + NEAR, "right")))
    capitals = int(np.count_nonzero((raw >= 65) & (raw <= 90)))
    marks = int(np.count_nonzero(((raw >= 33) & (raw <= 47)) | ((raw >= 58) & (raw <= 64))))
    return [
        strong / n, len(weak) / n, float(strong), float(len(weak)), near, capitals / size, marks / size,
        text.count("!") / n, int(np.count_nonzero(signs & 8)) / n, float(np.log1p(len(words))),
    ]


def with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows with ``features`` in place of ``text``."""
    known = rows.sparkSession.sparkContext.broadcast(lexicon)
    at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs_of = WordSigns(known.value)
        for batch in batches:
            found = pa.array([text_features(t or "", signs_of) for t in batch.column(at).to_pylist()], pa.list_(pa.float64()))
            yield batch.set_column(at, "features", found)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "text" else "features array<double>" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join(kinds)).withColumn("features", array_to_vector("features"))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """text, label and fold of at most ``most`` labelled documents that may be learned from, chosen by hash."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label", (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0).alias("calibrates")
    )


def held_out(doc_id):
    """Rows that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.3) for every row of ``docs``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (1, 0, or null
    for unknown). Three quarters of the training rows fit the trees, the rest
    the calibration; where either part lacks a class, all fit the trees and
    nothing is calibrated. Null texts count as empty and get a score too. Where
    the labels hold fewer than two classes, every score is the share of toxic
    ones. No rows give no rows.
    """
    training = stored(training_rows(docs, labels), "labelled")
    parts = {(r["calibrates"], r["label"]) for r in training.select("calibrates", "label").distinct().collect()}
    rows = docs.select("doc_id", "text")
    result = ["doc_id", held_out(F.col("doc_id")).alias("held_out")]
    if len({label for _, label in parts}) < 2:
        share = training.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = rows.select(*result, F.lit(float(share)).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
    lexicon = learn_lexicon(training)
    known = stored(with_features(training, lexicon), "features").coalesce(4)
    calibrated = len(parts) == 4
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5, maxMemoryInMB=64).fit(
        known.where("not calibrates") if calibrated else known
    )
    chance = vector_to_array("probability")[1]
    scored = trees.transform(with_features(rows, lexicon)).select(*result, chance.alias("chance"))
    if calibrated:
        level = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score")
        calibrates = trees.transform(known.where("calibrates")).select(chance.alias("chance"), F.col("label").cast("double"))
        scored = level.fit(calibrates).transform(scored)
    else:
        scored = scored.withColumnRenamed("chance", "score")
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= REJECT_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the limit, with all their columns; those without a doc_id stay too."""
    rejected = stored(toxicity(docs, labels).where("predicted = 1").select("doc_id"), "rejected")
    return docs.join(bounded_broadcast(rejected, SMALL_SIDE), "doc_id", "left_anti")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
