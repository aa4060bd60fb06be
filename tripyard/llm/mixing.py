"""Mixing of sources to target weights by repeating documents.

A source's repetition rate is its target divided by its size in words. Each
document is taken ``floor(rate)`` times, and once more with a probability
equal to the rate's fraction. That last draw is seeded by hashes, so a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.storage import stored, table
from tripyard.operators.lookups import bounded_broadcast

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
# Documents of a source that share one seeded start of the draws.
STRATUM = 1000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """source, n_docs, source_size and target, one row per source.

    Sources in code-point order (null last) get ``weights`` in turn and divide
    ``share`` of all words by them. No target exceeds ``most_repeats`` times
    its source's size; what is above is divided again by weight among the
    others. That ends where every source has ``min(cap, level * weight)`` for
    one common level. Ordered by cap per weight, the capped sources come
    first, so running sums find the level without a loop. These windows hold
    one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * most_repeats)
    by_fill = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = (
        by_fill.rowsBetween(W.unboundedPreceding, -1),
        by_fill.rowsBetween(0, W.unboundedFollowing),
        by_fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing),
    )
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # The level as each source would see it if it were the first that is not capped; the true one is the first that holds.
    seen = weighted.withColumn("level", level)
    holds = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)
    return seen.withColumn("level", holds).select(
        "source",
        "n_docs",
        "source_size",
        F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"),
    )


def unit(*columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def copies(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """doc_id, size, source_size, target and copies, one row per row of ``docs``.

    The draws of a stratum of about 1000 documents of a source are spread
    evenly: with the documents in order of size, the k-th gets its extra copy
    when ``start + k * fraction`` passes a whole number, where ``start`` is
    hashed from the seed, the source and the stratum. Each document's chance
    equals the fraction, and long documents can't pile up on one side.
    ``docs`` needs doc_id, text and source. A null text has size 0. Documents
    with the same doc_id are drawn one by one. No rows give no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, **shares).withColumnRenamed("source", "of")
    rows = sizes.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    strata = F.ceil(F.col("n_docs") / STRATUM)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    drawn = rows.withColumn("stratum", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), strata)).withColumn("rate", rate)
    place = F.row_number().over(W.partitionBy("source", "stratum").orderBy(F.desc("size"), "doc_id"))
    fraction = F.col("rate") - F.floor("rate")
    start = unit(F.lit(seed), F.coalesce("source", F.lit("")), F.col("stratum"))
    extra = F.floor(start + F.col("place") * fraction) - F.floor(start + (F.col("place") - 1) * fraction)
    return drawn.withColumn("place", place).select(
        "doc_id", "source", "size", "source_size", "target", (F.floor("rate") + extra).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with their columns.

    Rows that share a doc_id, or have none, are all taken as often as the one taken most.
    """
    taken = (
        copies(docs, seed, **shares)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("_copies"))
        .where("_copies > 0")
        .withColumnRenamed("doc_id", "_id")
    )
    return (
        docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    return copies(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
