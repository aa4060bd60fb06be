"""Exact deduplication by a tree merge of sorted digest runs.

Every partition of the documents gives one run of digests. In each round,
``fan_in`` neighbouring runs are merged into one: the rows of a digest meet,
are combined by a sort-based aggregation and leave one row with the best
identifier so far. After ``log(runs)`` rounds one row per digest is left. A
text that fills a third of the corpus therefore reaches any merge as at most
``fan_in`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import SMALL_SIDE, stored, table
from tripyard.operators.lookups import bounded_broadcast

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest_rows(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the normalised text, a second check value, length in code points, and the run.

    Texts count as equal when digest and check (another hash, with the
    length in bytes) agree, so a clash of one hash can't join two texts.
    """
    text = without_white_space(F.col("text"))
    return (
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), text.alias("normal"))
        .select(
            "doc_id",
            "n_chars",
            F.unhex(F.sha2(F.col("normal").cast("binary"), 256)).alias("digest"),
            F.xxhash64(F.octet_length("normal"), F.col("normal")).alias("check"),
            F.spark_partition_id().alias("run"),
        )
    )


def merge_runs(digests: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per distinct text: digest, check, keep_id and group_size.

    The longest original text is kept, then the smallest doc_id, and a row
    without a doc_id only where no other has the text.
    """
    runs = 1 + (digests.agg(F.max("run")).first()[0] or 0)
    no_id = F.col("doc_id").isNull()
    best = F.struct(no_id.alias("no_id"), (-F.col("n_chars")).alias("shorter"), F.col("doc_id").alias("id"))
    merged = digests.select("digest", "check", "run", best.alias("best"), F.lit(1).cast("long").alias("size"))
    while True:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("digest", "check", "run")
            .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        )
        runs = -(-runs // fan_in)
        if runs == 1:
            return merged.select("digest", "check", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"))


def exact_groups(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and blank texts are equal to each other. Rows that repeat a doc_id with
    the same text all count, and all are marked as kept if that doc_id stays;
    so are rows without a doc_id whose text no other row has. No rows give no
    rows.
    """
    digests = stored(digest_rows(docs), "digests")
    groups = merge_runs(digests, fan_in)
    return digests.join(groups, ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """The documents that stay, with all their columns. Rows go by doc_id and text, as a doc_id may have several."""
    groups = exact_groups(docs, fan_in).where(~F.col("kept"))
    dropped = stored(groups.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest")), "dropped")
    digest = F.sha2(without_white_space(F.col("text")).cast("binary"), 256)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    return docs.join(bounded_broadcast(dropped, SMALL_SIDE), same, "left_anti")


def exact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return exact_groups(table(spark, folder, "documents"))
