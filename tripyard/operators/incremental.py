"""Incremental loads: high-water marks, merges on a key, delete-insert.

The row-level operators are pure DataFrame functions. ``rewrite_partitions``
applies one of them to a partitioned Parquet table, rewriting only the
partitions the batch reaches. That is correct whenever the merge key
determines the partition (a trip id that includes the pickup time, stored
by pickup month), so no matching row can sit in another partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.windows import ts_literal
from tripyard.operators.lookups import bounded_broadcast
from tripyard.session import fresh_path
from tripyard.sinks.tables import (
    empty_partition,
    laid_out,
    overwrite_partitions,
    partition_folders,
    read_partitions,
    remove_scratch,
    table_writer,
)
from tripyard.sources.files import list_files


def high_water_mark(target: DataFrame, ts_col: str):
    """The target's largest ``ts_col``; None when the target has no rows.

    A single value comes back to the driver, so that later filters on the
    mark are literals that reach the Parquet scan.
    """
    return target.agg(F.max(ts_col)).first()[0]


def after_high_water_mark(source: DataFrame, ts_col: str, mark) -> DataFrame:
    """Source rows strictly later than ``mark``; every row when there is no mark.

    A mark of a column without a zone is compared as written, so the time
    zone of the machine that runs the driver doesn't shift it.
    """
    if mark is None:
        return source
    kind = source.schema[ts_col].dataType
    literal = ts_literal(mark) if isinstance(kind, T.TimestampNTZType) else F.lit(mark).cast(kind)
    return source.where(F.col(ts_col) > literal)


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by name; columns present on one side only are NULL on the other."""
    return target.unionByName(batch, allowMissingColumns=True)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace target rows with an equal key; others are inserted.

    New batch columns are added to the target, NULL in rows the batch did
    not touch. Keys are compared NULL-safely, as a merge on a surrogate key.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, _key_match(target, batch_keys, keys, True), "left_anti")
    return append_new_columns(kept, batch)


# Hashes of batch keys that are sent to every task, 8 bytes each; a larger batch is joined by a shuffle.
SENT_KEYS = 4_000_000


def merge_in_place(target: DataFrame, batch: DataFrame, keys: list[str], partition_col: str) -> DataFrame:
    """``merge_upsert`` of a stored table's rows, which stay in the tasks that read them.

    A batch is small beside its target, so hashes of its keys go to every task.
    Only the rows that they match, about as many as the batch has, are then compared by key.
    """
    mark = F.xxhash64(*keys)
    marks = batch.select(mark.alias("__mark")).distinct()
    if marks.count() > SENT_KEYS:
        return laid_out(merge_upsert(target, batch, keys), [partition_col])
    marks, marked = F.broadcast(marks), target.withColumn("__mark", mark)
    unmatched = marked.join(marks, "__mark", "left_anti").drop("__mark")
    matched = marked.join(marks, "__mark", "left_semi").drop("__mark")
    return unmatched.unionByName(merge_upsert(matched, batch, keys), allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str], row_id: str | None = None) -> DataFrame:
    """Delete target rows whose key equals a batch key, then insert every batch row.

    A key with a NULL part matches nothing. Batch keys may repeat; all
    their rows are inserted. With ``row_id``, a batch column that names each
    of its rows, rows that an earlier run of the same batch inserted go too,
    so a rerun leaves the same table even where keys are NULL.
    """
    if row_id and row_id in target.columns:
        ids = bounded_broadcast(batch.select(row_id).distinct())
        target = target.join(ids, _key_match(target, ids, [row_id], False), "left_anti")
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    batch_keys = batch.select(*keys).where(complete).distinct()
    kept = target.join(bounded_broadcast(batch_keys), _key_match(target, batch_keys, keys, False), "left_anti")
    return append_new_columns(kept, batch)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    partition_col: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    label: str = "merge",
    gathered: bool = False,
    batch_gathered: bool = False,
) -> None:
    """Apply ``combine(target_rows, batch)`` to the partitions of ``path`` the batch reaches.

    ``batch`` must carry ``partition_col``. The combined rows of the touched
    partitions are written once; of untouched partitions no file is opened,
    not even for its schema. Columns new in the batch appear in rewritten
    partitions only and read back as NULL elsewhere (read the table with
    schema merging). A batch without rows changes nothing. With ``gathered``
    the combined rows are written by the tasks that have them, and with
    ``batch_gathered`` so are the batch's.
    """
    # The batch is written once, partitioned like the target: its folders name
    # the partitions it reaches, and its plan isn't computed again.
    batch_path = fresh_path(spark, f"{label}-batch")
    rows = batch if batch_gathered else laid_out(batch, [partition_col])
    table_writer(rows, "overwrite", [partition_col]).parquet(batch_path)
    stored = spark.read.schema(batch.schema).parquet(batch_path).select(*batch.columns)
    reached = partition_folders(spark, batch_path, partition_col)
    known = set(partition_folders(spark, path, partition_col))
    touched = [name for name in reached if name in known]
    kind = batch.schema[partition_col].dataType
    target = read_partitions(spark, path, partition_col, kind, touched) if touched else stored.limit(0)
    if reached or not known:
        overwrite_partitions(combine(target, stored), path, [partition_col], gathered)
    remove_scratch(spark, batch_path)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_col: str, folders: set[str]) -> None:
    """Replace the partitions that ``rows`` reaches, and empty those of ``folders`` that get no rows.

    ``folders`` are partition folder names such as ``day=2020-01-31``.
    """
    before = set(list_files(spark, path, f"{partition_col}=*/*"))
    overwrite_partitions(rows, path, [partition_col])
    # A partition that still has a file from before the write got no rows.
    stale = {file.split("/")[-2] for file in before & set(list_files(spark, path, f"{partition_col}=*/*"))}
    for name in sorted(folders & stale):
        empty_partition(spark, path, rows.schema, *name.split("="))
