"""Deduplication: keep one row per key, chosen by a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    NULL key parts compare equal, as in a GROUP BY. Give ``order`` every
    column that can differ within a key and the choice is the same under any
    partitioning. Spark plans this as a shuffle on the key with a top-1
    window limit before the sort, so each key's rows meet in one task but
    only the winner of each task's share is kept.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
