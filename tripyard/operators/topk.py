"""Top-k and previews: a total order, then a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``.

    Spark plans an ordered limit as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no task ever holds more than ``k`` rows.
    Give ``order`` a tie-breaker to make the answer repeatable.
    """
    return df.orderBy(*order).limit(k)


def head_rows(df: DataFrame, n: int, first: list[str] = ()) -> DataFrame:
    """A repeatable preview: the first ``n`` rows.

    Rows are ordered by the ``first`` columns, then by every other column in
    table order, all ascending with NULLs last.
    """
    cols = list(first) + [c for c in df.columns if c not in first]
    return top_k(df, [F.col(f"`{c}`").asc_nulls_last() for c in cols], n)
