"""Joins of trip rows to small lookups, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor. The
# zone and payment lookups hold a few hundred narrow rows, so even at this
# bound a broadcast stays a few megabytes; anything larger is joined with a
# shuffle instead, where adaptive execution can still pick a broadcast from
# the measured size.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left
    unmarked, so Spark plans a shuffled join, which scales with the data.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join trip rows to a lookup on ``on``; the lookup is broadcast when small."""
    return rows.join(bounded_broadcast(lookup, max_rows), on, how)
