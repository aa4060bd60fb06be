"""Half-open time windows ``[start, end)`` over timestamp columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import col_of


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp without zone from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def in_window(ts: Column | str, start, end) -> Column:
    """``start <= ts < end``. Written as two comparisons so Parquet scans can skip row groups."""
    x = col_of(ts)
    return (x >= ts_literal(start)) & (x < ts_literal(end))


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """The half-open window of one calendar month."""
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def year_bounds(year: int) -> tuple[str, str]:
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"


def day_bounds(day: str) -> tuple[str, str]:
    d = dt.date.fromisoformat(day)
    return d.isoformat(), (d + dt.timedelta(days=1)).isoformat()
