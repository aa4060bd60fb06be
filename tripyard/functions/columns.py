"""Column-level building blocks shared by the staging, mart and report jobs.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so
the expressions stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import MONEY

# Marker that stands for NULL inside the surrogate key text. Cast values of
# integers, timestamps and service names never take this form.
NULL_KEY_MARKER = "_tripyard_null_"

# Vendor names of the star schema's vendor dimension, by vendor code.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

_INTEGRAL_BOUNDS = {
    "int": (-2147483648.0, 2147483647.0, True),
    "bigint": (-9223372036854775808.0, 9223372036854775808.0, False),
}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, dtype: T.DataType | str) -> Column:
    """Cast that fails the job on a value that does not fit (ANSI semantics)."""
    return col_of(c).cast(dtype)


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Lenient code conversion: a whole number becomes that integer.

    The input may be a float or text. NULL, fractions, text that is not a
    number, NaN, infinities and values outside the target range give NULL.
    Integers that a double can't hold stay as they are.
    """
    low, high, high_inclusive = _INTEGRAL_BOUNDS[dtype]
    x = col_of(c).try_cast("double")
    upper = (x <= F.lit(high)) if high_inclusive else (x < F.lit(high))
    ok = (x % 1 == 0) & (x >= F.lit(low)) & upper
    return F.when(ok, F.coalesce(col_of(c).try_cast(dtype), x.cast(dtype)))


def money(c: Column | str) -> Column:
    """Strict cast of a distance or amount to ``decimal(18,3)``, rounded half up."""
    return col_of(c).cast(MONEY)


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL by ``value``."""
    return F.coalesce(col_of(c), F.lit(value))


def vendor_name(c: Column | str) -> Column:
    """Name of a vendor code; NULL for codes without a name."""
    x = col_of(c)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = F.when(x == code, F.lit(name)) if expr is None else expr.when(x == code, F.lit(name))
    return expr


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic text key of several values, as an MD5 hex digest.

    Each value is cast to text and NULL replaced by a marker before joining
    with ``-``, so NULL differs from every value and ``(NULL, 1)`` differs
    from ``(1, NULL)``. The digest depends only on the values, never on the
    partitioning or the run.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (bigint, may be negative).

    Both ends are truncated to the minute first, so 10:00:50 to 10:01:10 is 1
    and the reverse is -1. NULL when either end is NULL.
    """
    return (minute_index(end) - minute_index(start)).cast("bigint")


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the start of ``ts``'s minute (floored).

    ``unix_timestamp`` reads a zone-less timestamp as it is written, without
    the session time zone, so no wall-clock time is shifted (``date_trunc``
    and ``timestamp_diff`` would move 02:30 on a spring-forward day).
    """
    seconds = F.unix_timestamp(col_of(ts).cast("timestamp_ntz"))
    return F.floor(seconds / F.lit(60))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(col_of(ts).cast("date"), "month")


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp without zone."""
    return col_of(ts).cast("date")


def round_money(c: Column | str, places: int = 2) -> Column:
    """Exact decimal of a value rounded half up to ``places`` places."""
    return F.round(col_of(c).cast("decimal(38,9)"), places)


def mean_as_double(c: Column | str) -> Column:
    """Mean of non-NULL values as a double: the exact sum divided by the count."""
    x = col_of(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def file_month(filename: Column | str) -> Column:
    """First day of the ``YYYY-MM`` month named in a monthly file name."""
    ym = F.regexp_extract(col_of(filename), r"_tripdata_(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def file_year(filename: Column | str) -> Column:
    """The four-digit year after ``_tripdata_`` in a monthly file name, as int."""
    y = F.regexp_extract(col_of(filename), r"_tripdata_(\d{4})", 1)
    return F.when(y != "", y.cast("int"))
