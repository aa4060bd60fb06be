"""Data-quality checks. Each returns a DataFrame of violations; empty means pass.

Row-level checks on one table are folded into a single aggregate, so a
table is scanned once however many columns are checked. Uniqueness checks
group with partial aggregation before the shuffle; relationship checks are
anti joins against the parent's keys, broadcast when the parent is small.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.lookups import bounded_broadcast

log = logging.getLogger(__name__)


def null_counts(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows``, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_rows)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def duplicate_values(df: DataFrame, cols: list[str], skip_nulls: bool = True) -> DataFrame:
    """Values (or tuples) that occur more than once, with ``occurrences``.

    With ``skip_nulls`` a single column's NULLs are ignored; for tuples NULLs
    group together, as a GROUP BY does.
    """
    rows = df
    if skip_nulls and len(cols) == 1:
        rows = rows.where(F.col(cols[0]).isNotNull())
    return (
        rows.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unaccepted_values(df: DataFrame, col: str, values: list, count_name: str = "rows") -> DataFrame:
    """Values of ``col`` outside ``values``, one row per value with its row count. NULL passes."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(values)).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def missing_parents(child: DataFrame, col: str, parent: DataFrame, key: str, by: list[str] = ()) -> DataFrame:
    """Non-NULL ``col`` values with no equal ``key`` in ``parent``, with their row counts.

    ``by`` adds grouping columns, so several roles of one table are checked
    in a single pass.
    """
    keys = bounded_broadcast(parent.select(F.col(key).alias("__parent_key")).distinct())
    rows = child.where(F.col(col).isNotNull())
    orphans = rows.join(keys, rows[col] == keys["__parent_key"], "left_anti")
    return orphans.groupBy(*by, col).agg(F.count(F.lit(1)).alias("rows"))


def negative_values(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Cells below zero: the row's key, ``column_name`` and the ``value`` as double. NULL passes."""
    parts = []
    for c in value_cols:
        parts.append(
            df.where(F.col(c) < 0).select(
                *key_cols, F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_positive_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is zero or less. NULL passes."""
    return df.where(F.col(col) <= 0)


def has_rows(df: DataFrame, expected: int = 1) -> DataFrame:
    """``has_rows`` (1 when ``df`` has a row, else 0) and whether it equals ``expected``."""
    flag = df.limit(1).agg(F.count(F.lit(1)).cast("int").alias("has_rows"))
    return flag.withColumn("passed", F.col("has_rows").eqNullSafe(F.lit(expected)))


def custom_check(spark: SparkSession, query: str, expected) -> DataFrame:
    """Run a scalar SQL check and compare its value with ``expected`` (NULL-safe).

    Returns ``value`` and ``passed``; the query must return one row and column.
    """
    result = spark.sql(query)
    first = result.columns[0]
    return result.select(F.col(first).alias("value")).withColumn("passed", F.col("value").eqNullSafe(F.lit(expected)))


def freshness(
    latest: DataFrame, as_of: str, warn_hours: float, error_hours: float, ts_col: str = "latest_pickup"
) -> DataFrame:
    """Grade rows holding a latest timestamp by age: pass, warn or error.

    ``age_hours`` is ``as_of`` minus the timestamp, in hours; it is negative
    for a timestamp after ``as_of``. The clock is an argument, never read.
    """
    # unix_timestamp reads zone-less timestamps as written, so a daylight
    # saving change in the session zone never adds or removes an hour.
    as_of_s = F.unix_timestamp(F.lit(as_of).cast("timestamp_ntz"))
    age = (as_of_s - F.unix_timestamp(F.col(ts_col).cast("timestamp_ntz"))).cast("double") / F.lit(3600.0)
    return latest.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("age_hours") <= warn_hours, "pass")
        .when(F.col("age_hours") <= error_hours, "warn")
        .otherwise("error"),
    )


def schema_mismatches(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """``(column, expected type, actual type)`` for each column breaking the contract.

    Names compare without case and types exactly. An extra column has no
    expected type; a missing one no actual type. Only schemas are read.
    """
    got = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual.fields}
    want = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in expected.fields}
    rows = []
    for key, (name, typ) in want.items():
        if key not in got:
            rows.append((name, typ, None))
        elif got[key][1] != typ:
            rows.append((name, typ, got[key][1]))
    for key, (name, typ) in got.items():
        if key not in want:
            rows.append((name, None, typ))
    return rows


def contract_mismatches(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """The contract's mismatches as a DataFrame: ``column_name, expected_type, actual_type``."""
    schema = "column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(schema_mismatches(actual, expected), schema)


class ContractError(RuntimeError):
    """Raised when a table's columns break its declared contract."""


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Return ``df`` when its columns match ``contract`` by name and type; raise otherwise."""
    broken = schema_mismatches(df.schema, contract)
    if broken:
        raise ContractError(f"contract broken: {broken}")
    return df


# --------------------------------------------------------------------------
# Declared checks evaluated together
# --------------------------------------------------------------------------


@dataclass
class TableChecks:
    """The declared checks of one table."""

    table: str
    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    unique_together: list[list[str]] = field(default_factory=list)
    accepted: dict[str, list] = field(default_factory=dict)
    non_negative: list[str] = field(default_factory=list)
    positive: list[str] = field(default_factory=list)
    relationships: list[tuple[str, DataFrame, str, str]] = field(default_factory=list)
    min_rows: int | None = None


def row_check_exprs(tc: TableChecks) -> list[tuple[str, str, Column]]:
    """``(check, column, failure-count aggregate)`` for each row-level check of a table."""
    exprs: list[tuple[str, str, Column]] = []
    for c in tc.not_null:
        exprs.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, values in tc.accepted.items():
        exprs.append(("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values))))
    for c in tc.non_negative:
        exprs.append(("non_negative", c, F.count_if(F.col(c) < 0)))
    for c in tc.positive:
        exprs.append(("positive", c, F.count_if(F.col(c) <= 0)))
    if tc.min_rows is not None:
        exprs.append(("row_count_at_least", "*", F.when(F.count(F.lit(1)) < tc.min_rows, 1).otherwise(0)))
    return exprs


REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures"]


def _row_level(tc: TableChecks) -> DataFrame | None:
    """All row-level checks of a table in one aggregate, then one row per check."""
    exprs = row_check_exprs(tc)
    if not exprs:
        return None
    agg = tc.df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, e) in enumerate(exprs)])
    stacked = ", ".join(f"'{chk}', '{col}', c{i}" for i, (chk, col, _) in enumerate(exprs))
    return agg.selectExpr(f"stack({len(exprs)}, {stacked}) as (check_name, column_name, failures)").select(
        F.lit(tc.table).alias("table_name"), "check_name", "column_name", "failures"
    )


def evaluate(checks: list[TableChecks], row_level: bool = True) -> DataFrame | None:
    """Evaluate every declared check; one row per check with its failure count.

    With ``row_level`` off only the grouped checks (uniqueness, grain,
    relationships) run; None when nothing is left to evaluate.
    """
    parts: list[DataFrame] = []
    for tc in checks:
        row = _row_level(tc) if row_level else None
        if row is not None:
            parts.append(row)
        for c in tc.unique:
            n = duplicate_values(tc.df, [c]).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(tc.table), F.lit("unique"), F.lit(c), "failures"))
        for cols in tc.unique_together:
            n = duplicate_values(tc.df, cols, skip_nulls=False).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(tc.table), F.lit("unique_combination"), F.lit(",".join(cols)), "failures"))
        for col, parent, key, parent_name in tc.relationships:
            n = missing_parents(tc.df, col, parent, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
            parts.append(
                n.select(F.lit(tc.table), F.lit(f"relationship:{parent_name}.{key}"), F.lit(col), "failures")
            )
    if not parts:
        return None
    out = parts[0].toDF(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.toDF(*REPORT_COLUMNS))
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


class QualityError(RuntimeError):
    """Raised when a declared check has failures."""


def log_failures(report: DataFrame) -> list:
    """Log each failing check of ``report`` (one row per check comes back) and return them."""
    failed = report.where(~F.col("passed")).collect()
    for r in failed:
        log.warning("check failed: %s.%s %s (%s rows)", r.table_name, r.column_name, r.check_name, r.failures)
    return failed


def build_checked(spark: SparkSession, df: DataFrame, label: str, declare) -> DataFrame:
    """Store ``df`` once, check it, and return the stored rows.

    Row-level checks (NULLs, accepted values, signs, row count) are counted
    as observed metrics of the write itself, so they cost no extra scan;
    uniqueness and relationship checks then run on the stored rows. Failing
    checks are logged, not raised.
    """
    from pyspark.sql import Observation

    from tripyard.session import fresh_path

    path = fresh_path(spark, label)
    row_checks = [(tc.table, chk, col, e) for tc in declare(df) for chk, col, e in row_check_exprs(tc)]
    observation = Observation(label)
    if row_checks:
        metrics = [e.cast("bigint").alias(f"c{i}") for i, (_, _, _, e) in enumerate(row_checks)]
        df.observe(observation, *metrics).write.mode("overwrite").parquet(path)
        seen = observation.get
        rows = [(t, chk, col, seen[f"c{i}"]) for i, (t, chk, col, _) in enumerate(row_checks)]
    else:
        df.write.mode("overwrite").parquet(path)
        rows = []
    stored = spark.read.schema(df.schema).parquet(path)
    observed = spark.createDataFrame(rows, "table_name string, check_name string, column_name string, failures bigint")
    report = observed.withColumn("passed", F.col("failures") == 0)
    grouped = evaluate(declare(stored), row_level=False)
    log_failures(report if grouped is None else report.unionByName(grouped))
    return stored


def enforce(report: DataFrame) -> None:
    """Fail the run when any check in ``report`` has failures.

    Only the failing checks (a few rows) come back to the driver.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = [f"{r.table_name}.{r.column_name} {r.check_name}: {r.failures}" for r in failed]
        raise QualityError("checks failed:\n" + "\n".join(lines))
