"""Interval pipeline: append raw months, reload a time window, daily report.

A run names services and a window ``[start, end)``. It appends the raw rows
of every monthly file that overlaps the window, restages that window from
the whole raw table (so rows appended twice collapse), and replaces the
window's days in the daily report. Staged and report tables are
partitioned by day, so a run rewrites only the days it covers.

Every ingested month is recorded in a progress log beside the tables; a
run restarted after a stop skips the months it already appended.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import to_day, whole_number
from tripyard.functions.windows import in_window, ts_literal
from tripyard.operators.dedup import keep_first
from tripyard.operators.incremental import replace_partitions
from tripyard.operators.lookups import bounded_broadcast
from tripyard.operators.quality import TableChecks, evaluate, log_failures
from tripyard.schemas import DAILY_REPORT, INTERVAL_RAW, INTERVAL_STAGED
from tripyard.session import fresh_path
from tripyard.sinks.tables import (
    append_rows,
    laid_out,
    overwrite_partitions,
    partition_folders,
    read_partitions,
    remove_scratch,
    table_exists,
)
from tripyard.sources.tables import TripWarehouse

log = logging.getLogger(__name__)

STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]

# Pickup and dropoff columns of each cab feed.
SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}


# --------------------------------------------------------------------------
# Month manifest
# --------------------------------------------------------------------------


def _check_bounds(start, end) -> None:
    if dt.datetime.fromisoformat(str(start)) > dt.datetime.fromisoformat(str(end)):
        raise ValueError(f"window start {start} is after its end {end}")


def month_file_manifest(
    spark: SparkSession, trip_files: DataFrame, services: list[str], start, end
) -> DataFrame:
    """The monthly files a window needs, and whether each has landed.

    One row per service and month overlapping ``[start, end)``: ``service``,
    ``file_month``, ``file_stem`` (``<service>_tripdata_<YYYY-MM>``),
    ``file_name`` (the landed file with that stem, or NULL) and ``landed``.
    Reversed bounds are an error.
    """
    _check_bounds(start, end)
    first = F.trunc(F.lit(str(start)).cast("timestamp_ntz").cast("date"), "month")
    # The last month that overlaps a half-open window holds the instant just before its end.
    last = F.trunc(
        (F.lit(str(end)).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "month"
    )
    services_col = F.array(*[F.lit(x) for x in services]) if services else F.array().cast("array<string>")
    months = F.when(
        F.lit(str(start)).cast("timestamp_ntz") < F.lit(str(end)).cast("timestamp_ntz"),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    wanted = (
        spark.range(1)
        .select(F.explode(services_col).alias("service"))
        .select("service", F.explode(months).alias("file_month"))
        .withColumn(
            "file_stem", F.concat(F.col("service"), F.lit("_tripdata_"), F.date_format("file_month", "yyyy-MM"))
        )
    )
    landed = bounded_broadcast(
        trip_files.select(
            F.regexp_extract("file_name", r"^([^.]*)\.", 1).alias("__stem"), F.col("file_name")
        )
        .groupBy("__stem")
        .agg(F.min("file_name").alias("file_name"))
    )
    out = wanted.join(landed, wanted["file_stem"] == landed["__stem"], "left")
    return out.select(
        "service", "file_month", "file_stem", "file_name", F.col("file_name").isNotNull().alias("landed")
    )


# --------------------------------------------------------------------------
# Raw rows of chosen files
# --------------------------------------------------------------------------


def interval_rows(raw: DataFrame, service: str) -> DataFrame:
    """Rename a cab feed's rows to the seven interval columns and tag the taxi type."""
    pu, do = SERVICE_TIMES[service]
    return raw.select(
        F.col(pu).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(do).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("PULocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        whole_number("payment_type", "bigint").alias("payment_type"),
        F.lit(service).alias("taxi_type"),
    )


def rows_of_files(feeds: dict[str, DataFrame], files: list[tuple[str, str]]) -> DataFrame:
    """Interval rows of the listed ``(service, file_name)`` files, repeats kept.

    The list comes from the manifest, one entry per landed month, so it is
    bounded by services times months; it reaches each scan as an IN filter.
    """
    spark = next(iter(feeds.values())).sparkSession
    out = spark.createDataFrame([], INTERVAL_RAW)
    for service in sorted({s for s, _ in files}):
        names = sorted({f for s, f in files if s == service})
        rows = feeds[service].where(F.col("filename").isin(names))
        out = out.unionByName(interval_rows(rows, service))
    return out


# --------------------------------------------------------------------------
# Staging and report
# --------------------------------------------------------------------------


def stage_interval(raw: DataFrame, payment_names: DataFrame, start, end) -> DataFrame:
    """Window ``[start, end)`` of raw interval rows, fares >= 0, named payments, one row per trip key.

    The key is pickup and dropoff time, both locations and fare (NULLs
    equal); taxi type is not part of it. Of each key the row smallest in
    (taxi type, payment name), NULLs last, is kept.
    """
    rows = raw.where(in_window("pickup_datetime", start, end) & (F.col("fare_amount") >= 0))
    names = bounded_broadcast(
        payment_names.select(
            F.col("payment_type_id").alias("__pid"), F.col("payment_type_name").cast("string").alias("payment_type_name")
        )
    )
    named = rows.join(names, rows["payment_type"] == names["__pid"], "left")
    order = [F.col("taxi_type").asc_nulls_last(), F.col("payment_type_name").asc_nulls_last()]
    return keep_first(named, STAGED_KEY, order).select(*[f.name for f in INTERVAL_STAGED.fields])


def daily_report(staged: DataFrame, start, end) -> DataFrame:
    """Daily trips and fares by taxi type and payment name over ``[start, end)``.

    Fares are summed as exact decimals and then turned into a double, so the
    result does not depend on the order rows meet in.
    """
    rows = staged.where(in_window("pickup_datetime", start, end))
    exact = F.col("fare_amount").cast("decimal(38,9)")
    return rows.groupBy(
        to_day("pickup_datetime").alias("trip_date"),
        F.col("taxi_type"),
        F.col("payment_type_name").alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(exact).cast("double").alias("total_fare"),
        F.try_divide(F.sum(exact).cast("double"), F.count("fare_amount")).alias("avg_fare"),
    )


# --------------------------------------------------------------------------
# Window replacement in a day-partitioned table
# --------------------------------------------------------------------------


def window_days(start, end) -> list[str]:
    """Calendar days that overlap ``[start, end)``."""
    s = dt.datetime.fromisoformat(str(start))
    e = dt.datetime.fromisoformat(str(end))
    if e <= s:
        return []
    last = (e - dt.timedelta(microseconds=1)).date()
    days, d = [], s.date()
    while d <= last:
        days.append(d.isoformat())
        d += dt.timedelta(days=1)
    return days


def replace_window_rows(target: DataFrame, batch: DataFrame, ts_col: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end)`` plus every batch row.

    A target row with a NULL key is outside every window and stays.
    """
    ts = F.col(ts_col).cast("timestamp_ntz")
    inside = F.coalesce((ts >= ts_literal(start)) & (ts < ts_literal(end)), F.lit(False))
    return target.where(~inside).unionByName(batch.select(*target.columns))


def edge_days(start, end) -> list[str]:
    """Days that ``[start, end)`` covers only in part: none if both bounds are midnights."""
    bounds = (dt.datetime.fromisoformat(str(bound)) for bound in (start, end))
    return sorted({b.date().isoformat() for b in bounds if b.time() != dt.time(0)})


def replace_window(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    ts_col: str,
    day_col: str,
    start,
    end,
    within: bool = False,
) -> None:
    """Replace ``[start, end)`` of the day-partitioned table at ``path`` with ``batch``.

    The new rows are written once. Stored rows are read only where a day may
    keep some: days the window covers in part, and days beyond it that the
    batch reaches. ``within`` says that the batch lies in the window, which
    spares storing it first to find those days. Days of the window left
    without rows are emptied. Rows outside the window, and rows with a NULL
    key, are never touched.
    """
    batch = batch.withColumn(day_col, to_day(F.col(ts_col)))
    known = partition_folders(spark, path, day_col)
    if not known:
        overwrite_partitions(batch, path, [day_col])
        return
    window = {f"{day_col}={day}" for day in window_days(start, end)}
    mixed = {f"{day_col}={day}" for day in edge_days(start, end)}
    batch_path = None
    if not within:
        batch_path = fresh_path(spark, "window-batch")
        laid_out(batch, [day_col]).write.mode("overwrite").partitionBy(day_col).parquet(batch_path)
        batch = spark.read.schema(batch.schema).parquet(batch_path).select(*batch.columns)
        mixed |= set(partition_folders(spark, batch_path, day_col)) - window
    new_rows = batch
    if kept := sorted(mixed & set(known)):
        target = read_partitions(spark, path, day_col, T.DateType(), kept)
        new_rows = replace_window_rows(target.select(*batch.columns), batch, ts_col, start, end)
    replace_partitions(spark, path, new_rows, day_col, window)
    if batch_path:
        remove_scratch(spark, batch_path)


# --------------------------------------------------------------------------
# The pipeline
# --------------------------------------------------------------------------


@dataclass
class IntervalRun:
    """What one run did: the months it appended, skipped as done, or found missing."""

    appended: list[tuple[str, str]] = field(default_factory=list)
    already_done: list[tuple[str, str]] = field(default_factory=list)
    missing: list[tuple[str, str]] = field(default_factory=list)
    halted: bool = False


class IntervalPipeline:
    """Raw, staged and report tables of the interval pipeline under one folder."""

    def __init__(self, spark: SparkSession, root: str, home: str | None = None):
        self.spark = spark
        self.w = TripWarehouse(spark, root)
        self.home = home or fresh_path(spark, "interval")
        self.raw_path = f"{self.home}/ingestion_trips"
        self.staged_path = f"{self.home}/staging_trips"
        self.report_path = f"{self.home}/reports_trips_report"
        self.log_path = f"{self.home}/ingestion_log"

    # -- tables ------------------------------------------------------------
    def feeds(self) -> dict[str, DataFrame]:
        return {"yellow": self.w.yellow, "green": self.w.green}

    def raw(self) -> DataFrame:
        if not table_exists(self.spark, self.raw_path):
            return self.spark.createDataFrame([], INTERVAL_RAW)
        return self.spark.read.schema(INTERVAL_RAW).parquet(self.raw_path)

    def staged(self) -> DataFrame:
        schema = T.StructType(INTERVAL_STAGED.fields + [T.StructField("pickup_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.staged_path).drop("pickup_date")

    def report(self) -> DataFrame:
        return self.spark.read.schema(DAILY_REPORT).parquet(self.report_path).select(
            "trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare"
        )

    # -- progress ----------------------------------------------------------
    # Both logs are append-only Parquet tables beside the pipeline's tables:
    # runs_path holds (run_id, run_key, state) with state 'open' or 'done';
    # log_path holds (run_id, service, file_month) for each appended month.

    @staticmethod
    def run_key(services: list[str], start, end) -> str:
        return f"{','.join(sorted(services))}|{start}|{end}"

    @property
    def runs_path(self) -> str:
        return f"{self.home}/ingestion_runs"

    def _open_run(self, key: str) -> str | None:
        """The id of an unfinished run with this key, if one was interrupted."""
        if not table_exists(self.spark, self.runs_path):
            return None
        runs = self.spark.read.parquet(self.runs_path).where(F.col("run_key") == key)
        states = runs.groupBy("run_id").agg(F.max(F.col("state") == "done").alias("finished"))
        open_ids = [r.run_id for r in states.where(~F.col("finished")).collect()]  # a handful of runs
        return open_ids[0] if open_ids else None

    def _mark_run(self, run_id: str, key: str, state: str) -> None:
        self.spark.createDataFrame([(run_id, key, state)], "run_id string, run_key string, state string").write.mode(
            "append"
        ).parquet(self.runs_path)

    def _done_months(self, run_id: str) -> set[tuple[str, str]]:
        if not table_exists(self.spark, self.log_path):
            return set()
        logged = self.spark.read.parquet(self.log_path).where(F.col("run_id") == run_id)
        return {(r.service, r.file_month.isoformat()) for r in logged.collect()}  # one row per month

    # -- steps -------------------------------------------------------------
    def ingest(
        self, services: list[str], start, end, halt_after_months: int | None = None, run_id: str | None = None
    ) -> IntervalRun:
        """Append the raw rows of each landed month file; record each month when done.

        Months recorded by ``run_id`` (an earlier, interrupted attempt at the
        same run) are skipped. Missing files are reported and skipped.
        """
        run = IntervalRun()
        manifest = month_file_manifest(self.spark, self.w.trip_files, services, start, end)
        entries = manifest.orderBy("file_month", "service").collect()  # one row per service-month
        done = self._done_months(run_id) if run_id else set()
        months = sorted({e.file_month for e in entries})
        for i, month in enumerate(months):
            if halt_after_months is not None and i >= halt_after_months:
                run.halted = True
                break
            batch_files = []
            for e in entries:
                if e.file_month != month:
                    continue
                unit = (e.service, month.isoformat())
                if not e.landed:
                    run.missing.append(unit)
                    log.warning("monthly file %s has not landed; skipped", e.file_stem)
                elif unit in done:
                    run.already_done.append(unit)
                else:
                    batch_files.append((e.service, e.file_name))
            if not batch_files:
                continue
            append_rows(rows_of_files(self.feeds(), batch_files), self.raw_path)
            if run_id:
                units = [(run_id, s, month) for s, _ in batch_files]
                self.spark.createDataFrame(units, "run_id string, service string, file_month date").write.mode(
                    "append"
                ).parquet(self.log_path)
            run.appended.extend((s, month.isoformat()) for s, _ in batch_files)
        return run

    def restage(self, start, end) -> None:
        """Replace the staged window with the window restaged from the whole raw table."""
        batch = stage_interval(self.raw(), self.w.payment_names, start, end)
        replace_window(self.spark, self.staged_path, batch, "pickup_datetime", "pickup_date", start, end, within=True)

    def rereport(self, start, end) -> None:
        """Replace the report's days of the window (midnight bounds) with recomputed rows."""
        for bound in (start, end):
            if dt.datetime.fromisoformat(str(bound)).time() != dt.time(0):
                raise ValueError("report windows must start and end at midnight")
        batch = daily_report(self.staged(), start, end)
        replace_window(self.spark, self.report_path, batch, "trip_date", "trip_date", start, end, within=True)

    def checks(self) -> DataFrame:
        """The declared checks of the interval tables."""
        return evaluate(
            [
                TableChecks(
                    "payment_lookup",
                    self.w.payment_names,
                    not_null=["payment_type_id", "payment_type_name"],
                    unique=["payment_type_id"],
                ),
                TableChecks("staging.trips", self.staged(), not_null=["pickup_datetime"], min_rows=1),
                TableChecks("reports.trips_report", self.report(), non_negative=["trip_count", "avg_fare"]),
            ]
        )

    def run(self, services: list[str], start, end, halt_after_months: int | None = None) -> IntervalRun:
        """Ingest, restage and report one window; returns what the ingest did.

        A run interrupted before it finished (same services and window) is
        resumed: the months it appended are not appended again. A finished
        run is never resumed; running the window again appends its months
        again, and restaging collapses the repeats.
        """
        key = self.run_key(services, start, end)
        run_id = self._open_run(key)
        if run_id is None:
            run_id = uuid.uuid4().hex
            self._mark_run(run_id, key, "open")
        run = self.ingest(services, start, end, halt_after_months, run_id)
        if run.halted:
            return run
        self.restage(start, end)
        self.rereport(start, end)
        self._mark_run(run_id, key, "done")
        return run


# --------------------------------------------------------------------------
# Jobs over a warehouse folder
# --------------------------------------------------------------------------

SERVICES = ["yellow", "green"]
WINDOW = ("2020-06-01", "2020-10-01")


def month_file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green files needed for mid-June to September 2020, and which landed."""
    w = TripWarehouse(spark, root)
    return month_file_manifest(spark, w.trip_files, SERVICES, "2020-06-15", "2020-10-01")


def ingest_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the raw rows of the window's month files; the appended rows."""
    p = IntervalPipeline(spark, root)
    p.ingest(SERVICES, *WINDOW)
    return p.raw()


def stage_interval_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the window's months, replace the window in the staged table and check it."""
    p = IntervalPipeline(spark, root)
    p.ingest(SERVICES, *WINDOW)
    p.restage(*WINDOW)
    log_failures(evaluate([TableChecks("staging.trips", p.staged(), not_null=["pickup_datetime"], min_rows=1)]))
    return p.staged()


def daily_trip_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One full interval run with its checks; the daily report it leaves."""
    p = IntervalPipeline(spark, root)
    p.run(SERVICES, *WINDOW)
    log_failures(p.checks())
    return p.report()


def interval_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Two overlapping runs (June-July, then July-September), checked; the final report."""
    p = IntervalPipeline(spark, root)
    p.run(SERVICES, "2020-06-01", "2020-08-01")
    p.run(SERVICES, "2020-07-01", "2020-10-01")
    log_failures(p.checks())
    return p.report()


def replace_time_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace August 2020 of the staged table with restaged yellow rows only."""
    p = IntervalPipeline(spark, root)
    p.ingest(SERVICES, *WINDOW)
    p.restage(*WINDOW)
    start, end = "2020-08-01", "2020-09-01"
    batch = stage_interval(p.raw().where(F.col("taxi_type") == "yellow"), p.w.payment_names, start, end)
    replace_window(spark, p.staged_path, batch, "pickup_datetime", "pickup_date", start, end)
    return p.staged()


def resume_interrupted_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped after appending June and July, then restarted; the staged table."""
    p = IntervalPipeline(spark, root)
    first = p.run(SERVICES, *WINDOW, halt_after_months=2)
    assert first.halted
    p.run(SERVICES, *WINDOW)
    return p.staged()


def check_staged_not_empty_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the staged table has rows after a run."""
    from tripyard.operators.quality import has_rows

    p = IntervalPipeline(spark, root)
    p.ingest(SERVICES, *WINDOW)
    p.restage(*WINDOW)
    return has_rows(p.staged(), expected=1)


def check_report_non_negative_job(spark: SparkSession, root: str) -> DataFrame:
    """Report cells with a negative trip count or mean fare."""
    from tripyard.operators.quality import negative_values

    report = daily_trip_report_job(spark, root)
    return negative_values(report, ["trip_date", "taxi_type", "payment_type"], ["trip_count", "avg_fare"])


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

MONTH_FILE_MANIFEST_SQL = """
with months as (
  select s.service, m.file_month::date as file_month
  from (values ('yellow'), ('green')) s(service),
       (select unnest(generate_series(date '2020-06-01', date '2020-09-01', interval 1 month)) as file_month) m
)
select m.service, m.file_month,
       m.service || '_tripdata_' || strftime(m.file_month, '%Y-%m') as file_stem,
       f.file_name, f.file_name is not null as landed
from months m
left join trip_files f on f.file_name like m.service || '_tripdata_' || strftime(m.file_month, '%Y-%m') || '.%'
"""

INGEST_MONTHS_SQL = """
select tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime,
       PULocationID as pickup_location_id, DOLocationID as dropoff_location_id, fare_amount,
       payment_type, 'yellow' as taxi_type
from yellow_trips
where filename in (select file_name from trip_files where service = 'yellow'
                   and file_month >= date '2020-06-01' and file_month < date '2020-10-01')
union all
select lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       case when payment_type % 1 = 0 then cast(payment_type as bigint) end, 'green'
from green_trips
where filename in (select file_name from trip_files where service = 'green'
                   and file_month >= date '2020-06-01' and file_month < date '2020-10-01')
"""

STAGE_INTERVAL_TRIPS_SQL = f"""
with named as (
  select r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id,
         r.fare_amount, r.taxi_type, p.payment_type_name
  from ({INGEST_MONTHS_SQL}) r left join payment_names p on r.payment_type = p.payment_type_id
  where r.pickup_datetime >= timestamp '2020-06-01' and r.pickup_datetime < timestamp '2020-10-01'
    and r.fare_amount >= 0
), ranked as (
  select *, row_number() over (
     partition by pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
     order by taxi_type asc nulls last, payment_type_name asc nulls last) as rn
  from named
)
select pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
       taxi_type, payment_type_name
from ranked where rn = 1
"""

DAILY_TRIP_REPORT_SQL = f"""
select cast(pickup_datetime as date) as trip_date, taxi_type, payment_type_name as payment_type,
       count(*) as trip_count,
       cast(sum(cast(fare_amount as decimal(38,9))) as double) as total_fare,
       cast(sum(cast(fare_amount as decimal(38,9))) as double) / count(fare_amount) as avg_fare
from ({STAGE_INTERVAL_TRIPS_SQL}) s
group by 1, 2, 3
"""

INTERVAL_BACKFILL_SQL = DAILY_TRIP_REPORT_SQL

RESUME_INTERRUPTED_BACKFILL_SQL = STAGE_INTERVAL_TRIPS_SQL

REPLACE_TIME_WINDOW_SQL = f"""
select * from ({STAGE_INTERVAL_TRIPS_SQL}) t
where not (pickup_datetime >= timestamp '2020-08-01' and pickup_datetime < timestamp '2020-09-01')
union all
select * from (
  with named as (
    select r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id,
           r.fare_amount, r.taxi_type, p.payment_type_name
    from ({INGEST_MONTHS_SQL}) r left join payment_names p on r.payment_type = p.payment_type_id
    where r.taxi_type = 'yellow'
      and r.pickup_datetime >= timestamp '2020-08-01' and r.pickup_datetime < timestamp '2020-09-01'
      and r.fare_amount >= 0
  ), ranked as (
    select *, row_number() over (
       partition by pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
       order by taxi_type asc nulls last, payment_type_name asc nulls last) as rn
    from named
  )
  select pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
         taxi_type, payment_type_name
  from ranked where rn = 1
) b
"""

CHECK_STAGED_NOT_EMPTY_SQL = f"""
select cast(case when count(*) > 0 then 1 else 0 end as integer) as has_rows,
       count(*) > 0 as passed
from ({STAGE_INTERVAL_TRIPS_SQL}) s
"""

CHECK_REPORT_NON_NEGATIVE_SQL = f"""
select trip_date, taxi_type, payment_type, 'trip_count' as column_name, cast(trip_count as double) as value
from ({DAILY_TRIP_REPORT_SQL}) r where trip_count < 0
union all
select trip_date, taxi_type, payment_type, 'avg_fare', avg_fare
from ({DAILY_TRIP_REPORT_SQL}) r where avg_fare < 0
"""
