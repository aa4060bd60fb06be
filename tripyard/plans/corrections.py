"""Correcting published tables: late corrections, withdrawn files, lost and failing trips, trip versions.

Fact, revenue mart and version history are stored by month. A correction
finds the months it reaches and replaces those; everything else stays as
stored and isn't read. Each step can be repeated after a stop, and a correction
applied twice leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import month_start
from tripyard.functions.windows import in_window, month_bounds
from tripyard.operators.incremental import replace_partitions, rewrite_partitions
from tripyard.operators.lookups import bounded_broadcast
from tripyard.operators.quality import TableChecks, enforce, evaluate
from tripyard.plans import fact_loads, star
from tripyard.plans.fact_loads import PARTITION, FactTable, month_folders
from tripyard.plans.star import StarSchema
from tripyard.session import fresh_path
from tripyard.sinks.tables import (
    empty_partition,
    materialize,
    partition_folders,
    read_partitions,
    read_table_at,
    replace_table,
)
from tripyard.sources.tables import TripWarehouse

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]


def months_of(rows: DataFrame, ts_col: str) -> list[dt.date]:
    """The calendar months that ``ts_col`` falls in; a few values, however many the rows."""
    return sorted(r[0] for r in rows.select(month_start(ts_col)).distinct().collect())


def in_months(ts_col: str, months: list[dt.date]) -> Column:
    """Whether ``ts_col`` falls in one of ``months``, as ranges that reach the Parquet scan."""
    ranges = (in_window(ts_col, *month_bounds(m.year, m.month)) for m in months)
    return reduce(lambda a, b: a | b, ranges, F.lit(False))


class RevenueMart:
    """The monthly zone revenue as a Parquet table partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def build(self, fact: DataFrame) -> None:
        replace_table(star.monthly_zone_revenue(fact), self.path, ["revenue_month"])

    def read(self) -> DataFrame:
        stored = read_table_at(self.spark, self.path)
        return stored.select(*MART_KEY, *[c for c in stored.columns if c not in MART_KEY])

    def refresh(self, fact: FactTable, months: list[dt.date]) -> None:
        """Bring ``months`` in line with the stored fact; other months stay as stored."""
        rows = star.monthly_zone_revenue(fact.read_months(months))
        replace_partitions(self.spark, self.path, rows, "revenue_month", month_folders(months, "revenue_month"))


def published_tables(spark: SparkSession, fact: DataFrame, by_time: bool = False) -> tuple[FactTable, RevenueMart]:
    """Store ``fact`` and the revenue mart built from it; ``by_time`` is as in ``FactTable.full_refresh``."""
    table, mart = FactTable(spark, fresh_path(spark, "fct_trips")), RevenueMart(spark, fresh_path(spark, "fct_revenue"))
    table.full_refresh(fact, by_time)
    mart.build(table.read())
    return table, mart


# --------------------------------------------------------------------------
# Late corrections up to the revenue mart
# --------------------------------------------------------------------------


def refresh_revenue(fact: FactTable, mart: RevenueMart, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the fact and bring the months it reaches up to date in the mart.

    Returns the mart with the total and trips that each row had before, NULL
    for rows that are new.
    """
    batch = materialize(fact.spark, batch, "restatement-batch")
    before = materialize(
        fact.spark,
        mart.read().select(
            *MART_KEY,
            F.col("revenue_monthly_total_amount").alias("previous_total_amount"),
            F.col("total_monthly_trips").alias("previous_trips"),
        ),
        "published-revenue",
    )
    fact.merge(batch)
    mart.refresh(fact, months_of(batch, "pickup_datetime"))
    return mart.read().join(before, MART_KEY, "left")


def refresh_revenue_after_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """The revenue mart after the late restatements, beside what was published before them."""
    w = TripWarehouse(spark, root)
    fact, mart = published_tables(spark, StarSchema(spark, root).fact_by_time(), by_time=True)
    return refresh_revenue(fact, mart, fact_loads.restatement_fact_batch(w.restatements, w.payment_codes, w.zones))


# --------------------------------------------------------------------------
# Withdrawing a file
# --------------------------------------------------------------------------


class RawTrips:
    """A raw feed as a Parquet table partitioned by the file that each row came from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, rows: DataFrame) -> None:
        replace_table(rows, self.path, ["filename"])

    def read(self) -> DataFrame:
        return read_table_at(self.spark, self.path)

    def file_rows(self, name: str) -> DataFrame | None:
        """The rows of one file; None for a file that never came."""
        folder = f"filename={name}"
        if folder not in partition_folders(self.spark, self.path, "filename"):
            return None
        return read_partitions(self.spark, self.path, "filename", T.StringType(), [folder])

    def remove_file(self, name: str) -> None:
        empty_partition(self.spark, self.path, self.read().schema, "filename", name)


def withdraw_file(
    name: str,
    yellow: RawTrips,
    green: RawTrips,
    fact: FactTable,
    mart: RevenueMart,
    payment_codes: DataFrame,
    zones: DataFrame,
) -> None:
    """Take the rows of the file ``name`` out of the raw feeds, the fact and the revenue mart.

    The months that its trips were picked up in are built again from the rows
    of the other files, so a trip that another file reports too takes that
    file's values. The raw rows go last: a stopped run finds them again when it
    is repeated. A file without rows changes nothing.
    """
    for feed, pickup in ((yellow, "tpep_pickup_datetime"), (green, "lpep_pickup_datetime")):
        rows = feed.file_rows(name)
        months = [] if rows is None else months_of(rows, pickup)
        if not months:
            continue
        others = F.col("filename") != name
        unioned = star.union_services(
            star.stage_green(green.read().where(others & in_months("lpep_pickup_datetime", months))),
            star.stage_yellow(yellow.read().where(others & in_months("tpep_pickup_datetime", months))),
        )
        fact.replace_months(star.fact_trips(star.clean_trips(unioned, payment_codes), zones), months)
        mart.refresh(fact, months)
        feed.remove_file(name)


def withdraw_month_file_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the yellow file of March 2020 was withdrawn."""
    w = TripWarehouse(spark, root)
    yellow, green = RawTrips(spark, fresh_path(spark, "yellow")), RawTrips(spark, fresh_path(spark, "green"))
    yellow.load(w.yellow)
    green.load(w.green)
    fact, mart = published_tables(spark, StarSchema(spark, root).fact_by_time(), by_time=True)
    withdraw_file("yellow_tripdata_2020-03.parquet", yellow, green, fact, mart, w.payment_codes, w.zones)
    return fact.read().select(*star.FACT_COLUMNS)


# --------------------------------------------------------------------------
# Lost trips
# --------------------------------------------------------------------------


def recover_lost_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """A fact loaded month by month, with the trips added that its high-water mark passed over."""
    w = TripWarehouse(spark, root)
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    loaded = fact_loads.replay_monthly_loads(w.yellow, w.green, w.payment_codes, "2019-01-01", "2020-12-01")
    table.full_refresh(loaded, by_time=True)
    columns = [c for c in fact_loads.REPLAY_COLUMNS if c != "loaded_month"]
    table.insert_missing(StarSchema(spark, root).fact().select(*columns))
    return table.read().select(*fact_loads.REPLAY_COLUMNS)


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------

QUARANTINE_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
    "pickup_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
    "failed_columns",
]


def with_failed_columns(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``failed_columns``: the columns whose declared rule a trip breaks, in order, joined by commas; '' if none."""
    ids = bounded_broadcast(star.dim_zones(zones).select("location_id").distinct())
    ends = ["dropoff_location_id", "pickup_location_id"]
    for c in ends:
        known = ids.select(F.col("location_id").alias(f"__{c}"))
        fact = fact.join(known, fact[c] == known[f"__{c}"], "left")
    broken = {c: F.col(c).isNotNull() & F.col(f"__{c}").isNull() for c in ends}
    broken |= {c: F.col(c).isNull() for c in ["pickup_datetime", "total_amount", "vendor_id"]}
    broken["service_type"] = F.col("service_type").isNull() | ~F.col("service_type").isin(star.SERVICE_TYPES)
    names = F.concat_ws(",", *[F.when(broken[c], F.lit(c)) for c in sorted(broken)])
    return fact.withColumn("failed_columns", names).drop(*[f"__{c}" for c in ends])


def publish_checked(
    fact: DataFrame, zones: DataFrame, published: FactTable, quarantine: str, by_time: bool = False
) -> None:
    """Publish the trips that keep every declared rule and write the others, with the reasons, to ``quarantine``.

    Nothing is written to either table if a ``trip_id`` is missing or repeats,
    since no rule could then tell the trips apart; that raises ``QualityError``.
    ``by_time`` is as in ``FactTable.full_refresh``.
    """
    checked = materialize(published.spark, with_failed_columns(fact, zones), "fact-candidate")
    enforce(evaluate([TableChecks("fct_trips", checked, not_null=["trip_id"], unique=["trip_id"])]))
    passed = F.col("failed_columns") == ""
    replace_table(checked.where(~passed), quarantine)
    published.full_refresh(checked.where(passed).drop("failed_columns"), by_time)


def quarantine_failed_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """The trips kept out of the published fact, with the columns at fault."""
    s = StarSchema(spark, root)
    quarantine = fresh_path(spark, "quarantined_trips")
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    publish_checked(s.fact_by_time(), s.w.zones, table, quarantine, by_time=True)
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


# --------------------------------------------------------------------------
# Trip versions
# --------------------------------------------------------------------------

VERSION_VALUES = [*star.TRIP_KEY, "restatement_id", "dropoff_datetime", "fare_amount", "total_amount", "valid_from"]

HISTORY_COLUMNS = [
    *star.TRIP_KEY[:3],
    "service_type",
    "version",
    "restatement_id",
    "dropoff_datetime",
    "fare_amount",
    "total_amount",
    "valid_from",
    "valid_to",
    "is_current",
]


def numbered_versions(rows: DataFrame) -> DataFrame:
    """Number each trip's versions, the original first, and end each where the next begins."""
    in_time = Window.partitionBy(*star.TRIP_KEY).orderBy(F.col("restatement_id").isNotNull(), "valid_from", "restatement_id")
    return rows.withColumns(
        {
            "version": F.row_number().over(in_time),
            "valid_to": F.lead("valid_from").over(in_time),
            "is_current": F.lead(F.lit(True)).over(in_time).isNull(),
        }
    )


class TripHistory:
    """Every version of each trip with the time it was valid, stored by pickup month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, fact: DataFrame) -> None:
        """Begin the history with the trips of the fact, one version each."""
        first = fact.withColumns(
            {"restatement_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp_ntz")}
        ).select(*VERSION_VALUES)
        rows = first.withColumns(
            {"version": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)}
        )
        replace_table(rows.withColumn(PARTITION, month_start("pickup_datetime")), self.path, [PARTITION])

    def add(self, restatements: DataFrame) -> None:
        """Add restatements as versions; those that the history holds already add none."""
        rows = fact_loads.restatement_rows(restatements.where(F.col("VendorID").isNotNull()))
        batch = rows.withColumn("valid_from", F.col("received_at").cast("timestamp_ntz")).select(*VERSION_VALUES)

        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            known = stored.where(F.col("restatement_id").isNotNull()).select("restatement_id")
            added = new.join(known, "restatement_id", "left_anti")
            return numbered_versions(stored.select(*added.columns).unionByName(added))

        batch = batch.withColumn(PARTITION, month_start("pickup_datetime"))
        rewrite_partitions(self.spark, self.path, batch, PARTITION, combine, label="trip-versions")

    def read(self) -> DataFrame:
        return read_table_at(self.spark, self.path).select(*HISTORY_COLUMNS)


def trip_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each trip: as first loaded, then as each restatement corrected it."""
    s = StarSchema(spark, root)
    history = TripHistory(spark, fresh_path(spark, "trip_versions"))
    history.start(star.one_row_per_trip(s.unioned()))
    history.add(s.w.restatements)
    return history.read()


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

REFRESH_REVENUE_AFTER_RESTATEMENTS_SQL = f"""
select m.*, p.revenue_monthly_total_amount as previous_total_amount, p.total_monthly_trips as previous_trips
from ({star.monthly_zone_revenue_sql(fact_loads.MERGE_RESTATEMENTS_SQL)}) m
left join ({star.MONTHLY_ZONE_REVENUE_SQL}) p using (pickup_zone, revenue_month, service_type)
"""

WITHDRAW_MONTH_FILE_SQL = f"""
with yellow_trips as (select * from main.yellow_trips where filename <> 'yellow_tripdata_2020-03.parquet')
{star.FACT_TRIPS_SQL}
"""

RECOVER_LOST_TRIPS_SQL = f"""
with loaded as ({fact_loads.REPLAY_MONTHLY_INCREMENTAL_LOADS_SQL})
select * from loaded
union all
select {", ".join(c for c in fact_loads.REPLAY_COLUMNS if c != "loaded_month")}, null
from ({star.FACT_TRIPS_SQL}) f where f.trip_id not in (select trip_id from loaded)
"""

QUARANTINE_FAILED_TRIPS_SQL = f"""
with failed as (
  select *, concat_ws(',',
    case when dropoff_location_id not in (select locationid from zones) then 'dropoff_location_id' end,
    case when pickup_datetime is null then 'pickup_datetime' end,
    case when pickup_location_id not in (select locationid from zones) then 'pickup_location_id' end,
    case when service_type is null or service_type not in ('Green', 'Yellow') then 'service_type' end,
    case when total_amount is null then 'total_amount' end,
    case when vendor_id is null then 'vendor_id' end) as failed_columns
  from ({star.FACT_TRIPS_SQL}) f
)
select {", ".join(QUARANTINE_COLUMNS)} from failed where failed_columns <> ''
"""

TRIP_VERSION_HISTORY_SQL = f"""
with versions as (
  select vendor_id, pickup_datetime, pickup_location_id, service_type, cast(null as bigint) as restatement_id,
         dropoff_datetime, fare_amount, total_amount, cast(null as timestamp) as valid_from
  from ({star.FACT_TRIPS_SQL}) f
  union all
  select vendor_id, pickup_datetime, pickup_location_id, service_type, restatement_id,
         dropoff_datetime, fare_amount, total_amount, received_at
  from ({fact_loads.RESTATEMENT_ROWS_SQL}) r where vendor_id is not null
)
select vendor_id, pickup_datetime, pickup_location_id, service_type, row_number() over trip as version, restatement_id,
       dropoff_datetime, fare_amount, total_amount, valid_from, lead(valid_from) over trip as valid_to,
       lead(1) over trip is null as is_current
from versions
window trip as (partition by vendor_id, pickup_datetime, pickup_location_id, service_type
                order by valid_from nulls first, restatement_id nulls first)
"""
