"""Keeping the trip fact current: incremental loads, full refresh, restatements.

The fact is stored partitioned by pickup month. ``trip_id`` includes the
pickup time, so a trip can only ever match rows of its own month, and a
merge rewrites just the months its batch reaches.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import duration_minutes, file_month, fill_default, money, month_start, strict_cast
from tripyard.functions.windows import ts_literal
from tripyard.operators.dedup import keep_first
from tripyard.operators.incremental import (
    after_high_water_mark,
    delete_insert,
    high_water_mark,
    merge_in_place,
    replace_partitions,
    rewrite_partitions,
)
from tripyard.plans import star
from tripyard.plans.star import StarSchema
from tripyard.schemas import MONEY
from tripyard.session import fresh_path
from tripyard.sinks.tables import (
    append_rows,
    laid_out,
    partition_folders,
    read_partitions,
    read_table_at,
    replace_table,
    table_exists,
)
from tripyard.sources.tables import TripWarehouse

log = logging.getLogger(__name__)

PARTITION = "pickup_month"


def month_folders(months: list[dt.date], partition_col: str = PARTITION) -> set[str]:
    """Partition folder names of the given months."""
    return {f"{partition_col}={month}" for month in months}


class FactTable:
    """The trip fact as a Parquet table partitioned by pickup month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """The stored fact without its storage column; added columns read back NULL in old rows."""
        return read_table_at(self.spark, self.path, merge_schema=True).drop(PARTITION)

    def full_refresh(self, fact: DataFrame, by_time: bool = False) -> None:
        """Replace the whole table, bypassing the high-water mark and the merge.

        ``by_time`` says that each task of ``fact`` has a stretch of pickup time, as ``star.by_pickup_time`` deals it.
        """
        replace_table(fact.withColumn(PARTITION, month_start("pickup_datetime")), self.path, [PARTITION], by_time)

    def merge(self, batch: DataFrame, key: str = "trip_id", by_time: bool = False) -> None:
        """Upsert ``batch`` on ``key``: matching rows are replaced, others inserted. ``by_time`` is as in ``full_refresh``."""
        rewrite_partitions(
            self.spark,
            self.path,
            batch.withColumn(PARTITION, month_start("pickup_datetime")),
            PARTITION,
            lambda target, b: merge_in_place(target, b, [key], PARTITION),
            label="fact-merge",
            gathered=True,
            batch_gathered=by_time,
        )

    def read_months(self, months: list[dt.date]) -> DataFrame:
        """The stored rows picked up in ``months``; no other month's file is opened."""
        known = set(partition_folders(self.spark, self.path, PARTITION))
        folders = sorted(known & month_folders(months))
        if not folders:
            return self.read().limit(0)
        return read_partitions(self.spark, self.path, PARTITION, T.DateType(), folders).drop(PARTITION)

    def replace_months(self, fact: DataFrame, months: list[dt.date]) -> None:
        """Replace everything picked up in ``months`` by ``fact``, which lies in them."""
        rows = fact.withColumn(PARTITION, month_start("pickup_datetime"))
        replace_partitions(self.spark, self.path, rows, PARTITION, month_folders(months))

    def insert_missing(self, fact: DataFrame, key: str = "trip_id") -> None:
        """Add the trips of ``fact`` that the table lacks; stored rows stay as they are, and none is rewritten."""
        missing = fact.join(self.read().select(key), key, "left_anti")
        rows = missing.withColumn(PARTITION, month_start("pickup_datetime"))
        append_rows(laid_out(rows, [PARTITION]), self.path, [PARTITION])

    def high_water_mark(self):
        """The latest pickup, read from the latest month that holds trips; None for an absent or empty table."""
        dated = [name for name in partition_folders(self.spark, self.path, PARTITION) if name[-1].isdigit()]
        for name in reversed(dated):
            month = read_partitions(self.spark, self.path, PARTITION, T.DateType(), [name])
            if (mark := high_water_mark(month, "pickup_datetime")) is not None:
                return mark
        return None

    def load_incremental(self, fact: DataFrame, mark=None, by_time: bool = False) -> None:
        """First run builds the table; later runs merge only pickups past the mark.

        An absent or empty table counts as a first run. Pickups equal to the
        mark are not loaded. ``mark`` is the table's high-water mark, for
        callers that have read it already. ``by_time`` is as in ``full_refresh``.
        """
        mark = self.high_water_mark() if mark is None else mark
        if mark is None:
            self.full_refresh(fact, by_time)
            return
        self.merge(after_high_water_mark(fact, "pickup_datetime", mark), by_time=by_time)


def of_month(feed: DataFrame, month: dt.date) -> DataFrame:
    """The rows of a cab feed that came in the files of one month; the names reach the scan as prefixes."""
    named = (F.col("filename").startswith(f"{service}_tripdata_{month:%Y-%m}") for service in ("green", "yellow"))
    return feed.where(next(named) | next(named))


def fact_before(spark: SparkSession, root: str, end: str) -> DataFrame:
    """The fact built from raw rows with pickups before ``end`` (filtered at the scans)."""
    w = TripWarehouse(spark, root)
    green = w.green.where(F.col("lpep_pickup_datetime") < ts_literal(end))
    yellow = w.yellow.where(F.col("tpep_pickup_datetime") < ts_literal(end))
    unioned = star.union_services(star.stage_green(green), star.stage_yellow(yellow))
    return star.fact_trips(star.clean_trips(star.by_pickup_time(unioned), w.payment_codes), w.zones)


def fact_after(spark: SparkSession, root: str, mark, month: dt.date | None = None) -> DataFrame:
    """The fact of pickups strictly after ``mark``, all if there is none; of one month's files if ``month`` is given.

    Mark and file names reach the scans as literals.
    """
    w = TripWarehouse(spark, root)
    green = after_high_water_mark(w.green, "lpep_pickup_datetime", mark)
    yellow = after_high_water_mark(w.yellow, "tpep_pickup_datetime", mark)
    if month:
        green, yellow = of_month(green, month), of_month(yellow, month)
    unioned = star.union_services(star.stage_green(green), star.stage_yellow(yellow))
    return star.fact_trips(star.clean_trips(star.by_pickup_time(unioned), w.payment_codes), w.zones)


# --------------------------------------------------------------------------
# Restatements
# --------------------------------------------------------------------------


def canonical_service(c) -> F.Column:
    """'Yellow' or 'Green' whatever the case; other text unchanged."""
    low = F.lower(F.col(c))
    return F.when(low == "yellow", "Yellow").when(low == "green", "Green").otherwise(F.col(c))


def restatement_rows(restatements: DataFrame) -> DataFrame:
    """Restatements in the unioned-trip shape, plus ``airport_fee``, ``restatement_id``, ``received_at``.

    Codes become int and amounts ``decimal(18,3)``; the flag, trip type and
    e-hail fee, which restatements do not carry, are NULL.
    """
    return restatements.select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        strict_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        strict_cast("pickup_datetime", "timestamp_ntz").alias("pickup_datetime"),
        strict_cast("dropoff_datetime", "timestamp_ntz").alias("dropoff_datetime"),
        F.lit(None).cast("string").alias("store_and_fwd_flag"),
        strict_cast("passenger_count", "int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        F.lit(None).cast("int").alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        F.lit(None).cast(MONEY).alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        strict_cast("payment_type", "int").alias("payment_type"),
        canonical_service("service_type").alias("service_type"),
        money("airport_fee").alias("airport_fee"),
        F.col("restatement_id").cast("bigint").alias("restatement_id"),
        F.col("received_at"),
    )


def restatement_fact_batch(restatements: DataFrame, payment_codes: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows (plus ``airport_fee``) of the latest restatement of each trip.

    Rows without a vendor are dropped. Of restatements sharing a trip key
    the latest ``received_at`` wins, ties to the larger ``restatement_id``.
    """
    rows = restatement_rows(restatements.where(F.col("VendorID").isNotNull()))
    latest = keep_first(
        rows, star.TRIP_KEY, [F.col("received_at").desc_nulls_last(), F.col("restatement_id").desc_nulls_last()]
    )
    keyed = star.with_trip_id(latest)
    described = star.describe_payment(keyed, payment_codes)
    return star.fact_trips(described, zones, carry=["airport_fee"])


def fact_trips_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Run 1 builds the fact from pickups before July 2020; run 2 loads past the mark and merges."""
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    table.load_incremental(fact_before(spark, root, "2020-07-01"), by_time=True)
    mark = table.high_water_mark()
    table.load_incremental(fact_after(spark, root, mark), mark, by_time=True)
    return table.read()


def full_refresh_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild a stale fact from scratch: it holds restated trips, some of which the feeds don't have."""
    w = TripWarehouse(spark, root)
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    table.full_refresh(restatement_fact_batch(w.restatements, w.payment_codes, w.zones))
    table.full_refresh(StarSchema(spark, root).fact_by_time(), by_time=True)
    return table.read()


def merge_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the late restatement batch into the fact on trip_id, adding ``airport_fee``."""
    w = TripWarehouse(spark, root)
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    table.full_refresh(StarSchema(spark, root).fact_by_time(), by_time=True)
    batch = restatement_fact_batch(w.restatements, w.payment_codes, w.zones)
    table.merge(batch)
    return table.read().select(*star.FACT_COLUMNS, "airport_fee")


def restatement_impact(before: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` into ``before`` changes, per service and pickup month.

    A batch trip already in ``before`` is updated, any other inserted;
    ``total_change`` is the batch's total minus the replaced rows' total,
    NULL counted as 0.
    """
    old = before.select(
        "trip_id", F.lit(True).alias("__existed"), F.col("total_amount").alias("__old_total")
    )
    joined = batch.join(old, "trip_id", "left")
    return joined.groupBy(
        F.col("service_type"), month_start("pickup_datetime").alias("trip_month")
    ).agg(
        F.count_if(F.col("__existed").isNotNull()).alias("updated_trips"),
        F.count_if(F.col("__existed").isNull()).alias("inserted_trips"),
        (
            F.sum(fill_default("total_amount", 0)) - F.sum(fill_default("__old_total", 0))
        ).cast("decimal(28,3)").alias("total_change"),
    )


def restatement_impact_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    w = TripWarehouse(spark, root)
    before = StarSchema(spark, root).fact()
    batch = restatement_fact_batch(w.restatements, w.payment_codes, w.zones)
    return restatement_impact(before, batch)


def delete_insert_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace unioned trip rows whose key a restatement names by all restatements of that key."""
    unioned = StarSchema(spark, root).unioned()
    path = fresh_path(spark, "int_trips_unioned")
    replace_table(unioned.withColumn(PARTITION, month_start("pickup_datetime")), path, [PARTITION])
    batch = restatement_rows(TripWarehouse(spark, root).restatements).drop("received_at")
    keys = ["service_type", "vendor_id", "pickup_datetime", "pickup_location_id"]
    rewrite_partitions(
        spark,
        path,
        batch.withColumn(PARTITION, month_start("pickup_datetime")),
        PARTITION,
        lambda target, b: delete_insert(target, b, keys, "restatement_id"),
        label="delete-insert",
    )
    out = read_table_at(spark, path, merge_schema=True).drop(PARTITION)
    return out.select(*star.UNIONED_COLUMNS, "airport_fee", "restatement_id")


def load_after_high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow rows strictly later than the latest pickup of a target holding pickups before June 2020."""
    staged = StarSchema(spark, root).staged_yellow()
    target = staged.where(F.col("pickup_datetime") < ts_literal("2020-06-01"))
    return after_high_water_mark(staged, "pickup_datetime", high_water_mark(target, "pickup_datetime"))


# --------------------------------------------------------------------------
# Month-by-month replay of the high-water-mark rule
# --------------------------------------------------------------------------

REPLAY_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
    "pickup_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "loaded_month",
]


def replay_monthly_loads(yellow: DataFrame, green: DataFrame, payment_codes: DataFrame, first: str, last: str) -> DataFrame:
    """The fact a month-by-month incremental load would hold, with the month that loaded each row.

    Each file month's batch is the fact of that month's files. The first
    batch loads whole; later batches load only pickups past the mark, the
    largest pickup loaded so far. Since every batch's latest pickup is either
    loaded or already below the mark, the mark before a month is the running
    maximum of the earlier batches' latest pickups. That needs one small
    window over the months instead of one load per month, and a later load
    can never meet an earlier trip id, whose pickup lies at or below the mark.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    y = yellow.withColumn("loaded_month", file_month("filename"))
    g = green.withColumn("loaded_month", file_month("filename"))
    y = y.where((F.col("loaded_month") >= lo) & (F.col("loaded_month") <= hi))
    g = g.where((F.col("loaded_month") >= lo) & (F.col("loaded_month") <= hi))
    unioned = star.union_services(
        star.stage_green(g, carry=["loaded_month"]), star.stage_yellow(y, carry=["loaded_month"]), carry=["loaded_month"]
    )
    batches = star.clean_trips(star.by_pickup_time(unioned), payment_codes, batch_col="loaded_month").withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )
    # Deduplication keeps one row per key and pickup time is part of the key,
    # so a batch's latest pickup is the latest over its rows before it.
    per_month = unioned.groupBy("loaded_month").agg(F.max("pickup_datetime").alias("__batch_max"))
    earlier = Window.orderBy("loaded_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_month.select("loaded_month", F.max("__batch_max").over(earlier).alias("__mark"))
    # marks has one row per file month in [first, last], a bound fixed by the
    # arguments, so it is broadcast without a counting job over the batches.
    loaded = batches.join(F.broadcast(marks), "loaded_month").where(
        F.col("__mark").isNull() | (F.col("pickup_datetime") > F.col("__mark"))
    )
    return loaded.select(*REPLAY_COLUMNS)


def load_months_in_order(table: FactTable, root: str, first: dt.date, last: dt.date) -> None:
    """Load the fact one file month after the other, each past the mark that the months before it left.

    ``loaded_month`` names the month that loaded a row. A run that was stopped
    is repeated from its first month: what is loaded lies at or below the mark.
    """
    month = first
    while month <= last:
        mark = table.high_water_mark()
        batch = fact_after(table.spark, root, mark, month).withColumn("loaded_month", F.lit(month))
        table.load_incremental(batch, mark, by_time=True)
        log.info("loaded the files of %s past %s", month, mark)
        month = (month + dt.timedelta(days=31)).replace(day=1)


def replay_monthly_incremental_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact after 24 monthly loads, without the trips that the mark rule loses."""
    table = FactTable(spark, fresh_path(spark, "fct_trips"))
    load_months_in_order(table, root, dt.date(2019, 1, 1), dt.date(2020, 12, 1))
    return table.read().select(*REPLAY_COLUMNS)


# --------------------------------------------------------------------------
# Monthly loads with a log
# --------------------------------------------------------------------------

LOAD_LOG = "file_month date, batch_trips bigint, loaded_trips bigint, skipped_trips bigint, mark_before timestamp_ntz, mark_after timestamp_ntz"


class MonthlyLoads:
    """Loads of the trip fact by file month, each logged once it is complete.

    The log, not the fact, says where the next load starts. A month that was
    stopped between its load and its log entry is loaded again past the same
    mark, and the merge replaces its trips by themselves.
    """

    def __init__(self, table: FactTable, log_path: str, root: str):
        self.spark = table.spark
        self.table = table
        self.log_path = log_path
        self.root = root

    def entries(self) -> DataFrame:
        """The load log, one row per complete month."""
        if not table_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOAD_LOG)
        return self.spark.read.schema(LOAD_LOG).parquet(self.log_path)

    def run(self, first: dt.date, last: dt.date) -> None:
        """Load the months from ``first`` to ``last`` that the log lacks, in order."""
        done = {e.file_month: e.mark_after for e in self.entries().collect()}
        month, mark = first, None
        while month <= last:
            if month not in done:
                entry = self.load(month, mark)
                append_rows(self.spark.createDataFrame([entry], LOAD_LOG).coalesce(1), self.log_path)
                log.info("loaded %s of %s trips of %s", entry[2], entry[1], month)
                done[month] = entry[-1]
            mark = done[month]
            month = (month + dt.timedelta(days=31)).replace(day=1)

    def load(self, month: dt.date, mark: dt.datetime | None) -> tuple:
        """Load one month's files past ``mark``, all of them if there is none; returns the entry to log.

        Trips are counted on their key columns alone, which say what
        deduplication leaves.
        """
        w = TripWarehouse(self.spark, self.root)
        staged = star.union_services(star.stage_green(of_month(w.green, month)), star.stage_yellow(of_month(w.yellow, month)))
        trips = staged.select(*star.TRIP_KEY).distinct()
        late = after_high_water_mark(trips, "pickup_datetime", mark)
        loaded, latest = late.agg(F.count(F.lit(1)), F.max("pickup_datetime")).first()
        batch = trips.count() if mark else loaded
        if loaded:
            fact = fact_after(self.spark, self.root, mark, month).withColumn("loaded_month", F.lit(month))
            self.table.load_incremental(fact, mark, by_time=True)
        return month, batch, loaded, batch - loaded, mark, latest or mark


def run_monthly_fact_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """The log of 24 monthly loads, of which October 2019 stops before it is logged and is repeated."""
    home = fresh_path(spark, "monthly-loads")

    def loads() -> MonthlyLoads:
        return MonthlyLoads(FactTable(spark, f"{home}/fct_trips"), f"{home}/log", root)

    stopped = loads()
    stopped.run(dt.date(2019, 1, 1), dt.date(2019, 9, 1))
    stopped.load(dt.date(2019, 10, 1), stopped.entries().agg(F.max("mark_after")).first()[0])
    restarted = loads()
    restarted.run(dt.date(2019, 1, 1), dt.date(2020, 12, 1))
    return restarted.entries()


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

FACT_TRIPS_INCREMENTAL_SQL = star.FACT_TRIPS_SQL

FULL_REFRESH_FACT_SQL = star.FACT_TRIPS_SQL

RESTATEMENT_ROWS_SQL = """
select cast(VendorID as integer) as vendor_id, cast(RatecodeID as integer) as rate_code_id,
       cast(PULocationID as integer) as pickup_location_id, cast(DOLocationID as integer) as dropoff_location_id,
       pickup_datetime, dropoff_datetime, cast(null as varchar) as store_and_fwd_flag,
       cast(passenger_count as integer) as passenger_count, cast(trip_distance as decimal(18,3)) as trip_distance,
       cast(null as integer) as trip_type, cast(fare_amount as decimal(18,3)) as fare_amount,
       cast(extra as decimal(18,3)) as extra, cast(mta_tax as decimal(18,3)) as mta_tax,
       cast(tip_amount as decimal(18,3)) as tip_amount, cast(tolls_amount as decimal(18,3)) as tolls_amount,
       cast(null as decimal(18,3)) as ehail_fee,
       cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
       cast(total_amount as decimal(18,3)) as total_amount, cast(payment_type as integer) as payment_type,
       case lower(service_type) when 'yellow' then 'Yellow' when 'green' then 'Green' else service_type end as service_type,
       cast(airport_fee as decimal(18,3)) as airport_fee, restatement_id, received_at
from trip_restatements
"""

RESTATEMENT_FACT_BATCH_SQL = f"""
with latest as (
  select *, row_number() over (partition by vendor_id, pickup_datetime, pickup_location_id, service_type
                               order by received_at desc nulls last, restatement_id desc nulls last) as rn
  from ({RESTATEMENT_ROWS_SQL}) r where vendor_id is not null
), keyed as (
  select md5(concat_ws('-', {star._KEY_TEXT_SQL})) as trip_id,
         * replace (coalesce(payment_type, 0) as payment_type)
  from latest where rn = 1
)
select k.trip_id, k.vendor_id, k.service_type, k.rate_code_id, k.pickup_location_id,
       pz.borough as pickup_borough, pz.zone as pickup_zone, k.dropoff_location_id,
       dz.borough as dropoff_borough, dz.zone as dropoff_zone, k.pickup_datetime, k.dropoff_datetime,
       k.store_and_fwd_flag, k.passenger_count, k.trip_distance, k.trip_type,
       cast(date_diff('minute', date_trunc('minute', k.pickup_datetime),
                      date_trunc('minute', k.dropoff_datetime)) as bigint) as trip_duration_minutes,
       k.fare_amount, k.extra, k.mta_tax, k.tip_amount, k.tolls_amount, k.ehail_fee,
       k.improvement_surcharge, k.total_amount, k.payment_type,
       coalesce(p.description, 'Unknown') as payment_type_description, k.airport_fee
from keyed k
left join payment_codes p on k.payment_type = p.payment_type
left join zones pz on k.pickup_location_id = pz.locationid
left join zones dz on k.dropoff_location_id = dz.locationid
"""

MERGE_RESTATEMENTS_SQL = f"""
with b as ({RESTATEMENT_FACT_BATCH_SQL})
select f.*, cast(null as decimal(18,3)) as airport_fee
from ({star.FACT_TRIPS_SQL}) f
where f.trip_id not in (select trip_id from b)
union all
select * from b
"""

RESTATEMENT_IMPACT_BY_MONTH_SQL = f"""
with b as ({RESTATEMENT_FACT_BATCH_SQL}), f as ({star.FACT_TRIPS_SQL})
select b.service_type, cast(date_trunc('month', b.pickup_datetime) as date) as trip_month,
       count(f.trip_id) as updated_trips, count(*) - count(f.trip_id) as inserted_trips,
       cast(sum(coalesce(b.total_amount, 0)) - sum(coalesce(f.total_amount, 0)) as decimal(28,3)) as total_change
from b left join f on b.trip_id = f.trip_id
group by 1, 2
"""

DELETE_INSERT_RESTATEMENTS_SQL = f"""
with r as ({RESTATEMENT_ROWS_SQL})
select u.*, cast(null as decimal(18,3)) as airport_fee, cast(null as bigint) as restatement_id
from ({star.UNIONED_TRIPS_SQL}) u
where not exists (select 1 from r where r.service_type = u.service_type and r.vendor_id = u.vendor_id
                  and r.pickup_datetime = u.pickup_datetime and r.pickup_location_id = u.pickup_location_id)
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       service_type, airport_fee, restatement_id
from r
"""

LOAD_AFTER_HIGH_WATER_MARK_SQL = f"""
with s as ({star.STAGED_YELLOW_SQL})
select * from s
where pickup_datetime > (select max(pickup_datetime) from s where pickup_datetime < timestamp '2020-06-01')
"""

_FILE_MONTH_SQL = ", cast(regexp_extract(filename, '_tripdata_(\\d{4}-\\d{2})', 1) || '-01' as date) as loaded_month"

_MONTHLY_BATCHES_SQL = f"""
with u as (
  select g.*, 'Green' as service_type from ({star.staged_green_sql(_FILE_MONTH_SQL)}) g
  union all by name
  select y.*, cast(1 as integer) as trip_type, cast(0 as decimal(18,3)) as ehail_fee, 'Yellow' as service_type
  from ({star.staged_yellow_sql(_FILE_MONTH_SQL)}) y
), k as (
  select md5(concat_ws('-', {star._KEY_TEXT_SQL})) as trip_id, * replace (coalesce(payment_type, 0) as payment_type)
  from u where loaded_month between date '2019-01-01' and date '2020-12-01'
), ranked as (
  select *, row_number() over (
      partition by vendor_id, pickup_datetime, pickup_location_id, service_type, loaded_month
      order by dropoff_datetime asc nulls last, {star._TIE_SQL}) as rn
  from k
), batches as (select * from ranked where rn = 1),
per_month as (select loaded_month, max(pickup_datetime) as batch_max from batches group by 1),
marks as (
  select loaded_month, max(batch_max) over (order by loaded_month rows between unbounded preceding and 1 preceding) as mark
  from per_month
)
"""

REPLAY_MONTHLY_INCREMENTAL_LOADS_SQL = f"""
{_MONTHLY_BATCHES_SQL}
select b.trip_id, b.vendor_id, b.service_type, b.pickup_location_id, b.pickup_datetime, b.dropoff_datetime,
       cast(date_diff('minute', date_trunc('minute', b.pickup_datetime), date_trunc('minute', b.dropoff_datetime)) as bigint)
         as trip_duration_minutes,
       b.total_amount, b.payment_type, coalesce(p.description, 'Unknown') as payment_type_description, b.loaded_month
from batches b join marks m on b.loaded_month = m.loaded_month
left join payment_codes p on b.payment_type = p.payment_type
where m.mark is null or b.pickup_datetime > m.mark
"""

RUN_MONTHLY_FACT_LOADS_SQL = f"""
{_MONTHLY_BATCHES_SQL}, months as (
  select cast(unnest(generate_series(date '2019-01-01', date '2020-12-01', interval 1 month)) as date) as file_month
), counted as (
  select s.file_month, count(b.trip_id) as batch_trips,
         count(b.trip_id) filter (where m.mark is null or b.pickup_datetime > m.mark) as loaded_trips,
         max(b.pickup_datetime) as batch_max
  from months s left join batches b on b.loaded_month = s.file_month left join marks m on m.loaded_month = s.file_month
  group by 1
)
select file_month, batch_trips, loaded_trips, batch_trips - loaded_trips as skipped_trips,
       max(batch_max) over (order by file_month rows between unbounded preceding and 1 preceding) as mark_before,
       max(batch_max) over (order by file_month) as mark_after
from counted
"""
