"""Audits of the raw monthly files: rows per file, late rows, file profiles, duplicates.

Every audit is a grouped aggregation with partial aggregation before the
shuffle, so even a file holding a third of all rows reaches the final
stage as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import file_month, file_year, month_start, to_day
from tripyard.operators.lookups import join_lookup
from tripyard.plans import star
from tripyard.plans.star import StarSchema
from tripyard.sources.tables import TripWarehouse

# Pickup and dropoff columns of each raw feed.
FEED_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
}


def feeds(w: TripWarehouse) -> dict[str, DataFrame]:
    return {"yellow": w.yellow, "green": w.green, "fhv": w.fhv}


def feed_rows(w: TripWarehouse) -> DataFrame:
    """``service, file_name, pickup_datetime`` of every raw row of the three feeds."""
    out = None
    for service, df in feeds(w).items():
        pu, _ = FEED_TIMES[service]
        part = df.select(
            F.lit(service).alias("service"), F.col("filename").alias("file_name"), F.col(pu).alias("pickup_datetime")
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_rows_by_file(w: TripWarehouse) -> DataFrame:
    """Rows loaded from each monthly file, whatever their trip times."""
    return (
        feed_rows(w)
        .groupBy("file_name", "service")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("file_name", "service", file_year("file_name").alias("file_year"), "rows")
    )


def rows_by_file_year(w: TripWarehouse) -> DataFrame:
    """Files and rows per service and the year named in the file, whatever the trip times."""
    per_file = feed_rows(w).groupBy("service", "file_name").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("service", file_year("file_name").alias("file_year")).agg(
        F.count("file_name").alias("files"), F.sum("rows").alias("rows")
    )


def count_by_source_file(rows: DataFrame, pattern: str, file_col: str = "file_name") -> DataFrame:
    """Rows loaded from the files whose name matches a LIKE ``pattern`` (``_`` matches any character).

    For one year's files use ``'%_2020-%'``; for one file its exact name.
    Trip times play no part.
    """
    return rows.where(F.col(file_col).like(pattern)).agg(F.count(F.lit(1)).alias("rows"))


def late_file_rows(w: TripWarehouse) -> DataFrame:
    """Rows whose pickup month differs from the month of the file they arrived in."""
    rows = feed_rows(w).select(
        "service",
        "file_name",
        file_month("file_name").alias("file_month"),
        month_start("pickup_datetime").alias("pickup_month"),
    )
    late = rows.where(~F.col("file_month").eqNullSafe(F.col("pickup_month")))
    return late.groupBy("service", "file_name", "pickup_month").agg(
        F.first("file_month").alias("file_month"), F.count(F.lit(1)).alias("rows")
    ).select("service", "file_name", "file_month", "pickup_month", "rows")


def file_profile(df: DataFrame, service: str) -> DataFrame:
    """Profile of each file of one feed.

    Rows are first counted per distinct full row (one shuffle on every
    column, partially aggregated), then folded per file, so repeats are
    ``rows - distinct rows`` without a second pass over the raw rows.
    """
    pu, do = FEED_TIMES[service]
    zone = "PULocationID" if service != "fhv" else "PUlocationID"
    distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    outside = ~file_month("filename").eqNullSafe(month_start(pu))
    negative_total = (
        F.sum(F.when(F.col("total_amount") < 0, n).otherwise(0)) if service != "fhv" else F.lit(None).cast("bigint")
    )
    return distinct_rows.groupBy(F.col("filename").alias("file_name")).agg(
        F.lit(service).alias("service"),
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(F.when(F.col(zone).isNull(), n).otherwise(0)).alias("null_pickup_zone"),
        F.sum(F.when(outside, n).otherwise(0)).alias("outside_file_month"),
        F.sum(F.when(F.col(do) < F.col(pu), n).otherwise(0)).alias("dropoff_before_pickup"),
        negative_total.cast("bigint").alias("negative_total"),
    )


def file_quality_scorecard(w: TripWarehouse) -> DataFrame:
    out = None
    for service, df in feeds(w).items():
        part = file_profile(df, service)
        out = part if out is None else out.unionByName(part)
    return out.select(
        "file_name",
        "service",
        *[F.col(c).cast("bigint").alias(c) for c in ["rows", "repeated_rows", "null_pickup_zone", "outside_file_month", "dropoff_before_pickup", "negative_total"]],
    )


def monthly_trip_counts_by_service(w: TripWarehouse) -> DataFrame:
    """Raw trips and distinct files per service and pickup month."""
    rows = feed_rows(w)
    return rows.groupBy("service", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("file_name").alias("files")
    )


def fhv_trips_by_base_month(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base (exactly as stored) and pickup month.

    One base dispatches a large share of trips; partial aggregation folds
    its rows within each task before the shuffle.
    """
    return staged_fhv.groupBy(
        "dispatching_base_num", month_start("pickup_datetime").alias("trip_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        F.count("pickup_location_id").alias("trips_with_pickup_zone"),
    )


def fhv_daily_zone_demand(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per pickup day and pickup location id, with the share of shared rides.

    Trips without a pickup zone form their own NULL group.
    """
    return (
        staged_fhv.groupBy(to_day("pickup_datetime").alias("trip_date"), "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("sr_flag") == 1).alias("shared_trips"))
        .withColumn("shared_share", F.col("shared_trips") / F.col("trips"))
    )


def zone_demand_by_service(cab_trips: DataFrame, staged_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Cab and for-hire pickups per day and pickup location side by side, with the for-hire share.

    ``cab_trips`` are deduplicated trips with their ``service_type``. Trips
    without a pickup location form one row per day.
    """
    pickups = cab_trips.select("service_type", "pickup_datetime", "pickup_location_id").unionByName(
        staged_fhv.select(F.lit("Fhv").alias("service_type"), "pickup_datetime", "pickup_location_id")
    )
    counts = pickups.groupBy(to_day("pickup_datetime").alias("pickup_date"), "pickup_location_id").agg(
        *[F.count_if(F.col("service_type") == s).alias(f"{s.lower()}_pickups") for s in ("Yellow", "Green", "Fhv")]
    )
    every = F.col("yellow_pickups") + F.col("green_pickups") + F.col("fhv_pickups")
    names = zones.select("locationid", "borough", "zone")
    return join_lookup(counts, names, F.col("pickup_location_id") == F.col("locationid")).select(
        "pickup_date",
        "pickup_location_id",
        "borough",
        "zone",
        "yellow_pickups",
        "green_pickups",
        "fhv_pickups",
        (F.col("fhv_pickups") / every).alias("fhv_share"),
    )


def duplicate_trip_groups(unioned: DataFrame) -> DataFrame:
    """Trip keys with more than one row before deduplication, and how their dropoffs differ.

    Counting per (key, dropoff) first gives, per key, the number of distinct
    dropoffs and the number of rows at the earliest one in a second small
    aggregation, with no window over raw rows. Most keys have one row, so rows
    are dealt out by key before they are counted: a task that counted all that
    it reads would hold nearly all of it.
    """
    keys = ["service_type", "vendor_id", "pickup_datetime", "pickup_location_id"]
    # A given number of tasks isn't lowered by adaptive execution, which goes by bytes and not by keys.
    tasks = int(unioned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = unioned.select(*keys, "dropoff_datetime").repartition(tasks, *keys)
    per_dropoff = dealt.groupBy(*keys, "dropoff_datetime").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_dropoff.groupBy(*keys).agg(
        F.sum("__n").alias("row_count"),
        F.count("dropoff_datetime").alias("distinct_dropoffs"),
        F.coalesce(F.min_by("__n", "dropoff_datetime"), F.lit(0)).alias("earliest_dropoff_rows"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        *keys,
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_dropoffs").cast("bigint").alias("distinct_dropoffs"),
        F.col("earliest_dropoff_rows").cast("bigint").alias("earliest_dropoff_rows"),
    )


def audit_rows_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_rows_by_file(TripWarehouse(spark, root))


def late_file_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_file_rows(TripWarehouse(spark, root))


def file_quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return file_quality_scorecard(TripWarehouse(spark, root))


def monthly_trip_counts_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trip_counts_by_service(TripWarehouse(spark, root))


def fhv_trips_by_base_month_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_trips_by_base_month(StarSchema(spark, root).staged_fhv())


def fhv_daily_zone_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_daily_zone_demand(StarSchema(spark, root).staged_fhv())


def duplicate_trip_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_trip_groups(StarSchema(spark, root).unioned())


def rows_by_file_year_job(spark: SparkSession, root: str) -> DataFrame:
    return rows_by_file_year(TripWarehouse(spark, root))


def zone_demand_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return zone_demand_by_service(s.cleaned(), s.staged_fhv(), s.w.zones)


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

_FEED_ROWS_SQL = """
select 'yellow' as service, filename as file_name, tpep_pickup_datetime as pickup_datetime from yellow_trips
union all select 'green', filename, lpep_pickup_datetime from green_trips
union all select 'fhv', filename, pickup_datetime from fhv_trips
"""

_FILE_MONTH_OF = "cast(regexp_extract({c}, '_tripdata_(\\d{{4}}-\\d{{2}})', 1) || '-01' as date)"

AUDIT_ROWS_BY_FILE_SQL = f"""
select file_name, service, cast(regexp_extract(file_name, '_tripdata_(\\d{{4}})', 1) as integer) as file_year,
       count(*) as rows
from ({_FEED_ROWS_SQL}) r group by file_name, service
"""

LATE_FILE_ROWS_SQL = f"""
with r as (
  select service, file_name, {_FILE_MONTH_OF.format(c='file_name')} as file_month,
         cast(date_trunc('month', pickup_datetime) as date) as pickup_month
  from ({_FEED_ROWS_SQL}) x
)
select service, file_name, any_value(file_month) as file_month, pickup_month, count(*) as rows
from r where file_month is distinct from pickup_month
group by service, file_name, pickup_month
"""


def _profile_sql(table: str, service: str, pu: str, do: str, zone: str, has_total: bool) -> str:
    neg = "sum(case when total_amount < 0 then n else 0 end)" if has_total else "cast(null as bigint)"
    return f"""
select filename as file_name, '{service}' as service, cast(sum(n) as bigint) as rows,
       cast(sum(n - 1) as bigint) as repeated_rows,
       cast(sum(case when {zone} is null then n else 0 end) as bigint) as null_pickup_zone,
       cast(sum(case when {_FILE_MONTH_OF.format(c='filename')} is distinct from cast(date_trunc('month', {pu}) as date) then n else 0 end) as bigint) as outside_file_month,
       cast(sum(case when {do} < {pu} then n else 0 end) as bigint) as dropoff_before_pickup,
       cast({neg} as bigint) as negative_total
from (select *, count(*) as n from {table} group by all) d
group by filename
"""


FILE_QUALITY_SCORECARD_SQL = (
    _profile_sql("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", True)
    + " union all "
    + _profile_sql("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", True)
    + " union all "
    + _profile_sql("fhv_trips", "fhv", "pickup_datetime", "dropOff_datetime", "PUlocationID", False)
)

MONTHLY_TRIP_COUNTS_BY_SERVICE_SQL = f"""
select service, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, count(*) as trips,
       count(distinct file_name) as files
from ({_FEED_ROWS_SQL}) r group by 1, 2
"""

FHV_TRIPS_BY_BASE_MONTH_SQL = f"""
select dispatching_base_num, cast(date_trunc('month', pickup_datetime) as date) as trip_month,
       count(*) as trips, count(*) filter (where sr_flag = 1) as shared_trips,
       count(pickup_location_id) as trips_with_pickup_zone
from ({star.STAGED_FHV_SQL}) s group by 1, 2
"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
with u as ({star.UNIONED_TRIPS_SQL}),
g as (
  select service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) as row_count,
         count(distinct dropoff_datetime) as distinct_dropoffs, min(dropoff_datetime) as earliest
  from u group by 1, 2, 3, 4 having count(*) > 1
)
select g.service_type, g.vendor_id, g.pickup_datetime, g.pickup_location_id, g.row_count, g.distinct_dropoffs,
       (select count(*) from u where u.service_type = g.service_type and u.vendor_id is not distinct from g.vendor_id
          and u.pickup_datetime is not distinct from g.pickup_datetime
          and u.pickup_location_id is not distinct from g.pickup_location_id
          and u.dropoff_datetime = g.earliest) as earliest_dropoff_rows
from g
"""

ROWS_BY_FILE_YEAR_SQL = f"""
select service, try_cast(regexp_extract(file_name, '_tripdata_(\\d{{4}})', 1) as integer) as file_year,
       count(distinct file_name) as files, count(*) as rows
from ({_FEED_ROWS_SQL}) r group by 1, 2
"""

ZONE_DEMAND_BY_SERVICE_SQL = f"""
with p as (
  select service_type, pickup_datetime, pickup_location_id from ({star.FACT_TRIPS_SQL}) f
  union all select 'Fhv', pickup_datetime, pickup_location_id from ({star.STAGED_FHV_SQL}) s
)
select cast(pickup_datetime as date) as pickup_date, pickup_location_id, any_value(borough) as borough,
       any_value(zone) as zone, count(*) filter (where service_type = 'Yellow') as yellow_pickups,
       count(*) filter (where service_type = 'Green') as green_pickups,
       count(*) filter (where service_type = 'Fhv') as fhv_pickups,
       cast(count(*) filter (where service_type = 'Fhv') as double) / count(*) as fhv_share
from p left join zones on pickup_location_id = locationid group by 1, 2
"""

FHV_DAILY_ZONE_DEMAND_SQL = f"""
select cast(pickup_datetime as date) as trip_date, pickup_location_id, count(*) as trips,
       count(*) filter (where sr_flag = 1) as shared_trips,
       cast(count(*) filter (where sr_flag = 1) as double) / count(*) as shared_share
from ({star.STAGED_FHV_SQL}) s group by 1, 2
"""
