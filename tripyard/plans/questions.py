"""Analyst questions over the raw feeds and the star schema.

Each question narrows its input with a plain time range on the pickup
column first, so the range reaches the Parquet scan and skips row groups;
the deduplication key includes pickup time, so narrowing before the
cleaning step gives the same rows as narrowing after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import duration_minutes, round_money, surrogate_key, to_day
from tripyard.functions.windows import day_bounds, in_window, month_bounds, year_bounds
from tripyard.operators.lookups import bounded_broadcast
from tripyard.operators.topk import head_rows, top_k
from tripyard.plans import star
from tripyard.plans.star import StarSchema
from tripyard.sinks.tables import materialize
from tripyard.sources.tables import TripWarehouse

# --------------------------------------------------------------------------
# Questions over the star schema
# --------------------------------------------------------------------------


def fact_for_pickups(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """The trip fact restricted to pickups in ``[start, end)``, filtered at the scans."""
    w = TripWarehouse(spark, root)
    green = w.green.where(in_window("lpep_pickup_datetime", start, end))
    yellow = w.yellow.where(in_window("tpep_pickup_datetime", start, end))
    unioned = star.union_services(star.stage_green(green), star.stage_yellow(yellow))
    return star.fact_trips(star.clean_trips(unioned, w.payment_codes), w.zones)


def top_revenue_zone(mart: DataFrame, service_type: str, year: int, k: int = 1) -> DataFrame:
    """The ``k`` pickup zones with the largest yearly revenue of one service."""
    start, end = year_bounds(year)
    rows = mart.where(
        (F.col("service_type") == service_type)
        & (F.col("revenue_month") >= F.lit(start).cast("date"))
        & (F.col("revenue_month") < F.lit(end).cast("date"))
    )
    summed = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue")
    )
    return top_k(summed, [F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc()], k)


def trips_in_month(mart: DataFrame, service_type: str, year: int, month: int) -> DataFrame:
    """Trips of one service in one month, summed over the mart's zones; NULL if none."""
    start, _ = month_bounds(year, month)
    rows = mart.where(
        (F.col("service_type") == service_type) & (F.col("revenue_month") == F.lit(start).cast("date"))
    )
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))


def top_revenue_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """Green pickup zone with the largest 2020 revenue."""
    start, end = year_bounds(2020)
    fact = fact_for_pickups(spark, root, start, end)
    return top_revenue_zone(star.monthly_zone_revenue(fact), "Green", 2020, 1)


def trips_in_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips picked up in October 2019, from the monthly mart."""
    start, end = month_bounds(2019, 10)
    fact = fact_for_pickups(spark, root, start, end)
    return trips_in_month(star.monthly_zone_revenue(fact), "Green", 2019, 10)


def count_fhv_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips picked up in 2019."""
    start, end = year_bounds(2019)
    staged = star.stage_fhv(TripWarehouse(spark, root).fhv.where(in_window("pickup_datetime", start, end)))
    return staged.agg(F.count(F.lit(1)).alias("fhv_trips"))


def count_rows_per_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw feeds and the derived star-schema tables."""
    s = StarSchema(spark, root)
    # The cleaned trips are stored once; the fact and the mart build on the
    # stored copy, so the deduplication shuffle runs once for all three counts.
    cleaned = materialize(spark, s.cleaned(), "int_trips")
    fact = star.fact_trips(cleaned, s.w.zones)
    tables = [
        ("yellow_trips", s.w.yellow),
        ("green_trips", s.w.green),
        ("fhv_trips", s.w.fhv),
        ("stg_yellow_tripdata", s.staged_yellow()),
        ("stg_green_tripdata", s.staged_green()),
        ("stg_fhv_tripdata", s.staged_fhv()),
        ("int_trips", cleaned),
        ("fct_trips", fact),
        ("fct_monthly_zone_revenue", star.monthly_zone_revenue(fact)),
    ]
    return row_counts(tables)


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named DataFrame with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trip key of the unioned trips with its trip_id."""
    keys = StarSchema(spark, root).unioned().select(*star.TRIP_KEY).distinct()
    return keys.withColumn("trip_id", surrogate_key(*star.TRIP_KEY))


def trip_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Minute boundaries crossed for every distinct yellow pickup and dropoff pair."""
    pairs = TripWarehouse(spark, root).yellow.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
    ).distinct()
    return pairs.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))


# --------------------------------------------------------------------------
# Questions over the raw feeds
# --------------------------------------------------------------------------


def count_short_trips(green: DataFrame, start: str, end: str, miles: float = 1.0) -> DataFrame:
    """Green pickups in ``[start, end)`` with distance at most ``miles`` (zero and negative included)."""
    rows = green.where(in_window("lpep_pickup_datetime", start, end) & (F.col("trip_distance") <= miles))
    return rows.agg(F.count(F.lit(1)).alias("short_trips"))


def longest_trip_day(green: DataFrame, start: str, end: str, k: int = 1) -> DataFrame:
    """Pickup day with the longest single trip over ``0 < distance <= 100``."""
    rows = green.where(
        in_window("lpep_pickup_datetime", start, end)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= 100)
    )
    per_day = rows.groupBy(to_day("lpep_pickup_datetime").alias("pickup_day")).agg(
        F.max("trip_distance").alias("max_trip_distance")
    )
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_day").asc()], k)


def top_pickup_zone_on_day(green: DataFrame, zones: DataFrame, day: str, k: int = 1) -> DataFrame:
    """Pickup zone name with the largest sum of positive totals on one day, rounded to cents."""
    start, end = day_bounds(day)
    rows = green.where(in_window("lpep_pickup_datetime", start, end) & (F.col("total_amount") > 0))
    z = bounded_broadcast(zones.select(F.col("locationid"), F.col("zone").alias("pickup_zone")))
    joined = rows.join(z, rows["PULocationID"] == z["locationid"], "inner")
    summed = joined.groupBy("pickup_zone").agg(
        round_money(F.sum(F.col("total_amount").cast("decimal(38,9)")), 2).cast("decimal(38,2)").alias("total_revenue")
    )
    return top_k(summed, [F.col("total_revenue").desc(), F.col("pickup_zone").asc()], k)


def top_tip_dropoff_zone(
    green: DataFrame, zones: DataFrame, pickup_id: int, start: str, end: str, k: int = 1
) -> DataFrame:
    """From one pickup location, the dropoff zone with the largest single positive tip."""
    rows = green.where(
        (F.col("PULocationID") == pickup_id)
        & in_window("lpep_pickup_datetime", start, end)
        & (F.col("tip_amount") > 0)
    )
    z = bounded_broadcast(zones.select(F.col("locationid"), F.col("zone").alias("dropoff_zone")))
    joined = rows.join(z, rows["DOLocationID"] == z["locationid"], "inner")
    best = joined.groupBy("dropoff_zone").agg(
        round_money(F.max("tip_amount"), 2).cast("decimal(38,2)").alias("max_tip")
    )
    return top_k(best, [F.col("max_tip").desc(), F.col("dropoff_zone").asc()], k)


def count_short_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return count_short_trips(TripWarehouse(spark, root).green, *month_bounds(2019, 11))


def longest_trip_day_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_trip_day(TripWarehouse(spark, root).green, *month_bounds(2019, 11))


def top_pickup_zone_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    w = TripWarehouse(spark, root)
    return top_pickup_zone_on_day(w.green, w.zones, "2019-11-18")


def top_tip_dropoff_zone_job(spark: SparkSession, root: str) -> DataFrame:
    w = TripWarehouse(spark, root)
    return top_tip_dropoff_zone(w.green, w.zones, 231, *month_bounds(2019, 11))


def count_distinct_pickup_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL yellow pickup locations."""
    yellow = TripWarehouse(spark, root).yellow
    return yellow.agg(F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


def count_zero_fare_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    yellow = TripWarehouse(spark, root).yellow
    return yellow.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def preview_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 5,000 yellow rows by pickup time, then every other column."""
    return head_rows(TripWarehouse(spark, root).yellow, 5000, first=["tpep_pickup_datetime"])


# --------------------------------------------------------------------------
# DuckDB statements of the same questions
# --------------------------------------------------------------------------

TOP_REVENUE_ZONE_SQL = f"""
select pickup_zone, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as total_revenue
from ({star.MONTHLY_ZONE_REVENUE_SQL}) m
where service_type = 'Green' and year(revenue_month) = 2020
group by pickup_zone
order by total_revenue desc nulls last, pickup_zone
limit 1
"""

TRIPS_IN_MONTH_SQL = f"""
select cast(sum(total_monthly_trips) as bigint) as total_trips
from ({star.MONTHLY_ZONE_REVENUE_SQL}) m
where service_type = 'Green' and year(revenue_month) = 2019 and month(revenue_month) = 10
"""

COUNT_FHV_TRIPS_SQL = f"""
select count(*) as fhv_trips from ({star.STAGED_FHV_SQL}) s
where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2020-01-01'
"""

COUNT_ROWS_PER_TABLE_SQL = f"""
select 'yellow_trips' as table_name, count(*) as rows from yellow_trips
union all select 'green_trips', count(*) from green_trips
union all select 'fhv_trips', count(*) from fhv_trips
union all select 'stg_yellow_tripdata', count(*) from ({star.STAGED_YELLOW_SQL}) a
union all select 'stg_green_tripdata', count(*) from ({star.STAGED_GREEN_SQL}) b
union all select 'stg_fhv_tripdata', count(*) from ({star.STAGED_FHV_SQL}) c
union all select 'int_trips', count(*) from ({star.CLEAN_TRIPS_SQL}) d
union all select 'fct_trips', count(*) from ({star.FACT_TRIPS_SQL}) e
union all select 'fct_monthly_zone_revenue', count(*) from ({star.MONTHLY_ZONE_REVENUE_SQL}) f
"""

TRIP_SURROGATE_KEYS_SQL = f"""
select distinct vendor_id, pickup_datetime, pickup_location_id, service_type,
       md5(concat_ws('-', {star._KEY_TEXT_SQL})) as trip_id
from ({star.UNIONED_TRIPS_SQL}) u
"""

TRIP_DURATIONS_SQL = """
select distinct tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime,
       cast(date_diff('minute', date_trunc('minute', tpep_pickup_datetime),
                      date_trunc('minute', tpep_dropoff_datetime)) as bigint) as trip_duration_minutes
from yellow_trips
"""

COUNT_SHORT_TRIPS_SQL = """
select count(*) as short_trips from green_trips
where lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
  and trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_day, max(trip_distance) as max_trip_distance
from green_trips
where lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
  and trip_distance > 0 and trip_distance <= 100
group by 1 order by max_trip_distance desc, pickup_day limit 1
"""

TOP_PICKUP_ZONE_ON_DAY_SQL = """
select z.zone as pickup_zone,
       cast(round(sum(cast(g.total_amount as decimal(38,9))), 2) as decimal(38,2)) as total_revenue
from green_trips g join zones z on g.PULocationID = z.locationid
where g.lpep_pickup_datetime >= timestamp '2019-11-18' and g.lpep_pickup_datetime < timestamp '2019-11-19'
  and g.total_amount > 0
group by z.zone order by total_revenue desc, pickup_zone limit 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
select z.zone as dropoff_zone,
       cast(round(cast(max(g.tip_amount) as decimal(38,9)), 2) as decimal(38,2)) as max_tip
from green_trips g join zones z on g.DOLocationID = z.locationid
where g.PULocationID = 231
  and g.lpep_pickup_datetime >= timestamp '2019-11-01' and g.lpep_pickup_datetime < timestamp '2019-12-01'
  and g.tip_amount > 0
group by z.zone order by max_tip desc, dropoff_zone limit 1
"""

COUNT_DISTINCT_PICKUP_LOCATIONS_SQL = """
select count(distinct PULocationID) as distinct_pickup_locations from yellow_trips
"""

COUNT_ZERO_FARE_TRIPS_SQL = """
select count(*) as zero_fare_trips from yellow_trips where fare_amount = 0
"""

PREVIEW_ROWS_SQL = """
select * from yellow_trips
order by tpep_pickup_datetime nulls last, VendorID nulls last, tpep_dropoff_datetime nulls last,
         passenger_count nulls last, trip_distance nulls last, RatecodeID nulls last,
         store_and_fwd_flag nulls last, PULocationID nulls last, DOLocationID nulls last,
         payment_type nulls last, fare_amount nulls last, extra nulls last, mta_tax nulls last,
         tip_amount nulls last, tolls_amount nulls last, improvement_surcharge nulls last,
         total_amount nulls last, congestion_surcharge nulls last, filename nulls last
limit 5000
"""
