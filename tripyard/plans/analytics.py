"""Analytics over the trip fact and the monthly mart, and low-cost sketches.

The fact-level reports group with partial aggregation, so the shuffle
carries one partial row per group and task; ranks and shares are windows
over the already-aggregated rows, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import mean_as_double, month_start, vendor_name
from tripyard.operators.lookups import bounded_broadcast
from tripyard.plans import star
from tripyard.plans.audits import FEED_TIMES, feeds
from tripyard.plans.star import StarSchema
from tripyard.sinks.tables import materialize
from tripyard.sources.tables import TripWarehouse


def trip_duration_outliers(fact: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Trips with no dropoff, a negative duration or one over ``max_minutes``."""
    d = F.col("trip_duration_minutes")
    reason = F.when(d.isNull(), "no_dropoff").when(d < 0, "negative").when(d > max_minutes, "over_day")
    return fact.select(
        "trip_id", "service_type", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def zone_pair_monthly_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per month, service and (pickup, dropoff) id pair."""
    return fact.groupBy(
        month_start("pickup_datetime").alias("trip_month"), "service_type", "pickup_location_id", "dropoff_location_id"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        mean_as_double("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def payment_mix_by_month(cleaned: DataFrame) -> DataFrame:
    """Share of trips by payment description per month and service."""
    counts = cleaned.groupBy(
        month_start("pickup_datetime").alias("trip_month"), "service_type", "payment_type_description"
    ).agg(F.count(F.lit(1)).alias("trips"))
    per_month = Window.partitionBy("trip_month", "service_type")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(per_month))


def hourly_pickups_by_borough(fact: DataFrame) -> DataFrame:
    """Trips and revenue by pickup borough, service and hour of day."""
    return fact.groupBy(
        "pickup_borough", "service_type", F.hour("pickup_datetime").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def reconcile_mart_with_fact(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Fact and mart trip counts and totals per service and month, and whether they agree."""
    f = fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("fact_trips_count"), F.sum("total_amount").alias("fact_total")
    )
    m = mart.groupBy("service_type", "revenue_month").agg(
        F.sum("total_monthly_trips").cast("bigint").alias("mart_trips_count"),
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("mart_total"),
    )
    j = f.join(m, ["service_type", "revenue_month"], "full_outer")
    return j.withColumn(
        "matches",
        F.col("fact_trips_count").eqNullSafe(F.col("mart_trips_count"))
        & F.col("fact_total").cast("decimal(38,3)").eqNullSafe(F.col("mart_total")),
    ).select("service_type", "revenue_month", "fact_trips_count", "fact_total", "mart_trips_count", "mart_total", "matches")


def yearly_zone_revenue_rank(mart: DataFrame) -> DataFrame:
    """Zones ranked by yearly revenue within each service and year; ties share a rank."""
    yearly = mart.groupBy(
        "service_type", F.year("revenue_month").alias("revenue_year"), "pickup_zone"
    ).agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("yearly_revenue"))
    w = Window.partitionBy("service_type", "revenue_year").orderBy(F.col("yearly_revenue").desc_nulls_last())
    return yearly.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def vendor_monthly_summary(fact: DataFrame, vendors: DataFrame | None = None) -> DataFrame:
    """Trips, revenue and mean distance per vendor, service and month, with the vendor's name.

    The vendor dimension holds every vendor of the fact, named by its code;
    without a stored dimension the name is derived from the code directly,
    which avoids a second pass over the fact to build the dimension.
    """
    per = fact.groupBy("vendor_id", "service_type", month_start("pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        mean_as_double("trip_distance").alias("avg_distance"),
    )
    if vendors is None:
        named = per.withColumn("vendor_name", vendor_name("vendor_id"))
    else:
        named = per.join(bounded_broadcast(vendors), "vendor_id", "left")
    return named.select("vendor_id", "vendor_name", "service_type", "trip_month", "trips", "total_amount", "avg_distance")


def zone_balance(fact: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per location id, month and service.

    Pickups count in their pickup month, dropoffs in their dropoff month
    (trips without a dropoff are not dropoffs). Each trip yields a pickup and
    a dropoff event in one pass, and one grouping counts both. A positive
    ``net_pickups`` marks a zone cabs leave more often than they arrive at.
    """
    events = fact.select(
        "service_type",
        F.explode(
            F.array(
                F.struct(
                    F.col("pickup_location_id").alias("location_id"),
                    month_start("pickup_datetime").alias("trip_month"),
                    F.lit(1).alias("is_pickup"),
                ),
                F.struct(
                    F.col("dropoff_location_id").alias("location_id"),
                    month_start("dropoff_datetime").alias("trip_month"),
                    F.when(F.col("dropoff_datetime").isNotNull(), F.lit(0)).alias("is_pickup"),
                ),
            )
        ).alias("e"),
    ).select("service_type", "e.*").where(F.col("is_pickup").isNotNull())
    return (
        events.groupBy("service_type", "location_id", "trip_month")
        .agg(F.count_if(F.col("is_pickup") == 1).alias("pickups"), F.count_if(F.col("is_pickup") == 0).alias("dropoffs"))
        .withColumn("net_pickups", F.col("pickups") - F.col("dropoffs"))
    )


def monthly_revenue_change(mart: DataFrame) -> DataFrame:
    """Revenue per service and month from the mart, with the change from the month before.

    The window runs over one row per service and month, never over trips.
    """
    monthly = mart.groupBy("service_type", "revenue_month").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"),
        F.sum("total_monthly_trips").cast("bigint").alias("trips"),
    )
    w = Window.partitionBy("service_type").orderBy("revenue_month")
    prev = F.lag("revenue").over(w)
    prev_month = F.lag("revenue_month").over(w)
    return monthly.select(
        "service_type",
        "revenue_month",
        "revenue",
        "trips",
        F.when(prev_month == F.add_months("revenue_month", -1), F.col("revenue") - prev)
        .cast("decimal(38,3)")
        .alias("change_from_previous_month"),
    )


def restatement_versions(restatements: DataFrame) -> DataFrame:
    """Trip keys restated more than once, with how far their versions disagree."""
    from tripyard.plans.fact_loads import restatement_rows

    rows = restatement_rows(restatements)
    keys = ["service_type", "vendor_id", "pickup_datetime", "pickup_location_id"]
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count_distinct("total_amount").alias("distinct_totals"),
            (F.max("total_amount") - F.min("total_amount")).cast("decimal(28,3)").alias("total_spread"),
        )
        .where(F.col("versions") > 1)
    )


# --------------------------------------------------------------------------
# Sketches
# --------------------------------------------------------------------------


def feed_pickups(w: TripWarehouse, services=("yellow", "green", "fhv")) -> DataFrame:
    """``service, pickup_month, pickup_location_id, fare_amount`` of the chosen feeds."""
    out = None
    for service, df in feeds(w).items():
        if service not in services:
            continue
        pu, _ = FEED_TIMES[service]
        zone = "PULocationID" if service != "fhv" else "PUlocationID"
        fare = F.col("fare_amount") if service != "fhv" else F.lit(None).cast("double")
        part = df.select(
            F.lit(service).alias("service"),
            month_start(pu).alias("pickup_month"),
            F.col(zone).alias("pickup_location_id"),
            fare.alias("fare_amount"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_distinct_pickups_by_month(w: TripWarehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup locations per service and month.

    Each task keeps a fixed-size sketch per group; sketches merge in the
    final aggregation, so memory does not grow with the data. At ``rsd``
    0.01 the estimates stay well inside a 5% error.
    """
    return feed_pickups(w).groupBy("service", "pickup_month").agg(
        F.approx_count_distinct("pickup_location_id", rsd).alias("approx_pickup_locations")
    )


def approx_fare_quantiles(w: TripWarehouse, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fares per service and month from quantile sketches.

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the group size.
    """
    rows = feed_pickups(w, ("yellow", "green")).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("service", "pickup_month").agg(q.alias("__q")).select(
        "service",
        "pickup_month",
        F.col("__q")[0].alias("fare_p50"),
        F.col("__q")[1].alias("fare_p90"),
        F.col("__q")[2].alias("fare_p99"),
    )


def heavy_pickup_zones(yellow: DataFrame, share: float = 0.05) -> DataFrame:
    """Pickup locations holding at least ``share`` of all rows, with their row counts.

    Location ids are few, so each task folds its rows to one partial count
    per id before the shuffle and the counts come out exact, well within the
    allowed error. The total row count enters the filter as a literal.
    """
    total = yellow.count()  # one number; Parquet answers it from file footers
    counts = yellow.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    return counts.where(
        F.col("pickup_location_id").isNotNull() & (F.col("est_trips") >= F.lit(share * total))
    ).select("pickup_location_id", "est_trips")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def trip_duration_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_outliers(StarSchema(spark, root).fact())


def zone_pair_monthly_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_pair_monthly_flows(StarSchema(spark, root).fact())


def payment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_by_month(StarSchema(spark, root).cleaned())


def hourly_pickups_by_borough_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_pickups_by_borough(StarSchema(spark, root).fact())


def reconcile_mart_with_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Mart and fact totals per service and month, both built from one stored fact."""
    fact = materialize(spark, StarSchema(spark, root).fact(), "fct_trips")
    return reconcile_mart_with_fact(fact, star.monthly_zone_revenue(fact))


def yearly_zone_revenue_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_zone_revenue_rank(StarSchema(spark, root).mart())


def vendor_monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_monthly_summary(StarSchema(spark, root).fact())


def zone_pickup_dropoff_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_balance(StarSchema(spark, root).fact())


def monthly_revenue_change_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_change(StarSchema(spark, root).mart())


def restatement_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return restatement_versions(TripWarehouse(spark, root).restatements)


def approx_distinct_pickups_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_pickups_by_month(TripWarehouse(spark, root))


def approx_fare_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_fare_quantiles(TripWarehouse(spark, root))


def approx_top_pickup_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_pickup_zones(TripWarehouse(spark, root).yellow)


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

TRIP_DURATION_OUTLIERS_SQL = f"""
select trip_id, service_type, pickup_datetime, dropoff_datetime, trip_duration_minutes,
       case when trip_duration_minutes is null then 'no_dropoff' when trip_duration_minutes < 0 then 'negative'
            else 'over_day' end as reason
from ({star.FACT_TRIPS_SQL}) f
where trip_duration_minutes is null or trip_duration_minutes < 0 or trip_duration_minutes > 1440
"""

ZONE_PAIR_MONTHLY_FLOWS_SQL = f"""
select cast(date_trunc('month', pickup_datetime) as date) as trip_month, service_type, pickup_location_id,
       dropoff_location_id, count(*) as trips, cast(sum(total_amount) as decimal(28,3)) as total_amount,
       cast(sum(trip_duration_minutes) as double) / count(trip_duration_minutes) as avg_duration_minutes
from ({star.FACT_TRIPS_SQL}) f group by 1, 2, 3, 4
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
with c as (
  select cast(date_trunc('month', pickup_datetime) as date) as trip_month, service_type,
         payment_type_description, count(*) as trips
  from ({star.CLEAN_TRIPS_SQL}) t group by 1, 2, 3
)
select *, trips / sum(trips) over (partition by trip_month, service_type) as share from c
"""

HOURLY_PICKUPS_BY_BOROUGH_SQL = f"""
select pickup_borough, service_type, cast(hour(pickup_datetime) as integer) as pickup_hour, count(*) as trips,
       cast(sum(total_amount) as decimal(28,3)) as total_amount
from ({star.FACT_TRIPS_SQL}) f group by 1, 2, 3
"""

RECONCILE_MART_WITH_FACT_SQL = f"""
with f as (
  select service_type, cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
         count(*) as fact_trips_count, cast(sum(total_amount) as decimal(28,3)) as fact_total
  from ({star.FACT_TRIPS_SQL}) x group by 1, 2
), m as (
  select service_type, revenue_month, cast(sum(total_monthly_trips) as bigint) as mart_trips_count,
         cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as mart_total
  from ({star.MONTHLY_ZONE_REVENUE_SQL}) y group by 1, 2
)
select coalesce(f.service_type, m.service_type) as service_type,
       coalesce(f.revenue_month, m.revenue_month) as revenue_month,
       f.fact_trips_count, f.fact_total, m.mart_trips_count, m.mart_total,
       f.fact_trips_count is not distinct from m.mart_trips_count
         and f.fact_total is not distinct from m.mart_total as matches
from f full join m on f.service_type = m.service_type and f.revenue_month = m.revenue_month
"""

YEARLY_ZONE_REVENUE_RANK_SQL = f"""
with y as (
  select service_type, cast(year(revenue_month) as integer) as revenue_year, pickup_zone,
         cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as yearly_revenue
  from ({star.MONTHLY_ZONE_REVENUE_SQL}) m group by 1, 2, 3
)
select *, cast(rank() over (partition by service_type, revenue_year order by yearly_revenue desc nulls last) as integer)
       as revenue_rank
from y
"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""
with f as ({star.FACT_TRIPS_SQL}), v as ({star.DIM_VENDORS_SQL})
select f.vendor_id, v.vendor_name, f.service_type, cast(date_trunc('month', f.pickup_datetime) as date) as trip_month,
       count(*) as trips, cast(sum(f.total_amount) as decimal(28,3)) as total_amount,
       cast(sum(f.trip_distance) as double) / count(f.trip_distance) as avg_distance
from f left join v on f.vendor_id = v.vendor_id
group by f.vendor_id, v.vendor_name, f.service_type, 4
"""

ZONE_PICKUP_DROPOFF_BALANCE_SQL = f"""
with f as ({star.FACT_TRIPS_SQL}),
pu as (
  select service_type, pickup_location_id as location_id, cast(date_trunc('month', pickup_datetime) as date) as trip_month,
         count(*) as pickups
  from f group by 1, 2, 3
), dr as (
  select service_type, dropoff_location_id as location_id, cast(date_trunc('month', dropoff_datetime) as date) as trip_month,
         count(*) as dropoffs
  from f where dropoff_datetime is not null group by 1, 2, 3
)
select coalesce(pu.service_type, dr.service_type) as service_type,
       coalesce(pu.location_id, dr.location_id) as location_id,
       coalesce(pu.trip_month, dr.trip_month) as trip_month,
       coalesce(pu.pickups, 0) as pickups, coalesce(dr.dropoffs, 0) as dropoffs,
       coalesce(pu.pickups, 0) - coalesce(dr.dropoffs, 0) as net_pickups
from pu full join dr
  on pu.service_type is not distinct from dr.service_type and pu.location_id is not distinct from dr.location_id
 and pu.trip_month is not distinct from dr.trip_month
"""

MONTHLY_REVENUE_CHANGE_SQL = f"""
with m as (
  select service_type, revenue_month, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as revenue,
         cast(sum(total_monthly_trips) as bigint) as trips
  from ({star.MONTHLY_ZONE_REVENUE_SQL}) x group by 1, 2
)
select service_type, revenue_month, revenue, trips,
       cast(case when lag(revenue_month) over w = revenue_month - interval 1 month
                 then revenue - lag(revenue) over w end as decimal(38,3)) as change_from_previous_month
from m
window w as (partition by service_type order by revenue_month)
"""

RESTATEMENT_VERSIONS_SQL = """
with r as (
  select case lower(service_type) when 'yellow' then 'Yellow' when 'green' then 'Green' else service_type end as service_type,
         cast(VendorID as integer) as vendor_id, pickup_datetime, cast(PULocationID as integer) as pickup_location_id,
         received_at, cast(total_amount as decimal(18,3)) as total_amount
  from trip_restatements
)
select service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) as versions,
       min(received_at) as first_received_at, max(received_at) as last_received_at,
       count(distinct total_amount) as distinct_totals,
       cast(max(total_amount) - min(total_amount) as decimal(28,3)) as total_spread
from r group by 1, 2, 3, 4 having count(*) > 1
"""
