"""Accounting for trips and money between the raw feeds and the published tables.

These reports answer what a finance or operations user asks when two figures
disagree: what staging drops, which trips never reach the fact, where the
fact and the daily report part, and which days a feed hardly covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import fill_default, money, month_start, to_day
from tripyard.functions.windows import in_window
from tripyard.operators.lookups import bounded_broadcast
from tripyard.plans import audits, interval, star
from tripyard.plans.star import StarSchema
from tripyard.sources.tables import TripWarehouse

# Charges that the monthly revenue mart reports, per service.
REPORTED_CHARGES = {
    "Yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"],
    "Green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "ehail_fee"],
}

SUM_TYPE = "decimal(28,3)"


def amount(c: Column | str) -> Column:
    """An amount as exact decimal, NULL as 0."""
    return fill_default(money(c), 0)


def exact_sum(c: Column | str) -> Column:
    return fill_default(F.sum(c), 0).cast(SUM_TYPE)


def cab_rows(w: TripWarehouse) -> DataFrame:
    """Every raw cab row: service, pickup month, vendor, total billed, reported charges and surcharge."""
    parts = []
    for service, feed in (("Yellow", w.yellow), ("Green", w.green)):
        pickup, _ = audits.FEED_TIMES[service.lower()]
        charges = sum((amount(c) for c in REPORTED_CHARGES[service]), F.lit(0))
        parts.append(
            feed.select(
                F.lit(service).alias("service_type"),
                month_start(pickup).alias("pickup_month"),
                F.col("VendorID").alias("vendor_id"),
                amount("total_amount").alias("total"),
                charges.alias("charges"),
                amount("congestion_surcharge").alias("surcharge"),
            )
        )
    return parts[0].unionByName(parts[1])


def explain_revenue_totals(w: TripWarehouse) -> DataFrame:
    """Per service and month, how the total billed splits into reported charges, surcharge and the rest.

    ``unexplained`` is what neither accounts for; ``mismatched_trips`` counts
    rows billed otherwise than their own charges add up to, whose errors may
    cancel out in the sum.
    """
    rows = cab_rows(w)
    sums = rows.groupBy("service_type", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total").alias("total"),
        exact_sum("charges").alias("reported_charges"),
        exact_sum("surcharge").alias("congestion"),
        F.count_if(F.col("total") != F.col("charges") + F.col("surcharge")).alias("mismatched_trips"),
    )
    rest = F.col("total") - F.col("reported_charges") - F.col("congestion")
    return sums.select(
        "service_type", "pickup_month", "trips", "total", "reported_charges", "congestion",
        rest.cast(SUM_TYPE).alias("unexplained"), "mismatched_trips",
    )


def explain_revenue_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return explain_revenue_totals(TripWarehouse(spark, root))


def trip_loss_by_month(w: TripWarehouse, unioned: DataFrame) -> DataFrame:
    """What becomes of every raw cab row: no vendor, superseded by another row of its trip, or in the fact.

    The rows that stay are picked by the fact's own rule; superseded rows are
    the rest, so the parts always add up to the raw rows. The pickup time is
    part of the trip key, so a trip never changes its month.
    """
    keys = ["service_type", "pickup_month"]
    no_vendor = F.col("vendor_id").isNull()
    raw = cab_rows(w).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(no_vendor).alias("no_vendor_rows"),
        exact_sum("total").alias("raw_total"),
        exact_sum(F.when(no_vendor, F.col("total"))).alias("no_vendor_total"),
    )
    kept = star.one_row_per_trip(unioned).groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_sum("total_amount").alias("fact_total")
    )
    both = raw.join(kept, keys, "left").withColumns(
        {"fact_rows": fill_default("fact_rows", 0), "fact_total": fill_default("fact_total", 0).cast(SUM_TYPE)}
    )
    return both.select(
        *keys,
        "raw_rows",
        "no_vendor_rows",
        (F.col("raw_rows") - F.col("no_vendor_rows") - F.col("fact_rows")).alias("superseded_rows"),
        "fact_rows",
        "raw_total",
        "no_vendor_total",
        (F.col("raw_total") - F.col("no_vendor_total") - F.col("fact_total")).cast(SUM_TYPE).alias("superseded_total"),
        "fact_total",
    )


def trip_loss_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return trip_loss_by_month(s.w, s.unioned())


def reconcile_fact_with_daily_report(fact: DataFrame, staged: DataFrame, start, end) -> DataFrame:
    """By day and service, the trips of ``[start, end)`` in the fact and in the staged rows behind the daily report.

    Both sides are counted per trip (service, times, locations and fare, NULLs
    equal) and the counts brought together in one grouping, so neither side is
    joined to the other and trips that repeat a hot value cost one row each.
    """
    trip = ["service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare"]

    def side(rows: DataFrame, service: Column, in_fact: int) -> DataFrame:
        return rows.where(in_window("pickup_datetime", start, end)).select(
            service.alias("service_type"),
            "pickup_datetime",
            "dropoff_datetime",
            F.col("pickup_location_id").cast("bigint").alias("pickup_location_id"),
            F.col("dropoff_location_id").cast("bigint").alias("dropoff_location_id"),
            money("fare_amount").alias("fare"),
            F.lit(in_fact).alias("in_fact"),
            F.lit(1 - in_fact).alias("in_report"),
        )

    both = side(fact, F.col("service_type"), 1).unionByName(side(staged, F.initcap("taxi_type"), 0))
    trips = both.groupBy(*trip).agg(F.sum("in_fact").alias("in_fact"), F.sum("in_report").alias("in_report"))
    fare = fill_default("fare", 0)
    return trips.groupBy(to_day("pickup_datetime").alias("trip_date"), "service_type").agg(
        F.sum("in_fact").alias("fact_rows"),
        F.sum("in_report").alias("report_rows"),
        F.sum(F.when(F.col("in_report") == 0, F.col("in_fact")).otherwise(0)).alias("fact_only"),
        F.sum(F.when(F.col("in_fact") == 0, F.col("in_report")).otherwise(0)).alias("report_only"),
        exact_sum(fare * F.col("in_fact")).alias("fact_fare"),
        exact_sum(fare * F.col("in_report")).alias("report_fare"),
    )


def reconcile_fact_with_daily_report_job(spark: SparkSession, root: str) -> DataFrame:
    staged = interval.stage_interval_trips_job(spark, root)
    return reconcile_fact_with_daily_report(star.one_row_per_trip(StarSchema(spark, root).unioned()), staged, *interval.WINDOW)


def find_backfill_windows(rows: DataFrame, trip_files: DataFrame, first: str, last: str, part: int = 10) -> DataFrame:
    """Runs of days from ``first`` to ``last`` with under one ``part``-th of the service's median daily pickups.

    ``rows`` holds ``service`` and ``pickup_datetime``. ``missing_months`` tells
    how many months of a run have no landed file, so a run with 0 points at a
    load that was skipped rather than at a file that never came.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    day = to_day("pickup_datetime")
    counted = rows.where((day >= lo) & (day <= hi)).groupBy("service", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # One map per service, at most one entry per day between the bounds.
    by_day = counted.groupBy("service").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    days = by_day.select("service", "by_day", F.explode(F.sequence(lo, hi)).alias("day")).select(
        "service", "day", F.coalesce(F.try_element_at("by_day", F.col("day")), F.lit(0)).alias("pickups")
    )
    medians = days.groupBy("service").agg(F.percentile("pickups", 0.5).alias("median"))
    in_order = Window.partitionBy("service").orderBy("day")
    thin = (
        days.join(medians, "service")
        .where(F.col("pickups") * part < F.col("median"))
        .withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
        .withColumn("month", F.trunc("day", "month"))
    )
    landed = bounded_broadcast(
        trip_files.select("service", F.trunc("file_month", "month").alias("month"), F.lit(True).alias("landed")).distinct()
    )
    return (
        thin.join(landed, ["service", "month"], "left")
        .groupBy("service", "run")
        .agg(
            F.min("day").alias("window_start"),
            F.date_add(F.max("day"), 1).alias("window_end"),
            F.count(F.lit(1)).alias("days"),
            F.sum("pickups").alias("pickups"),
            F.count_distinct(F.when(F.col("landed").isNull(), F.col("month"))).alias("missing_months"),
        )
        .drop("run")
    )


def find_backfill_windows_job(spark: SparkSession, root: str) -> DataFrame:
    w = TripWarehouse(spark, root)
    return find_backfill_windows(audits.feed_rows(w), w.trip_files, "2019-01-01", "2020-12-31")


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------


def _amount_sql(c: str) -> str:
    return f"coalesce(cast({c} as decimal(18,3)), 0)"


def _cab_rows_sql(service: str, pickup: str) -> str:
    charges = " + ".join(_amount_sql(c) for c in REPORTED_CHARGES[service])
    return f"""
select '{service}' as service_type, cast(date_trunc('month', {pickup}) as date) as pickup_month, VendorID as vendor_id,
       {_amount_sql('total_amount')} as total, {charges} as charges, {_amount_sql('congestion_surcharge')} as surcharge
from {service.lower()}_trips
"""


CAB_ROWS_SQL = f"""
{_cab_rows_sql('Yellow', 'tpep_pickup_datetime')}
union all
{_cab_rows_sql('Green', 'lpep_pickup_datetime')}
"""

EXPLAIN_REVENUE_TOTALS_SQL = f"""
select service_type, pickup_month, count(*) as trips, sum(total) as total, sum(charges) as reported_charges,
       sum(surcharge) as congestion, sum(total - charges - surcharge) as unexplained,
       count(*) filter (where total <> charges + surcharge) as mismatched_trips
from ({CAB_ROWS_SQL}) r
group by 1, 2
"""

TRIP_LOSS_BY_MONTH_SQL = f"""
with raw as (
  select service_type, pickup_month, count(*) as raw_rows, count(*) filter (where vendor_id is null) as no_vendor_rows,
         sum(total) as raw_total, coalesce(sum(total) filter (where vendor_id is null), 0) as no_vendor_total
  from ({CAB_ROWS_SQL}) r group by 1, 2
), kept as (
  select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
         count(*) as fact_rows, coalesce(sum(total_amount), 0) as fact_total
  from ({star.FACT_TRIPS_SQL}) f group by 1, 2
)
select service_type, pickup_month, raw_rows, no_vendor_rows,
       raw_rows - no_vendor_rows - coalesce(fact_rows, 0) as superseded_rows, coalesce(fact_rows, 0) as fact_rows,
       raw_total, no_vendor_total, raw_total - no_vendor_total - coalesce(fact_total, 0) as superseded_total,
       coalesce(fact_total, 0) as fact_total
from raw left join kept using (service_type, pickup_month)
"""

RECONCILE_FACT_WITH_DAILY_REPORT_SQL = f"""
with f as (
  select service_type, pickup_datetime as p, dropoff_datetime as d, pickup_location_id as pl, dropoff_location_id as dl,
         fare_amount as fare
  from ({star.FACT_TRIPS_SQL}) t
  where pickup_datetime >= timestamp '2020-06-01' and pickup_datetime < timestamp '2020-10-01'
), r as (
  select case lower(taxi_type) when 'yellow' then 'Yellow' else 'Green' end as service_type, pickup_datetime as p,
         dropoff_datetime as d, pickup_location_id as pl, dropoff_location_id as dl, cast(fare_amount as decimal(18,3)) as fare
  from ({interval.STAGE_INTERVAL_TRIPS_SQL}) t
), rows as (
  select f.*, 1 as fact, not exists (select 1 from r where r.service_type = f.service_type and r.p = f.p
         and r.d is not distinct from f.d and r.pl is not distinct from f.pl and r.dl is not distinct from f.dl
         and r.fare is not distinct from f.fare) as alone from f
  union all
  select r.*, 0 as fact, not exists (select 1 from f where r.service_type = f.service_type and r.p = f.p
         and r.d is not distinct from f.d and r.pl is not distinct from f.pl and r.dl is not distinct from f.dl
         and r.fare is not distinct from f.fare) from r
)
select cast(p as date) as trip_date, service_type, count(*) filter (where fact = 1) as fact_rows,
       count(*) filter (where fact = 0) as report_rows, count(*) filter (where fact = 1 and alone) as fact_only,
       count(*) filter (where fact = 0 and alone) as report_only,
       coalesce(sum(fare) filter (where fact = 1), 0) as fact_fare, coalesce(sum(fare) filter (where fact = 0), 0) as report_fare
from rows group by 1, 2
"""

FIND_BACKFILL_WINDOWS_SQL = """
with pickups as (
  select 'yellow' as service, cast(tpep_pickup_datetime as date) as day from yellow_trips
  union all select 'green', cast(lpep_pickup_datetime as date) from green_trips
  union all select 'fhv', cast(pickup_datetime as date) from fhv_trips
), days as (
  select s.service, d.day, count(p.day) as n
  from (select distinct service from pickups) s
  cross join (select cast(unnest(generate_series(date '2019-01-01', date '2020-12-31', interval 1 day)) as date) as day) d
  left join pickups p on p.service = s.service and p.day = d.day
  group by 1, 2
), thin as (
  select *, day - cast(row_number() over (partition by service order by day) as integer) as run
  from (select *, median(n) over (partition by service) as mid from days) m where n < mid / 10
)
select service, min(day) as window_start, max(day) + 1 as window_end, count(*) as days, cast(sum(n) as bigint) as pickups,
       count(distinct date_trunc('month', day)) filter (where not exists (
         select 1 from trip_files f where f.service = thin.service
           and date_trunc('month', f.file_month) = date_trunc('month', thin.day))) as missing_months
from thin group by service, run
"""
