"""Declared data checks of the raw feeds, the star schema and the interval tables.

``star_schema_build`` writes the nine star-schema tables, enforcing the
fact's column contract before the write, then evaluates every declared
check against the written tables. ``quality_report`` evaluates the checks
of both pipelines in one report; ``enforce`` fails a run on a violation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.quality import (
    TableChecks,
    contract_mismatches,
    enforce_contract,
    log_failures,
    duplicate_values,
    evaluate,
    freshness,
    missing_parents,
    non_positive_rows,
    null_counts,
    unaccepted_values,
)
from tripyard.plans import star
from tripyard.plans.interval import IntervalPipeline
from tripyard.plans.star import StarSchema
from tripyard.schemas import FACT_TRIPS
from tripyard.session import fresh_path, in_parallel
from tripyard.sinks.tables import materialize, replace_table
from tripyard.sources.tables import TripWarehouse

log = logging.getLogger(__name__)

SERVICES = ["Green", "Yellow"]
ACCEPTED_PAYMENT_CODES = [1, 2, 3, 4, 5]


def check_required_not_null(w: TripWarehouse) -> DataFrame:
    """NULL counts of the columns each raw feed must fill before staging."""
    return (
        null_counts(w.yellow, "yellow_trips", ["VendorID", "tpep_pickup_datetime"])
        .unionByName(null_counts(w.green, "green_trips", ["VendorID", "lpep_pickup_datetime"]))
        .unionByName(null_counts(w.fhv, "fhv_trips", ["dispatching_base_num", "pickup_datetime"]))
    )


def check_zone_relationships(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff ids of the fact missing from the zones, per role, with trip counts.

    Each trip yields its two (role, id) pairs in one pass over the fact.
    """
    pairs = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("p")
    ).select("p.role", F.col("p.location_id").cast("int").alias("location_id"))
    return missing_parents(pairs, "location_id", zones, "locationid", by=["role"])


def source_freshness(w: TripWarehouse, as_of: str, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Grade each raw feed by the age of its latest pickup."""
    latest = (
        w.yellow.agg(F.max("tpep_pickup_datetime").alias("latest_pickup")).select(F.lit("yellow").alias("source"), "latest_pickup")
        .unionByName(w.green.agg(F.max("lpep_pickup_datetime").alias("latest_pickup")).select(F.lit("green").alias("source"), "latest_pickup"))
        .unionByName(w.fhv.agg(F.max("pickup_datetime").alias("latest_pickup")).select(F.lit("fhv").alias("source"), "latest_pickup"))
    )
    return freshness(latest, as_of, warn_hours, error_hours)


def star_checks(tables: dict[str, DataFrame], zones_lookup: DataFrame, payment_codes: DataFrame) -> list[TableChecks]:
    """The declared checks of the star schema over its tables."""
    out = [TableChecks("payment_type_lookup", payment_codes, not_null=["payment_type"], unique=["payment_type"])]
    for name in ["stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata", "int_trips", "dim_zones", "dim_vendors", "fct_trips", "fct_monthly_zone_revenue"]:
        out.extend(star.declared_checks(name, tables[name], tables["dim_zones"]))
    return out


STAR_TABLES = [
    "stg_yellow_tripdata",
    "stg_green_tripdata",
    "stg_fhv_tripdata",
    "int_trips_unioned",
    "int_trips",
    "dim_zones",
    "dim_vendors",
    "fct_trips",
    "fct_monthly_zone_revenue",
]


def build_star_schema(spark: SparkSession, root: str, home: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the nine star-schema tables, then evaluate their declared checks.

    Each table is written once and read back, so later models and the checks
    read stored rows instead of recomputing the plan, and a lost executor
    costs one stage, not the lineage from the raw feeds. The fact's column
    contract is enforced before it is written. Returns the written tables
    and the check report; failures are logged, not raised.
    """
    home = home or fresh_path(spark, "star")
    s = StarSchema(spark, root)
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        path = f"{home}/{name}"
        replace_table(df, path)
        written[name] = spark.read.parquet(path)
        return written[name]

    # Independent tables are written by concurrent jobs.
    in_parallel(
        lambda: put("stg_yellow_tripdata", s.staged_yellow()),
        lambda: put("stg_green_tripdata", s.staged_green()),
        lambda: put("stg_fhv_tripdata", s.staged_fhv()),
        lambda: put("dim_zones", star.dim_zones(s.w.zones)),
    )
    unioned = put("int_trips_unioned", star.union_services(written["stg_green_tripdata"], written["stg_yellow_tripdata"]))
    cleaned = put("int_trips", star.clean_trips(unioned, s.w.payment_codes))
    fact = put("fct_trips", enforce_contract(star.fact_trips(cleaned, s.w.zones), FACT_TRIPS))
    in_parallel(
        lambda: put("dim_vendors", star.dim_vendors(fact)),
        lambda: put("fct_monthly_zone_revenue", star.monthly_zone_revenue(fact)),
    )
    # Stored, so that the checks run once and not again for each use of their report.
    report = materialize(spark, evaluate(star_checks(written, s.w.zones, s.w.payment_codes)), "check-report")
    log_failures(report)
    return written, report


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def star_schema_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and check the star schema; one row per written table with its row count."""
    written, _ = build_star_schema(spark, root)
    parts = [written[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check of the star schema and the interval tables, one row each.

    The report itself never raises; pass it to ``enforce`` to fail a run.
    """
    p = IntervalPipeline(spark, root)
    (_, star_report), _ = in_parallel(
        lambda: build_star_schema(spark, root),
        lambda: p.run(["yellow", "green"], "2020-06-01", "2020-10-01"),
    )
    return star_report.unionByName(p.checks())


def check_required_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return check_required_not_null(TripWarehouse(spark, root))


def check_trip_id_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_values(StarSchema(spark, root).cleaned(), ["trip_id"])


def check_mart_grain_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_values(StarSchema(spark, root).mart(), ["pickup_zone", "revenue_month", "service_type"], skip_nulls=False)


def check_accepted_payment_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return unaccepted_values(StarSchema(spark, root).cleaned(), "payment_type", ACCEPTED_PAYMENT_CODES)


def check_zone_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return check_zone_relationships(s.fact(), s.w.zones)


def check_positive_totals_job(spark: SparkSession, root: str) -> DataFrame:
    fact = StarSchema(spark, root).fact()
    return non_positive_rows(fact, "total_amount").select("trip_id", "service_type", "total_amount")


def check_source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return source_freshness(TripWarehouse(spark, root), "2021-01-01 12:00:00")


def check_fact_contract_job(spark: SparkSession, root: str) -> DataFrame:
    fact = StarSchema(spark, root).fact()
    return contract_mismatches(spark, fact.schema, FACT_TRIPS)


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

CHECK_REQUIRED_NOT_NULL_SQL = """
select 'yellow_trips' as table_name, 'VendorID' as column_name, count(*) filter (where VendorID is null) as null_rows from yellow_trips
union all select 'yellow_trips', 'tpep_pickup_datetime', count(*) filter (where tpep_pickup_datetime is null) from yellow_trips
union all select 'green_trips', 'VendorID', count(*) filter (where VendorID is null) from green_trips
union all select 'green_trips', 'lpep_pickup_datetime', count(*) filter (where lpep_pickup_datetime is null) from green_trips
union all select 'fhv_trips', 'dispatching_base_num', count(*) filter (where dispatching_base_num is null) from fhv_trips
union all select 'fhv_trips', 'pickup_datetime', count(*) filter (where pickup_datetime is null) from fhv_trips
"""

CHECK_TRIP_ID_UNIQUE_SQL = f"""
select trip_id, count(*) as occurrences from ({star.CLEAN_TRIPS_SQL}) c
where trip_id is not null group by trip_id having count(*) > 1
"""

CHECK_MART_GRAIN_UNIQUE_SQL = f"""
select pickup_zone, revenue_month, service_type, count(*) as occurrences
from ({star.MONTHLY_ZONE_REVENUE_SQL}) m group by 1, 2, 3 having count(*) > 1
"""

CHECK_ACCEPTED_PAYMENT_CODES_SQL = f"""
select payment_type, count(*) as rows from ({star.CLEAN_TRIPS_SQL}) c
where payment_type is not null and payment_type not in (1, 2, 3, 4, 5) group by 1
"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""
with f as ({star.FACT_TRIPS_SQL})
select 'pickup' as role, pickup_location_id as location_id, count(*) as rows from f
where pickup_location_id is not null and pickup_location_id not in (select locationid from zones) group by 1, 2
union all
select 'dropoff', dropoff_location_id, count(*) from f
where dropoff_location_id is not null and dropoff_location_id not in (select locationid from zones) group by 1, 2
"""

CHECK_POSITIVE_TOTALS_SQL = f"""
select trip_id, service_type, total_amount from ({star.FACT_TRIPS_SQL}) f where total_amount <= 0
"""

CHECK_SOURCE_FRESHNESS_SQL = """
with latest as (
  select 'yellow' as source, max(tpep_pickup_datetime) as latest_pickup from yellow_trips
  union all select 'green', max(lpep_pickup_datetime) from green_trips
  union all select 'fhv', max(pickup_datetime) from fhv_trips
), aged as (
  select source, latest_pickup,
         date_diff('microsecond', latest_pickup, timestamp '2021-01-01 12:00:00') / 3600000000.0 as age_hours
  from latest
)
select source, latest_pickup, cast(age_hours as double) as age_hours,
       case when age_hours <= 24 then 'pass' when age_hours <= 48 then 'warn' else 'error' end as status
from aged
"""

CHECK_FACT_CONTRACT_SQL = """
select cast(null as varchar) as column_name, cast(null as varchar) as expected_type,
       cast(null as varchar) as actual_type
where false
"""

STAR_SCHEMA_BUILD_SQL = f"""
select 'stg_yellow_tripdata' as table_name, count(*) as rows from ({star.STAGED_YELLOW_SQL}) a
union all select 'stg_green_tripdata', count(*) from ({star.STAGED_GREEN_SQL}) b
union all select 'stg_fhv_tripdata', count(*) from ({star.STAGED_FHV_SQL}) c
union all select 'int_trips_unioned', count(*) from ({star.UNIONED_TRIPS_SQL}) d
union all select 'int_trips', count(*) from ({star.CLEAN_TRIPS_SQL}) e
union all select 'dim_zones', count(*) from zones
union all select 'dim_vendors', count(*) from ({star.DIM_VENDORS_SQL}) g
union all select 'fct_trips', count(*) from ({star.FACT_TRIPS_SQL}) h
union all select 'fct_monthly_zone_revenue', count(*) from ({star.MONTHLY_ZONE_REVENUE_SQL}) i
"""
