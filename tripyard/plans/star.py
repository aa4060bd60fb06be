"""Star schema: staged feeds, unioned and cleaned trips, trip fact, dimensions, mart.

The models are plain functions from DataFrames to a DataFrame; call order
replaces a model graph. One lazy plan runs from the raw scans to the mart,
crossing executors only at the deduplication shuffle, the mart's grouping
shuffle and the broadcasts of the small lookups.

Each model has a DuckDB statement beside it (``*_SQL``) that states the
same result over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    duration_minutes,
    fill_default,
    mean_as_double,
    money,
    month_start,
    strict_cast,
    surrogate_key,
    vendor_name,
    whole_number,
)
from tripyard.operators.dedup import keep_first
from tripyard.operators.lookups import bounded_broadcast
from tripyard.operators.quality import TableChecks, build_checked, enforce_contract
from tripyard.schemas import FACT_TRIPS, MONEY
from tripyard.sources.tables import TripWarehouse

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

CAB_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

UNIONED_COLUMNS = [
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CAB_MONEY,
    "payment_type",
    "service_type",
]

CLEAN_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CAB_MONEY,
    "payment_type",
    "payment_type_description",
]

FACT_COLUMNS = [f.name for f in FACT_TRIPS.fields]

# Mart columns are named revenue_monthly_<amount>, with fare_amount as "fare".
MART_NAMES = {"fare_amount": "fare"}


# --------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------


def stage_yellow(raw: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Rename and strictly cast raw yellow trips; drop rows without a vendor.

    Codes become int and amounts ``decimal(18,3)``; a value that does not fit
    fails the job. ``congestion_surcharge`` and ``filename`` are not staged.
    Columns named in ``carry`` pass through unchanged after the staged ones.
    """
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        strict_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        strict_cast("tpep_pickup_datetime", "timestamp_ntz").alias("pickup_datetime"),
        strict_cast("tpep_dropoff_datetime", "timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        strict_cast("passenger_count", "int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        *[money(c).alias(c) for c in CAB_MONEY if c != "ehail_fee"],
        strict_cast("payment_type", "int").alias("payment_type"),
        *carry,
    )


def stage_green(raw: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Stage raw green trips like yellow, with trip type and e-hail fee.

    Rate code, passenger count, payment type and trip type arrive as floats;
    a whole number becomes that int and anything else NULL.
    """
    return raw.where(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        whole_number("RatecodeID").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        strict_cast("lpep_pickup_datetime", "timestamp_ntz").alias("pickup_datetime"),
        strict_cast("lpep_dropoff_datetime", "timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        whole_number("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        whole_number("trip_type").alias("trip_type"),
        *[money(c).alias(c) for c in CAB_MONEY],
        whole_number("payment_type").alias("payment_type"),
        *carry,
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Rename and cast for-hire trips; drop rows without a dispatching base.

    An empty or space-padded base is a value and survives unchanged.
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        strict_cast("PUlocationID", "int").alias("pickup_location_id"),
        strict_cast("DOlocationID", "int").alias("dropoff_location_id"),
        strict_cast("pickup_datetime", "timestamp_ntz").alias("pickup_datetime"),
        strict_cast("dropOff_datetime", "timestamp_ntz").alias("dropoff_datetime"),
        strict_cast("SR_Flag", "int").alias("sr_flag"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )


def dev_sample(staged: DataFrame, enabled: bool, start: str = "2019-01-01", end: str = "2019-02-01") -> DataFrame:
    """Development-target cut: only pickups in ``[start, end)`` when enabled."""
    if not enabled:
        return staged
    ts = F.col("pickup_datetime")
    return staged.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


# --------------------------------------------------------------------------
# Union, cleaning, fact
# --------------------------------------------------------------------------


def union_services(green: DataFrame, yellow: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Bag union of staged green and yellow trips tagged with ``service_type``.

    Yellow rows get trip type 1 and an e-hail fee of 0, not NULL.
    """
    cols = UNIONED_COLUMNS + list(carry)
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns(
        {
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": F.lit(0).cast(MONEY),
            "service_type": F.lit("Yellow"),
        }
    )
    return g.select(*cols).unionByName(y.select(*cols))


def with_trip_id(df: DataFrame) -> DataFrame:
    """Add ``trip_id``, the surrogate key of vendor, pickup time and location, service."""
    return df.withColumn("trip_id", surrogate_key(*TRIP_KEY))


def describe_payment(df: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Replace a NULL payment code by 0 and add its description, 'Unknown' if unlisted."""
    lookup = bounded_broadcast(
        payment_codes.select(
            F.col("payment_type").alias("__code"), F.col("description").alias("__description")
        )
    )
    coded = df.withColumn("payment_type", fill_default("payment_type", 0))
    joined = coded.join(lookup, coded["payment_type"] == lookup["__code"], "left")
    return joined.withColumn(
        "payment_type_description", fill_default("__description", "Unknown")
    ).drop("__code", "__description")


def one_row_per_trip(unioned: DataFrame, batch_col: str | None = None) -> DataFrame:
    """The row of each trip that stays, a NULL payment code replaced by 0.

    One row per (vendor, pickup time, pickup location, service): the earliest
    dropoff, NULL last; remaining ties go to the row smallest in the other
    columns, NULLs last, so the pick never depends on partitioning. With
    ``batch_col`` each batch is deduplicated on its own.
    """
    keys = TRIP_KEY + ([batch_col] if batch_col else [])
    tie_break = [c for c in CLEAN_COLUMNS if c not in TRIP_KEY and c not in ("trip_id", "dropoff_datetime")]
    tie_break.remove("payment_type_description")  # a function of payment_type
    order = [F.col(c).asc_nulls_last() for c in ["dropoff_datetime", *tie_break]]
    return keep_first(unioned.withColumn("payment_type", fill_default("payment_type", 0)), keys, order)


def by_pickup_time(unioned: DataFrame) -> DataFrame:
    """The same trips, each task with a stretch of pickup time.

    Rows of one trip share their pickup time, so they are deduplicated where
    they are, and a table stored by month is written from there too: trips
    move once, while they are narrow.
    """
    return unioned.repartitionByRange("pickup_datetime")


def clean_trips(unioned: DataFrame, payment_codes: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Key, describe and deduplicate unioned trips, as ``one_row_per_trip`` picks them.

    With ``batch_col`` each batch is deduplicated on its own and the column
    is kept.
    """
    deduped = with_trip_id(one_row_per_trip(unioned, batch_col))
    return describe_payment(deduped, payment_codes).select(*CLEAN_COLUMNS, *([batch_col] if batch_col else []))


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the zone lookup with ``location_id`` as int; strings kept exactly."""
    return zones.select(
        strict_cast("locationid", "int").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def fact_trips(cleaned: DataFrame, zones: DataFrame, carry: list[str] = ()) -> DataFrame:
    """The 27-column trip fact: zone names of both ends and duration in minutes.

    Columns named in ``carry`` follow the 27 declared ones.
    """
    dz = bounded_broadcast(dim_zones(zones))
    pu = dz.select(
        F.col("location_id").alias("__pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = dz.select(
        F.col("location_id").alias("__do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    joined = cleaned.join(pu, cleaned["pickup_location_id"] == pu["__pu_id"], "left").join(
        do, cleaned["dropoff_location_id"] == do["__do_id"], "left"
    )
    return joined.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FACT_COLUMNS, *carry)


FHV_ZONE_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "trip_duration_minutes",
    "sr_flag",
    "affiliated_base_number",
]


def fhv_trip_zones(staged_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with the borough and zone of both ends and minutes taken.

    Every staged row is kept (for-hire trips carry no trip key to
    deduplicate on); ids without a zone get NULL names.
    """
    dz = bounded_broadcast(dim_zones(zones))
    pu = dz.select(F.col("location_id").alias("__pu_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = dz.select(F.col("location_id").alias("__do_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    joined = staged_fhv.join(pu, staged_fhv["pickup_location_id"] == pu["__pu_id"], "left").join(
        do, staged_fhv["dropoff_location_id"] == do["__do_id"], "left"
    )
    return joined.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FHV_ZONE_COLUMNS)


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Vendors present in the trips, with their names (NULL for unnamed codes)."""
    return trips.select("vendor_id").distinct().withColumn("vendor_name", vendor_name("vendor_id"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by pickup zone name, month and service.

    A NULL zone name becomes 'Unknown Zone'; ids sharing a name merge. Sums
    are exact decimals, NULL when every value is NULL; means are doubles
    over non-NULL values.
    """
    return fact.groupBy(
        fill_default("pickup_zone", "Unknown Zone").alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(c).alias(f"revenue_monthly_{MART_NAMES.get(c, c)}") for c in CAB_MONEY],
        F.count("trip_id").alias("total_monthly_trips"),
        mean_as_double("passenger_count").alias("avg_monthly_passenger_count"),
        mean_as_double("trip_distance").alias("avg_monthly_trip_distance"),
    )


# --------------------------------------------------------------------------
# Pipelines over the warehouse folder
# --------------------------------------------------------------------------


class StarSchema:
    """The star-schema models over one warehouse folder, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.w = TripWarehouse(spark, root)

    def staged_yellow(self) -> DataFrame:
        return stage_yellow(self.w.yellow)

    def staged_green(self) -> DataFrame:
        return stage_green(self.w.green)

    def staged_fhv(self) -> DataFrame:
        return stage_fhv(self.w.fhv)

    def unioned(self) -> DataFrame:
        return union_services(self.staged_green(), self.staged_yellow())

    def cleaned(self) -> DataFrame:
        return clean_trips(self.unioned(), self.w.payment_codes)

    def fact(self) -> DataFrame:
        return fact_trips(self.cleaned(), self.w.zones)

    def fact_by_time(self) -> DataFrame:
        """The fact for a table stored by month; see ``by_pickup_time``."""
        return fact_trips(clean_trips(by_pickup_time(self.unioned()), self.w.payment_codes), self.w.zones)

    def zones(self) -> DataFrame:
        return dim_zones(self.w.zones)

    def vendors(self) -> DataFrame:
        # The vendor is part of the trip key, so deduplication removes none.
        return dim_vendors(self.unioned())

    def mart(self) -> DataFrame:
        return monthly_zone_revenue(self.fact())


SERVICE_TYPES = ["Green", "Yellow"]


def declared_checks(name: str, df: DataFrame, zones: DataFrame | None = None) -> list[TableChecks]:
    """The checks each star-schema table declares, over the stored ``df``.

    ``zones`` is the zone dimension the fact's location ids must exist in.
    """
    required = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
    if name in ("stg_yellow_tripdata", "stg_green_tripdata"):
        return [TableChecks(name, df, not_null=["vendor_id", "pickup_datetime"])]
    if name == "stg_fhv_tripdata":
        return [TableChecks(name, df, not_null=["dispatching_base_num", "pickup_datetime"])]
    if name == "int_trips":
        return [TableChecks(name, df, not_null=required, unique=["trip_id"], accepted={"service_type": SERVICE_TYPES})]
    if name == "dim_zones":
        return [TableChecks(name, df, not_null=["location_id"], unique=["location_id"])]
    if name == "dim_vendors":
        return [TableChecks(name, df, not_null=["vendor_id"], unique=["vendor_id"])]
    if name == "fct_trips":
        rel = [] if zones is None else [
            ("pickup_location_id", zones, "location_id", "dim_zones"),
            ("dropoff_location_id", zones, "location_id", "dim_zones"),
        ]
        return [
            TableChecks(
                name, df, not_null=required, unique=["trip_id"], accepted={"service_type": SERVICE_TYPES}, relationships=rel
            )
        ]
    if name == "fct_monthly_zone_revenue":
        return [
            TableChecks(
                name,
                df,
                not_null=["pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"],
                unique_together=[["pickup_zone", "revenue_month", "service_type"]],
                accepted={"service_type": SERVICE_TYPES},
            )
        ]
    return []


def _checked(spark: SparkSession, name: str, df: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Store a model once, run its declared checks on the stored rows, return them."""
    return build_checked(spark, df, name, lambda stored: declared_checks(name, stored, zones))


def stage_yellow_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "stg_yellow_tripdata", StarSchema(spark, root).staged_yellow())


def stage_green_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "stg_green_tripdata", StarSchema(spark, root).staged_green())


def stage_fhv_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "stg_fhv_tripdata", StarSchema(spark, root).staged_fhv())


def union_green_yellow_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema(spark, root).unioned()


def clean_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "int_trips", StarSchema(spark, root).cleaned())


def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "dim_zones", StarSchema(spark, root).zones())


def dim_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "dim_vendors", StarSchema(spark, root).vendors())


def fact_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact, its column contract enforced before it is stored and its checks run."""
    s = StarSchema(spark, root)
    fact = enforce_contract(s.fact(), FACT_TRIPS)
    return _checked(spark, "fct_trips", fact, s.zones())


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, "fct_monthly_zone_revenue", StarSchema(spark, root).mart())


def fhv_trip_zones_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarSchema(spark, root)
    return fhv_trip_zones(s.staged_fhv(), s.w.zones)


def dev_sample_january_job(spark: SparkSession, root: str) -> DataFrame:
    """Development-target staged yellow table: January 2019 pickups only."""
    return _checked(spark, "stg_yellow_tripdata", dev_sample(StarSchema(spark, root).staged_yellow(), enabled=True))


# --------------------------------------------------------------------------
# DuckDB statements of the same models, over the raw tables
# --------------------------------------------------------------------------

_AMOUNTS_SQL = ",\n       ".join(
    f"cast({c} as decimal(18,3)) as {c}" for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]
)


def _whole_int_sql(c: str) -> str:
    return f"case when try_cast({c} as double) % 1 = 0 and try_cast({c} as double) between -2147483648 and 2147483647 then cast(try_cast({c} as double) as integer) end"


def staged_yellow_sql(carry: str = "") -> str:
    """Staged yellow rows in DuckDB; ``carry`` adds select items after the staged columns."""
    return f"""
select cast(VendorID as integer) as vendor_id,
       cast(RatecodeID as integer) as rate_code_id,
       cast(PULocationID as integer) as pickup_location_id,
       cast(DOLocationID as integer) as dropoff_location_id,
       tpep_pickup_datetime as pickup_datetime,
       tpep_dropoff_datetime as dropoff_datetime,
       store_and_fwd_flag,
       cast(passenger_count as integer) as passenger_count,
       cast(trip_distance as decimal(18,3)) as trip_distance,
       {_AMOUNTS_SQL},
       cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
       cast(total_amount as decimal(18,3)) as total_amount,
       cast(payment_type as integer) as payment_type{carry}
from yellow_trips
where VendorID is not null
"""


STAGED_YELLOW_SQL = staged_yellow_sql()

def staged_green_sql(carry: str = "") -> str:
    """Staged green rows in DuckDB; ``carry`` adds select items after the staged columns."""
    return f"""
select cast(VendorID as integer) as vendor_id,
       {_whole_int_sql('RatecodeID')} as rate_code_id,
       cast(PULocationID as integer) as pickup_location_id,
       cast(DOLocationID as integer) as dropoff_location_id,
       lpep_pickup_datetime as pickup_datetime,
       lpep_dropoff_datetime as dropoff_datetime,
       store_and_fwd_flag,
       {_whole_int_sql('passenger_count')} as passenger_count,
       cast(trip_distance as decimal(18,3)) as trip_distance,
       {_whole_int_sql('trip_type')} as trip_type,
       {_AMOUNTS_SQL},
       cast(ehail_fee as decimal(18,3)) as ehail_fee,
       cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
       cast(total_amount as decimal(18,3)) as total_amount,
       {_whole_int_sql('payment_type')} as payment_type{carry}
from green_trips
where VendorID is not null
"""


STAGED_GREEN_SQL = staged_green_sql()

STAGED_FHV_SQL = """
select dispatching_base_num,
       cast(PUlocationID as integer) as pickup_location_id,
       cast(DOlocationID as integer) as dropoff_location_id,
       pickup_datetime,
       dropOff_datetime as dropoff_datetime,
       cast(SR_Flag as integer) as sr_flag,
       Affiliated_base_number as affiliated_base_number
from fhv_trips
where dispatching_base_num is not null
"""

DEV_SAMPLE_JANUARY_SQL = f"""
select * from ({STAGED_YELLOW_SQL}) s
where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2019-02-01'
"""

_UNION_COLS_SQL = ", ".join(UNIONED_COLUMNS[:-1])

UNIONED_TRIPS_SQL = f"""
select {_UNION_COLS_SQL}, 'Green' as service_type from ({STAGED_GREEN_SQL}) g
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       cast(1 as integer) as trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       cast(0 as decimal(18,3)) as ehail_fee, improvement_surcharge, total_amount, payment_type,
       'Yellow' as service_type
from ({STAGED_YELLOW_SQL}) y
"""

_KEY_TEXT_SQL = ", ".join(
    f"coalesce(cast({c} as varchar), '_tripyard_null_')" for c in TRIP_KEY
)

_TIE_SQL = ", ".join(
    f"{c} asc nulls last"
    for c in [
        "rate_code_id",
        "dropoff_location_id",
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_type",
        *CAB_MONEY,
        "payment_type",
    ]
)

CLEAN_TRIPS_SQL = f"""
with keyed as (
  select md5(concat_ws('-', {_KEY_TEXT_SQL})) as trip_id,
         * replace (coalesce(payment_type, 0) as payment_type)
  from ({UNIONED_TRIPS_SQL}) u
), ranked as (
  select *, row_number() over (
      partition by vendor_id, pickup_datetime, pickup_location_id, service_type
      order by dropoff_datetime asc nulls last, {_TIE_SQL}) as rn
  from keyed
)
select trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, r.payment_type,
       coalesce(p.description, 'Unknown') as payment_type_description
from ranked r left join payment_codes p on r.payment_type = p.payment_type
where rn = 1
"""

DIM_ZONES_SQL = """
select cast(locationid as integer) as location_id, borough, zone, service_zone from zones
"""

FACT_TRIPS_SQL = f"""
select c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.borough as pickup_borough, pz.zone as pickup_zone, c.dropoff_location_id,
       dz.borough as dropoff_borough, dz.zone as dropoff_zone, c.pickup_datetime,
       c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       cast(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                      date_trunc('minute', c.dropoff_datetime)) as bigint) as trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
from ({CLEAN_TRIPS_SQL}) c
left join zones pz on c.pickup_location_id = pz.locationid
left join zones dz on c.dropoff_location_id = dz.locationid
"""

DIM_VENDORS_SQL = f"""
select distinct vendor_id,
       case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
                      when 4 then 'Unknown/Other' end as vendor_name
from ({FACT_TRIPS_SQL}) f
"""

_MART_SUMS_SQL = ",\n       ".join(
    f"cast(sum({c}) as decimal(28,3)) as revenue_monthly_{'fare' if c == 'fare_amount' else c}"
    for c in CAB_MONEY
)


def monthly_zone_revenue_sql(fact_sql: str) -> str:
    """The monthly revenue of a fact given as a DuckDB statement."""
    return f"""
select coalesce(pickup_zone, 'Unknown Zone') as pickup_zone,
       cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
       service_type,
       {_MART_SUMS_SQL},
       count(trip_id) as total_monthly_trips,
       cast(sum(passenger_count) as double) / count(passenger_count) as avg_monthly_passenger_count,
       cast(sum(trip_distance) as double) / count(trip_distance) as avg_monthly_trip_distance
from ({fact_sql}) f
group by 1, 2, 3
"""


MONTHLY_ZONE_REVENUE_SQL = monthly_zone_revenue_sql(FACT_TRIPS_SQL)

FHV_TRIP_ZONES_SQL = f"""
select f.dispatching_base_num, f.pickup_datetime, f.dropoff_datetime, f.pickup_location_id,
       pz.borough as pickup_borough, pz.zone as pickup_zone, f.dropoff_location_id,
       dz.borough as dropoff_borough, dz.zone as dropoff_zone,
       cast(date_diff('minute', date_trunc('minute', f.pickup_datetime),
                      date_trunc('minute', f.dropoff_datetime)) as bigint) as trip_duration_minutes,
       f.sr_flag, f.affiliated_base_number
from ({STAGED_FHV_SQL}) f
left join zones pz on f.pickup_location_id = pz.locationid
left join zones dz on f.dropoff_location_id = dz.locationid
"""
