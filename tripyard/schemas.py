"""Declared schemas of the raw feeds, lookups and star-schema tables.

Raw feeds are matched to these by column name, ignoring case, never by
position. ``MONEY`` is the decimal type of staged distances and amounts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)

_TS = T.TimestampNTZType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Amount columns shared by both cab feeds, in yellow file order.
CAB_AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

YELLOW_RAW = _struct(
    [
        ("VendorID", _L),
        ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _L),
        ("trip_distance", _D),
        ("RatecodeID", _L),
        ("store_and_fwd_flag", _S),
        ("PULocationID", _L),
        ("DOLocationID", _L),
        ("payment_type", _L),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("congestion_surcharge", _D),
        ("filename", _S),
    ]
)

GREEN_RAW = _struct(
    [
        ("VendorID", _L),
        ("lpep_pickup_datetime", _TS),
        ("lpep_dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("RatecodeID", _L),
        ("PULocationID", _L),
        ("DOLocationID", _L),
        ("passenger_count", _L),
        ("trip_distance", _D),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("ehail_fee", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("payment_type", _L),
        ("trip_type", _L),
        ("congestion_surcharge", _D),
        ("filename", _S),
    ]
)

# Green files store these integer codes as floating point numbers.
GREEN_FLOAT_CODES = ["RatecodeID", "passenger_count", "payment_type", "trip_type"]

FHV_RAW = _struct(
    [
        ("dispatching_base_num", _S),
        ("pickup_datetime", _TS),
        ("dropOff_datetime", _TS),
        ("PUlocationID", _L),
        ("DOlocationID", _L),
        ("SR_Flag", _L),
        ("Affiliated_base_number", _S),
        ("filename", _S),
    ]
)

STAGED_YELLOW = _struct(
    [
        ("vendor_id", _I),
        ("rate_code_id", _I),
        ("pickup_location_id", _I),
        ("dropoff_location_id", _I),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("passenger_count", _I),
        ("trip_distance", MONEY),
        ("fare_amount", MONEY),
        ("extra", MONEY),
        ("mta_tax", MONEY),
        ("tip_amount", MONEY),
        ("tolls_amount", MONEY),
        ("improvement_surcharge", MONEY),
        ("total_amount", MONEY),
        ("payment_type", _I),
    ]
)

STAGED_GREEN = _struct(
    [
        ("vendor_id", _I),
        ("rate_code_id", _I),
        ("pickup_location_id", _I),
        ("dropoff_location_id", _I),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("passenger_count", _I),
        ("trip_distance", MONEY),
        ("trip_type", _I),
        ("fare_amount", MONEY),
        ("extra", MONEY),
        ("mta_tax", MONEY),
        ("tip_amount", MONEY),
        ("tolls_amount", MONEY),
        ("ehail_fee", MONEY),
        ("improvement_surcharge", MONEY),
        ("total_amount", MONEY),
        ("payment_type", _I),
    ]
)

UNIONED = T.StructType(STAGED_GREEN.fields + [T.StructField("service_type", _S, True)])

# The trip fact's declared contract: names and types, in order.
FACT_TRIPS = _struct(
    [
        ("trip_id", _S),
        ("vendor_id", _I),
        ("service_type", _S),
        ("rate_code_id", _I),
        ("pickup_location_id", _I),
        ("pickup_borough", _S),
        ("pickup_zone", _S),
        ("dropoff_location_id", _I),
        ("dropoff_borough", _S),
        ("dropoff_zone", _S),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("passenger_count", _I),
        ("trip_distance", MONEY),
        ("trip_type", _I),
        ("trip_duration_minutes", _L),
        ("fare_amount", MONEY),
        ("extra", MONEY),
        ("mta_tax", MONEY),
        ("tip_amount", MONEY),
        ("tolls_amount", MONEY),
        ("ehail_fee", MONEY),
        ("improvement_surcharge", MONEY),
        ("total_amount", MONEY),
        ("payment_type", _I),
        ("payment_type_description", _S),
    ]
)

# Raw rows of the interval pipeline, after renaming.
INTERVAL_RAW = _struct(
    [
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("pickup_location_id", _L),
        ("dropoff_location_id", _L),
        ("fare_amount", _D),
        ("payment_type", _L),
        ("taxi_type", _S),
    ]
)

INTERVAL_STAGED = _struct(
    [
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("pickup_location_id", _L),
        ("dropoff_location_id", _L),
        ("fare_amount", _D),
        ("taxi_type", _S),
        ("payment_type_name", _S),
    ]
)

DAILY_REPORT = _struct(
    [
        ("trip_date", T.DateType()),
        ("taxi_type", _S),
        ("payment_type", _S),
        ("trip_count", _L),
        ("total_fare", _D),
        ("avg_fare", _D),
    ]
)
