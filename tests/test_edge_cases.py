"""Hand-made edge cases for casts, keys, durations, deduplication and lookups.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tripyard.functions.columns import duration_minutes, money, surrogate_key, whole_number
from tripyard.operators.quality import freshness, unaccepted_values
from tripyard.plans import interval, star
from tripyard.schemas import UNIONED

T = dt.datetime


def unioned_rows(spark, rows: list[dict]):
    """Unioned-trip rows with every unspecified column NULL."""
    full = [{f.name: r.get(f.name) for f in UNIONED.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], UNIONED)


def test_money_keeps_cents(spark):
    got = spark.range(1).select(money(F.lit(12.34)).alias("x")).first().x
    assert got == Decimal("12.340")


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(T(2019, 1, 1, 10, 0, 50), T(2019, 1, 1, 10, 1, 10)), (T(2019, 1, 1, 10, 1, 10), T(2019, 1, 1, 10, 0, 50)), (T(2019, 1, 1, 10, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()]
    assert got == [1, -1, None]


def test_lenient_codes_and_strict_casts(spark):
    df = spark.createDataFrame([("1.0",), ("x",), ("2.5",), (None,)], "c string")
    assert [r.v for r in df.select(whole_number("c").alias("v")).collect()] == [1, None, None, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("x",)], "c string").select(F.col("c").cast("int")).collect()


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 1), (None, None)], "a int, b int")
    ids = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert len(set(ids)) == 4 and all(ids)


def _dedup_input(spark):
    t0 = T(2020, 1, 1, 8, 0)
    base = dict(vendor_id=1, pickup_datetime=t0, pickup_location_id=5, service_type="Yellow", total_amount=Decimal("9.000"))
    return unioned_rows(
        spark,
        [
            {**base, "dropoff_datetime": T(2020, 1, 1, 8, 20), "fare_amount": Decimal("7.000")},
            {**base, "dropoff_datetime": T(2020, 1, 1, 8, 10), "fare_amount": Decimal("6.000")},
            {**base, "dropoff_datetime": T(2020, 1, 1, 8, 10), "fare_amount": Decimal("5.000")},
            {**base, "dropoff_datetime": None, "fare_amount": Decimal("1.000")},
        ],
    )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dedup_keeps_same_earliest_row_under_any_partitioning(spark, partitions):
    codes = spark.createDataFrame([(0, "Unknown")], "payment_type bigint, description string")
    cleaned = star.clean_trips(_dedup_input(spark).repartition(partitions), codes).collect()
    assert len(cleaned) == 1
    assert cleaned[0].dropoff_datetime == T(2020, 1, 1, 8, 10)
    assert cleaned[0].fare_amount == Decimal("5.000")


def test_payment_lookups_differ_between_pipelines(spark):
    codes = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type bigint, description string")
    rows = unioned_rows(
        spark,
        [
            {"vendor_id": 1, "pickup_datetime": T(2020, 1, 1, i), "service_type": "Green", "payment_type": p}
            for i, p in enumerate([None, 0, 7])
        ],
    )
    described = star.clean_trips(rows, codes).orderBy("pickup_datetime").collect()
    assert [(r.payment_type, r.payment_type_description) for r in described] == [(0, "Unknown"), (0, "Unknown"), (7, "Unknown")]

    names = spark.createDataFrame([(0, "flex_fare"), (1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    raw = spark.createDataFrame(
        [(T(2020, 6, 1, i), T(2020, 6, 1, i, 5), 1, 1, 5.0, p, "yellow") for i, p in enumerate([None, 0, 7])],
        interval.INTERVAL_RAW,
    )
    staged = interval.stage_interval(raw, names, "2020-06-01", "2020-07-01").orderBy("pickup_datetime").collect()
    assert [r.payment_type_name for r in staged] == [None, "flex_fare", None]


def test_mart_merges_shared_names_and_names_unknown_zones(spark):
    zones = spark.createDataFrame(
        [(1, "B", "Same Name", "S"), (2, "B", "Same Name", "S")], "locationid bigint, borough string, zone string, service_zone string"
    )
    codes = spark.createDataFrame([(1, "Credit card")], "payment_type bigint, description string")
    rows = unioned_rows(
        spark,
        [
            {"vendor_id": 1, "pickup_datetime": T(2020, 1, 1, 1), "pickup_location_id": 1, "service_type": "Green", "total_amount": Decimal("1.000")},
            {"vendor_id": 1, "pickup_datetime": T(2020, 1, 1, 2), "pickup_location_id": 2, "service_type": "Green", "total_amount": Decimal("2.000")},
            {"vendor_id": 1, "pickup_datetime": T(2020, 1, 1, 3), "pickup_location_id": 99, "service_type": "Green", "total_amount": Decimal("4.000")},
        ],
    )
    mart = star.monthly_zone_revenue(star.fact_trips(star.clean_trips(rows, codes), zones))
    got = {r.pickup_zone: (r.revenue_monthly_total_amount, r.revenue_monthly_ehail_fee, r.total_monthly_trips) for r in mart.collect()}
    assert got == {"Same Name": (Decimal("3.000"), None, 2), "Unknown Zone": (Decimal("4.000"), None, 1)}


def test_wall_clock_times_never_shift(spark):
    df = spark.createDataFrame([(T(2019, 3, 10, 2, 30), T(2019, 3, 10, 3, 5))], "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select("a", duration_minutes("a", "b").alias("d"), F.hour("a").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.a == T(2019, 3, 10, 2, 30) and r.d == 35 and r.h == 2


def test_freshness_grades(spark):
    latest = spark.createDataFrame(
        [("a", T(2021, 1, 1, 12) - dt.timedelta(hours=h)) for h in (23, 25, 49)] + [("f", T(2021, 1, 2))],
        "source string, latest_pickup timestamp_ntz",
    )
    got = {r.source + str(round(r.age_hours)): r.status for r in freshness(latest, "2021-01-01 12:00:00", 24, 48).collect()}
    assert got == {"a23": "pass", "a25": "warn", "a49": "error", "f-12": "pass"}


def test_accepted_values_flags_code_six(spark):
    df = spark.createDataFrame([(1,), (6,), (None,), (6,)], "payment_type int")
    got = [tuple(r) for r in unaccepted_values(df, "payment_type", [1, 2, 3, 4, 5]).collect()]
    assert got == [(6, 2)]


def test_hot_trip_key_collapses_before_the_shuffle(spark):
    """One trip repeated across a third of all rows (made-up rows) still dedups to one row."""
    n = 60_000
    base = spark.range(n).select(
        F.lit(1).cast("int").alias("vendor_id"),
        F.when(F.col("id") % 3 == 0, F.lit(T(2020, 1, 1, 8))).otherwise(
            (F.lit(T(2020, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id")))
        ).alias("pickup_datetime"),
        F.lit(5).cast("int").alias("pickup_location_id"),
        F.lit("Yellow").alias("service_type"),
        (F.lit(T(2020, 1, 2)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") % 7)).alias("dropoff_datetime"),
    )
    rows = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in UNIONED.fields])
    codes = spark.createDataFrame([(0, "Unknown")], "payment_type bigint, description string")
    cleaned = star.clean_trips(rows.repartition(8), codes)
    hot = cleaned.where(F.col("pickup_datetime") == F.lit(T(2020, 1, 1, 8)))
    assert hot.count() == 1
    assert hot.first().dropoff_datetime == T(2020, 1, 2)
    # Every other row has its own pickup second; 08:00 itself is a multiple of three.
    assert cleaned.count() == 1 + (n - n // 3)
