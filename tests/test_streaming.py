"""Streams over files that land in batches: restarts neither lose nor repeat rows.

All rows and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard.schemas import INTERVAL_RAW
from tripyard.session import fresh_path
from tripyard.streaming import jobs

T = dt.datetime


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, INTERVAL_RAW).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _interval_rows(hour, fare, taxi="yellow", pay=1):
    return (T(2020, 6, 1, hour), T(2020, 6, 1, hour, 30), 1, 2, fare, pay, taxi)


def test_file_ingest_restart_is_exactly_once(spark):
    landing, table, ckpt = (fresh_path(spark, x) for x in ("land", "raw", "ckpt"))
    _land(spark, [_interval_rows(1, 5.0), _interval_rows(1, 5.0)], landing, "a")
    jobs.ingest_files(spark, f"{landing}/*", table, ckpt, INTERVAL_RAW)
    jobs.ingest_files(spark, f"{landing}/*", table, ckpt, INTERVAL_RAW)
    _land(spark, [_interval_rows(2, 6.0)], landing, "b")
    jobs.ingest_files(spark, f"{landing}/*", table, ckpt, INTERVAL_RAW)
    assert sorted(r.fare_amount for r in spark.read.parquet(table).collect()) == [5.0, 5.0, 6.0]


def test_streaming_dedup_never_reemits_a_key(spark):
    landing, table, ckpt = (fresh_path(spark, x) for x in ("land", "dedup", "ckpt"))
    names = spark.createDataFrame([(1, "credit_card")], "payment_type_id bigint, payment_type_name string")
    _land(spark, [_interval_rows(1, 5.0), _interval_rows(1, 5.0, "green"), _interval_rows(3, -1.0)], landing, "a")

    def run():
        jobs.dedup_interval_rows(spark, f"{landing}/*", INTERVAL_RAW, names, "2020-06-01", "2020-07-01", table, ckpt)

    run()
    _land(spark, [_interval_rows(1, 5.0, "green"), _interval_rows(2, 7.0)], landing, "b")
    run()
    got = sorted((r.pickup_datetime.hour, r.fare_amount) for r in spark.read.parquet(table).collect())
    assert got == [(1, 5.0), (2, 7.0)]


def test_streaming_report_equals_batch_report_whatever_the_arrival_order(spark):
    from tripyard.plans import interval

    landing, home = fresh_path(spark, "land"), fresh_path(spark, "report")
    names = spark.createDataFrame([(1, "credit_card"), (2, "cash")], "payment_type_id bigint, payment_type_name string")
    report = jobs.StreamingReport(spark, names, "2020-06-01", "2020-07-01", f"{home}/staged", f"{home}/report")
    first = [_interval_rows(1, 5.0, "yellow", 2), _interval_rows(4, 8.0)]
    late = [_interval_rows(1, 5.0, "green", 1), _interval_rows(5, 3.0)]
    _land(spark, first, landing, "a")
    jobs.maintain_daily_report(spark, f"{landing}/*", INTERVAL_RAW, report, f"{home}/ckpt")
    _land(spark, late, landing, "b")
    jobs.maintain_daily_report(spark, f"{landing}/*", INTERVAL_RAW, report, f"{home}/ckpt")
    everything = spark.createDataFrame(first + late, INTERVAL_RAW)
    expected = interval.daily_report(interval.stage_interval(everything, names, "2020-06-01", "2020-07-01"), "2020-06-01", "2020-07-01")
    assert sorted(map(tuple, report.report().collect())) == sorted(map(tuple, expected.collect()))
    assert report.report().where(F.col("taxi_type") == "yellow").first().trip_count == 2
