"""Jobs whose result no SQL statement fixes, checked against brute-force versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from tripyard.plans import checks, loads
from tripyard.plans.star import StarSchema


def test_row_ordinals_follow_stored_order(spark):
    root = os.path.join(data_dir(), "sf0.001")
    got = loads.number_loaded_rows_job(spark, root).orderBy("index").toPandas()
    stored = pq.read_table(os.path.join(root, "yellow_trips.parquet")).to_pandas()
    assert list(got["index"]) == list(range(len(stored)))
    assert got.drop(columns=["index"]).astype(str).equals(stored.astype(str))


def test_quality_report_counts_match_direct_counts(spark):
    root = os.path.join(data_dir(), "sf0.001")
    report = {(r.table_name, r.check_name, r.column_name): r.failures for r in checks.quality_report_job(spark, root).collect()}
    assert len(report) == 42
    s = StarSchema(spark, root)
    fact = s.fact()
    zone_ids = [r.locationid for r in s.w.zones.select("locationid").collect()]
    for role in ("pickup", "dropoff"):
        col = f"{role}_location_id"
        direct = fact.where(F.col(col).isNotNull() & ~F.col(col).isin(zone_ids)).count()
        assert report[("fct_trips", "relationship:dim_zones.location_id", col)] == direct
    assert report[("fct_trips", "unique", "trip_id")] == 0
    assert report[("int_trips", "not_null", "total_amount")] == s.cleaned().where(F.col("total_amount").isNull()).count()
    assert report[("staging.trips", "row_count_at_least", "*")] == 0
    assert report[("payment_lookup", "unique", "payment_type_id")] == 0
