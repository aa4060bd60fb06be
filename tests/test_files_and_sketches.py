"""Monthly files (CSV by name, drifting Parquet, conversion, ordinals) and sketch accuracy.

Files written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from compare import data_dir
from tripyard.plans import analytics
from tripyard.schemas import GREEN_RAW
from tripyard.session import fresh_path
from tripyard.sources.files import (
    convert_csv_to_parquet,
    list_files,
    parquet_footers,
    read_csv_inferred,
    read_csv_typed,
    read_drifting_parquet,
    with_row_ordinal,
)
from tripyard.sources.tables import TripWarehouse
from tripyard.plans.loads import green_cast

T = dt.datetime


def test_csv_matched_by_name_and_text_kept(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "zones_a.csv").write_text('zone,LocationID,borough\n"NA",265,N/A\n" padded ",7,\n')
    schema = T_.StructType(
        [T_.StructField("locationid", T_.LongType()), T_.StructField("borough", T_.StringType()), T_.StructField("zone", T_.StringType())]
    )
    rows = sorted(tuple(r) for r in read_csv_typed(spark, str(folder), schema).collect())
    assert rows == [(7, None, " padded "), (265, "N/A", "NA")]


def test_drifting_types_read_as_one_table(spark):
    folder = fresh_path(spark, "test-drift")
    base = {f.name: None for f in GREEN_RAW.fields}
    a = dict(base, VendorID=1, RatecodeID=1, payment_type=2, trip_type=1, passenger_count=1, filename="green_tripdata_2019-01.parquet")
    b = dict(base, VendorID=2, RatecodeID=1.0, payment_type=2.5, trip_type=2.0, passenger_count=None, filename="green_tripdata_2020-01.parquet")
    schema_a = GREEN_RAW
    schema_b = T_.StructType(
        [T_.StructField(f.name, T_.DoubleType() if f.name in ("RatecodeID", "payment_type", "trip_type", "passenger_count") else f.dataType) for f in GREEN_RAW.fields]
    )
    spark.createDataFrame([a], schema_a).coalesce(1).write.parquet(f"{folder}/a")
    spark.createDataFrame([b], schema_b).coalesce(1).write.parquet(f"{folder}/b")
    paths = list_files(spark, f"{folder}/a", "*.parquet") + list_files(spark, f"{folder}/b", "*.parquet")
    got = read_drifting_parquet(spark, paths, GREEN_RAW, green_cast)
    assert got.schema == GREEN_RAW
    rows = sorted((r.VendorID, r.RatecodeID, r.payment_type, r.trip_type) for r in got.collect())
    assert rows == [(1, 1, 2, 1), (2, 1, None, 2)]


def test_convert_csv_keeps_every_row_and_source(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "x_tripdata_2019-01.csv").write_text("a,b\n1,p\n1,p\n2,\n")
    (src / "x_tripdata_2019-02.csv").write_text("b,a\nq,3\n")
    schema = T_.StructType([T_.StructField("a", T_.LongType()), T_.StructField("b", T_.StringType())])
    target = fresh_path(spark, "test-conv")
    back = convert_csv_to_parquet(spark, str(src), target, schema, pattern="*.csv")
    got = sorted(tuple(r) for r in back.groupBy("file_name").count().collect())
    assert got == [("x_tripdata_2019-01.parquet", 3), ("x_tripdata_2019-02.parquet", 1)]
    assert [os.path.basename(f) for f in list_files(spark, target, "*")] == ["x_tripdata_2019-01.parquet", "x_tripdata_2019-02.parquet"]
    assert back.columns == ["a", "b", "file_name"]
    assert sorted(os.listdir(src)) == ["x_tripdata_2019-01.csv", "x_tripdata_2019-02.csv"]


def _jobs_run_by(spark, group, work):
    """How many Spark jobs ``work`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("other", "other")


def test_csv_codes_may_be_written_as_floats(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,big\n1.0,9007199254740993\n,7\n2,1e3\n")
    (tmp_path / "none.csv").write_text("")
    rows = read_csv_typed(spark, str(tmp_path), T_.StructType([T_.StructField(c, T_.LongType()) for c in ("code", "big")]))
    assert sorted(map(str, rows.collect())) == sorted(
        ["Row(code=1, big=9007199254740993)", "Row(code=None, big=7)", "Row(code=2, big=1000)"]
    )
    (tmp_path / "b.csv").write_text("code,big\n1.5,1\n")
    with pytest.raises(Exception, match="1.5"):
        read_csv_typed(spark, str(tmp_path), rows.schema).collect()
    assert read_csv_inferred(spark, str(tmp_path / "a.csv")).schema["big"].dataType == T_.DoubleType()


def test_month_with_only_a_header_gives_an_empty_file(spark, tmp_path):
    import gzip

    src = tmp_path / "src"
    src.mkdir()
    for name, text in (("x_2019-01", "a,b\n1,p\n"), ("x_2019-02", "b,a\n"), ("x_2019-03", "")):
        (src / f"{name}.csv.gz").write_bytes(gzip.compress(text.encode()))
    schema = T_.StructType([T_.StructField("a", T_.LongType()), T_.StructField("b", T_.StringType())])
    target = fresh_path(spark, "test-conv")
    assert convert_csv_to_parquet(spark, str(src), target, schema).count() == 1
    found = parquet_footers(spark, list_files(spark, target))
    assert [(os.path.basename(f.path), f.rows) for f in found] == [(f"x_2019-0{i}.parquet", i == 1) for i in (1, 2, 3)]


def test_a_thousand_files_need_few_jobs(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq_

    for i in range(1000):
        kind = pa.int64() if i % 2 else pa.float64()
        pq_.write_table(pa.table({"v": pa.array([i] * (i % 3), kind)}), tmp_path / f"m{i:04}.parquet")
    schema = T_.StructType([T_.StructField("v", T_.LongType())])
    paths = list_files(spark, str(tmp_path))
    found = []
    jobs = _jobs_run_by(spark, "drift", lambda: found.append(read_drifting_parquet(spark, paths, schema, green_cast)))
    # For each of the two schemas Spark opens one file and lists the others.
    assert jobs <= 4
    assert found[0].agg(F.sum("v")).first()[0] == sum(i * (i % 3) for i in range(1000))
    (tmp_path / "broken.parquet").write_text("no Parquet file")
    with pytest.raises(OSError, match="broken.parquet"):
        parquet_footers(spark, list_files(spark, str(tmp_path)))


def test_row_ordinal_spans_files_in_name_order(spark):
    folder = fresh_path(spark, "test-ordinal")
    spark.createDataFrame([(i,) for i in range(5)], "v int").coalesce(1).write.parquet(f"{folder}/f1")
    spark.createDataFrame([(i,) for i in range(10, 13)], "v int").coalesce(1).write.parquet(f"{folder}/f2")
    df = spark.read.parquet(*(list_files(spark, f"{folder}/f1", "*.parquet") + list_files(spark, f"{folder}/f2", "*.parquet")))
    got = [(r["index"], r.v) for r in with_row_ordinal(df).orderBy("index").collect()]
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 10), (6, 11), (7, 12)]


def test_sketches_within_allowed_error(spark):
    root = os.path.join(data_dir(), "sf0.01")
    w = TripWarehouse(spark, root)
    feed = analytics.feed_pickups(w)
    exact = {
        (r.service, r.pickup_month): r.n
        for r in feed.groupBy("service", "pickup_month").agg(F.count_distinct("pickup_location_id").alias("n")).collect()
    }
    for r in analytics.approx_distinct_pickups_by_month(w).collect():
        n = exact[(r.service, r.pickup_month)]
        assert abs(r.approx_pickup_locations - n) <= 0.05 * n

    yellow = w.yellow
    n = yellow.count()
    counts = {r.PULocationID: r["count"] for r in yellow.groupBy("PULocationID").count().collect()}
    heavy = {r.pickup_location_id: r.est_trips for r in analytics.heavy_pickup_zones(yellow).collect()}
    for zone, c in counts.items():
        if zone is not None and c >= 0.05 * n:
            assert zone in heavy
        if c < 0.04 * n:
            assert zone not in heavy
    for zone, est in heavy.items():
        assert abs(est - counts[zone]) <= 0.005 * n

    fares = analytics.feed_pickups(w, ("yellow", "green")).where(F.col("fare_amount").isNotNull())
    q = analytics.approx_fare_quantiles(w).orderBy("service", "pickup_month").limit(6).collect()
    for r in q:
        group = sorted(
            x.fare_amount
            for x in fares.where((F.col("service") == r.service) & (F.col("pickup_month") == r.pickup_month)).collect()
        )
        size = len(group)
        for p, value in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            exact_rank = next(i for i, f in enumerate(group, 1) if i >= p * size)
            ranks = [i for i, f in enumerate(group, 1) if f == value]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * size + 1


def test_dropoff_layout_sorts_vendors_within_each_file(spark):
    import glob

    import pyarrow.parquet as pq_

    from tripyard.plans import loads

    root = os.path.join(data_dir(), "sf0.001")
    path = loads.partition_by_dropoff_date(TripWarehouse(spark, root).yellow, fresh_path(spark, "test-layout"))
    local = path.replace("file:", "")
    files = glob.glob(f"{local}/dropoff_date=*/*.parquet")
    assert len(files) > 100
    for f in files[:200]:
        vendors = pq_.read_table(f, columns=["VendorID"]).column(0).to_pylist()
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed)
    assert spark.read.parquet(path).count() == TripWarehouse(spark, root).yellow.count()


def test_ingest_without_landed_files_gives_typed_empty_rows(spark):
    from tripyard.plans import interval
    from tripyard.schemas import INTERVAL_RAW

    root = os.path.join(data_dir(), "sf0.001")
    p = interval.IntervalPipeline(spark, root)
    run = p.ingest(["yellow", "green"], "2030-01-01", "2030-03-01")
    assert run.appended == [] and len(run.missing) == 4
    raw = p.raw()
    assert raw.schema == INTERVAL_RAW and raw.count() == 0


def test_partitions_are_written_without_sorting_a_tasks_rows(spark):
    """Also with more partitions than a task writes side by side."""
    from tripyard.session import fresh_path
    from tripyard.sinks.tables import OPEN_PARTITIONS, replace_table

    rows = spark.range(1000).selectExpr("id", f"id % {3 * OPEN_PARTITIONS} as part")
    path = replace_table(rows, fresh_path(spark, "unsorted"), ["part"])
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0
    back = spark.read.parquet(path)
    assert back.count() == 1000 and back.where(f"part = id % {3 * OPEN_PARTITIONS}").count() == 1000
