"""Incremental loads: marks, merges, delete-insert, window replacement, month reloads.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard.operators.incremental import (
    after_high_water_mark,
    delete_insert,
    high_water_mark,
    merge_in_place,
    merge_upsert,
    rewrite_partitions,
)
from tripyard.plans import interval
from tripyard.plans.fact_loads import FactTable
from tripyard.session import fresh_path

T = dt.datetime


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    src = spark.createDataFrame([(T(2020, 1, 1),), (T(2020, 1, 2),), (T(2020, 1, 3),)], "ts timestamp_ntz")
    target = spark.createDataFrame([(T(2020, 1, 2),)], "ts timestamp_ntz")
    mark = high_water_mark(target, "ts")
    assert [r.ts for r in after_high_water_mark(src, "ts", mark).collect()] == [T(2020, 1, 3)]
    empty = target.limit(0)
    assert after_high_water_mark(src, "ts", high_water_mark(empty, "ts")).count() == 3


def test_merge_updates_inserts_and_adds_columns(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20, 5.0), ("c", 30, 6.0)], "k string, v int, extra double")
    got = {r.k: (r.v, r.extra) for r in merge_upsert(target, batch, ["k"]).collect()}
    assert got == {"a": (1, None), "b": (20, 5.0), "c": (30, 6.0)}
    again = merge_upsert(merge_upsert(target, batch, ["k"]), batch, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merge_upsert(target, batch, ["k"]).collect()))


def test_delete_insert_keeps_repeated_batch_keys_and_null_keys_match_nothing(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("b", 21), (None, 30)], "k string, v int")
    got = sorted((str(r.k), r.v) for r in delete_insert(target, batch, ["k"]).collect())
    assert got == sorted([("a", 1), ("None", 3), ("b", 20), ("b", 21), ("None", 30)])


def test_fact_table_merge_rewrites_only_touched_months(spark):
    path = fresh_path(spark, "test-fact")
    table = FactTable(spark, path)
    rows = spark.createDataFrame(
        [("t1", T(2020, 1, 5), 1.0), ("t2", T(2020, 2, 5), 2.0)], "trip_id string, pickup_datetime timestamp_ntz, total double"
    )
    table.full_refresh(rows)
    batch = spark.createDataFrame(
        [("t2", T(2020, 2, 5), 9.0, 1.5), ("t3", T(2020, 2, 6), 3.0, None)],
        "trip_id string, pickup_datetime timestamp_ntz, total double, airport_fee double",
    )
    table.merge(batch)
    table.merge(batch)
    got = {r.trip_id: (r.total, r.airport_fee) for r in table.read().collect()}
    assert got == {"t1": (1.0, None), "t2": (9.0, 1.5), "t3": (3.0, None)}
    assert table.high_water_mark() == T(2020, 2, 6)


def _spoil(folder):
    """Make the partition's files unreadable, so that a job that opens one fails."""
    for file in folder.glob("*.parquet"):
        file.write_text("no Parquet file")


def test_merge_opens_no_file_of_other_months(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "fact"))
    kinds = "trip_id string, pickup_datetime timestamp_ntz, total double"
    table.full_refresh(spark.createDataFrame([(f"t{m}", T(2020, m, 5), 1.0) for m in (1, 2, 3)], kinds))
    january = tmp_path / "fact" / "pickup_month=2020-01-01"
    _spoil(january)
    table.merge(spark.createDataFrame([("t2", T(2020, 2, 5), 9.0), ("t4", T(2020, 4, 5), 4.0)], kinds))
    assert table.high_water_mark() == T(2020, 4, 5)
    left = spark.read.parquet(*(str(tmp_path / "fact" / f"pickup_month=2020-0{m}-01") for m in (2, 3, 4)))
    assert sorted((r.trip_id, r.total) for r in left.collect()) == [("t2", 9.0), ("t3", 1.0), ("t4", 4.0)]


def test_window_of_whole_days_is_replaced_without_reading_the_table(spark, tmp_path):
    path = str(tmp_path / "staged")
    window = ("pickup_datetime", "pickup_date", "2020-08-01", "2020-08-04")
    times = [T(2020, 7, 31), T(2020, 8, 1), T(2020, 8, 2), T(2020, 8, 4)]
    interval.replace_window(spark, path, _staged(spark, times), *window)
    for day in ("07-31", "08-01", "08-02", "08-04"):
        _spoil(tmp_path / "staged" / f"pickup_date=2020-{day}")
    interval.replace_window(spark, path, _staged(spark, [T(2020, 8, 2, 7), T(2020, 8, 3)]), *window, within=True)
    days = [str(tmp_path / "staged" / f"pickup_date=2020-08-0{d}") for d in (1, 2, 3)]
    assert sorted(r.pickup_datetime for r in spark.read.parquet(*days).collect()) == [T(2020, 8, 2, 7), T(2020, 8, 3)]


def test_window_that_cuts_days_and_a_batch_beyond_it(spark, tmp_path):
    path = str(tmp_path / "staged")
    window = ("pickup_datetime", "pickup_date", "2020-08-01 12:00:00", "2020-08-03")
    times = [T(2020, 8, 1, 9), T(2020, 8, 1, 13), T(2020, 8, 2), T(2020, 8, 3), T(2020, 8, 9), None]
    interval.replace_window(spark, path, _staged(spark, times), *window)
    interval.replace_window(spark, path, _staged(spark, [T(2020, 8, 1, 20), T(2020, 8, 9, 5), None]), *window)
    got = [r.pickup_datetime for r in spark.read.parquet(path).collect()]
    want = [T(2020, 8, 1, 9), T(2020, 8, 1, 20), T(2020, 8, 3), T(2020, 8, 9), T(2020, 8, 9, 5), None, None]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_monthly_loads_leave_what_the_mark_rule_states(spark):
    import os

    from compare import data_dir
    from tripyard.plans.fact_loads import REPLAY_COLUMNS, load_months_in_order, replay_monthly_loads
    from tripyard.sources.tables import TripWarehouse

    root = os.path.join(data_dir(), "sf0.001")
    table = FactTable(spark, fresh_path(spark, "test-months"))
    months = dt.date(2019, 11, 1), dt.date(2020, 2, 1)
    load_months_in_order(table, root, *months)
    w = TripWarehouse(spark, root)
    want = replay_monthly_loads(w.yellow, w.green, w.payment_codes, *map(str, months))
    loaded = sorted(map(str, table.read().select(*REPLAY_COLUMNS).collect()))
    assert loaded == sorted(map(str, want.collect())) and loaded
    # A stopped run is repeated from its first month.
    load_months_in_order(table, root, *months)
    assert sorted(map(str, table.read().select(*REPLAY_COLUMNS).collect())) == loaded


def test_full_refresh_leaves_no_stale_row(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "fact"))
    kinds = "trip_id string, pickup_datetime timestamp_ntz"
    stale = spark.createDataFrame([("gone", T(2018, 1, 5)), ("a", T(2020, 1, 5))], kinds)
    table.full_refresh(stale.withColumn("old", F.lit(1)))
    table.full_refresh(spark.createDataFrame([("a", T(2020, 1, 5))], kinds))
    assert [tuple(r) for r in table.read().collect()] == [("a", T(2020, 1, 5))]


def _staged(spark, times):
    return spark.createDataFrame(
        [(t, t, 1, 1, float(i), "yellow", "cash") for i, t in enumerate(times)], interval.INTERVAL_STAGED
    )


def test_replace_window_edges_null_keys_and_empty_batch(spark):
    path = fresh_path(spark, "test-window")
    start, end = "2020-08-01", "2020-09-01"
    times = [T(2020, 7, 31, 23), T(2020, 8, 1), T(2020, 8, 15), T(2020, 9, 1), None]
    interval.replace_window(spark, path, _staged(spark, times), "pickup_datetime", "pickup_date", "2020-07-01", "2020-10-01")
    batch = _staged(spark, [T(2020, 8, 2)])
    interval.replace_window(spark, path, batch, "pickup_datetime", "pickup_date", start, end)
    interval.replace_window(spark, path, batch, "pickup_datetime", "pickup_date", start, end)
    got = sorted((r.pickup_datetime for r in spark.read.parquet(path).collect()), key=lambda t: (t is None, t))
    assert got == [T(2020, 7, 31, 23), T(2020, 8, 2), T(2020, 9, 1), None]

    interval.replace_window(spark, path, batch.limit(0), "pickup_datetime", "pickup_date", start, end)
    got = sorted((r.pickup_datetime for r in spark.read.parquet(path).collect()), key=lambda t: (t is None, t))
    assert got == [T(2020, 7, 31, 23), T(2020, 9, 1), None]


def test_rewrite_partitions_with_delete_insert_is_idempotent(spark):
    path = fresh_path(spark, "test-di")
    target = spark.createDataFrame([("a", 1, "p1"), ("b", 2, "p2")], "k string, v int, part string")
    target.write.partitionBy("part").parquet(path)
    batch = spark.createDataFrame([("b", 5, "p2"), ("b", 6, "p2")], "k string, v int, part string")
    for _ in range(2):
        rewrite_partitions(spark, path, batch, "part", lambda t, b: delete_insert(t, b, ["k"]))
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b", 5), ("b", 6)]


def test_month_manifest_overlap_and_reversed_bounds(spark):
    files = spark.createDataFrame(
        [("yellow_tripdata_2020-06.parquet",), ("green_tripdata_2020-06.parquet",), ("yellow_tripdata_2020-07.parquet",)],
        "file_name string",
    )
    m = interval.month_file_manifest(spark, files, ["yellow", "green"], "2020-06-15", "2020-07-02")
    got = sorted((r.service, r.file_month.isoformat(), r.landed) for r in m.collect())
    assert got == [("green", "2020-06-01", True), ("green", "2020-07-01", False), ("yellow", "2020-06-01", True), ("yellow", "2020-07-01", True)]
    assert interval.month_file_manifest(spark, files, ["yellow"], "2020-06-01", "2020-06-01").count() == 0
    try:
        interval.month_file_manifest(spark, files, ["yellow"], "2020-07-01", "2020-06-01")
        raise AssertionError("reversed bounds accepted")
    except ValueError:
        pass


def test_interval_restart_skips_months_already_appended(spark):
    import os

    from compare import data_dir

    root = os.path.join(data_dir(), "sf0.001")
    p = interval.IntervalPipeline(spark, root)
    first = p.run(["yellow", "green"], "2020-06-01", "2020-10-01", halt_after_months=2)
    assert first.halted and {m for _, m in first.appended} == {"2020-06-01", "2020-07-01"}
    second = p.run(["yellow", "green"], "2020-06-01", "2020-10-01")
    assert {m for _, m in second.already_done} == {"2020-06-01", "2020-07-01"}
    assert ("green", "2020-08-01") in second.missing
    raw_rows = p.raw().count()
    fresh = interval.IntervalPipeline(spark, root)
    fresh.run(["yellow", "green"], "2020-06-01", "2020-10-01")
    assert raw_rows == fresh.raw().count()
    assert sorted(map(tuple, p.staged().collect())) == sorted(map(tuple, fresh.staged().collect()))
    assert p.staged().where(F.col("pickup_datetime").isNull()).count() == 0


def test_finished_runs_are_not_resumed_and_repeats_collapse(spark):
    import os

    from compare import data_dir

    root = os.path.join(data_dir(), "sf0.001")
    p = interval.IntervalPipeline(spark, root)
    first = p.run(["yellow"], "2020-06-01", "2020-08-01")
    staged_once = sorted(map(tuple, p.staged().collect()))
    raw_once = p.raw().count()
    again = p.run(["yellow"], "2020-06-01", "2020-08-01")
    assert again.already_done == [] and sorted(again.appended) == sorted(first.appended)
    assert p.raw().count() == 2 * raw_once
    assert sorted(map(tuple, p.staged().collect())) == staged_once


def test_mark_without_zone_ignores_the_machines_zone(spark, monkeypatch):
    import time

    from tripyard.operators.incremental import after_high_water_mark, high_water_mark

    rows = spark.sql(
        "select explode(array(timestamp_ntz'2019-03-01 23:00:00', timestamp_ntz'2019-03-02 00:00:00',"
        " timestamp_ntz'2019-03-02 02:00:00')) as t"
    )
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        mark = high_water_mark(rows.where("t < timestamp_ntz'2019-03-02'"), "t")
        assert after_high_water_mark(rows, "t", mark).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_load_into_an_empty_stored_fact_is_a_first_run(spark, tmp_path):
    from tripyard.plans.fact_loads import FactTable

    fact = spark.sql("select 'a' as trip_id, timestamp_ntz'2019-03-01 10:00:00' as pickup_datetime")
    target = FactTable(spark, str(tmp_path / "fact"))
    target.full_refresh(fact.limit(0))
    target.load_incremental(fact)
    assert target.read().count() == 1


def test_a_batch_inserted_again_leaves_the_same_table_and_few_files(spark, tmp_path):
    from tripyard.operators.incremental import delete_insert, rewrite_partitions

    path = str(tmp_path / "trips")
    spark.range(4000).selectExpr("id % 9 as k", "id % 4 as part").repartition(8).write.partitionBy("part").parquet(path)
    batch = spark.createDataFrame([(None, 7, 1), (3, 8, 1), (None, 9, 2)], "k long, row long, part int")
    counts = []
    for _ in range(3):
        rewrite_partitions(spark, path, batch, "part", lambda t, b: delete_insert(t, b, ["k"], "row"))
        counts.append(spark.read.option("mergeSchema", "true").parquet(path).count())
    assert counts == [counts[0]] * 3
    assert len(list((tmp_path / "trips" / "part=1").glob("*.parquet"))) <= 2


def test_merge_in_place_gives_the_rows_of_a_merge(spark, monkeypatch):
    target = spark.createDataFrame([("a", 1, "m"), ("b", 2, "m"), (None, 3, "m"), ("b", 4, "m")], "k string, v int, part string")
    batch = spark.createDataFrame([("b", 7, "m", 1), (None, 8, "m", 2), ("c", 9, "m", 3)], "k string, v int, part string, extra int")
    want = sorted(map(tuple, merge_upsert(target, batch, ["k"]).collect()), key=str)
    assert sorted(map(tuple, merge_in_place(target, batch, ["k"], "part").collect()), key=str) == want
    monkeypatch.setattr("tripyard.operators.incremental.SENT_KEYS", 1)
    assert sorted(map(tuple, merge_in_place(target, batch, ["k"], "part").collect()), key=str) == want
