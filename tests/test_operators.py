"""Small generic operators: views, renames, constants, per-file counts, custom checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

from tripyard.operators.quality import custom_check, has_rows
from tripyard.plans.audits import count_by_source_file
from tripyard.session import fresh_path
from tripyard.sources.tables import register_external, register_view, select_rename, with_constant


def test_views_renames_and_constants(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "tpep_pickup_datetime int, extra string")
    out = with_constant(select_rename(df, {"tpep_pickup_datetime": "pickup_datetime"}, ["pickup_datetime"]), "taxi_type", "yellow")
    assert out.columns == ["pickup_datetime", "taxi_type"]
    register_view(out, "renamed_rows")
    assert spark.sql("select count(*) from renamed_rows").first()[0] == 2
    path = fresh_path(spark, "test-external")
    df.write.parquet(f"{path}/part_a")
    df.write.parquet(f"{path}/part_b")
    register_external(spark, "external_rows", f"{path}/part_*")
    assert spark.sql("select count(*) from external_rows").first()[0] == 4


def test_count_by_source_file_pattern_is_like(spark):
    rows = spark.createDataFrame(
        [("yellow_tripdata_2020-01.csv.gz",), ("yellow_tripdata_2020-02.csv.gz",), ("yellow_tripdata_2019-12.csv.gz",)],
        "file_name string",
    )
    assert count_by_source_file(rows, "%_2020-%").first().rows == 2
    assert count_by_source_file(rows, "yellow_tripdata_2019-12.csv.gz").first().rows == 1


def test_custom_and_row_count_checks(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("one_row")
    r = custom_check(spark, "select case when count(*) > 0 then 1 else 0 end from one_row", 1).first()
    assert r.value == 1 and r.passed
    empty = spark.createDataFrame([], "x int")
    assert has_rows(empty).first().passed is False


def test_build_checked_reports_observed_and_grouped_failures(spark, caplog):
    import logging

    from tripyard.operators.quality import TableChecks, build_checked

    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k int, v string")
    with caplog.at_level(logging.WARNING, logger="tripyard.operators.quality"):
        stored = build_checked(
            spark, df, "test-checked", lambda d: [TableChecks("t", d, not_null=["v"], unique=["k"], min_rows=1)]
        )
    assert stored.count() == 3
    text = caplog.text
    assert "t.v not_null (1 rows)" in text and "t.k unique (1 rows)" in text
    assert "row_count_at_least" not in text


def test_planted_faults_fail_the_run(spark):
    import pytest

    from tripyard.operators.quality import (
        ContractError, QualityError, TableChecks, duplicate_values, enforce, enforce_contract, evaluate, negative_values
    )

    df = spark.createDataFrame([("a", 1, 5.0), ("a", 1, -2.0), ("b", 1, None)], "zone string, month int, fare double")
    assert [tuple(r) for r in duplicate_values(df, ["zone", "month"]).collect()] == [("a", 1, 2)]
    assert [tuple(r) for r in negative_values(df, ["zone"], ["fare"]).collect()] == [("a", "fare", -2.0)]
    with pytest.raises(QualityError, match="zone,month unique_combination: 1"):
        enforce(evaluate([TableChecks("t", df, unique_together=[["zone", "month"]])]))
    enforce(evaluate([TableChecks("t", df.where("zone = 'b'"), unique_together=[["zone", "month"]])]))
    with pytest.raises(ContractError):
        enforce_contract(df.withColumn("month", df["month"].cast("string")), df.schema)
    assert enforce_contract(df, df.schema) is df


def test_typed_load_rerun_never_doubles_rows(spark):
    from tripyard.plans.loads import load_replace

    df = spark.createDataFrame([(i, str(i)) for i in range(7)] + [(1, "1")], "k int, v string")
    path = fresh_path(spark, "test-load")
    load_replace(df, path, batch_rows=3)
    load_replace(df, path, batch_rows=3)
    back = spark.read.parquet(path)
    assert back.count() == 8
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
