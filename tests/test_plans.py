"""Plan checks: lookups broadcast, filters and pruning reach the scans, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from compare import data_dir
from registry import jobs
from tripyard.plans import audits, checks, loads, questions, star
from tripyard.session import fresh_path
from tripyard.sinks import tables
from tripyard.sources.tables import TripWarehouse


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plan_tree(df) -> str:
    """The operator tree of the formatted plan, without the per-node details."""
    return plan_text(df).split("\n\n\n")[0]


def test_fact_plan_broadcasts_lookups_and_shuffles_once(spark):
    root = os.path.join(data_dir(), "sf0.001")
    fact = star.StarSchema(spark, root).fact()
    tree, plan = plan_tree(fact), plan_text(fact)
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in tree
    assert len(re.findall(r"[-+] Exchange \(", tree)) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_questions_push_pickup_range_to_scan(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = plan_text(questions.trips_in_month_job(spark, root))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-10-01T00:00)" in plan
    assert "LessThan(lpep_pickup_datetime,2019-11-01T00:00)" in plan
    # The service filter removes the yellow branch of the union entirely.
    assert "yellow_trips.parquet" not in plan


def test_dropoff_window_reads_only_its_partitions(spark):
    root = os.path.join(data_dir(), "sf0.001")
    path = loads.partition_by_dropoff_date(TripWarehouse(spark, root).yellow, fresh_path(spark, "test-part"))
    df = loads.distinct_vendors(spark.read.parquet(path), "2020-03-01", "2020-03-16")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    assert "dropoff_date#" in plan and "<= 2020-03-15" in plan
    plain = loads.distinct_vendors(TripWarehouse(spark, root).yellow, "2020-03-01", "2020-03-16")
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_scan_reads_only_needed_columns(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = plan_text(questions.count_zero_fare_trips_job(spark, root))
    assert "ReadSchema: struct<fare_amount:double>" in plan


def test_dedup_keeps_one_row_per_key_and_task_before_the_shuffle(spark):
    """A trip repeated across a third of all rows still reaches the shuffle once per task."""
    root = os.path.join(data_dir(), "sf0.001")
    plan = plan_text(star.StarSchema(spark, root).cleaned())
    limits = re.findall(r"\(\d+\) WindowGroupLimit\n.*?Arguments: (.*?)\n", plan, re.S)
    assert any(a.endswith("Partial") for a in limits) and any(a.endswith("Final") for a in limits)


def test_hot_zone_grouping_is_partially_aggregated(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = plan_text(star.StarSchema(spark, root).mart())
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


def test_pickup_and_dropoff_sides_share_one_dedup(spark):
    from tripyard.plans import analytics, checks

    root = os.path.join(data_dir(), "sf0.001")
    for job in (checks.check_zone_relationships_job, analytics.zone_pickup_dropoff_balance_job):
        plan = plan_text(job(spark, root))
        limits = re.findall(r"\(\d+\) WindowGroupLimit\n.*?Arguments: (.*?)\n", plan, re.S)
        assert [a.endswith("Final") for a in limits].count(True) == 1, job.__name__


def test_fact_for_a_table_by_month_moves_once_by_pickup_time(spark):
    tree = plan_text(star.StarSchema(spark, os.path.join(data_dir(), "sf0.001")).fact_by_time())
    assert len(re.findall(r"[-+] Exchange \(", tree.split("\n\n\n")[0])) == 1
    assert "rangepartitioning(pickup_datetime" in tree


@pytest.mark.parametrize(
    "name, moves",
    [
        ("merge_restatements", 0),
        ("refresh_revenue_after_restatements", 0),
        ("withdraw_month_file", 1),  # The months of the withdrawn file are built again.
        ("recover_lost_trips", 0),
        ("quarantine_failed_trips", 0),
        ("fact_trips_incremental", 0),
    ],
)
def test_a_stored_fact_is_not_moved_again_for_its_write(spark, monkeypatch, name, moves):
    moved, laid_out = [], tables.laid_out
    monkeypatch.setattr(tables, "laid_out", lambda df, by: moved.append(by) or laid_out(df, by))
    jobs()[name](spark, os.path.join(data_dir(), "sf0.001"))
    assert moved.count(["pickup_month"]) == moves


def test_duplicate_trips_are_counted_where_their_key_is_dealt(spark):
    tree = plan_tree(audits.duplicate_trip_groups_job(spark, os.path.join(data_dir(), "sf0.001")))
    assert len(re.findall(r"[-+] Exchange \(", tree)) == 1


def test_the_check_report_is_computed_once(spark):
    _, report = checks.build_star_schema(spark, os.path.join(data_dir(), "sf0.001"))
    assert "Aggregate" not in plan_tree(report)
