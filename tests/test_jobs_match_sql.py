"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, data_dir, duckdb_over
from registry import jobs, statements

JOBS = jobs()
SQL = statements()

# Jobs over the star schema and interval pipeline, also run on the tables
# with planted NULLs, repeated rows and repeated keys.
ODD_SUBSET = [
    "stage_yellow_trips",
    "stage_green_trips",
    "stage_fhv_trips",
    "clean_trips",
    "fact_trips",
    "monthly_zone_revenue",
    "trip_surrogate_keys",
    "stage_interval_trips",
    "daily_trip_report",
    "merge_restatements",
    "delete_insert_restatements",
    "replay_monthly_incremental_loads",
    "file_quality_scorecard",
    "duplicate_trip_groups",
    "ingest_green_trips",
]


@pytest.fixture(scope="module")
def small_con():
    return duckdb_over(os.path.join(data_dir(), "sf0.001"))


@pytest.fixture(scope="module")
def odd_con():
    return duckdb_over(os.path.join(data_dir(), "odd"))


def test_every_job_is_known():
    assert len(JOBS) >= 70
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_small(spark, small_con, name):
    root = os.path.join(data_dir(), "sf0.001")
    assert_same_rows(JOBS[name](spark, root), small_con, SQL[name])


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_sql_odd(spark, odd_con, name):
    root = os.path.join(data_dir(), "odd")
    n = assert_same_rows(JOBS[name](spark, root), odd_con, SQL[name])
    assert n > 0
