"""Property tests: scalar functions against plain-Python definitions, and table laws.

Generated values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from tripyard.functions.columns import duration_minutes, surrogate_key, whole_number
from tripyard.plans import analytics, star

TIMES = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
    lambda t: t.replace(microsecond=0)
)


def python_whole(x):
    if x is None or math.isnan(x) or math.isinf(x) or x % 1 != 0 or not (-(2**31) <= x <= 2**31 - 1):
        return None
    return int(x)


def minute_of(t: dt.datetime) -> float:
    return (t - dt.datetime(1970, 1, 1)).total_seconds() // 60


def python_minutes(a, b):
    if a is None or b is None:
        return None
    return int(minute_of(b) - minute_of(a))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.integers(-(2**33), 2**33).map(float)), min_size=1, max_size=40))
def test_whole_number_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.select(whole_number("x").alias("v")).collect()]
    assert got == [python_whole(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TIMES, st.one_of(st.none(), TIMES)), min_size=1, max_size=40))
def test_duration_matches_floor_minutes(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()]
    assert got == [python_minutes(a, b) for a, b in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=30))
def test_surrogate_key_equal_exactly_when_values_equal(spark, pairs):
    df = spark.createDataFrame(pairs, "a int, b int")
    keys = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    for i in range(len(pairs)):
        for j in range(len(pairs)):
            assert (keys[i] == keys[j]) == (pairs[i] == pairs[j])


def test_mart_totals_equal_fact_totals(spark):
    root = os.path.join(data_dir(), "sf0.001")
    fact = star.StarSchema(spark, root).fact()
    rows = analytics.reconcile_mart_with_fact(fact, star.monthly_zone_revenue(fact))
    assert rows.count() > 0
    assert rows.where(~F.col("matches")).count() == 0


WINDOW_TIMES = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2020, 7, 30), max_value=dt.datetime(2020, 9, 2)).map(lambda t: t.replace(microsecond=0)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(WINDOW_TIMES, max_size=25), st.lists(WINDOW_TIMES, max_size=10))
def test_window_replacement_keeps_outside_rows_and_adds_the_batch(spark, target_times, batch_times):
    from tripyard.plans.interval import replace_window_rows

    start, end = dt.datetime(2020, 8, 1), dt.datetime(2020, 9, 1)
    target = spark.createDataFrame([(t, i) for i, t in enumerate(target_times)], "ts timestamp_ntz, v int")
    batch = spark.createDataFrame([(t, 100 + i) for i, t in enumerate(batch_times)], "ts timestamp_ntz, v int")
    got = sorted(r.v for r in replace_window_rows(target, batch, "ts", "2020-08-01", "2020-09-01").collect())
    kept = [i for i, t in enumerate(target_times) if t is None or not (start <= t < end)]
    assert got == sorted(kept + [100 + i for i in range(len(batch_times))])
