"""Reports over a few rows whose results can be read off; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripyard.plans import analytics, audits, star

T, D = dt.datetime, dt.date


def test_balance_counts_both_ends_and_sums_to_trips_without_dropoff(spark):
    kinds = "service_type string, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    fact = spark.createDataFrame(
        [
            ("Yellow", 1, 2, T(2020, 1, 31, 23), T(2020, 2, 1)),
            ("Yellow", 1, 1, T(2020, 1, 5), T(2020, 1, 5, 1)),
            ("Yellow", 2, 1, T(2020, 2, 7), None),
            ("Green", 1, None, T(2020, 1, 5), T(2020, 1, 6)),
        ],
        kinds,
    )
    rows = analytics.zone_balance(fact).select("service_type", "location_id", "trip_month", "pickups", "dropoffs", "net_pickups").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(
        map(
            str,
            [
                ("Yellow", 1, D(2020, 1, 1), 2, 1, 1),
                ("Yellow", 2, D(2020, 2, 1), 1, 1, 0),
                ("Green", 1, D(2020, 1, 1), 1, 0, 1),
                ("Green", None, D(2020, 1, 1), 0, 1, -1),
            ],
        )
    )


def test_revenue_change_needs_the_month_before(spark):
    kinds = "service_type string, revenue_month date, revenue_monthly_total_amount decimal(28,3), total_monthly_trips long"
    months = [(1, 10, 2), (1, 5, 1), (2, 12, 3), (4, 20, 4)]
    mart = spark.createDataFrame([("Green", D(2020, m, 1), Decimal(x), n) for m, x, n in months], kinds)
    got = {r.revenue_month.month: (r.revenue, r.trips, r.change_from_previous_month) for r in analytics.monthly_revenue_change(mart).collect()}
    assert got == {1: (15, 3, None), 2: (12, 3, -3), 4: (20, 4, None)}


def test_demand_keeps_trips_without_a_location(spark):
    times = "pickup_datetime timestamp_ntz, pickup_location_id int"
    cabs = spark.createDataFrame([("Yellow", T(2020, 1, 1, 5), 7), ("Green", T(2020, 1, 1, 6), 7)], "service_type string, " + times)
    hired = spark.createDataFrame([(T(2020, 1, 1, 23), 7, 1), (T(2020, 1, 1), 7, None), (T(2020, 1, 2), None, 1)], times + ", sr_flag int")
    zones = spark.createDataFrame([(7, "B", "Z")], "locationid long, borough string, zone string")
    got = {tuple(r) for r in audits.zone_demand_by_service(cabs, hired, zones).collect()}
    assert got == {(D(2020, 1, 1), 7, "B", "Z", 1, 1, 2, 0.5), (D(2020, 1, 2), None, None, None, 0, 0, 1, 1.0)}
    daily = {tuple(r) for r in audits.fhv_daily_zone_demand(hired).collect()}
    assert daily == {(D(2020, 1, 1), 7, 2, 1, 0.5), (D(2020, 1, 2), None, 1, 1, 1.0)}


def test_restated_keys_are_listed_with_their_spread(spark):
    names = (
        "VendorID long, RatecodeID long, PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz,"
        " dropoff_datetime timestamp_ntz, passenger_count long, trip_distance double, fare_amount double, extra double,"
        " mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double,"
        " payment_type long, service_type string, airport_fee double, restatement_id long, received_at timestamp_ntz"
    )

    def row(service, place, total, number):
        amounts = [1.0] * 7 + [total]
        return (1, 1, place, 2, T(2020, 12, 30), T(2020, 12, 31), 1, *amounts, 1, service, None, number, T(2021, 1, number))

    sent = spark.createDataFrame([row("Yellow", 5, 10.0, 1), row("yellow", 5, 12.5, 3), row("Green", 5, 9.0, 2)], names)
    (got,) = analytics.restatement_versions(sent).collect()
    assert (got.service_type, got.versions, got.distinct_totals, got.total_spread) == ("Yellow", 2, 2, Decimal("2.5"))
    assert (got.first_received_at, got.last_received_at) == (T(2021, 1, 1), T(2021, 1, 3))


def test_hired_trips_keep_every_row(spark):
    kinds = (
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,"
        " pickup_location_id int, dropoff_location_id int, sr_flag int, affiliated_base_number string"
    )
    trip = ("B1", T(2020, 1, 1, 10, 0, 50), T(2020, 1, 1, 10, 1, 10), 7, 999, None, None)
    hired = spark.createDataFrame([trip, trip], kinds)
    zones = spark.createDataFrame([(7, "B", "Z", "S")], "locationid long, borough string, zone string, service_zone string")
    rows = star.fhv_trip_zones(hired, zones).collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.trip_duration_minutes) for r in rows] == [("Z", None, 1)] * 2
