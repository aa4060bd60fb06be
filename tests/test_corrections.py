"""Corrections of published tables: repeated runs change nothing, faults stop a run, small cases by hand."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tripyard.operators.quality import QualityError
from tripyard.plans import accounts, corrections, fact_loads, forecast, loads, star
from tripyard.plans.star import StarSchema
from tripyard.schemas import YELLOW_RAW
from tripyard.session import fresh_path


@pytest.fixture(scope="module")
def schema_of(spark, sf_small):
    return StarSchema(spark, sf_small)


@pytest.fixture(scope="module")
def stored_fact(spark, schema_of):
    """The fact of the small tables, stored once for the module."""
    table = fact_loads.FactTable(spark, fresh_path(spark, "fct_trips"))
    table.full_refresh(schema_of.fact())
    return table.read()


def same(a, b) -> bool:
    return sorted(map(str, spark_rows(a))) == sorted(map(str, spark_rows(b)))


def test_a_second_restatement_run_changes_neither_fact_nor_mart(spark, schema_of, stored_fact):
    w = schema_of.w
    fact, mart = corrections.published_tables(spark, stored_fact)
    batch = fact_loads.restatement_fact_batch(w.restatements, w.payment_codes, w.zones)
    first = corrections.refresh_revenue(fact, mart, batch)
    merged, revenue = fact.read().collect(), spark_rows(mart.read())
    assert first.agg(F.sum("total_monthly_trips")).first()[0] == len(merged)
    assert first.where(F.col("total_monthly_trips") < F.col("previous_trips")).isEmpty()
    corrections.refresh_revenue(fact, mart, batch)
    assert fact.read().count() == len(merged)
    assert sorted(map(str, spark_rows(mart.read()))) == sorted(map(str, revenue))


def test_withdrawing_a_file_corrects_all_tables_and_can_be_repeated(spark, schema_of, stored_fact):
    w, name = schema_of.w, "yellow_tripdata_2019-05.csv.gz"
    yellow, green = (corrections.RawTrips(spark, fresh_path(spark, feed)) for feed in ("yellow", "green"))
    yellow.load(w.yellow)
    green.load(w.green)
    fact, mart = corrections.published_tables(spark, stored_fact)

    def withdraw(file):
        corrections.withdraw_file(file, yellow, green, fact, mart, w.payment_codes, w.zones)
        return fact.read()

    left = w.yellow.where(F.col("filename") != name)
    unioned = star.union_services(schema_of.staged_green(), star.stage_yellow(left))
    expected = star.fact_trips(star.clean_trips(unioned, w.payment_codes), w.zones)
    assert same(withdraw(name).select(*star.FACT_COLUMNS), expected)
    assert yellow.read().count() == left.count() < w.yellow.count()
    assert same(mart.read(), star.monthly_zone_revenue(expected).select(*mart.read().columns))
    assert same(withdraw(name).select(*star.FACT_COLUMNS), expected)
    assert same(withdraw("yellow_tripdata_1999-01.csv.gz").select(*star.FACT_COLUMNS), expected)


def test_lost_trips_come_back_once_and_loaded_trips_stay(spark, stored_fact):
    table = fact_loads.FactTable(spark, fresh_path(spark, "fct_trips"))
    changed = stored_fact.where(F.col("pickup_datetime") < "2019-06-01").withColumn("total_amount", F.lit(-1).cast("decimal(18,3)"))
    table.full_refresh(changed)
    table.insert_missing(stored_fact)
    table.insert_missing(stored_fact)
    assert table.read().count() == stored_fact.count()
    assert table.read().where(F.col("total_amount") == -1).count() >= changed.count()


def test_published_and_quarantined_trips_are_the_whole_fact(spark, schema_of, stored_fact):
    published = fact_loads.FactTable(spark, fresh_path(spark, "fct_trips"))
    quarantine = fresh_path(spark, "quarantine")
    one = stored_fact.limit(1).withColumns(
        {
            "trip_id": F.lit("faulty"),
            "service_type": F.lit("Blue"),
            "vendor_id": F.lit(None).cast("int"),
            "dropoff_location_id": F.lit(9999),
            "pickup_location_id": F.lit(None).cast("int"),
            "total_amount": F.lit(0).cast("decimal(18,3)"),
        }
    )
    fact = stored_fact.unionByName(one)
    corrections.publish_checked(fact, schema_of.w.zones, published, quarantine)
    failed = spark.read.parquet(quarantine)
    reasons = failed.where("trip_id = 'faulty'").first().failed_columns
    assert reasons == "dropoff_location_id,service_type,vendor_id"
    assert same(published.read().unionByName(failed.drop("failed_columns")), fact)


def test_nothing_is_published_if_a_trip_id_repeats(spark, schema_of, stored_fact):
    published = fact_loads.FactTable(spark, fresh_path(spark, "fct_trips"))
    twice = stored_fact.limit(1)
    twice = twice.unionByName(twice)
    with pytest.raises(QualityError):
        corrections.publish_checked(twice, schema_of.w.zones, published, fresh_path(spark, "quarantine"))
    assert published.high_water_mark() is None


def test_the_same_restatements_add_no_second_versions(spark, schema_of):
    history = corrections.TripHistory(spark, fresh_path(spark, "versions"))
    history.start(star.one_row_per_trip(schema_of.unioned()))
    half = schema_of.w.restatements.where(F.col("restatement_id") % 2 == 0)
    history.add(half)
    history.add(schema_of.w.restatements)
    once = spark_rows(history.read())
    history.add(schema_of.w.restatements)
    assert sorted(map(str, spark_rows(history.read()))) == sorted(map(str, once))
    assert history.read().where("is_current").count() == history.read().select(*star.TRIP_KEY).distinct().count()


def test_thin_days_form_windows_across_months(spark):
    counts = {"2020-01-29": 20, "2020-01-30": 20, "2020-01-31": 1, "2020-02-02": 1, "2020-02-03": 20, "2020-02-04": 2, "2020-02-05": 0}
    rows = [("yellow", dt.datetime.fromisoformat(day)) for day, n in counts.items() for _ in range(n)]
    rows += [("green", dt.datetime(2020, 1, 29 + i)) for i in range(3)]
    trips = spark.createDataFrame(rows, "service string, pickup_datetime timestamp_ntz")
    files = spark.createDataFrame([("yellow", dt.date(2020, 1, 1)), ("green", dt.date(2020, 2, 1))], "service string, file_month date")
    got = accounts.find_backfill_windows(trips, files, "2020-01-28", "2020-02-03", part=2).where("service = 'yellow'")
    # Median of 0, 20, 20, 1, 0, 1, 20 is 1: only days without trips lie below half of it.
    assert sorted(spark_rows(got)) == [
        ("yellow", "2020-01-28", "2020-01-29", 1, 0, 0),
        ("yellow", "2020-02-01", "2020-02-02", 1, 0, 1),
    ]
    got = accounts.find_backfill_windows(trips, files, "2020-01-29", "2020-02-03", part=10).where("service = 'yellow'")
    # Median of 20, 20, 1, 0, 1, 20 is 10.5: days with 1 or no trip are thin.
    assert spark_rows(got) == [("yellow", "2020-01-31", "2020-02-03", 3, 2, 1)]


def test_later_trips_do_not_change_the_forecast_and_it_beats_the_recent_mean(spark, sf_mid):
    start, end = dt.date(2019, 1, 1), dt.date(2020, 12, 1)
    trips = StarSchema(spark, sf_mid).unioned().select(*star.TRIP_KEY).distinct()
    got = forecast.forecast_beside_actual(trips, start, end, 31).toPandas()
    before = trips.where(F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz"))
    alone = forecast.forecast_beside_actual(before, start, end, 31).toPandas()
    keys = ["service_type", "pickup_location_id", "pickup_date"]
    both = got.merge(alone, on=keys)
    assert len(both) == len(got) == len(alone)
    assert (both.predicted_pickups_x - both.predicted_pickups_y).abs().max() < 1e-9
    assert (got.predicted_pickups >= 0).all() and alone.actual_pickups.sum() == 0
    recent = before.where(F.col("pickup_datetime") >= F.lit(end - dt.timedelta(days=28)).cast("timestamp_ntz"))
    flat = recent.groupBy(*keys[:2]).agg((F.count(F.lit(1)) / 28).alias("flat")).toPandas()
    got = got.merge(flat, on=keys[:2], how="left").fillna({"flat": 0})
    assert ((got.predicted_pickups - got.actual_pickups) ** 2).sum() <= ((got.flat - got.actual_pickups) ** 2).sum()


def write_month(folder, name: str, **values) -> None:
    header = [f.name for f in YELLOW_RAW.fields]
    lines = [",".join(header)] + ([",".join(str(values.get(c, "")) for c in header)] if values else [])
    with gzip.open(folder / name, "wt") as out:
        out.write("\n".join(lines) + "\n")


def test_csv_months_load_whole_numbers_exactly_and_stop_on_fractions(spark, tmp_path):
    big = 2**53 + 1
    times = {"tpep_pickup_datetime": "2020-01-01 10:00:00", "filename": "x"}
    write_month(tmp_path, "a.csv.gz", VendorID=f"{big}.0", PULocationID="7", **times)
    write_month(tmp_path, "b.csv.gz", VendorID=big, PULocationID="7.0", **times)
    write_month(tmp_path, "c.csv.gz")
    path = fresh_path(spark, "yellow")
    for _ in range(2):
        loads.load_csv_months(spark, str(tmp_path), "*.csv.gz", YELLOW_RAW, path)
        rows = spark.read.parquet(path).collect()
        assert len(rows) == 2 and rows[0] == rows[1] and rows[0].VendorID == big and rows[0].PULocationID == 7
    write_month(tmp_path, "d.csv.gz", VendorID="1.5", **times)
    with pytest.raises(Exception, match="1.5"):
        loads.load_csv_months(spark, str(tmp_path), "*.csv.gz", YELLOW_RAW, path)
