"""Forecast of daily cab pickups per zone.

Single zones see too few trips a day to be forecast from their own recent days
alone. The forecast therefore splits demand into parts that many trips tell
about: how busy a service is now, which share of it a zone takes in the long
run, and how busy each day of the week is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import fill_default, to_day
from tripyard.functions.windows import in_window
from tripyard.plans import star
from tripyard.plans.star import StarSchema
from tripyard.sinks.tables import materialize

# Days that tell how busy a service and a zone are now.
RECENT_DAYS = 28

# Weight, in days of observation, of the zone's long-run share beside its recent days.
SHARE_DAYS = 84

# Trips that a weekday's factor is drawn towards 1 by, so that a thin service keeps to its mean.
WEEKDAY_TRIPS = 200


def daily_pickups(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trips per service, pickup location and day with a pickup in ``[start, end)``."""
    return (
        trips.where(in_window("pickup_datetime", start, end))
        .groupBy("service_type", "pickup_location_id", to_day("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def weekday_factors(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per service and weekday, its mean daily trips in the last whole weeks over those of any day."""
    weeks = min((end - start).days // 7, 52)
    recent = history.where(F.col("pickup_date") >= F.lit(end - dt.timedelta(weeks=weeks)))
    by_day = recent.groupBy("service_type", F.weekday("pickup_date").alias("weekday")).agg(F.sum("pickups").alias("n"))
    by_service = by_day.groupBy("service_type").agg((F.sum("n") / 7).alias("mean"))
    factor = (F.col("n") + WEEKDAY_TRIPS) / (F.col("mean") + WEEKDAY_TRIPS)
    return by_day.join(by_service, "service_type").select("service_type", "weekday", factor.alias("factor"))


def forecast_daily_pickups(history: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """Expected pickups on each of the ``days`` from ``end`` on, per service and location of ``history``.

    ``history`` holds daily pickups of ``[start, end)``; days without trips may
    be missing. A location's level is the mean of its recent days and of what
    its long-run share of the service's recent trips would give, weighted by
    the days of observation that each stands for.
    """
    recent = F.when(F.col("pickup_date") >= F.lit(end - dt.timedelta(days=RECENT_DAYS)), F.col("pickups")).otherwise(0)
    zones = history.groupBy("service_type", "pickup_location_id").agg(
        F.sum("pickups").alias("all"), F.sum(recent).alias("recent")
    )
    services = zones.groupBy("service_type").agg(F.sum("all").alias("service_all"), F.sum("recent").alias("service_recent"))
    by_share = F.col("service_recent") / RECENT_DAYS * F.col("all") / F.col("service_all")
    level = (F.col("recent") + SHARE_DAYS * by_share) / (RECENT_DAYS + SHARE_DAYS)
    ahead = F.sequence(F.lit(end), F.lit(end + dt.timedelta(days=days - 1)))
    return (
        zones.join(services, "service_type")
        .select("service_type", "pickup_location_id", level.alias("level"), F.explode(ahead).alias("pickup_date"))
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(weekday_factors(history, start, end), ["service_type", "weekday"], "left")
        .select(
            "service_type",
            "pickup_location_id",
            "pickup_date",
            (F.col("level") * fill_default("factor", 1.0)).alias("predicted_pickups"),
        )
    )


def forecast_beside_actual(trips: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """The forecast from the trips of ``[start, end)``, beside the pickups that followed."""
    last = end + dt.timedelta(days=days)
    counted = materialize(trips.sparkSession, daily_pickups(trips, start, last), "daily-pickups")
    actual = counted.where(F.col("pickup_date") >= F.lit(end)).withColumnRenamed("pickups", "actual_pickups")
    expected = forecast_daily_pickups(counted.where(F.col("pickup_date") < F.lit(end)), start, end, days)
    keys = ["service_type", "pickup_location_id", "pickup_date"]
    return expected.join(actual, keys, "left").select(
        *keys, "predicted_pickups", fill_default("actual_pickups", 0).alias("actual_pickups")
    )


def forecast_daily_pickups_job(spark: SparkSession, root: str) -> DataFrame:
    """December 2020 by service, zone and day, forecast from January 2019 to November 2020."""
    # A trip is one value of the trip key, so counting trips needs no other column.
    trips = StarSchema(spark, root).unioned().select(*star.TRIP_KEY).distinct()
    return forecast_beside_actual(trips, dt.date(2019, 1, 1), dt.date(2020, 12, 1), 31)
