"""Loading jobs: typed raw tables, lookups, month reloads, partitioned layouts, ordinals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import file_month, to_day, whole_number
from tripyard.functions.windows import in_window
from tripyard.operators.quality import TableChecks, enforce, evaluate
from tripyard.schemas import GREEN_RAW, YELLOW_RAW
from tripyard.session import fresh_path
from tripyard.sinks.tables import empty_partition, overwrite_partitions, write_clustered
from tripyard.sources.files import list_files, read_csv_typed, with_row_ordinal
from tripyard.sources.tables import TripWarehouse, conform

# Rows per written file when a load appends in batches.
BATCH_ROWS = 100_000


def green_cast(c, dtype):
    """Cast for green feeds: float-coded integer columns convert only when whole."""
    return whole_number(c, "bigint") if dtype.simpleString() == "bigint" else c.cast(dtype)


def load_replace(df: DataFrame, path: str, batch_rows: int = BATCH_ROWS) -> str:
    """Replace the table at ``path`` with an empty one of ``df``'s schema, then append ``df``.

    Each task appends its share in files of at most ``batch_rows`` rows. A
    rerun starts from the empty table again, so it never doubles the rows.
    """
    df.limit(0).write.mode("overwrite").parquet(path)
    df.write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(path)
    return path


def load_csv_months(spark: SparkSession, folder: str, pattern: str, schema: T.StructType, path: str) -> str:
    """Replace the table at ``path`` with the rows of the monthly CSV files in ``folder`` that match ``pattern``.

    Columns are matched by name, whole numbers may be written as ``1.0``,
    empty text becomes NULL, and a value that doesn't fit its declared type
    stops the load. A file with only a header adds nothing.
    """
    rows = read_csv_typed(spark, list_files(spark, folder, pattern), schema)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return load_replace(rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}), path)


def ingest_yellow_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows loaded with the declared schema, matched by column name."""
    path = fresh_path(spark, "yellow_tripdata")
    load_replace(conform(TripWarehouse(spark, root).yellow, YELLOW_RAW), path)
    return spark.read.parquet(path)


def ingest_green_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Green rows loaded with float-coded codes brought to whole-number bigint."""
    path = fresh_path(spark, "green_tripdata")
    load_replace(conform(TripWarehouse(spark, root).green, GREEN_RAW, green_cast), path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Lookups
# --------------------------------------------------------------------------


def load_lookups(spark: SparkSession, w: TripWarehouse, home: str) -> dict[str, DataFrame]:
    """Write the zone and both payment lookups as tables and enforce their key checks."""
    out = {}
    for name, df in (("zones", w.zones), ("payment_codes", w.payment_codes), ("payment_names", w.payment_names)):
        df.write.mode("overwrite").parquet(f"{home}/{name}")
        out[name] = spark.read.parquet(f"{home}/{name}")
    enforce(
        evaluate(
            [
                TableChecks("zones", out["zones"], not_null=["locationid"], unique=["locationid"]),
                TableChecks("payment_codes", out["payment_codes"], not_null=["payment_type"], unique=["payment_type"]),
                TableChecks(
                    "payment_names",
                    out["payment_names"],
                    not_null=["payment_type_id", "payment_type_name"],
                    unique=["payment_type_id"],
                ),
            ]
        )
    )
    return out


def load_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """The three loaded lookups as ``lookup, code, label`` rows."""
    t = load_lookups(spark, TripWarehouse(spark, root), fresh_path(spark, "lookups"))
    return (
        t["zones"].select(F.lit("zones").alias("lookup"), F.col("locationid").cast("bigint").alias("code"), F.col("zone").alias("label"))
        .unionByName(t["payment_codes"].select(F.lit("payment_codes").alias("lookup"), F.col("payment_type").cast("bigint").alias("code"), F.col("description").alias("label")))
        .unionByName(t["payment_names"].select(F.lit("payment_names").alias("lookup"), F.col("payment_type_id").cast("bigint").alias("code"), F.col("payment_type_name").alias("label")))
    )


# --------------------------------------------------------------------------
# Month reloads
# --------------------------------------------------------------------------

MONTH_COLUMNS = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]


def month_rows(w: TripWarehouse, service: str = "", month: str = "") -> DataFrame:
    """Yellow and green rows tagged with ``service`` and the ``file_month`` named in their file.

    With ``service`` and ``month`` (its first day) only the rows of that file;
    its name reaches the scan as a filter.
    """
    y = w.yellow.select(
        F.lit("yellow").alias("service"),
        file_month("filename").alias("file_month"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "total_amount",
    )
    g = w.green.select(
        F.lit("green").alias("service"),
        file_month("filename").alias("file_month"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        "total_amount",
    )
    if not service:
        return y.unionByName(g)
    return {"yellow": y, "green": g}[service].where(F.col("filename").startswith(f"{service}_tripdata_{month[:7]}"))


def load_months(rows: DataFrame, path: str) -> None:
    """Load service-months in one write; each (service, file_month) present replaces its partition."""
    overwrite_partitions(rows.select(*MONTH_COLUMNS, "service", "file_month"), path, ["service", "file_month"])


def load_month_replace(w: TripWarehouse, path: str, service: str, month: str) -> None:
    """Truncate and refill one service-month partition; rerunning the same month is idempotent."""
    spark, one = w.spark, month_rows(w, service, month)
    load_months(one, path)
    if one.limit(1).count() == 0:
        schema = spark.read.parquet(path).schema
        empty_partition(spark, f"{path}/service={service}", schema, "file_month", month)


def load_month_replace_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every service-month, then reload yellow 2020-03 and green 2019-11."""
    w = TripWarehouse(spark, root)
    path = fresh_path(spark, "trips_by_month")
    load_months(month_rows(w), path)
    load_month_replace(w, path, "yellow", "2020-03-01")
    load_month_replace(w, path, "green", "2019-11-01")
    return spark.read.parquet(path).select("service", "file_month", *MONTH_COLUMNS)


# --------------------------------------------------------------------------
# Dropoff-date layout
# --------------------------------------------------------------------------


def partition_by_dropoff_date(yellow: DataFrame, path: str) -> str:
    """Rewrite yellow trips partitioned by dropoff date and sorted by vendor in each file."""
    return write_clustered(
        yellow.withColumn("dropoff_date", to_day("tpep_dropoff_datetime")), path, "dropoff_date", ["VendorID"]
    )


def distinct_vendors(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct vendors (NULL included) with a dropoff in ``[start, end)``.

    On the date-partitioned table the same window is also stated on the
    partition column, so only the window's partitions are listed and read.
    """
    cond = in_window("tpep_dropoff_datetime", start, end)
    if "dropoff_date" in trips.columns:
        d = F.col("dropoff_date")
        last_day = (F.lit(end).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
        cond = cond & (d >= F.lit(start).cast("timestamp_ntz").cast("date")) & (d <= last_day)
    return trips.where(cond).select("VendorID").distinct()


def partition_by_dropoff_date_job(spark: SparkSession, root: str) -> DataFrame:
    path = partition_by_dropoff_date(TripWarehouse(spark, root).yellow, fresh_path(spark, "yellow_partitioned"))
    return spark.read.parquet(path).select(*YELLOW_RAW.fieldNames(), "dropoff_date")


def distinct_vendors_dropoff_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendors with a dropoff from 2020-03-01 to 2020-03-15, read from the partitioned table."""
    path = partition_by_dropoff_date(TripWarehouse(spark, root).yellow, fresh_path(spark, "yellow_partitioned"))
    return distinct_vendors(spark.read.parquet(path), "2020-03-01", "2020-03-16")


def number_loaded_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow row with its zero-based ordinal in stored order."""
    return with_row_ordinal(TripWarehouse(spark, root).yellow)


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

INGEST_YELLOW_TRIPS_SQL = """
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, filename
from yellow_trips
"""


def _whole_bigint_sql(c: str) -> str:
    return f"case when {c} % 1 = 0 and {c} >= -9223372036854775808 and {c} < 9223372036854775808 then cast({c} as bigint) end as {c}"


INGEST_GREEN_TRIPS_SQL = f"""
select VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, {_whole_bigint_sql('RatecodeID')},
       PULocationID, DOLocationID, {_whole_bigint_sql('passenger_count')}, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       {_whole_bigint_sql('payment_type')}, {_whole_bigint_sql('trip_type')}, congestion_surcharge, filename
from green_trips
"""

LOAD_LOOKUPS_SQL = """
select 'zones' as lookup, locationid as code, zone as label from zones
union all select 'payment_codes', payment_type, description from payment_codes
union all select 'payment_names', payment_type_id, payment_type_name from payment_names
"""

LOAD_MONTH_REPLACE_SQL = """
select 'yellow' as service, cast(regexp_extract(filename, '_tripdata_(\\d{4}-\\d{2})', 1) || '-01' as date) as file_month,
       tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime,
       PULocationID, DOLocationID, total_amount
from yellow_trips
union all
select 'green', cast(regexp_extract(filename, '_tripdata_(\\d{4}-\\d{2})', 1) || '-01' as date),
       lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
from green_trips
"""

PARTITION_BY_DROPOFF_DATE_SQL = """
select *, cast(tpep_dropoff_datetime as date) as dropoff_date from yellow_trips
"""

DISTINCT_VENDORS_DROPOFF_WINDOW_SQL = """
select distinct VendorID from yellow_trips
where tpep_dropoff_datetime >= timestamp '2020-03-01' and tpep_dropoff_datetime < timestamp '2020-03-16'
"""
