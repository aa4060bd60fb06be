"""Structured Streaming versions of the loads: file ingest, daily report, dedup, merges.

Each stream reads files as they land in a folder, with a declared schema,
and keeps its progress in a checkpoint folder. Runs use the
``availableNow`` trigger: a run consumes what has landed and stops, and
the next run resumes from the checkpoint, so a stop never loses or
repeats input.

Micro-batches that update tables (the report, the restatement merge) go
through ``foreachBatch`` and rewrite only the day or month partitions
their rows reach. Rewriting a partition from its stored rows plus the
batch is idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import to_day
from tripyard.operators.dedup import keep_first
from tripyard.operators.lookups import bounded_broadcast
from tripyard.plans import fact_loads, interval
from tripyard.schemas import INTERVAL_STAGED
from tripyard.sinks.tables import materialize, overwrite_partitions, table_exists

# Keyed state of streaming deduplication lives in RocksDB, off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_files(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` run to consume what has landed, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_files(spark: SparkSession, landing: str, table: str, checkpoint: str, schema: T.StructType) -> None:
    """Append newly landed files to the raw table at ``table``, exactly once.

    The file sink records committed files in the table's own log, so a
    restarted run neither loses a file nor appends one twice.
    """
    q = (
        landed_files(spark, landing, schema)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    run_until_caught_up(q)


# --------------------------------------------------------------------------
# Daily report maintained from streaming interval rows
# --------------------------------------------------------------------------


class StreamingReport:
    """Staged interval rows and their daily report, kept current batch by batch.

    Each micro-batch's rows are restricted to the window, named and merged
    into the staged day partitions they reach: the stored rows of those days
    plus the batch are deduplicated again with the same choice rule as a full
    restage, so the result never depends on arrival order and a late row is
    never dropped. The report's days are then recomputed from those staged
    days.
    """

    def __init__(self, spark: SparkSession, payment_names: DataFrame, start, end, staged_path: str, report_path: str):
        self.spark = spark
        self.names = payment_names
        self.start, self.end = start, end
        self.staged_path, self.report_path = staged_path, report_path

    def _staged_days(self, days: list) -> DataFrame:
        """Staged rows of the given days; as literals these keep other partitions from being read."""
        return self.spark.read.parquet(self.staged_path).where(F.col("pickup_date").isin(days))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        staged_new = interval.stage_interval(batch, self.names, self.start, self.end).withColumn(
            "pickup_date", to_day("pickup_datetime")
        )
        # Stored for the batch's two uses: its days, then the merge.
        self._merge_days(materialize(self.spark, staged_new, "stream-batch"))

    def _merge_days(self, staged_new: DataFrame) -> None:
        days = [r[0] for r in staged_new.select("pickup_date").distinct().collect()]  # one row per day in the batch
        if not days:
            return
        pool = staged_new
        if table_exists(self.spark, self.staged_path):
            pool = self._staged_days(days).select(*staged_new.columns).unionByName(staged_new)
        order = [F.col("taxi_type").asc_nulls_last(), F.col("payment_type_name").asc_nulls_last()]
        merged = keep_first(pool, interval.STAGED_KEY, order)
        overwrite_partitions(merged, self.staged_path, ["pickup_date"])
        report = interval.daily_report(self._staged_days(days).drop("pickup_date"), self.start, self.end)
        overwrite_partitions(report, self.report_path, ["trip_date"])

    def report(self) -> DataFrame:
        return self.spark.read.parquet(self.report_path).select(
            "trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare"
        )


def maintain_daily_report(
    spark: SparkSession, landing: str, schema: T.StructType, report: StreamingReport, checkpoint: str
) -> None:
    """Run the report stream over what has landed; resumable from ``checkpoint``."""
    q = (
        landed_files(spark, landing, schema)
        .writeStream.foreachBatch(report.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


# --------------------------------------------------------------------------
# Streaming deduplication
# --------------------------------------------------------------------------


def dedup_interval_rows(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    payment_names: DataFrame,
    start,
    end,
    table: str,
    checkpoint: str,
) -> None:
    """Emit each five-column trip key once, as rows stream in.

    Seen keys are kept as streaming state in the checkpoint, so a restart
    never emits a key again. No watermark is set: a late row is still
    compared with every earlier key instead of being dropped. The session's
    state store is set to RocksDB, which keeps that keyed state off the heap.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = landed_files(spark, landing, schema)
    kept = rows.where(
        (F.col("pickup_datetime") >= F.lit(str(start)).cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit(str(end)).cast("timestamp_ntz"))
        & (F.col("fare_amount") >= 0)
    )
    names = bounded_broadcast(
        payment_names.select(
            F.col("payment_type_id").alias("__pid"), F.col("payment_type_name").cast("string").alias("payment_type_name")
        )
    )
    named = kept.join(names, kept["payment_type"] == names["__pid"], "left")
    unique = named.dropDuplicates(interval.STAGED_KEY).select(*[f.name for f in INTERVAL_STAGED.fields])
    q = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    run_until_caught_up(q)


# --------------------------------------------------------------------------
# Streaming restatement merges
# --------------------------------------------------------------------------


def merge_restatement_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    fact: fact_loads.FactTable,
    payment_codes: DataFrame,
    zones: DataFrame,
    checkpoint: str,
) -> None:
    """Merge each arriving batch of restatements into the fact on ``trip_id``.

    Within a batch the latest restatement of a trip wins; across batches a
    later one replaces an earlier one. Only the pickup months a batch
    reaches are rewritten.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = fact_loads.restatement_fact_batch(batch, payment_codes, zones)
        fact.merge(rows)

    q = (
        landed_files(spark, landing, schema)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
