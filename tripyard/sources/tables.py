"""Named Parquet tables under a root folder, and name-based schema matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the warehouse folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class TripWarehouse:
    """The raw trip feeds and lookups stored as Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    @property
    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    @property
    def restatements(self) -> DataFrame:
        return self.table("trip_restatements")

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @property
    def payment_codes(self) -> DataFrame:
        return self.table("payment_codes")

    @property
    def payment_names(self) -> DataFrame:
        return self.table("payment_names")

    @property
    def trip_files(self) -> DataFrame:
        return self.table("trip_files")


def column_by_name(df: DataFrame, name: str) -> str:
    """The column of ``df`` called ``name``, compared without regard to case."""
    wanted = name.lower()
    for existing in df.columns:
        if existing.lower() == wanted:
            return existing
    raise ValueError(f"column {name!r} not found among {df.columns}")


def conform(
    df: DataFrame, schema: T.StructType, cast=lambda c, t: c.cast(t), keep: list[str] | None = None
) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (any case) and cast them.

    Column order in the input does not matter. The cast is strict by
    default, so a value that does not fit the declared type fails the job.
    The columns of ``keep`` follow unchanged.
    """
    cols: list[Column] = []
    for field in schema.fields:
        src = F.col(f"`{column_by_name(df, field.name)}`")
        cols.append(cast(src, field.dataType).alias(field.name))
    return df.select(*cols, *(keep or []))


def register_external(spark: SparkSession, name: str, glob: str) -> DataFrame:
    """Present the Parquet files matching ``glob`` as the view ``name``; nothing is copied."""
    df = spark.read.parquet(glob)
    df.createOrReplaceTempView(name)
    return df


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a view; it stores nothing and is recomputed when read."""
    df.createOrReplaceTempView(name)
    return df


def select_rename(df: DataFrame, mapping: dict[str, str], columns: list[str]) -> DataFrame:
    """Rename columns by ``mapping`` (old to new), then keep ``columns`` in that order."""
    return df.withColumnsRenamed(mapping).select(*columns)


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Tag every row with a run parameter such as a service or a month."""
    return df.withColumn(name, F.lit(value))
