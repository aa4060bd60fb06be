"""Writing tables: replace, append, replace chosen partitions, partitioned layouts.

Tables are Parquet folders on shared storage. Plain Parquet has no
row-level updates, so merges and window reloads rewrite whole partitions with
a dynamic partition overwrite: Spark writes the new files aside once and moves
them into place when the job commits, so the rows may come from the very
partitions they replace. That is single-writer and not atomic across
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import fresh_path

# Partitions that a task writes side by side; only the rows of further ones are sorted first.
OPEN_PARTITIONS = 8


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks write rows to the files of a few partitions as they come; a setting made before stays.

    Spark otherwise sorts a task's rows by partition, which holds all of them in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name)) <= 0:
        spark.conf.set(name, str(OPEN_PARTITIONS))


def table_writer(df: DataFrame, mode: str, partition_by: list[str] | None = None) -> DataFrameWriter:
    """A writer of Parquet tables; their ids are long hex texts, which zstd stores in half the bytes."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        write_unsorted(df.sparkSession)
        writer = writer.partitionBy(*partition_by)
    return writer


def laid_out(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows gathered by table partition before a write, with large partitions split over tasks.

    Without it every task writes a file into every partition it has rows of.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, gathered: bool = False) -> str:
    """Replace the table at ``path`` with ``df``; a rerun gives the same table.

    ``gathered`` says that each task of ``df`` has rows of few partitions already, so none is moved.
    """
    table_writer(df if gathered else laid_out(df, partition_by), "overwrite", partition_by).parquet(path)
    return path


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Add ``df``'s rows to the table at ``path``; existing rows stay."""
    table_writer(df, "append", partition_by).parquet(path)
    return path


def read_table_at(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a written table; ``merge_schema`` unions columns added by later writes."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` once under the work folder and return the stored copy.

    Later uses read the stored rows instead of recomputing the plan (Spark
    reuses a shuffle only between identical subplans), and the lineage of
    everything downstream starts at shared storage.
    """
    path = fresh_path(spark, label)
    table_writer(df, "overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (checked with the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def partition_folders(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """Folder names of the table's partitions, such as ``day=2020-01-31``, in order; only names are listed."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{partition_col}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getName() for f in found or [])


def read_partitions(
    spark: SparkSession, path: str, partition_col: str, kind: T.DataType, folders: list[str]
) -> DataFrame:
    """Rows of the named partitions, with columns that only some of their files have; no other file is opened.

    ``kind`` is the type of the partition column, which folder names don't tell.
    """
    paths = [f"{path.rstrip('/')}/{name}" for name in folders]
    merged = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*paths).schema
    fields = [T.StructField(f.name, kind) if f.name == partition_col else f for f in merged.fields]
    return spark.read.option("basePath", path).schema(T.StructType(fields)).parquet(*paths)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process made with ``fresh_path`` and no longer reads.

    Never pass a table path that came from an argument or a setting.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], gathered: bool = False) -> None:
    """Replace exactly the partitions that ``df`` has rows for; others stay.

    ``df`` may read the table at ``path`` itself. ``gathered`` is as in ``replace_table``.
    """
    rows = df if gathered else laid_out(df, partition_by)
    table_writer(rows, "overwrite", partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)


def empty_partition(spark: SparkSession, path: str, schema, partition_col: str, value: str) -> None:
    """Empty one partition of the table at ``path``.

    Writing a frame without rows in overwrite mode into the partition's folder
    leaves a single schema-only file, so the partition reads back empty.
    """
    data_schema = [f for f in schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], T.StructType(data_schema))
    empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def write_clustered(
    df: DataFrame, path: str, partition_col: str, cluster_by: list[str]
) -> str:
    """Replace a table partitioned by ``partition_col`` and sorted by ``cluster_by`` in each file.

    A rebalance on the partition column lets adaptive execution split a
    large partition value over several tasks and merge small ones, so no
    single task receives a whole heavy day.
    """
    laid_out = df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster_by)
    laid_out.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    return path
