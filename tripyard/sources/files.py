"""Monthly trip files: an index of headers and footers, CSV reads, drifting Parquet reads, row ordinals.

Headers and footers are small and lie in separate files, so driver threads
read them side by side through the file system, without a Spark job for each.

Gzip CSV cannot be split, so each file is one task; converting them once to
Parquet lets later scans split, prune columns and skip row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.columns import whole_number
from tripyard.operators.lookups import bounded_broadcast
from tripyard.sinks.tables import materialize, write_unsorted
from tripyard.sources.tables import conform

# Files whose headers or footers are read at a time.
INDEX_THREADS = 32

# Reader options that keep CSV text as written: only an unquoted empty
# field is NULL, spaces are kept and quoted fields may span lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files in ``folder`` matching ``pattern``, in name order.

    Only names are listed (file-system metadata); no data is read.
    """
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(glob) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def base_name(path_col: Column) -> Column:
    """Last path segment of a file path column."""
    return F.element_at(F.split(path_col, "/"), -1)


def stem(name_col: Column) -> Column:
    """A file name up to its first dot (``x_2019-01.csv.gz`` gives ``x_2019-01``)."""
    return F.regexp_extract(name_col, r"^([^.]*)", 1)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Tag each row with the base name of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))


@dataclass(frozen=True)
class FileFooter:
    """What a Parquet file says of itself: its physical schema as text, and its number of rows."""

    path: str
    schema: str
    rows: int


def _of_each_file(read: Callable, paths: list[str]) -> list:
    def named(path: str):
        try:
            return read(path)
        except Exception as exc:
            raise OSError(f"cannot read monthly file {path}: {exc}") from exc

    with ThreadPoolExecutor(INDEX_THREADS) as pool:
        return list(pool.map(named, paths))


def parquet_footers(spark: SparkSession, paths: list[str]) -> list[FileFooter]:
    """The footers of Parquet files, in the order of ``paths``; one that can't be read is an error naming it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def read(path: str) -> FileFooter:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return FileFooter(path, reader.getFileMetaData().getSchema().toString(), reader.getRecordCount())
        finally:
            reader.close()

    return _of_each_file(read, paths)


def csv_headers(spark: SparkSession, paths: list[str]) -> list[str]:
    """The header line of each CSV file as written, compressed or not; empty for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(path: str) -> str:
        at = jvm.org.apache.hadoop.fs.Path(path)
        stream = at.getFileSystem(conf).open(at)
        try:
            codec = codecs.getCodec(at)
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            lines = jvm.java.io.BufferedReader(text)
            header = lines.readLine() or ""
            # A quoted name may hold line breaks.
            while header.count('"') % 2 and (more := lines.readLine()) is not None:
                header += "\n" + more
            return header
        finally:
            stream.close()

    return _of_each_file(read, paths)


def csv_cast(c: Column, dtype: T.DataType) -> Column:
    """Cast of a CSV field: whole numbers may be written as ``1.0``; what does not fit fails the job.

    Zeros after the point are cut from the text, so that integers which a
    double can't hold convert exactly.
    """
    name = dtype.simpleString()
    if name not in ("int", "bigint"):
        return c.cast(dtype)
    digits = F.regexp_replace(c, r"^([+-]?\d+)\.0*$", "$1")
    return F.coalesce(digits.try_cast(name), whole_number(c, name), c.cast(dtype))


def _csv_files(spark: SparkSession, paths: list[str] | str) -> list[str]:
    if not isinstance(paths, str):
        return list(paths)
    folder, _, pattern = paths.rpartition("/") if any(ch in paths for ch in "*?[") else (paths, "", "*")
    return list_files(spark, folder, pattern or "*")


def read_csv_typed(
    spark: SparkSession, paths: list[str] | str, schema: T.StructType, cast=csv_cast, file_col: str | None = None
) -> DataFrame:
    """Read CSV files as text, then match ``schema`` by column name and cast.

    Spark applies the first file's header to every file of a scan by
    position, so files are grouped by their own header line and each group
    is read as one scan; header names may come in any order and case. Every
    value is read as text first so that a declared type is applied by name,
    never by position. ``paths`` may be a folder or glob, or a list of files.
    ``file_col`` names a column for the base name of each row's file. Files
    with no line or only a header have no rows.
    """
    files = _csv_files(spark, paths)
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, csv_headers(spark, files)):
        if header:
            groups.setdefault(header, []).append(file)
    out = None
    for group in groups.values():
        part = conform(_csv_scan(spark, group, file_col), schema, cast, [file_col] if file_col else [])
        out = part if out is None else out.unionByName(part)
    if out is None:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(file_col, F.lit(None).cast("string")) if file_col else empty
    return out


def _csv_scan(spark: SparkSession, files: list[str], file_col: str | None) -> DataFrame:
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(files)
    return with_source_file(raw, file_col) if file_col else raw


def read_csv_inferred(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read CSV files with types inferred from the data (an extra pass over the files)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(paths)


def convert_csv_to_parquet(
    spark: SparkSession, source_folder: str, target_folder: str, schema: T.StructType, pattern: str = "*.csv*"
) -> DataFrame:
    """Convert every CSV file of a folder to ``<target>/<stem>.parquet``; keep the sources.

    One job: gzip and multi-line CSV files cannot be split, so each source is
    read by exactly one task, which writes its rows as one Parquet part
    under a scratch folder inside the target; no shuffle is needed. Each part
    is then renamed to its source's stem (a metadata operation) and the
    scratch folder removed; an existing file of that name is never replaced.
    A source without rows gives a file without rows.
    Returns the converted rows with ``file_name``, the
    base name of the Parquet file each row was read back from.
    """
    sources = list_files(spark, source_folder, pattern)
    rows = read_csv_typed(spark, sources, schema, file_col="__source")
    named = rows.withColumn("__target", F.concat(stem(F.col("__source")), F.lit(".parquet"))).drop("__source")
    scratch = f"{target_folder.rstrip('/')}/_converting-{uuid.uuid4().hex[:12]}"
    write_unsorted(spark)
    named.write.mode("overwrite").partitionBy("__target").parquet(scratch)

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(scratch)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = root.getFileSystem(conf)
    without_rows = {f"{source.rsplit('/', 1)[1].split('.')[0]}.parquet" for source in sources}
    for status in fs.listStatus(root):
        folder = status.getPath()
        if not folder.getName().startswith("__target="):
            continue
        target_name = folder.getName()[len("__target="):]
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"{target_name}: expected one Parquet part, found {len(parts)}")
        dest = jvm.org.apache.hadoop.fs.Path(f"{target_folder.rstrip('/')}/{target_name}")
        if fs.exists(dest):
            raise FileExistsError(f"{dest} already exists; convert into a new folder")
        fs.rename(parts[0], dest)
        without_rows.discard(target_name)
    if without_rows:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/empty")
        empty = next(s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{scratch}/empty")) if s.getPath().getName().startswith("part-"))
        for name in sorted(without_rows):
            dest = jvm.org.apache.hadoop.fs.Path(f"{target_folder.rstrip('/')}/{name}")
            if fs.exists(dest):
                raise FileExistsError(f"{dest} already exists; convert into a new folder")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, empty, fs, dest, False, conf)
    fs.delete(root, True)
    return spark.read.schema(schema).parquet(target_folder).withColumn("file_name", F.col("_metadata.file_name"))


def schema_groups(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Parquet files grouped by their physical schema, with that schema.

    Footers tell the groups, so Spark opens one file of each group only.
    """
    groups: dict[str, list[str]] = {}
    for footer in parquet_footers(spark, paths):
        groups.setdefault(footer.schema, []).append(footer.path)
    return [(spark.read.parquet(group[0]).schema, group) for group in groups.values()]


def read_drifting_parquet(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    cast: Callable[[Column, T.DataType], Column] | None = None,
) -> DataFrame:
    """Read Parquet files whose column types drift between files into one typed table.

    Files are grouped by physical schema; each group is one multi-file scan
    cast to ``schema`` by name, and the groups are unioned. Neither schema
    merging nor a single declared schema can read such files together.
    """
    out = None
    for sch, group in schema_groups(spark, paths):
        part = spark.read.schema(sch).parquet(*group)
        part = conform(part, schema) if cast is None else conform(part, schema, cast)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], schema)
    return out


def with_row_ordinal(df: DataFrame, name: str = "index") -> DataFrame:
    """Add a zero-based ordinal in stored order: files by name, rows in file order.

    Each row's position inside its Parquet file comes from the scan; a
    running sum over the per-file row counts (one row per file) gives each
    file's offset. The counts read no column, so tasks take them from the
    footers. No row moves to the driver or to a single task.
    """
    rows = df.select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    per_file = rows.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    indexed = rows.join(bounded_broadcast(materialize(df.sparkSession, offsets, "file-offsets")), "__file")
    return indexed.select((F.col("__offset") + F.col("__row")).cast("bigint").alias(name), *df.columns)
