"""Tables of one run, stored on the cluster's shared folder, and small shared helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Narrow rows that may be broadcast after a check; more are joined by a shuffle.
SMALL_SIDE = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; every executor must reach it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, the shuffle files of a query go when it ends, not when its plan is garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the stored rows.

    What follows starts from the written table, so it is computed once, what was
    shuffled for it takes no more disk, and a lost executor costs no more than
    the stage that was running.
    """
    return _written(df, f"{shared_folder(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed when the block ends."""
    home = f"{shared_folder(spark)}/corpus/scratch-{uuid.uuid4().hex[:12]}"
    made = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        path = f"{home}/{len(made)}-{label}"
        made.append(path)
        return _written(df, path)

    try:
        yield keep
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(home)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def send_fewer_texts(spark: SparkSession, rows: int = 1_000) -> None:
    """Let at most ``rows`` rows go to a Python worker at a time in this session; a smaller setting stays.

    Whole texts are long, and both sides hold a batch in memory outside the heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
