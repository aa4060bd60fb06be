"""Session settings and the shared work folder for written tables.

Jobs that write tables (staged windows, merged facts, partitioned copies)
put them under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting names shared storage every executor can reach, so a table
written by one stage survives the loss of the executor that wrote it. It has
to be set when the session is built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session options the jobs are tuned for. Every computation on trip times is
# zone-free already; pinning the session zone to UTC keeps the display of
# any zone-aware value stable across machines.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A strict cast has to fail on a value that doesn't fit, not give NULL.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs assume (UTC zone, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the one that ``spark.checkpoint.dir`` names."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share when building the session")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one run's table."""
    return f"{work_root(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"


def in_parallel(*jobs):
    """Run independent job functions at once and return their results in order.

    Each function submits its own Spark jobs from a separate driver thread,
    so small stages of one job overlap with the stages of the others instead
    of leaving executors idle. The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
