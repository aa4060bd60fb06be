"""Export to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per INSERT batch sent by each task.
BATCH_ROWS = 100_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = BATCH_ROWS,
    writers: int | None = None,
) -> None:
    """Replace ``table`` with one derived from ``df``'s schema and insert every row.

    Each task opens its own connection and inserts its share in batches of
    ``batch_rows``; ``writers`` caps the number of concurrent connections so
    the database is not overrun. A rerun replaces the table again.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("overwrite")
        .option("batchsize", batch_rows)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc_ntz(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back, with timestamps as zone-less values."""
    return spark.read.option("preferTimestampNTZ", "true").jdbc(url, table, properties=properties or {})
