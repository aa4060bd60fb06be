"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector is cut into slices, and a slice's inner products with a query form
one list. First every task reports the rows that lead one of its local lists
with their exact scores; the k-th best of them is a safe cutoff, as k rows
reach it. A row whose total reaches the cutoff must reach an equal part of it
in at least one slice, so in the second phase only rows above that uniform
threshold in some list are collected. In the third their missing parts are
added, and what reaches the cutoff is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.storage import stored, table

# Queries that are sent to the executors at a time: at 1,000 components of 8 bytes, 64 MB.
QUERY_BLOCK = 8_000
SLICES = 4
# Products computed at a time, to bound a task's memory.
CELLS = 1_000_000
FOUND = "query_id long, vec_id long, score long"


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of every component; rows with a null or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    fit = F.coalesce(
        F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))), F.lit(False)
    )
    return vectors.where(fit & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("parts")
    )


def _blocks(batches: Iterator[pa.RecordBatch], width: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """ids and components of at most ``rows`` rows at a time; rows of another width can't be scored and are left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            lists = part.column(1)
            fit = np.diff(lists.offsets.to_numpy()) == width
            if fit.all():
                flat = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            else:
                flat = np.array([x for x, ok in zip(lists.to_pylist(), fit) if ok], np.int64).reshape(-1, width)
            if fit.any():
                yield ids[fit], flat


def _number_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """Doubles where every sum of products is a whole number below 2**53, else 64-bit integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    return np.float64 if most < 2**53 else np.int64


def _lists(queries: np.ndarray, rows: np.ndarray, slices: int) -> list[np.ndarray]:
    kind = _number_type(queries, rows)
    cuts = np.array_split(np.arange(queries.shape[1]), slices)
    return [queries[:, c].astype(kind) @ rows[:, c].astype(kind).T for c in cuts if len(c)]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each query: higher scores first, then smaller ids; an id counts once."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])][: len(query)]
    query, ids, score = query[new], ids[new], score[new]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def _search(block, k: int, slices: int, cutoff):
    """A task: without ``cutoff`` it reports the leaders of its local lists, else all rows that can reach the cutoff."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        least = None if cutoff is None else cutoff.value
        held = [np.empty(0, np.int64)] * 3
        for row_ids, rows in _blocks(batches, queries.shape[1], max(1, CELLS // max(1, len(ids)))):
            parts = _lists(queries, rows, slices)
            if least is None:
                n = min(k + 1, len(row_ids))
                at = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
                q = np.repeat(np.arange(len(ids)), at.shape[1])
                r = at.ravel()
            else:
                # Whole numbers: the largest part is at least the cutoff's equal share.
                share = least // len(parts)
                reach = parts[0] >= share[:, None]
                for p in parts[1:]:
                    reach |= p >= share[:, None]
                q, r = np.nonzero(reach)
            score = sum(p[q, r] for p in parts).astype(np.int64)
            fit = row_ids[r] != ids[q]
            if least is not None:
                fit &= score >= least[q]
            held = [np.concatenate(x) for x in zip(held, (q[fit], row_ids[r][fit], score[fit]))]
            held = list(_best(*held, k))
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]], pa.int64()), *map(pa.array, held[1:])], ["query_id", "vec_id", "score"])

    return run


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 5, slices: int = SLICES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best rows, all if there are fewer.

    Both frames hold ``vec_id`` and whole-number ``parts``. Ties go to the
    smaller vec_id; a query's own vec_id is no candidate, and rows that repeat
    a vec_id with the same score count once. Queries are sent to the executors
    in blocks of bounded size; every block is held against all rows. No
    queries or no rows give no result rows.
    """
    spark = rows.sparkSession
    context = spark.sparkContext
    total = queries.count()
    blocks = max(1, -(-total // QUERY_BLOCK))
    found = []
    for b in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).dropDuplicates(["vec_id"]).collect()
        by_width: dict[int, list] = {}
        for r in part:
            by_width.setdefault(len(r["parts"]), []).append(r)
        for width, same in sorted(by_width.items()):
            if not width:
                continue
            same.sort(key=lambda r: r["vec_id"])
            ids = np.array([r["vec_id"] for r in same], np.int64)
            block = context.broadcast((ids, np.array([r["parts"] for r in same], np.int64)))
            leaders = rows.mapInArrow(_search(block, k, slices, None), FOUND)
            place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            reached = (
                leaders.dropDuplicates(["query_id", "vec_id"]).withColumn("place", place).where(F.col("place") == k)
            )
            least = np.full(len(ids), np.iinfo(np.int64).min // 2, np.int64)
            for r in reached.select("query_id", "score").collect():
                least[np.searchsorted(ids, r["query_id"])] = r["score"]
            found.append(rows.mapInArrow(_search(block, k, slices, context.broadcast(least)), FOUND))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        every.dropDuplicates(["query_id", "vec_id", "score"])
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners of every 50th vector among all vectors."""
    rows = stored(whole_components(table(spark, folder, "embeddings")), "vectors")
    return exact_top_k(rows, rows.where(F.col("vec_id") % 50 == 0), 5)
