"""Exact k-means that scans only vectors whose nearest centroid can have changed.

Vectors are stored now and then with their nearest centroid and the distance
to the second nearest: their anchor. All vectors of a cluster lie in a sphere
around the anchored centroid. When another centroid moves, seen in the plane
through its old place, its new place and the sphere's centre, it comes closer
to a vector of the sphere by at most its way times the cosine of the smallest
angle between the way and a line from the old place into the sphere. That is
less than the whole way, and below zero where the centroid moves off. A vector
closer to its moved centroid than the bound loosened this way keeps its
cluster; only the others are held against every centroid.

A round reads the anchored table and returns sums, one row per cluster and
component, so nothing but an anchor is written and a lost task repeats one scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import scratch, stored, table

# Whole components stay below this size, so that squared distances fit 64 bits.
LARGEST = 2**27
# Distances computed at a time, to bound a task's memory.
CELLS = 1_000_000


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 1024) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of every component, as whole numbers.

    Left out are vectors of another width, with a null or non-finite
    component, or with one that reaches ``LARGEST`` once scaled.
    """
    x = F.col("embedding").cast("array<double>")
    # A NaN is greater than any number here, so it fails like an infinity.
    fit = F.forall(x, lambda v: F.coalesce(F.abs(v) * scale < LARGEST, F.lit(False)))
    return vectors.where((F.size(x) == width) & fit).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("parts")
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; those without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = vectors.orderBy(order.asc_nulls_last(), "parts").limit(k).collect()
    return np.array([r["parts"] for r in picked], np.int64)


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows and centres; doubles are used while they hold every term exactly."""
    most = max(np.abs(rows).max(initial=0), np.abs(centres).max(initial=0))
    kind = np.float64 if 4.0 * most * most * rows.shape[1] < 2**53 else np.int64
    r, c = rows.astype(kind), centres.astype(kind)
    return ((r * r).sum(axis=1)[:, None] - 2 * (r @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other moved centroid can have come closer to a vector in its sphere."""
    way = (new - old).astype(np.float64)
    length = np.linalg.norm(way, axis=1)
    closer = np.full(len(old), -np.inf)
    for i in range(len(old)):
        to = (old[i] - old).astype(np.float64)
        far = np.linalg.norm(to, axis=1)
        cosine = np.divide((to * way).sum(axis=1), far * length, out=np.ones(len(old)), where=far * length > 0)
        outside = far > radius[i]
        half = np.where(outside, np.arcsin(np.divide(radius[i], far, out=np.ones(len(old)), where=outside)), np.pi)
        most = length * np.cos(np.maximum(0.0, np.arccos(np.clip(cosine, -1, 1)) - half))
        closer[i] = np.delete(most, i).max(initial=-np.inf)
    return closer


@dataclass(frozen=True)
class Placement:
    """Moved centroids, and by how much others can have come closer to each anchored cluster."""

    centres: np.ndarray
    closer: np.ndarray

    def of(self, rows: np.ndarray, cluster: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid and squared distance of each row, and how many rows were scanned."""
        cluster = cluster.astype(np.int64)
        apart = rows - self.centres[cluster]
        square = (apart * apart).sum(axis=1)
        own = np.sqrt(square.astype(np.float64))
        # The margin covers rounding; ties are scanned, as the smaller number wins them.
        open_ = np.nonzero(~(own + 1e-9 * (1 + own) < second - self.closer[cluster]))[0]
        if len(open_):
            every = _squares(rows[open_], self.centres)
            cluster[open_] = every.argmin(axis=1)
            square[open_] = every.min(axis=1)
        return cluster, square, len(open_)


def _blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, size := max(1, CELLS // k)):
            part = batch.slice(at, size)
            flat = part.column("parts").flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1).astype(np.int64)


def _anchored(centres: np.ndarray):
    """Adds each vector's nearest centroid and its distances to that and the second nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, len(centres)):
            squares = _squares(rows, centres)
            cluster = squares.argmin(axis=1)
            own = squares.min(axis=1)
            squares[np.arange(len(rows)), cluster] = np.iinfo(np.int64).max
            columns = [cluster.astype(np.int32), np.sqrt(own), np.sqrt(squares.min(axis=1))]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("parts"), *map(pa.array, columns)],
                ["vec_id", "parts", "cluster", "own", "second"],
            )

    return run


def _sums(placement: Placement):
    """One row per cluster and component with the sum over the task's vectors; the last position counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = placement.centres.shape
        total = np.zeros((k, width + 1), np.int64)
        scanned = 0
        for part, rows in _blocks(batches, k):
            cluster, _, more = placement.of(rows, *(part.column(c).to_numpy() for c in ("cluster", "second")))
            np.add.at(total, cluster, np.c_[rows, np.ones(len(rows), np.int64)])
            scanned += more
        at = [np.repeat(np.arange(k), width + 1), np.tile(np.arange(width + 1), k), total.ravel()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[x, last].astype(np.int64)) for x, last in zip(at, (-1, 0, scanned))], ["cluster", "part", "total"]
        )

    return run


def _placed(placement: Placement):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, len(placement.centres)):
            cluster, square, _ = placement.of(rows, *(part.column(c).to_numpy() for c in ("cluster", "second")))
            columns = [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(square)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run


@dataclass
class Clusters:
    """vec_id, cluster and squared distance of every vector; the centroids; and the vectors scanned in each round."""

    rows: DataFrame
    centres: np.ndarray
    scanned: list[int]


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> Clusters:
    """k-means over the whole-number ``parts`` of ``vectors``, which all have the same width.

    A round assigns every vector to its nearest centroid, ties to the smaller
    number, and moves each centroid to the rounded-down mean of its vectors;
    one without vectors stays. Vectors are assigned once more at the end. Rows
    that repeat a vec_id, or have none, count one by one. With fewer than k
    vectors there are as many centroids as vectors, and none for an empty table.
    """
    spark = vectors.sparkSession
    scanned: list[int] = []
    with scratch(spark) as keep:
        vectors = keep(vectors.select("vec_id", "parts"), "vectors")
        centres = first_centroids(vectors, k, seed)
        if not len(centres):
            return Clusters(spark.createDataFrame([], "vec_id long, cluster int, distance long"), centres, scanned)
        for turn in range(rounds + 1):
            # Centroids move less and less, so anchors are set after 0, 1, 3, 7, ... rounds.
            if turn & (turn + 1) == 0:
                kinds = "vec_id long, parts array<int>, cluster int, own double, second double"
                anchor, rows = centres, keep(vectors.mapInArrow(_anchored(centres), kinds), "anchored")
                radius = np.zeros(len(centres))
                for r in rows.groupBy("cluster").agg(F.max("own").alias("radius")).collect():
                    radius[r["cluster"]] = r["radius"]
            placement = Placement(centres, approach(anchor, centres, radius * (1 + 1e-9)))
            if turn == rounds:
                break
            sums = rows.mapInArrow(_sums(placement), "cluster long, part long, total long")
            total = np.zeros((len(centres), centres.shape[1] + 1), object)
            for cluster, part, value in sums.groupBy("cluster", "part").agg(F.sum("total")).collect():
                if cluster < 0:
                    scanned.append(value)
                else:
                    total[cluster, part] = value
            filled = total[:, -1] > 0
            centres = centres.copy()
            centres[filled] = total[filled, :-1] // total[filled, -1:]
        placed = stored(rows.mapInArrow(_placed(placement), "vec_id long, cluster int, distance long"), "clusters")
    return Clusters(placed, centres, scanned)


def cluster_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, squared distance and centroid digest of every embedding, with the sums of distances."""
    found = centroid_clusters(whole_vectors(table(spark, folder, "embeddings")))
    inertia = {r["cluster"]: r["inertia"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centres.tolist()]
    facts = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per centroid.
    return found.rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
