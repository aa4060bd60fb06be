"""Similarity join of documents on their sets of five-word shingles.

Two sets with a Jaccard similarity of at least 0.8 share a shingle within the
first fifth of each, when all sets are ordered alike. The order puts rare
shingles first, so few documents meet on a prefix shingle. Pairs must also
pass filters on length, on the position of the first common shingle and on
how the sets spread over a few hash ranges. Distinct pairs pass the last filter
again with ranges so fine that unrelated sets differ in most of them, and what
is left is verified once per pair.

Only components are wanted, so a group of similar copies isn't expanded into
all its pairs. Documents with equal sets stand for each other. Of those that
meet on a shingle, each is first held against the one where the shingle comes
earliest. Only those left outside that one's component are then held against
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.storage import SMALL_SIDE, stored, table
from tripyard.llm.words import WordHashes, shingles
from tripyard.operators.lookups import bounded_broadcast

WORDS = 5
# Similarity in percent.
LEAST = 80
# Counters that shingles' frequencies are gathered in; only their order matters.
COUNTERS = 1 << 18
COUNTER_ROWS = 64
# Ranges of hashes whose counts tell sets apart, 16 bits each in two numbers. Larger counts stay at the most.
RANGES = 8
MOST_COUNTED = (1 << 15) - 1
# Shingles that a fine range holds, at most on average.
FINE = 8


def _set(hashes: WordHashes, text: bytes | None, size: int) -> np.ndarray:
    return np.unique(shingles(hashes.of(text), size))


def _count(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = [_set(hashes, text, size) for text in batch.column(0).slice(at, 1000).to_pylist()]
                seen += np.bincount((np.concatenate(found) % COUNTERS).astype(np.int64), minlength=COUNTERS)
        rows = seen.reshape(COUNTER_ROWS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTER_ROWS), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], ["part", "seen"]
        )

    return run


def _add(counts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in counts.column("seen").to_pylist())
    return pa.table({"part": counts.column("part").slice(0, 1), "seen": pa.array([total.tobytes()], pa.binary())})


def frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each counter: a table of fixed size."""
    schema = "part int, seen binary"
    parts = texts.select("text").mapInArrow(_count(size), schema).groupBy("part").applyInArrow(_add, schema).collect()
    return np.concatenate([np.frombuffer(r["seen"], np.int64) for r in sorted(parts, key=lambda r: r["part"])])


def fine_ranges(found: np.ndarray) -> bytes:
    """Size of a set and its counts in 2^k hash ranges, one byte each, so that the ranges grow with the set."""
    bits = max(1, (len(found) // FINE).bit_length())
    counts = np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return len(found).to_bytes(4, "little") + np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_be_similar(x: bytes, y: bytes, least: int) -> bool:
    """Whether two sets can have the similarity, as their counts in the coarser one's ranges differ little enough."""
    n, m = (int.from_bytes(z[:4], "little") for z in (x, y))
    x, y = (np.frombuffer(z, np.uint8, offset=4).astype(np.int64) for z in (x, y))
    few = min(len(x), len(y))
    apart = np.abs(x.reshape(few, -1).sum(axis=1) - y.reshape(few, -1).sum(axis=1)).sum()
    common = -(-(n + m) * least // (100 + least))
    return bool(apart <= n + m - 2 * common)


def _prefixes(seen, size: int, least: int):
    """A row per document: number of shingles, a digest of the set, its spread over ranges and its rare-first prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, often = WordHashes(), seen.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, digests, spreads, fine, prefixes = [], [], [], [], []
                for text in part.column(1).to_pylist():
                    found = _set(hashes, text, size)
                    n = len(found)
                    prefix = n - -(-least * n // 100) + 1 if n else 0
                    order = np.lexsort((found, often[(found % COUNTERS).astype(np.int64)]))[:prefix]
                    sizes.append(n)
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                    spread = np.bincount((found >> np.uint64(61)).astype(np.int64), minlength=RANGES)
                    spreads.append(np.minimum(spread, MOST_COUNTED).astype("<u2").view("<i8"))
                    fine.append(fine_ranges(found))
                    prefixes.append(found[order].view(np.int64))
                low, high = np.array(spreads, np.int64).reshape(-1, 2).T
                columns = [part.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(low), pa.array(high)]
                columns += [pa.array(fine, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "low", "high", "fine", "prefix"])

    return run


def _may_link(x: str, y: str, least: int) -> Column:
    """Length, positional and range filters for two entries of one shingle, as if it were their first common one."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    common = F.ceil((n + m) * least / (100 + least) - 1e-6)
    after = F.least(n - F.col(f"{x}.at"), m - F.col(f"{y}.at"))
    apart = F.lit(0)
    for half in ("low", "high"):
        for shift in range(0, 64, 16):
            a, b = (F.shiftright(f"{entry}.{half}", shift).bitwiseAND(0xFFFF) for entry in (x, y))
            apart = apart + F.abs(a - b)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * least) & (after >= common) & (apart <= n + m - 2 * common)


def _near(least: int):
    """Keeps the pairs a, b whose fine ranges x, y allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_be_similar(x, y, least) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar(size: int, least: int):
    """Keeps the pairs a, b whose texts x, y have similar sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, leading = WordHashes(), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, keep = batch.slice(at, 500), []
                for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    # Pairs of one leader mostly follow each other.
                    if leading is None or x != last:
                        last, leading = x, _set(hashes, x, size)
                    other = _set(hashes, y, size)
                    both = len(np.intersect1d(leading, other, assume_unique=True))
                    keep.append(100 * both >= least * (len(leading) + len(other) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def once_each(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of ``leader`` and ``other``; of two that lead each other, the smaller is a."""
    low, high = F.least("leader", "other").alias("low"), F.greatest("leader", "other").alias("high")
    return met.groupBy(low, high).agg(F.min("leader").alias("a")).select("a", (F.col("low") + F.col("high") - F.col("a")).alias("b"))


def held_together(pairs: DataFrame, values: DataFrame, keeps) -> DataFrame:
    """The pairs (a, b) that ``keeps`` leaves, given what ``values`` (doc_id, value) has of both.

    A leader a may have very many partners. Its value is sent once and theirs
    once per pair, in a join that adaptive execution can split.
    """
    leading = bounded_broadcast(pairs.select(F.col("a").alias("doc_id")).distinct(), SMALL_SIDE)
    leaders = values.join(leading, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("value").alias("x"))
    others = values.join(bounded_broadcast(pairs, SMALL_SIDE), F.col("doc_id") == F.col("b")).select("a", "b", F.col("value").alias("y"))
    return others.join(leaders, "a").select("a", "b", "x", "y").mapInArrow(keeps, "a long, b long")


def verified(pairs: DataFrame, rows: DataFrame, texts: DataFrame, size: int, least: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Whole texts are sent only for pairs that the fine ranges can't rule out;
    texts compress well and take less room than their sets.
    """
    near = held_together(pairs, rows.select("doc_id", F.col("fine").alias("value")), _near(least))
    return held_together(stored(near.distinct(), "near"), texts.withColumnRenamed("text", "value"), _similar(size, least))


def near_copies(docs: DataFrame, size: int = WORDS, least: int = LEAST) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``least`` percent. A component's id is its
    smallest doc_id. A text with fewer words has one shingle of all of them;
    a null text or one without words has none and is linked with nothing. Rows
    that share a doc_id share their links, and rows without one have none.
    Other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    seen = docs.sparkSession.sparkContext.broadcast(frequencies(texts, size))
    rows = stored(
        texts.mapInArrow(
            _prefixes(seen, size, least), "doc_id long, n int, digest binary, low long, high long, fine binary, prefix array<long>"
        ),
        "prefixes",
    )
    full = rows.where("n > 0 and doc_id is not null")
    first = stored(full.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sets")
    copies = stored(
        full.select("doc_id", "digest")
        .join(first.where("copies > 1"), "digest")
        .where("doc_id != first")
        .select("doc_id", "first"),
        "copies",
    )
    singles = full.join(bounded_broadcast(copies.select("doc_id"), SMALL_SIDE), "doc_id", "left_anti")
    entries = singles.select("doc_id", "n", "low", "high", F.posexplode("prefix").alias("at", "shingle"))
    common = stored(
        singles.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where("count > 1").select("shingle"),
        "common",
    )
    earlier = F.lag("shingle").over(W.partitionBy("doc_id").orderBy("at", "shingle"))
    met = stored(entries.join(bounded_broadcast(common, SMALL_SIDE), "shingle").withColumn("earlier", earlier), "met")

    entry = F.struct("at", "doc_id", "n", "low", "high")
    leaders = met.groupBy("shingle").agg(F.min(entry).alias("y"))
    led = met.select("shingle", entry.alias("x")).join(leaders, "shingle").where("x.doc_id != y.doc_id")
    may_link = led.where(_may_link("x", "y", least))
    pairs = stored(once_each(may_link.select(F.col("y.doc_id").alias("leader"), F.col("x.doc_id").alias("other"))), "pairs")
    links = stored(verified(pairs, rows, texts, size, least), "similar")

    # Documents outside their leader's component meet the others of other components.
    of = stored(components(links), "components").select(F.col("node").alias("doc_id"), "component")
    placed = stored(met.join(of, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "placed")
    across = stored(
        placed.groupBy("shingle")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least != most")
        .select("shingle"),
        "across",
    )
    placed = placed.join(bounded_broadcast(across, SMALL_SIDE), "shingle", "left_semi")
    lead = placed.groupBy("shingle").agg(F.min(F.struct("at", "doc_id", "component")).alias("lead"))
    outside = placed.join(lead, "shingle").where("component != lead.component")
    whole = F.struct("at", "doc_id", "n", "low", "high", "component", "earlier")
    # Where both documents' earlier common shingle is the same one, they have met on it.
    more = (
        outside.select("shingle", whole.alias("x"))
        .join(placed.select("shingle", whole.alias("y")), "shingle")
        .where(
            (F.col("x.component") != F.col("y.component"))
            & ~F.coalesce(F.col("x.earlier") == F.col("y.earlier"), F.lit(False))
            & _may_link("x", "y", least)
        )
        .select(F.col("x.doc_id").alias("leader"), F.col("y.doc_id").alias("other"))
    )
    seen_before = pairs.union(pairs.select("b", "a"))
    more = stored(once_each(more).join(seen_before, ["a", "b"], "left_anti"), "pairs")
    more_links = verified(more, rows, texts, size, least)
    every = links.union(more_links).union(copies.select("first", "doc_id"))
    found = components(every).withColumnRenamed("node", "doc_id")
    return rows.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, size: int = WORDS, least: int = LEAST) -> DataFrame:
    """The documents with one of each component, with all their columns."""
    dropped = near_copies(docs, size, least).where("component_id != doc_id").select("doc_id")
    return docs.join(bounded_broadcast(stored(dropped, "dropped"), SMALL_SIDE), "doc_id", "left_anti")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies(table(spark, folder, "documents"))
