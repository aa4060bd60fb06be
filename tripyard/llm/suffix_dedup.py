"""Removal of byte strings that repeat across documents, by suffix arrays of shared passages.

A document that equals an earlier one goes as a whole. In the others, every
50-byte string holds the smallest of its short hashes, its anchor, so equal
strings have equal anchors. Only anchors that occur in several documents
matter. The passage around each occurrence holds every 50-byte string that the
anchor can stand for. Digests tell where all passages of an anchor are equal;
only the others are sent as bytes. They are dealt out by anchor, and each task
sorts the suffixes of its passages in two stages: those smaller than their
successors directly, all others by scans over the buckets of the first bytes.
Neighbours with a common prefix of 50 bytes are equal strings, and the
smallest document that holds one is found. Ends of passages whose strings are
there only once are left out of the sorting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import SMALL_SIDE, scratch, send_fewer_texts, shuffles_freed, stored, table
from tripyard.operators.lookups import bounded_broadcast

LENGTH = 50
GRAM = 16
# Marks of anchors that occur in several documents: a filter of fixed size, 16 MB, that may let others pass.
MARK_BITS = 27
MARK_PARTS = 64
# Anchors are counted in 1,024 groups by the first bits of their hashes; the next 32 bits tell them apart there.
KEY_BITS = 10
# Distinct passages that one task sorts at a time, about.
PASSAGES = 20_000
# An anchor with more passages is split by the bytes around it.
CROWD = 5_000
# Passages that a task remembers as sent.
SENT = 200_000
U = np.uint64
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
STEP = U(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> U(29))
    x = x * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


def _extreme(x: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest value of each run of ``width`` elements."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def anchors(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the ``GRAM``-byte strings that are the smallest of some ``length``-byte string."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    x, step, size = BYTES[text], STEP, 1
    while size < GRAM:
        x = x[:-size] * step + x[size:]
        step, size = step * step, 2 * size
    x = _mix(x)
    width = length - GRAM + 1
    least = np.pad(_extreme(x, width, np.minimum), width - 1)
    at = np.flatnonzero(_extreme(least, width, np.maximum) == x)
    return at, x[at]


def _bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def _anchor_keys(length: int):
    """A task: the anchors of a batch's documents, packed by the first bits of their hashes.

    An anchor is there once if one document of the batch holds it, or twice if several do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = [np.unique(anchors(_bytes(t.as_py()), length)[1]) for t in batch.column(1)]
            whose = np.repeat(np.unique(np.array(ids), return_inverse=True)[1], [len(f) for f in found])
            every = np.concatenate(found) if found else np.empty(0, np.uint64)
            order = np.lexsort((whose, every))
            every, whose = every[order], whose[order]
            first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][: len(every)])
            last = np.r_[first[1:], len(every)][: len(first)] - 1
            every = np.repeat(every[first], 1 + (whose[first] != whose[last]))
            cuts = np.searchsorted(every, np.arange(1, 1 << KEY_BITS, dtype=np.uint64) << U(64 - KEY_BITS))
            keys = [k.tobytes() for k in np.split((every >> U(32 - KEY_BITS)).astype(np.uint32), cuts)]
            parts = [i for i, k in enumerate(keys) if k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([keys[i] for i in parts], pa.binary())], ["part", "keys"]
            )

    return run


def _recurring(rows: pa.Table) -> pa.Table:
    """Marks of the packed keys that are there more than once."""
    keys = np.sort(np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint32))
    marked = np.zeros(1 << (MARK_BITS - KEY_BITS), np.uint8)
    marked[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - MARK_BITS + KEY_BITS)] = 1
    return pa.table({"part": rows.column("part")[:1], "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})


def recurring_marks(packed: DataFrame) -> np.ndarray:
    """Bits that are set for every anchor of several documents, from packed keys (part, keys)."""
    size = (1 << (MARK_BITS - KEY_BITS)) // 8
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in packed.groupBy("part").applyInArrow(_recurring, "part int, bits binary").collect():
        marks[row["part"] * size :][:size] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _marks(rows: pa.Table) -> pa.Table:
    part = rows.column("part")[0].as_py()
    marked = np.zeros((1 << MARK_BITS) // MARK_PARTS, np.uint8)
    marked[rows.column("bit").to_numpy()] = 1
    return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})


def shared_marks(counted: DataFrame) -> np.ndarray:
    """Bits that are set for every ``anchor`` whose ``docs`` sum up to several."""
    several = counted.groupBy("anchor").agg(F.sum("docs").alias("docs")).where("docs > 1")
    size = (1 << MARK_BITS) // MARK_PARTS
    place = F.shiftrightunsigned("anchor", 64 - MARK_BITS)
    bits = several.select(F.floor(place / size).cast("int").alias("part"), (place % size).cast("int").alias("bit")).distinct()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in bits.groupBy("part").applyInArrow(_marks, "part int, bits binary").collect():
        marks[row["part"] * size // 8 :][: size // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks


def marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    bit = (hashes >> U(64 - MARK_BITS)).astype(np.int64)
    return (marks[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def _around(text: bytes, known: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Places and hashes of a text's marked anchors, where the passages around them start, and the passages."""
    at, hashes = anchors(_bytes(text), length)
    keep = marked(hashes, known)
    at, hashes = at[keep], hashes[keep].view(np.int64)
    starts, ends = np.maximum(at - (length - GRAM), 0), at + length
    return at, hashes, starts, [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _digests(passages: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, passages), np.uint64, len(passages)).view(np.int64)


def _places(marks, length: int):
    """A task: where the passage around each marked anchor starts, its size and digest. With the anchor that tells it apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [_around(text, marks.value, length) for text in part.column("text").to_pylist()]
                of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                passages = [p for f in found for p in f[3]]
                columns = [part.column("doc_id").take(of), part.column("row").take(of)]
                columns += [pa.array(np.concatenate([f[1] for f in found])), pa.array(_digests(passages))]
                columns += [pa.array(np.concatenate([f[2] for f in found]).astype(np.int32))]
                columns += [pa.array([len(p) for p in passages], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "anchor", "passage", "at", "size"])

    return run


def _passages(marks, length: int):
    """A task: the bytes around each marked anchor, mostly once for all its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns)):
                    at, hashes, starts, passages = _around(text, marks.value, length)
                    keys = zip(hashes.tolist(), _digests(passages).tolist(), (at - starts).tolist())
                    for key, passage in zip(keys, passages):
                        if sent.get(key, doc_id + 1) > doc_id:
                            sent[key] = doc_id
                            rows.append((key[0], key[2], passage, doc_id))
                    if len(sent) > SENT:
                        sent.clear()
                kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "before", "passage", "first"])

    return run


def _keys(text: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The first ``length`` bytes of suffixes as whole numbers that sort alike, most significant first."""
    padded = np.concatenate((text, np.zeros(length + 8, np.uint8)))
    eight = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    for at in range(0, length, 8):
        key = np.ascontiguousarray(eight[starts + at]).view(">u8").ravel().astype(np.uint64)
        spare = 8 * max(0, at + 8 - length)
        yield key >> U(spare) if spare else key


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``depth`` bytes at least, by two-stage sorting."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    # A suffix is smaller than its successor if the next other byte is larger than its first; the end counts as smallest.
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    if len(change):
        runs = np.diff(np.r_[-1, change])
        smaller[: change[-1] + 1] = np.repeat(text[change] < text[change + 1], runs)
    direct = np.flatnonzero(smaller)
    direct = direct[np.lexsort(list(_keys(text, direct, depth))[::-1])]
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        # The larger suffixes of a bucket come first; each may bring its predecessor with the same byte.
        new = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        bucket = [new]
        while len(new):
            before = new[new > 0] - 1
            new = before[text[before] == byte]
            bucket.append(new)
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        order = np.concatenate(bucket)
        result.append(order)
        before = order[order > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[before])) + 1
            for part in np.split(before, cuts):
                induced[text[part[0]]].append(part)
    return np.concatenate(result)


def earliest_holders(passages: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ``length``-byte string of the passages: its passage, its offset there and the smallest owner that holds it."""
    sizes = np.array([len(p) for p in passages], np.int64)
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(passages), np.uint8)
    order = suffix_array(text, length)
    of = np.repeat(np.arange(len(passages)), sizes)[order]
    offset = order - begins[of]
    fit = offset + length <= sizes[of]
    order, of, offset = order[fit], of[fit], offset[fit]
    if not len(order):
        return of, offset, owners[:0]
    # A common prefix of ``length`` bytes with the one before continues a group of equal strings.
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in _keys(text, order, length):
        new[1:] |= key[1:] != key[:-1]
    least = np.minimum.reduceat(owners[of], np.flatnonzero(new))
    return of, offset, least[np.cumsum(new) - 1]


def recurring_stretches(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which passages hold a ``length``-byte string that is there again, and where the first such string starts and the last ends.

    Strings are told apart by short hashes, so a few others may pass, but none that recurs is missed.
    """
    sizes = np.array([len(p) for p in passages], np.int64)
    begins = np.cumsum(sizes) - sizes
    x, step, size = BYTES[np.frombuffer(b"".join(passages), np.uint8)], STEP, 1
    if len(x) < length:
        return (np.empty(0, np.int64),) * 3
    while 2 * size <= length:
        x = x[:-size] * step + x[size:]
        step, size = step * step, 2 * size
    # Two overlapping runs of ``size`` bytes make up each string.
    x = _mix(x[: len(x) - (length - size)] * STEP + _mix(x[length - size :]))
    every = np.sort(x)
    again = np.zeros(1 << 24, bool)
    again[every[1:][every[1:] == every[:-1]] >> U(40)] = True
    at = np.flatnonzero(again[x >> U(40)])
    of = np.searchsorted(begins, at, "right") - 1
    at -= begins[of]
    fit = at + length <= sizes[of]
    at, of = at[fit], of[fit]
    new = np.r_[True, of[1:] != of[:-1]][: len(of)]
    return of[new], at[new], at[np.r_[new[1:], True][: len(of)]] + length


def _resolve(length: int):
    """A group of passages: for each distinct one, the strings that a smaller document than its own first one holds."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.group_by(["anchor", "passage"]).aggregate([("first", "min")])
        passages, owners = rows.column("passage").to_pylist(), rows.column("first_min").to_numpy()
        which, starts, ends = recurring_stretches(passages, length)
        stretches = [passages[i][a:b] for i, a, b in zip(which.tolist(), starts.tolist(), ends.tolist())]
        of, offset, least = earliest_holders(stretches, owners[which], length)
        of, offset = which[of], starts[of] + offset
        # Bits of the offsets at which a string repeats one of a smaller document; there are fewer than 64.
        held = np.zeros(len(passages), np.uint64)
        repeats = least < owners[of]
        np.bitwise_or.at(held, of[repeats], U(1) << offset[repeats].astype(np.uint64))
        found = np.flatnonzero(held)
        return pa.table(
            {
                "anchor": rows.column("anchor").take(pa.array(found)),
                "passage": pa.array(_digests([passages[i] for i in found])),
                "held": pa.array(held[found].view(np.int64)),
            }
        )

    return run


def _cut(length: int):
    """A task: removes the covered bytes of each text, or all of a copy."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, copy, starts, helds in zip(*(c.to_pylist() for c in batch.columns)):
                raw = _bytes(text)
                change = np.zeros(len(raw) + 1, np.int64)
                if starts:
                    bits = (np.array(helds, np.int64).view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & U(1)
                    which, offset = np.nonzero(bits)
                    begin = np.unique(np.array(starts, np.int64)[which] + offset)
                    change[begin] += 1
                    change[begin + length] -= 1
                gone = np.cumsum(change[:-1]) > 0 if not copy else np.ones(len(raw), bool)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                kept = raw[~gone].tobytes()
                rows.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def later_copies(texts: DataFrame, length: int) -> DataFrame:
    """doc_id and row of the texts of at least ``length`` bytes that equal one with a smaller doc_id."""
    digests = stored(
        texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull()).select(
            "doc_id", "row", F.unhex(F.md5("text")).alias("digest")
        ),
        "digests",
    )
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stored(digests.join(first, "digest").where("doc_id > first").select("doc_id", "row").distinct(), "copies")


def repeats_within(passages: DataFrame, sizes: DataFrame, length: int) -> DataFrame:
    """anchor, passage (its digest) and held: offsets, as bits, of strings that an earlier document than its first holds.

    ``passages`` has anchor, before (bytes before it), passage and first, and
    ``sizes`` the number of distinct passages of each anchor. Two equal strings
    around an anchor agree in half the other bytes before it or after it, so an
    anchor with very many passages is split both ways.
    """
    half = (length - GRAM + 1) // 2
    crowded = stored(sizes.where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded")), "crowded")
    groups = max(1, (sizes.agg(F.sum("count")).first()[0] or 0) // PASSAGES)
    left = F.expr(f"substring(passage, greatest(before - {half}, 0) + 1, least(before, {half}))")
    right = F.expr(f"substring(passage, before + {GRAM + 1}, {half})")
    both = F.array(F.xxhash64("anchor", F.lit(1), left), F.xxhash64("anchor", F.lit(2), right))
    keys = F.when(F.col("crowded"), both).otherwise(F.array(F.xxhash64("anchor")))
    return (
        passages.join(bounded_broadcast(crowded, SMALL_SIDE), "anchor", "left")
        .select("anchor", "passage", "first", F.explode(keys).alias("key"))
        .groupBy(F.pmod("key", F.lit(groups)).alias("group"))
        .applyInArrow(_resolve(length), "anchor long, passage long, held long")
        .groupBy("anchor", "passage")
        .agg(F.bit_or("held").alias("held"))
    )


def repeated_places(single: DataFrame, length: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """doc_id, row, starts and helds: where each text's passages start and, as bits, which of their strings go.

    ``single`` has doc_id, row and text, and ``keep`` stores a table that is read again. Passages
    are resolved before places are looked up, so that only one of both is shuffled at a time.
    """
    context = single.sparkSession.sparkContext
    marks = context.broadcast(
        recurring_marks(single.select("doc_id", "text").mapInArrow(_anchor_keys(length), "part int, keys binary"))
    )
    places = single.mapInArrow(_places(marks, length), "doc_id long, row long, anchor long, passage long, at int, size int")
    known = keep(places.groupBy("anchor", "passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "known")

    # Bytes are sent only for anchors with several distinct passages, and once for each in every task.
    sizes = keep(known.groupBy("anchor").count().where("count > 1"), "sizes")
    mixed = context.broadcast(shared_marks(sizes.select("anchor", F.col("count").alias("docs"))))
    passages = single.select("doc_id", "text").mapInArrow(
        _passages(mixed, length), "anchor long, before int, passage binary, first long"
    )
    held = keep(repeats_within(passages, sizes, length), "held")
    key = ["anchor", "passage"]
    results = known.where("first < last").select(*key, "first").join(held, key, "full").select(
        *key, "first", F.coalesce("held", F.lit(0)).alias("held")
    )
    # A passage has room for at most ``length - GRAM + 1`` strings, fewer than 64.
    every = F.expr(f"shiftleft(1L, greatest(size - {length} + 1, 0)) - 1")
    return (
        places.join(results, key)
        .select("doc_id", "row", "at", F.when(F.col("doc_id") > F.col("first"), every).otherwise(F.col("held")).alias("held"))
        .where("held != 0")
        # A document's own places: as many as its length allows.
        .groupBy("doc_id", "row")
        .agg(F.collect_list("at").alias("starts"), F.collect_list("held").alias("helds"))
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of each row of ``docs``.

    A byte goes if it lies in a ``length``-byte string (32 to 64) that also
    starts in a document with a smaller doc_id; strings are judged on the
    input. Null texts count as empty and shorter ones lose nothing. Cuts may
    fall within a character, so ``kept`` is binary. Rows that share a doc_id
    are no smaller than each other. Rows without a doc_id lose nothing and
    take nothing from others. Other columns are ignored, and no rows give no
    rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # A doc_id may have several texts, so rows are told apart by both.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("row"), text.alias("text"))
    copies = later_copies(texts, length)
    with scratch(docs.sparkSession) as keep, shuffles_freed(docs.sparkSession):
        single = texts.where("doc_id is not null").join(bounded_broadcast(copies, SMALL_SIDE), ["doc_id", "row"], "left_anti")
        removed = stored(repeated_places(single, length, keep), "removed")
    none = F.array().cast("array<int>"), F.array().cast("array<long>")
    changes = removed.select("doc_id", "row", F.lit(False).alias("copy"), "starts", "helds").union(
        copies.select("doc_id", "row", F.lit(True), *none)
    )
    return texts.join(changes, ["doc_id", "row"], "left").select("doc_id", "text", "copy", "starts", "helds").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses, without the kept bytes themselves."""
    send_fewer_texts(spark)
    return without_repeats(table(spark, folder, "documents")).drop("kept")
