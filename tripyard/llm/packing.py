"""Packing of examples into training sequences under several limits at once.

Every example asks for tokens, one segment, and loss-bearing tokens; a
sequence has a limit on each. The next example for an open sequence is the one
whose demand has the largest dot product with what the sequence has left, both
as shares of the limits. Each partition packs its own examples through a pool
that holds no more than a sequence could need, so nothing is shuffled and
memory doesn't grow with the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import table
from tripyard.llm.tokens import WordTokenizer

# Examples that wait before a sequence is filled, at least; with short ones, as many as fill it.
POOL = 512
# Texts taken from a batch at a time.
SLICE = 1000
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
    " loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], np.float64)


@dataclass
class Example:
    """Tokens of one example from ``start``; its last ``loss`` tokens bear loss."""

    doc_id: int
    ids: np.ndarray
    start: int
    loss: int

    def demand(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, min(self.loss, left)


class Packer:
    """Packs a stream of examples; rows go to ``rows`` as they are placed."""

    def __init__(self, limits: Limits, cut: bool, first_id: int):
        self.limits, self.most, self.cut = limits, limits.vector(), cut
        self.sequence, self.rows = first_id, []
        self.pool: list[Example] = []
        # Every example holds a token, so a sequence's tokens bound the pool.
        self.wants = np.zeros((POOL + limits.tokens, 3))

    def place(self, x: Example, length: int, offset: int) -> int:
        """Put the next ``length`` tokens of ``x`` at ``offset``; returns how many of them bear loss."""
        end = x.start + length
        loss = max(0, end - max(x.start, len(x.ids) - x.loss))
        crc = zlib.crc32(x.ids[x.start : end].astype("<u4").tobytes())
        self.rows.append((x.doc_id, x.start, length, crc, len(x.ids), self.sequence, offset, loss))
        x.start = end
        return loss

    def add(self, x: Example) -> None:
        tokens, _, loss = x.demand()
        if not self.cut and (tokens > self.limits.tokens or loss > self.limits.loss_tokens):
            raise ValueError(f"example {x.doc_id} exceeds a sequence; allow cuts or raise the limits")
        while tokens > (whole := min(self.limits.tokens, self.limits.loss_tokens)):
            self.place(x, whole, 0)
            self.sequence += 1
            tokens -= whole
        self.wants[len(self.pool)] = x.demand()
        self.pool.append(x)
        while len(self.pool) >= POOL and self.wants[: len(self.pool), 0].sum() >= self.limits.tokens:
            self.fill(self.limits.tokens)

    def take(self, at: int) -> Example:
        x, last = self.pool[at], self.pool.pop()
        if last is not x:
            self.pool[at] = last
            self.wants[at] = self.wants[len(self.pool)]
        return x

    def fill(self, room: int) -> None:
        """Fill one sequence of ``room`` tokens from the pool."""
        left, offset = self.most.copy(), 0
        left[0] = room
        while self.pool and left.min() >= 1:
            wants = self.wants[: len(self.pool)]
            fit = (wants <= left).all(axis=1)
            if fit.any():
                match = np.where(fit, wants @ (left / self.most**2), -1.0)
                x = self.take(int(match.argmax()))
                length = len(x.ids) - x.start
            elif self.cut:
                # The longest example gives what the sequence still holds.
                at = int(wants[:, 0].argmax())
                x, length = self.pool[at], int(min(left[0], left[2]))
            else:
                break
            left -= (length, 1, self.place(x, length, offset))
            offset += length
            if not fit.any():
                self.wants[at] = x.demand()
        self.sequence += 1

    def finish(self) -> None:
        """Pack what waits. With cuts the last tokens go to sequences of powers of two, which need no padding."""
        while self.pool:
            rest = int(self.wants[: len(self.pool), 0].sum())
            room = self.limits.tokens
            if self.cut and rest < room:
                room = 1 << (rest.bit_length() - 1)
            self.fill(room)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _packed(encoder: Callable[[], Callable[[str], np.ndarray]], limits: Limits, cut: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        packer = Packer(limits, cut, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for doc_id, text, share in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns)):
                    ids = encode(text or "")
                    packer.add(Example(doc_id, ids, 0, len(ids) if share is None else round(share * len(ids))))
                if len(packer.rows) >= 10_000:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return run


def word_encoder(file: str, end_id: int) -> Callable[[], Callable[[str], np.ndarray]]:
    """Makes, in each task, a function from a text to its ids and ``end_id``."""

    def make():
        ids = WordTokenizer(file).ids
        end = np.array([end_id], np.uint32)
        return lambda text: np.concatenate((ids(text), end))

    return make


def pack_examples(
    examples: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]], limits: Limits = Limits(), cut: bool = False
) -> DataFrame:
    """One row per piece: where its tokens start in the example and where they lie in a sequence.

    ``examples`` needs doc_id and text, and may have ``loss_share``: the share
    of an example's tokens, at its end, that bear loss (all of them if null or
    absent). With ``cut`` an example may be split to fill a sequence; without,
    one that exceeds a limit raises an error. A null text is an empty one and
    still has its closing token. Rows with the same doc_id are packed one by
    one; other columns are ignored. Where a limit on segments or loss ends a
    sequence early, it is padded.
    """
    share = F.col("loss_share").cast("double") if "loss_share" in examples.columns else F.lit(None).cast("double")
    rows = examples.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), share.alias("loss_share"))
    return rows.mapInArrow(_packed(encoder, limits, cut), PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Documents cut and packed into sequences of 4096 tokens, every token bearing loss."""
    return pack_examples(docs, word_encoder(vocabulary, end_id), cut=True)


def pack_documents_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    return pack_documents(table(spark, folder, "documents"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
