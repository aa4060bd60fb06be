"""A training corpus from raw documents: filtered, without copies, mixed and packed.

Each stage takes what its predecessor kept. The result of every stage is
written as Parquet below the shared folder and read again as the next one's
input, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.exact_dedup import without_copies
from tripyard.llm.jaccard_join import without_near_copies
from tripyard.llm.mixing import mix_sources
from tripyard.llm.packing import default_vocabulary, pack_documents
from tripyard.llm.storage import send_fewer_texts, stored, table
from tripyard.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    send_fewer_texts(spark)
    return without_toxic(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    send_fewer_texts(spark)
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to their sources' target sizes."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    send_fewer_texts(spark)
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
