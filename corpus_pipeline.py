"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all its predecessor kept, and
returns documents with their columns unchanged, except the last, which returns the
packed token pieces. ``folder`` holds the tables the stages learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodwatch.llm import exact_dedup, minhash, packing, pii, quality
from floodwatch.llm.jobs import tokenizer_file
from floodwatch.llm.tables import read_table, stored


def without(docs: DataFrame, decisions: DataFrame, condition: str) -> DataFrame:
    """The documents but for those whose decision meets the condition."""
    return docs.join(decisions.where(condition).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identified(docs: DataFrame) -> DataFrame:
    """The documents with an id; the others cannot be told apart, so no stage drops them."""
    return docs.where("doc_id is not null")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return without(docs, quality.quality_scores(identified(docs), read_table(spark, folder, "labels")), "predicted = 0")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return without(docs, exact_dedup.exact_duplicates(identified(docs)), "not kept")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, minhash.near_duplicates(identified(docs)), "not kept")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Generalise personal data, and the words that give it away, in every text."""
    return pii.sanitised(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left; ``ids`` holds each piece's tokens as 32-bit little-endian numbers."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
