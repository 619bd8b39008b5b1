"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.llm import (
    boilerplate,
    byte_bpe,
    embeddings,
    exact_dedup,
    fill_in_middle,
    minhash,
    packing,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    top_k,
    vector_codes,
)
from floodwatch.llm.tables import read_table
from floodwatch.llm.vectors import whole_vectors


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A vocabulary file of ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), width=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048."""
    return packing.packed_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and words that give it away."""
    return pii.personal_data(read_table(spark, folder, "documents")).drop("text")


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of identical texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return byte_bpe.byte_bpe_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of at least 0.93."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 20-word passages seen earlier."""
    return substring_dedup.without_repeated_words(read_table(spark, folder, "documents")).drop("text")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    return suffix_dedup.without_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that at least five sources share."""
    return boilerplate.without_boilerplate(read_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for infilling: cuts, form, and digests of the new and of the rebuilt text."""
    shaped = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    again = fill_in_middle.restored(F.col("text"), F.col("form"))
    return shaped.withColumns({"output_sha256": F.sha2("text", 256), "restored_sha256": F.sha2(again, 256)}).drop("text")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every one whose id is divisible by 100."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), 1024)
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook indices, with the error this leaves."""
    return vector_codes.compressed_vectors(read_table(spark, folder, "embeddings"))
