"""Intermediate tables on shared storage, and bounded batches of texts in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.workspace import run_folder


# Text that Spark hands to a Python worker at a time, so that long documents do not add up in one batch.
BATCH_BYTES = 8_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """The frame, written once below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def texts(documents: DataFrame, as_bytes: bool = True) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text becomes the empty one.

    Sets the session's Arrow batches to :data:`BATCH_BYTES`.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), (text.cast("binary") if as_bytes else text).alias("text"))


def slices(batches: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into runs of rows of about ``size`` characters of text, one row at least."""
    for batch in batches:
        if len(batch):
            group = batch["text"].str.len().cumsum() // size
            yield from (part.reset_index(drop=True) for _, part in batch.groupby(group.to_numpy(), sort=False))
