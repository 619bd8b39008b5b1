"""Vectors of whole numbers, read from embeddings and handed to NumPy without copying rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, scale: int, *columns: str, parts: int = 1) -> DataFrame:
    """``vec_id``, the named columns and ``vector``: every component times ``scale``, rounded down.

    Rows whose vector is null, or holds null or non-finite components, are left out.
    Shorter vectors count as ending in zeros; so does a length that ``parts`` does not divide.
    """
    values = F.col("embedding").cast("array<double>").alias("embedding")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), *columns, values).where("embedding is not null")
    rows = rows.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = -(-longest // parts) * parts
    scaled = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding"))
    return rows.select("vec_id", *columns, F.concat(scaled, zeros).alias("vector"))


def matrix(batch: pa.RecordBatch | pa.Table, column: str = "vector") -> np.ndarray:
    """The vectors of a batch as one array, a row each."""
    values = batch[column].combine_chunks() if isinstance(batch, pa.Table) else batch[column]
    return np.asarray(values.flatten()).reshape(len(values), -1) if len(values) else np.zeros((0, 1), "int64")
