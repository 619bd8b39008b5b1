"""Removing byte strings that an earlier document holds, through a family of suffix indexes.

The index holds sampled suffixes, sorted by fingerprints of how they begin. Each new
batch of documents gets a sorted array of its own; arrays of equal size merge, so a
suffix is moved a logarithmic number of times, and each document is scanned against
a few levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from floodwatch.llm.stretches import covered, packed, with_repeats
from floodwatch.llm.tables import slices

WINDOW, SEED = 50, 20  # bytes
BYTE_HASHES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)


def byte_hashes(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def equal_levels(known: int, new: int) -> bool:
    """A level merges into one that has grown to its size."""
    return known <= 2 * new


def without_repeated_bytes(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each byte covered by ``window`` bytes that also start in a document with a smaller id.

    All strings are judged on the input, as UTF-8, and never cross documents. Null,
    empty and short texts lose nothing. Columns: ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed runs), ``kept_sha256, kept`` (the remaining bytes).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, again, windows in zip(*(batch[c] for c in ("doc_id", "text", "again", "windows")), strict=True):
                gone = covered(byte_hashes(text), packed(again), packed(windows), window, SEED, inside=False)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype("int8"), prepend=0) == 1))
                rows.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = with_repeats(documents, byte_hashes, window, SEED, equal_levels)
    return found.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
