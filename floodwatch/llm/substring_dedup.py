"""Removing word sequences that the corpus has already seen.

Texts are cut into stretches where their own fingerprints say, so copies are cut
alike. The corpus's stretches are indexed in reference blocks, each sorted once. A
stretch of at least a window's length that a block holds from earlier is a duplicate
span; where a stretch ends, the windows across its boundary are checked singly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from floodwatch.llm.stretches import covered, packed, with_repeats
from floodwatch.llm.tables import slices

WINDOW, SEED = 20, 5  # words


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, "uint64")


def without_repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by ``window`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one.
    All windows are judged on the input. Null, empty and short texts lose nothing.
    Columns: ``doc_id, n_words, n_removed, kept_sha256, text`` (kept words, joined by blanks).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, again, windows in zip(*(batch[c] for c in ("doc_id", "text", "again", "windows")), strict=True):
                words = text.split()
                gone = covered(word_hashes(text), packed(again), packed(windows), window, SEED, inside=True)
                kept = b" ".join([w for w, x in zip(words, gone.tolist(), strict=True) if not x])
                rows.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    found = with_repeats(documents, word_hashes, window, SEED)
    return found.mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
