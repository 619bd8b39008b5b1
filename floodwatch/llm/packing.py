"""Packing tokenised documents into training sequences by best fit.

Documents longer than a sequence are cut; all other pieces stay whole. Pieces of
equal length are interchangeable, so the bulk-synchronous rounds work on classes:
lengths against gaps, both sorted by size. In each round one length class is
matched with its successor gaps, the tightest first; pieces and sequences that
want each other are paired by rank; the gaps shrink, and the next class follows.
There are at most as many classes as a sequence has tokens, whatever the corpus
size. Ranking the pieces and looking up their places is distributed.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.llm.tables import slices, stored, texts

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, rank long"
# Distinct words whose ids a worker process remembers, about 100 MB.
REMEMBERED = 600_000
PUNCTUATION = string.punctuation.encode()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str):
    """A function from a UTF-8 text to its token ids as little-endian 32-bit bytes.

    The tokeniser drops white space and never joins across it, nor across the start
    of closing punctuation, so each distinct word is encoded once. A worker
    process keeps what it has learned for its next task.
    """
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core is all it may use

    def encoded(words: list[str]) -> list[bytes]:
        """The ids of each word, from one text that holds them all."""
        found = tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.fromiter((start for start, _ in found.offsets), "int64", len(found.offsets))
        ids, cuts = np.array(found.ids, "<u4").tobytes(), (4 * np.searchsorted(starts, ends)).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def learn(words: set[bytes]) -> None:
        stems = {word: stem(word) for word in words}
        parts = {*stems.values(), *(word[len(start) :] for word, start in stems.items())}
        others = []
        for part in parts - {b""}:
            if part in known:
                continue
            if part.isalpha():  # ASCII letters only: a single pre-token that only needs lower case
                known[part] = b"".join([token.id.to_bytes(4, "little") for token in merge(part.lower().decode())])
            else:
                others.append(part)
        for some in batched(others, 1000):
            known.update(zip(some, encoded([part.decode() for part in some]), strict=True))
        for word, start in stems.items():
            if start != word:
                known[word] = known[start] + known[word[len(start) :]]

    def encode(text: bytes) -> bytes:
        words = text.split()
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) > REMEMBERED:
                for word in list(known)[REMEMBERED * 2 // 3 :]:  # common words come first
                    del known[word]
            learn({word for word in words if word not in known})
            ids = map(known.get, words)
        return b"".join(ids)

    return encode


def stem(word: bytes) -> bytes:
    """The word without its closing ASCII punctuation, if a letter or digit comes before that."""
    start = word.rstrip(PUNCTUATION)
    return start if start and start[-4:].decode(errors="ignore")[-1:].lower().isalnum() else word


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, cut into pieces of at most ``capacity``.

    ``rank`` numbers the pieces of one length within the writing task ``part``.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ranks, part = word_encoder(tokenizer_json), Counter(), TaskContext.get().partitionId()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), own if with_ids else None, part, ranks[n]))
                    ranks[n] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return texts(documents).mapInPandas(pieces, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go, as runs of ``(length, first rank, first sequence, offset)``.

    A run places consecutive ranks into consecutive sequences at one offset.
    """
    runs, gaps, opened = [], [], 0  # gaps: sorted (free tokens, first sequence, sequences)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect_left(gaps, (length,))
            free, first, n = gaps.pop(successor) if successor < len(gaps) else (capacity, opened, max(1, -(-left // (capacity // length))))
            if first == opened:
                opened += n
            placed = min(n, left)
            runs.append((length, rank, first, capacity - free))
            if placed < n:
                insort(gaps, (free, first + placed, n - placed))
            if free > length:
                insort(gaps, (free - length, first, placed))
            rank, left = rank + placed, left - placed
    return sorted(runs)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of :func:`token_pieces`."""
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("length", "part", "n", F.coalesce(earlier, F.lit(0)).alias("before")), "packing-ranks")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit(counts, capacity), "int64").reshape(-1, 4)
    starts = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1], "offset": run[:, 3]})

    ranked = pieces.join(parts.drop("n"), ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "rank")], "place.*")


def packed_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in as few sequences as best fit finds.

    A null or empty text is one piece holding ``end_id`` alone. Sequences have no
    gaps before their end. Columns: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and with ``with_ids`` the ids as 32-bit little-endian ``ids``.
    """
    pieces = token_pieces(documents, tokenizer_json, capacity, end_id, with_ids)
    return pack(stored(pieces if with_ids else pieces.drop("ids"), "packing-pieces"), capacity)
