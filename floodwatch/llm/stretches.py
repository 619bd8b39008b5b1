"""Passages that also occur in an earlier document, found through sampled stretches.

A window is a fixed number of consecutive tokens (words or bytes). Each window has a
seed: the least fingerprint among the short token sequences inside it. Consecutive
windows with one seed form a stretch, a tenth or so of all positions. Equal windows
have equal seeds, so it is enough to compare stretches that share one:

* a stretch that occurs whole in an earlier document is repeated, with all its windows;
* where stretches share a seed but differ, as at both ends of a copied passage,
  their windows are compared one by one.

Stretches travel to the owner of their seed as packed arrays. Seeds are spread
evenly over the owners, so a text or passage that fills much of the corpus is
spread as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import slices, stored, texts

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
Tokens = Callable[[bytes], np.ndarray]  # 64-bit hash of each token of a text
Sequences = tuple[np.ndarray, np.ndarray]  # seeds and contents, unique within a document


_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers, kept for the next text."""
    if (base, size) not in _powers:
        _powers[base, size] = np.cumprod(np.concatenate([np.ones(1, "uint64"), np.full(size - 1, base, "uint64")]), dtype="uint64")
    return _powers[base, size]


class Fingerprints:
    """64-bit fingerprints of any stretch of a token array, from one running sum."""

    def __init__(self, tokens: np.ndarray):
        size = 1 << max(16, len(tokens).bit_length())
        self.sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(tokens * powers(BASE, size)[: len(tokens)], dtype="uint64")])
        self.scale = powers(INVERSE, size)

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        value = (self.sums[start + length] - self.sums[start]) * self.scale[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(29)


def stretches(tokens: np.ndarray, window: int, seed: int) -> tuple[Fingerprints, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of a text, and start, number of windows, seed and content of each stretch."""
    prints = Fingerprints(tokens)
    if len(tokens) < window:
        none = np.zeros(0, "int64")
        return prints, none, none, none.view("uint64"), none.view("uint64")
    least, width, reach = prints(np.arange(len(tokens) - seed + 1), seed), 1, window - seed + 1
    while width < reach:
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    return prints, starts, counts, least[starts], prints(starts, counts + (window - 1))


# Text whose stretches one owner judges at a time, in bytes; owners grow with the corpus, their shares do not.
OWNER_BYTES = 32_000_000


# Sequences that join an owner's index at a time, at least; a corpus of many small pieces would merge blocks all the more often.
BATCH_SEQUENCES = 1 << 18


def batch_ends(lengths: list[int], size: int = BATCH_SEQUENCES) -> np.ndarray:
    """Where batches of about ``size`` sequences end, when pieces of these lengths are joined whole."""
    ends = np.cumsum(lengths)
    return ends[np.append(np.diff(ends // size) > 0, True)]


def firsts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where in it each distinct value begins."""
    order = np.argsort(values)
    ordered = values[order]
    return order, np.flatnonzero(np.append(len(values) > 0, ordered[1:] != ordered[:-1])[: len(values)])


class BlockIndex:
    """Earliest document of each content, in sorted blocks; ``merges`` says when the last two become one."""

    def __init__(self, merges: Callable[[int, int], bool]):
        self.merges, self.blocks = merges, []

    def insert(self, contents: np.ndarray, docs: np.ndarray) -> None:
        while True:
            order, first = firsts(contents)
            contents, docs = contents[order[first]], np.minimum.reduceat(docs[order], first) if len(order) else docs
            if not self.blocks or not self.merges(len(self.blocks[-1][0]), len(contents)):
                break
            older = self.blocks.pop()
            contents, docs = np.concatenate([older[0], contents]), np.concatenate([older[1], docs])
        self.blocks.append((contents, docs))

    def earliest(self, contents: np.ndarray) -> np.ndarray:
        """The least document holding each content, looked up in every block."""
        order = np.argsort(contents)  # a search in sorted order stays in the processor's caches
        contents, least = contents[order], np.full(len(contents), np.iinfo("int64").max)
        for known, docs in self.blocks:
            at = np.minimum(np.searchsorted(known, contents), len(known) - 1)
            least = np.where(known[at] == contents, np.minimum(least, docs[at]), least)
        found = np.empty_like(least)
        found[order] = least
        return found


def owners_verdicts(
    found: DataFrame, extract: Callable[[pd.DataFrame], Iterator[tuple[int, Sequences]]], merges: Callable[[int, int], bool] | None, owners: int
) -> DataFrame:
    """Which sequences of each document are in an earlier one: ``doc_id, again, unsure``.

    ``again`` packs the contents that an earlier document holds; ``unsure`` those
    that are the first of their kind while others share the seed. Without ``merges``
    an owner sorts its whole share once, as one block. Owners answer in packed arrays
    too, at most one for each group of documents. There are as many groups as owners.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            own = [(doc_id, *sequences) for doc_id, sequences in extract(batch) if len(sequences[0])]
            if own:
                docs = np.array([x[0] for x in own], "int64")
                seeds, contents = (np.concatenate([x[k] for x in own]) for k in (1, 2))
                which = np.repeat(np.arange(len(own), dtype="uint32"), [len(x[1]) for x in own])
                owner = (seeds % np.uint64(owners)).astype("int32")
                order = np.argsort(owner, kind="stable")
                cuts = np.flatnonzero(np.diff(owner[order])) + 1
                rows = []
                for part in np.split(order, cuts):
                    some, place = np.unique(which[part], return_inverse=True)
                    rows.append((owner[part[0]], docs[some].tobytes(), place.astype("u4").tobytes(), (seeds[part] >> np.uint64(32)).astype("u4").tobytes(), contents[part].tobytes()))
                yield pd.DataFrame(rows, columns=["owner", "docs", "which", "seeds", "contents"])

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        index = BlockIndex(merges or (lambda known, new: False))
        docs = np.concatenate([np.frombuffer(d, "i8")[np.frombuffer(w, "u4")] for d, w in zip(rows["docs"], rows["which"], strict=True)])
        seeds, contents = np.frombuffer(b"".join(rows["seeds"]), "u4"), np.frombuffer(b"".join(rows["contents"]), "u8")
        ends = batch_ends([len(c) // 8 for c in rows["contents"]]) if merges else np.array([len(contents)])
        del rows
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
            index.insert(contents[start:end], docs[start:end])
        again = docs > index.earliest(contents)
        kinds = np.flatnonzero(~again)
        order, first = firsts(contents[kinds])
        kinds = kinds[order[first]]
        shared, n = np.unique(seeds[kinds], return_counts=True)
        unsure = ~again & np.isin(seeds, shared[n > 1])
        told = np.flatnonzero(again | unsure)
        group = ((docs[told].view("uint64") * np.uint64(BASE) >> np.uint64(32)) % np.uint64(owners)).astype("int32")
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(told) else []
        answers = [(group[p[0]], *(values[told[p]].tobytes() for values in (docs, contents, again))) for p in parts]
        return pd.DataFrame(answers, columns=["group", "docs", "contents", "again"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        docs, contents, again = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("docs", "i8"), ("contents", "u8"), ("again", "?")))
        order = np.argsort(docs, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(docs[order])) + 1)
        return pd.DataFrame([(docs[p[0]], contents[p[again[p]]].tobytes(), contents[p[~again[p]]].tobytes()) for p in parts], columns=["doc_id", "again", "unsure"])

    dealt = found.mapInPandas(deal, "owner int, docs binary, which binary, seeds binary, contents binary")
    answers = dealt.groupBy("owner").applyInPandas(judge, "group int, docs binary, contents binary, again binary")
    return answers.groupBy("group").applyInPandas(gather, "doc_id long, again binary, unsure binary")


def packed(values: bytes | None) -> np.ndarray:
    """The contents in a packed array, or none for null."""
    return np.frombuffer(values if values is not None else b"", "u8")


def with_repeats(documents: DataFrame, tokens: Tokens, window: int, seed: int, merges: Callable[[int, int], bool] | None = None) -> DataFrame:
    """``doc_id, text, again, windows``: repeated stretches and single windows of each document.

    Documents without an id come before or after no other, so they are compared with none.
    """

    def sampled(batch: pd.DataFrame) -> Iterator[tuple[int, Sequences]]:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            _, _, _, seeds, contents = stretches(tokens(text), window, seed)
            contents, first = np.unique(contents, return_index=True)
            yield doc_id, (seeds[first], contents)

    def single(batch: pd.DataFrame) -> Iterator[tuple[int, Sequences]]:
        for doc_id, text, unsure in zip(batch["doc_id"], batch["text"], batch["unsure"], strict=True):
            prints, starts, counts, _, contents = stretches(tokens(text), window, seed)
            open_ends = np.isin(contents, packed(unsure))
            own = np.unique(prints(spread(starts[open_ends], counts[open_ends]), window))
            yield doc_id, (own, own)

    corpus = texts(documents)
    size = corpus.agg(F.sum(F.length("text"))).first()[0] or 0
    owners = max(int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // OWNER_BYTES)
    verdicts = stored(owners_verdicts(corpus.where("doc_id is not null"), sampled, merges, owners), "repeats-stretches")
    unsure = verdicts.where(F.length("unsure") > 0).select("doc_id", "unsure")
    windows = stored(owners_verdicts(corpus.join(unsure, "doc_id"), single, merges, owners), "repeats-windows")
    return corpus.join(verdicts.select("doc_id", "again"), "doc_id", "left").join(windows.select("doc_id", F.col("again").alias("windows")), "doc_id", "left")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every position of the stretches."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(starts) else starts


def covered(tokens: np.ndarray, again: np.ndarray, windows: np.ndarray, window: int, seed: int, inside: bool) -> np.ndarray:
    """Which tokens lie in a repeated window; with ``inside`` also those repeated within the text."""
    prints, starts, counts, _, contents = stretches(tokens, window, seed)
    repeated = np.zeros(max(0, len(tokens) - window + 1), bool)
    whole = np.isin(contents, again)
    repeated[spread(starts[whole], counts[whole])] = True
    if len(repeated) and (inside or len(windows)):
        own = prints(np.arange(len(repeated)), window)
        repeated |= np.isin(own, windows)
        if inside:
            later = np.ones(len(own), bool)
            later[np.unique(own, return_index=True)[1]] = False
            repeated |= later
    edges = np.zeros(len(tokens) + 1, "int64")
    at = np.flatnonzero(repeated)
    edges[at] += 1
    edges[at + window] -= 1
    return np.cumsum(edges[:-1]) > 0
