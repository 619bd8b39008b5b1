"""Byte-level BPE through a sentencepiece model built from the vocabulary.

A rank file lists byte strings by merge rank. Each byte is mapped to one
character, each entry becomes a piece scored by its negative rank, and text is not
normalised, so sentencepiece performs the same merges. Texts are first cut by the
vocabulary's split pattern; the resulting pre-tokens are encoded separately.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame

from floodwatch.llm.tables import slices, texts

# How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character BASE + b: letters without special meaning to sentencepiece.
BASE = 0x100
CHARACTERS = "".join(chr(BASE + b) for b in range(256))
BPE, NORMAL, UNKNOWN = 2, 1, 2
# Distinct words a worker process remembers, about 100 MB.
REMEMBERED = 300_000
# White space next to white space or to an end of the text, where a cut at every space would be wrong.
ADJACENT_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def mapped(data: bytes) -> str:
    return "".join([CHARACTERS[b] for b in data])


def unmapped(text: str) -> bytes:
    return bytes(ord(c) - BASE for c in text)


def vocabulary(rank_file: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in order of rank."""
    entries = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, rank_file.splitlines()))
    return [piece for _, piece in entries]


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the last id is for unknown characters."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    def field(number: int, value: bytes | float | int) -> bytes:
        if isinstance(value, bytes):
            return varint(number << 3 | 2) + varint(len(value)) + value
        if isinstance(value, float):
            return varint(number << 3 | 5) + struct.pack("<f", value)
        return varint(number << 3) + varint(value)

    entries = [(mapped(piece), -float(rank), NORMAL) for rank, piece in enumerate(pieces)] + [("<unk>", 0.0, UNKNOWN)]
    model = [field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in entries]
    trainer = field(3, BPE) + field(40, len(pieces))
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(model) + field(2, trainer) + field(3, normaliser)


Encoded = tuple[str, bytes]  # token ids in decimal, joined by commas, and the bytes they decode to


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes; remembers words it has seen.

    No pre-token crosses a single space between two other characters: the space
    always begins the next one. Texts are cut there, and each distinct word is
    split into pre-tokens, encoded and decoded once.
    """

    def __init__(self, model: bytes):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.bytes_of = [unmapped(self.model.id_to_piece(i)) for i in range(self.model.vocab_size() - 1)]
        self.decimals = [str(i) for i in range(len(self.bytes_of))]
        self.known: dict[str, Encoded] = {}

    def words(self, text: str) -> list[str]:
        """The text, cut before each single space."""
        if not text:
            return []
        first, *others = WORD_GAP.split(text) if ADJACENT_SPACE.search(text) else text.split(" ")
        return [first, *[" " + word for word in others]]

    def pretokens(self, word: str) -> list[str]:
        """The word, cut by the split pattern; ASCII letters after a space are one pre-token."""
        return [word] if word[:1] == " " and word.isascii() and word[1:].isalpha() else self.split(word)

    def encode(self, texts: Sequence[str]) -> Iterator[list[Encoded]]:
        """The tokens of each text, word by word."""
        cut = [self.words(text) for text in texts]
        distinct = set(chain.from_iterable(cut))
        if len(self.known) + len(distinct) > REMEMBERED:
            self.known = {word: self.known[word] for word in distinct & self.known.keys()}
        missing = list(distinct - self.known.keys())
        tokens = list(map(self.pretokens, missing))
        new = list(set(chain.from_iterable(tokens)))
        ids = dict(zip(new, self.model.encode([mapped(t.encode()) for t in new], num_threads=1), strict=True))
        decimal, decoded = self.decimals.__getitem__, self.bytes_of.__getitem__
        for word, own in zip(missing, tokens, strict=True):
            joined = ids[own[0]] if len(own) == 1 else list(chain.from_iterable(map(ids.__getitem__, own)))
            self.known[word] = ",".join(map(decimal, joined)), b"".join(map(decoded, joined))
        return (list(map(self.known.__getitem__, words)) for words in cut)


@lru_cache(maxsize=1)
def worker_bpe(model: bytes) -> ByteBpe:
    """The encoder of this worker process, which keeps what it has learned for its next task."""
    return ByteBpe(model)


def byte_bpe_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every whole text, decode the ids again, and describe both.

    Null and empty texts have no tokens. Columns: ``doc_id, n_tokens``, SHA-256 of
    the comma-joined ids and of the decoded bytes.
    """
    model = sentencepiece_model(vocabulary(rank_file))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = worker_bpe(model)
        for batch in slices(batches, 8_000_000):
            rows = []
            for doc_id, words in zip(batch["doc_id"], bpe.encode(batch["text"]), strict=True):
                ids, decoded = (joined.join([word[k] for word in words]) for k, joined in enumerate((",", b"")))
                rows.append((doc_id, ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(documents, as_bytes=False).mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_tokens(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text."""
    model = sentencepiece_model(vocabulary(rank_file))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = worker_bpe(model)
        for batch in slices(batches):
            ids = [[int(i) for own, _ in words for i in own.split(",")] for words in bpe.encode(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

    return texts(documents, as_bytes=False).mapInPandas(tokens, "doc_id long, ids array<int>")
