"""Personal data: finding it, finding what gives it away, and taking both out of texts.

Addresses, card and phone numbers follow fixed patterns. Beyond them, words near a
protected value can reveal it. How strongly is estimated over the whole corpus:
the information a word gives about the value, ``log2 P(value | word) / P(value)``,
as a share of all there is to know, ``-log2 P(value)``. ``P(value | word)`` is taken at
its lower confidence bound, so the fewer documents hold a word, the less it tells.
Words over the disclosure threshold are generalised wherever they stand, also far
from the value and in documents without it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import slices, stored, texts

KINDS = ["email", "ip", "card", "phone", "term"]  # the last is what the corpus statistics add
# The tail of an address; its name part is read backwards from here, so long words cost linear time.
EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which the lookbehind states to avoid retries there.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
FILTER_BITS, PAGE_BITS = 2**26, 2**15  # 8 MB in all; a page is what Spark's bitmap functions fill
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def small(digits: str) -> bool:
    """Whether a part of a network address is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def emails(text: str) -> Iterator[Span]:
    end = 0
    for tail in EMAIL_TAIL.finditer(text):
        start = tail.start()
        while start > end and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < tail.start():
            end = tail.end()
            yield start, 0, end


def base_spans(text: str) -> list[Span]:
    """Addresses, card and phone numbers in a text, by start, then kind."""
    found = list(emails(text))
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(small(part) for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def words_near(text: str, spans: list[Span], words: int) -> Iterator[tuple[str, str]]:
    """The nearest ``words`` words on each side of each span: value and word."""
    reach = 40 * words
    for start, _, end in spans:
        left = list(WORD.finditer(text, max(0, start - reach), start))[-words:]
        right = list(WORD.finditer(text, end, end + reach))[:words]
        for m in left + right:
            if not any(s < m.end() and m.start() < e for s, _, e in spans):
                yield text[start:end], m[0].lower()


def gaps(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text between its base spans."""
    done = 0
    for start, _, end in [*base_spans(text), (len(text), 0, len(text))]:
        if start > done:
            yield done, start
        done = max(done, end)


def hashed(values: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(values, dtype=object), categorize=False).view("int64")


def distinct_words(text: str) -> set[str]:
    """The words of a text outside its base spans."""
    return {word.lower() for word in set().union(*(WORD.findall(text, *gap) for gap in gaps(text)))}


def least_share(hits: Column, n: Column, errors: float) -> Column:
    """Lower end of the Wilson interval for a share, ``errors`` standard errors wide on each side."""
    square = errors * errors
    return (hits + square / 2 - errors * F.sqrt(hits * (n - hits) / n + square / 4)) / (n + square)


def word_filter(words: DataFrame) -> np.ndarray:
    """A bit for each :data:`FILTER_BITS`-th part of the hashes, set where ``word`` has one; its size is fixed."""
    place = F.pmod("word", F.lit(FILTER_BITS)) + 1
    pages = words.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS // PAGE_BITS, PAGE_BITS // 8), "uint8")
    for page in pages.toLocalIterator():
        bits[page.page - 1] = np.frombuffer(page.bits, "uint8")
    return bits.reshape(-1)


def maybe_in(bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which hashes may be among the filter's words; never false for one that is."""
    place = words % FILTER_BITS
    return (bits[place >> 3] >> (place & 7).astype("uint8") & 1).astype(bool)


def occurrences(corpus: DataFrame, words: DataFrame) -> DataFrame:
    """Every place in the corpus of the hashed ``word`` s, outside base spans: ``doc_id, start, end``.

    A filter leaves few other words to be joined.
    """
    bits = word_filter(words)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            own = [distinct_words(text) for text in batch["text"]]
            every = list(set().union(*own))
            hashes = hashed(every)
            known = {every[i]: hashes[i] for i in np.flatnonzero(maybe_in(bits, hashes))}
            rows = []
            for doc_id, text, some in zip(batch["doc_id"], batch["text"], own, strict=True):
                if not some.isdisjoint(known):
                    rows += [(doc_id, known[w], m.start(), m.end()) for gap in gaps(text) for m in WORD.finditer(text, *gap) if (w := m[0].lower()) in known]
            yield pd.DataFrame(rows, columns=["doc_id", "word", "start", "end"])

    return corpus.mapInPandas(places, "doc_id long, word long, start int, end int").join(words, "word").drop("word")


def revealing_words(documents: DataFrame, threshold: float = 0.9, errors: float = 1.0, words: int = 4) -> DataFrame:
    """Where words that reveal protected values stand: ``doc_id`` and ``terms``, an array of spans.

    ``P(value | word)`` is the share of the documents with the word that have it near
    the value, less ``errors`` standard errors. Counts cover all documents.
    """

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows += [(doc_id, *row) for row in words_near(text, base_spans(text), words)]
            frame = pd.DataFrame(rows, columns=["doc_id", "value", "word"])
            yield frame.assign(value=hashed(list(frame["value"])), word=hashed(list(frame["word"])))

    def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch["text"]:
                counts.update(distinct_words(text))
            if len(counts) > 300_000:
                yield pd.DataFrame({"word": hashed(list(counts)), "n": list(counts.values())})
                counts.clear()
        yield pd.DataFrame({"word": hashed(list(counts)), "n": list(counts.values())})

    corpus = texts(documents, as_bytes=False)
    found = stored(corpus.mapInPandas(near, "doc_id long, value long, word long"), "pii-near")
    values = found.groupBy("value").agg(F.count_distinct("doc_id").alias("value_documents"))
    pairs = found.groupBy("value", "word").agg(F.count_distinct("doc_id").alias("together"))
    pairs = stored(pairs.join(values, "value"), "pii-pairs")
    counts = corpus.mapInPandas(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = documents.count()
    counted = pairs.join(counts, "word")
    p_value = F.col("value_documents") / F.lit(max(2, total + 1))
    p_given_word = least_share(F.col("together"), F.greatest("n", "together"), errors)
    disclosed = F.log2(p_given_word / p_value) / -F.log2(p_value)
    revealing = stored(counted.where(disclosed >= threshold).select("word").distinct(), "pii-revealing")
    spans = occurrences(corpus, revealing).groupBy("doc_id").agg(F.collect_set(F.array("start", "end")).alias("terms"))
    return stored(spans, "pii-terms")


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, text string"


def personal_data(documents: DataFrame, threshold: float = 0.9, errors: float = 1.0) -> DataFrame:
    """All spans of personal data in every whole text, and the text with them generalised.

    Null and empty texts hold none. Spans are written ``kind:start:end`` in
    characters, the end exclusive, by start, then in the order of :data:`KINDS`;
    ``base_sha256`` covers those that follow fixed patterns. In ``text`` each run of
    overlapping spans becomes ``<kind>`` of its first.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, terms in zip(batch["doc_id"], batch["text"], batch["terms"], strict=True):
                base = base_spans(text)
                spans = with_terms(base, terms)
                counts = Counter(kind for _, kind, _ in base)
                rows.append((doc_id, *(counts[k] for k in range(4)), hashlib.sha256(written(base).encode()).hexdigest(), written(spans), generalised(text, spans)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    terms = revealing_words(documents, threshold, errors)
    return texts(documents, as_bytes=False).join(terms, "doc_id", "left").mapInPandas(describe, FOUND)


def with_terms(base: list[Span], terms: np.ndarray | None) -> list[Span]:
    """Base spans and those of revealing words, in order."""
    return sorted(base + [(int(start), KINDS.index("term"), int(end)) for start, end in terms]) if terms is not None else base


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def generalised(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def sanitised(documents: DataFrame, threshold: float = 0.9, errors: float = 1.0) -> DataFrame:
    """The documents with personal data generalised in ``text``; null texts and other columns stay as they are.

    What a text has to hide depends on the text alone, so ids may be null or repeated:
    every row comes out once.
    """
    key = F.xxhash64("text")
    terms = revealing_words(documents.select(key.alias("doc_id"), "text"), threshold, errors).withColumnRenamed("doc_id", "key")

    @F.pandas_udf("string")
    def hidden(text: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([generalised(t, with_terms(base_spans(t), own)) if t is not None else None for t, own in zip(text, terms, strict=True)], dtype=object)

    rows = documents.select(F.struct("*").alias("row"), key.alias("key")).join(terms, "key", "left")
    return rows.select(F.col("row").withField("text", hidden("row.text", "terms")).alias("row")).select("row.*")
