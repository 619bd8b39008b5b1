"""Top-k search, vector codes and infilling texts against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodwatch.llm.fill_in_middle import SkipList, fill_in_middle, restored, widths
from floodwatch.llm.top_k import top_k
from floodwatch.llm.vector_codes import compressed_vectors, nearest_entries
from floodwatch.llm.vectors import whole_vectors
from tests.llm.rows import by_id, documents, texts

ODD = [None, [], [None, 1.0, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [0.0] * 4, [0.5, -0.25]]
SCHEMA = "vec_id long, embedding array<float>, label int, cell int, codes string"


def embeddings(spark, n: int = 300, width: int = 4):
    """Clustered vectors with many repeats, then odd ones; column names clash with the operators' own."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, width))
    values = [(centres[i % 9] + rng.normal(size=width) * 0.1 * (i % 4)).tolist() for i in range(n)] + ODD
    rows = [(i, v, None if i % 7 == 0 else i % 3, i, "x") for i, v in enumerate(values)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(rows, scale: int, width: int) -> dict[int, np.ndarray]:
    """Whole-number vectors by id, shorter ones filled with zeros."""
    good = {r[0]: r[1] for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()}
    return {i: np.floor(scale * np.array([*v, *[0.0] * (width - len(v))], "f4").astype("f8")).astype("int64") for i, v in good.items()}


@pytest.mark.parametrize("k, pivots, block_rows", [(10, 64, 20_000), (3, 5, 7), (400, 2, 50)])
def test_top_k_finds_the_highest_scores(spark, k, pivots, block_rows):
    rows, frame = embeddings(spark)
    vectors = whole_vectors(frame, 1024)
    found = top_k(vectors, vectors.where("vec_id % 20 = 5"), k, pivots, block_rows).collect()
    known, want = usable(rows, 1024, 4), []
    for query in (i for i in known if i % 20 == 5):
        order = sorted((-int(known[query] @ v), i) for i, v in known.items() if i != query)[:k]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_cells_that_cannot_win_are_not_searched(spark):
    """Far clusters, and a query that sits in one of them."""
    rows = [(i, [100.0 * (i % 4 == 0), 100.0 * (i % 4 == 1), 0.0, float(i % 4 > 1)], 0, 0, "") for i in range(2000)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), 1)
    found = top_k(vectors, vectors.where("vec_id = 400"), 5, pivots=8).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(i, 10_000) for i in (0, 4, 8, 12, 16)]


def test_nearest_entries_are_those_of_a_full_comparison():
    rng = np.random.default_rng(2)
    values, book = rng.integers(-50, 50, (4000, 3)), rng.integers(-50, 50, (16, 3))
    book[9] = book[4]  # equal entries: the lower index wins
    every = ((values[:, None] - book) ** 2).sum(axis=-1)
    for codes in (np.zeros(4000, "int64"), rng.integers(0, 16, 4000), every.argmin(axis=1)):
        best, least = nearest_entries(values, codes, book)
        assert (best == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


@pytest.mark.parametrize("n", [300, 3])
def test_vector_codes(spark, n):
    rows, frame = embeddings(spark, n)
    known = usable(rows, 4096, 4)
    ids, labels = list(known), {r[0]: r[2] for r in rows}
    values = np.stack(list(known.values())).reshape(len(ids), 2, 2)
    books = values[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distance = ((values[:, :, None] - books) ** 2).sum(axis=-1)
        codes = distance.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if turn < 6 else ():
            members = values[codes[:, part] == entry, part]
            books[part, entry] = members.sum(axis=0) // len(members) if len(members) else books[part, entry]
    errors = distance.min(axis=2).sum(axis=1).tolist()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = by_id(compressed_vectors(frame, parts=2), "vec_id")
    assert found.keys() == known.keys()
    for i, code, error in zip(ids, codes, errors, strict=True):
        same = sum(e for j, e in zip(ids, errors, strict=True) if labels[j] == labels[i])
        assert tuple(found[i]) == (i, "".join(f"{c:02x}" for c in code), error, same, digest)


@pytest.mark.parametrize("unit", [None, r"\s*\S+"])
def test_skip_list_reaches_every_rank(unit):
    text = "one  two\nthree " * 700 + "é🙂"
    own = widths(text, re.compile(unit) if unit else None)
    units = SkipList(own)
    assert own.sum() == len(text)
    assert [units.place(rank) for rank in range(0, len(own) + 1, 13)] == [int(own[:rank].sum()) for rank in range(0, len(own) + 1, 13)]
    assert units.place(len(own)) == len(text) and SkipList(widths("", None)).place(0) == 0


@pytest.mark.parametrize("unit", [None, r"\S+"])
def test_fill_in_middle(spark, unit):
    values = [*texts(), *(f"{i} a<b <M" * (i % 9) for i in range(200)), "with <S> inside", "<P"]
    frame = documents(spark, values).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id"))).withColumn("cut", F.lit(1))
    shaped = fill_in_middle(frame, unit)
    found = {r.doc_id: r for r in shaped.withColumn("again", restored(F.col("text"), F.col("form"))).collect()}
    assert len(found) == len(values) and {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, value in enumerate(values):
        text, row = value or "", found[None if i == 3 else i]
        assert row.again == text
        if row.form == "plain":
            assert row.text == text and row.prefix_chars is row.middle_chars is None
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        parts = ["<P>" + text[:a], "<S>" + text[b:]]
        assert row.text == "".join(parts if row.form == "psm" else parts[::-1]) + "<M>" + text[a:b]
        assert unit is None or all(at in (0, len(text)) or text[at - 1].strip() and not text[at : at + 1].strip() for at in (a, b))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = whole_vectors(none, 1024)
    assert top_k(vectors, vectors).count() == compressed_vectors(none).count() == fill_in_middle(documents(spark, [])).count() == 0
