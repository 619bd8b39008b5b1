"""De-duplication operators against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest

from floodwatch.llm import boilerplate, embeddings, exact_dedup, minhash, substring_dedup, suffix_dedup
from floodwatch.llm.components import components
from floodwatch.llm.stretches import batch_ends
from tests.llm.rows import by_id, documents, edited, texts, words


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def groups(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = {r.node: r.component_id for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("bucket_keys", [1_000_000, 2])
def test_identical_texts(spark, bucket_keys):
    values = [t or "" for t in texts()]
    found = by_id(exact_dedup.exact_duplicates(documents(spark), bucket_keys))
    for i, text in enumerate(values):
        same = [j for j, t in enumerate(values) if t == text]
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest(text.encode()))


def test_directory_doubles_until_buckets_fit():
    assert exact_dedup.directory({}, 10) == [0]
    top = 2**exact_dedup.MAX_DEPTH
    assert exact_dedup.directory({0: 8, top // 4: 8, top - 1: 3}, 10) == [0, 1, 2, 2]


def test_near_duplicates(spark):
    base = words(9, 200)
    chain = [" ".join(edited(base, *range(0, 8 * k, 8))) for k in range(12)]
    values = texts() + chain
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in values:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    want = groups(range(len(values)), links)
    found = by_id(minhash.near_duplicates(documents(spark, values), width=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), want[i], want[i] == i) for i in want}


def test_links_that_the_least_member_does_not_have(spark):
    """In one bucket, 2 and 3 are alike, but neither is like 1."""
    sets = {1: range(0, 10), 2: range(100, 120), 3: range(101, 121)}
    values = spark.createDataFrame([(k, bytearray(np.array(v, "u8").tobytes())) for k, v in sets.items()], "doc_id long, values binary")
    buckets = spark.createDataFrame([(0, 5, k, 1) for k in sets], "band int, value long, doc_id long, least long")
    roots = spark.createDataFrame([], "node long, component_id long")
    found = minhash.remaining_links(buckets, roots, values, 80, block=1).collect()
    assert {tuple(sorted(r)) for r in found} == {(2, 3)}


def test_repeated_words(spark):
    seen, found = set(), by_id(substring_dedup.without_repeated_words(documents(spark)))
    for i, text in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(w) - 19):
            window = tuple(w[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(found[i]) == (i, len(w), len(gone), digest(kept.encode()), kept)


def test_repeated_bytes(spark):
    seen, found = set(), by_id(suffix_dedup.without_repeated_bytes(documents(spark)))
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        own = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = {k for at, window in enumerate(own) if window in seen for k in range(at, at + 50)}
        seen.update(own)
        kept = bytes(x for k, x in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i])[:5] == (i, len(data), len(gone), spans, digest(kept)) and bytes(found[i].kept) == kept


def test_documents_without_an_id_are_compared_with_none(spark):
    text = " ".join(words(6, 60))
    frame = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    for operator in (substring_dedup.without_repeated_words, suffix_dedup.without_repeated_bytes):
        assert {r.doc_id: r.n_removed > 0 for r in operator(frame).collect()} == {None: False, 1: False, 2: True}


def test_lines_on_many_sites(spark):
    values = [f"own {i}\n shared \n\npair {i // 2}" for i in range(14)] + [None, "", "shared"]
    found = by_id(boilerplate.without_boilerplate(documents(spark, values), sites=7))
    assert found[3].text == "own 3\n\npair 1" and (found[3].n_lines, found[3].n_removed) == (4, 1)
    assert found[14].text == found[15].text == found[16].text == "" and found[16].n_removed == 1
    assert by_id(boilerplate.without_boilerplate(documents(spark, values), sites=8))[3].n_removed == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.2 * (i % 5)).tolist() for i in range(150)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, vectors[0][:8], vectors[0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + odd)] + [(900, vectors[0], None)]
    links = []
    for i in [*range(150), 157]:
        for j in range(i):
            a, b = (np.array(rows[k][1], "f4").astype("f8") if k < 150 or k == 157 else None for k in (i, j))
            if b is not None and i % 2 == j % 2 and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.93:
                links.append((i, j))
    found = by_id(embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=16), "vec_id")
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(150, 157), 900])
    count = {i: sum(i in link for link in links) for i in found}
    assert all(found[i].n_links <= count[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * 2 * len(links) > 0


def test_near_vectors_of_any_length_are_found(spark):
    """Pairs just above the threshold, among 64, 128 and 256 numbers."""
    random, rows, pairs = np.random.default_rng(3), [], 150
    for size in (64, 128, 256):
        first, other = random.normal(size=(2, pairs, size))
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        other -= (other * first).sum(axis=1, keepdims=True) * first
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        for vectors in (first, 0.932 * first + math.sqrt(1 - 0.932**2) * other):
            rows += [(len(rows) + k, v.tolist(), 1) for k, v in enumerate(vectors)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    links = {r.vec_id: r.n_links for r in found.collect()}
    for start in range(0, len(rows), 2 * pairs):
        assert 0.9 * pairs <= sum(links[k] for k in range(start, start + pairs)) <= pairs


def test_comparisons_grow_slower_than_the_square_of_the_rows():
    def comparisons(rows):
        tables, bits = embeddings.table_shape(rows, 0.93, 0.97, 1000)
        return tables * rows * rows / 2**bits

    assert comparisons(2**30) < comparisons(2**20) * 2 ** (10 * 1.25)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    operators = [exact_dedup.exact_duplicates, minhash.near_duplicates, substring_dedup.without_repeated_words, suffix_dedup.without_repeated_bytes, boilerplate.without_boilerplate]
    assert [operator(none).count() for operator in operators] == [0] * 5
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_small_pieces_join_the_index_in_batches():
    assert batch_ends([3] * 1000, size=1000).tolist() == [999, 1998, 2997, 3000]
    assert batch_ends([5, 2000, 1], size=1000).tolist() == [5, 2006]
    assert batch_ends([7], size=1000).tolist() == [7]
