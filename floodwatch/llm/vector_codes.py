"""Vector compression: codebooks for parts of vectors, learned by exact ball k-means.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in that part's codebook. Rounds of assignment and averaging learn the
entries. The parts that chose an entry form a ball around it, and the ball decides
what a round has to compute:

* only entries whose distance is at most twice the ball's radius are its neighbours;
* parts nearer to their entry than half the way to its nearest neighbour form the
  stable core, which cannot change and is skipped;
* for the others, the distance to their own entry says which neighbours can be nearer.

All numbers are whole and all tests are on squared distances, so nothing is rounded
and the result is that of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import stored
from floodwatch.llm.vectors import matrix, whole_vectors

FAR = np.iinfo("int64").max


def squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest_entries(values: np.ndarray, codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower index.

    ``codes`` holds each part's entry so far; the better it is, the less is computed.
    """
    distance = squares(values - book[codes])
    between = squares(book[:, None] - book[None])
    np.fill_diagonal(between, FAR)
    radius = np.zeros(len(book), "int64")
    np.maximum.at(radius, codes, distance)
    between[between > 4 * radius[:, None]] = FAR  # not neighbours of this ball
    ring = np.flatnonzero(4 * distance >= between.min(axis=1)[codes])  # all but the stable cores
    own, reach = codes[ring], 4 * distance[ring]
    best, least = codes.copy(), distance.copy()
    for entry in range(len(book)):
        rows = ring[between[own, entry] <= reach]
        found = squares(values[rows] - book[entry])
        better = (found < least[rows]) | (found == least[rows]) & (entry < best[rows])
        best[rows[better]], least[rows[better]] = entry, found[better]
    return best, least


def assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows with new ``codes`` and ``error``, and one row per task that only holds ``sums``.

    ``sums`` counts and adds up the parts that chose each entry: a flat array by
    part, entry and position, the count last.
    """
    parts, entries, width = books.shape
    kept = [c for c in rows.columns if c not in ("codes", "error", "sums")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, names, types = np.zeros((parts, entries, width + 1), "int64"), [*kept, "codes", "error", "sums"], None
        for batch in batches:
            values = matrix(batch).reshape(-1, parts, width)
            before = np.frombuffer(b"".join(batch["codes"].to_pylist()), "u1").reshape(-1, parts).astype("int64")
            codes, error = np.zeros(before.shape, "u1"), np.zeros(len(values), "int64")
            for part in range(parts):
                best, least = nearest_entries(values[:, part], before[:, part], books[part])
                codes[:, part], error = best, error + least
                for entry in range(entries):
                    members = values[best == entry, part]
                    sums[part, entry] += np.append(members.sum(axis=0), len(members))
            columns = [*(batch[c] for c in kept), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)]
            types = [c.type for c in columns] + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(values), types[-1])], names)
        if types:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types[:-1]), pa.array([sums.ravel().tolist()], types[-1])], names)

    types = dict(rows.dtypes)
    return rows.mapInArrow(assign, ", ".join(f"`{c}` {types[c]}" for c in kept) + ", codes binary, error long, sums array<long>")


def averaged(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean part, rounded down; entries that no part chose stay as they are."""
    found = table.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    parts, entries, width = books.shape
    sums = np.zeros(parts * entries * (width + 1), "int64")
    for row in found:
        sums[row.pos] = row.total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compressed_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors, with what the compression loses.

    Vectors that are null, or hold null or non-finite components, are dropped; shorter
    ones count as ending in zeros. Codebooks start as the parts of the vectors with the
    smallest ids, fewer than ``entries`` if there are fewer vectors, and see every
    vector in every round. Each round stores its assignment, so a lost executor costs
    one task. Columns: ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared
    distance), ``label_error`` (summed over the label, null being one) and
    ``codebooks_sha256``, the digest of all entries' numbers, comma-joined.
    """
    vectors = whole_vectors(embeddings, scale, "label", parts=parts)
    first = matrix(vectors.orderBy("vec_id").limit(entries).select("vector").toArrow())
    books = first.reshape(len(first), parts, first.shape[1] // parts).transpose(1, 0, 2)
    table = vectors.withColumn("codes", F.lit(bytes(parts)))
    for _ in range(rounds):
        table = stored(assigned(table, books), "vector-codes")
        books = averaged(table, books)
        table = table.where("sums is null")
    coded = stored(assigned(table, books).where("sums is null").select("vec_id", "label", "codes", "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
