"""Exact top-k search by inner product: a nearest-neighbour join over Voronoi cells.

Vectors go to the cell of their nearest pivot. A cell is summed up by its size and
radius, which bound what any of its members can score with a query. A query travels
only to the cells that may still beat the scores it is sure of from a small sample;
there it meets the members block by block, and the best of all cells are merged.
Queries are the smaller side, so they are what is copied; vectors move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.llm.tables import stored
from floodwatch.llm.vectors import matrix

SAMPLE = 1000  # vectors that give each query its first scores; the first of them are the pivots
NOTHING = -(2**62)  # below every score
MOST_TASKS = 4096
ROWS = "tile int, side int, id long, least long, vector array<long>"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floating point only where no sum can be rounded."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype("f8") @ b.T.astype("f8")).astype("int64") if largest < 2**53 else a @ b.T


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, ``NOTHING`` if there are fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.full(len(scores), NOTHING)


def best(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores from ``least`` on, ties to the lower column."""
    bar = np.maximum(np.maximum(kth_best(scores, k), least), NOTHING + 1)
    rows, columns = np.nonzero(scores >= bar[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[first]


def scored(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Scores of all pairs; those of a vector with itself count as ``NOTHING``."""
    scores = products(queries, vectors)
    scores[query_ids[:, None] == ids] = NOTHING
    return scores


def search(k: int, step: int = 256):
    """Answers queries tile by tile, from rows sorted by tile, a tile's vectors before its queries."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, block = None, [], None
        for batch in batches:
            tiles, sides = np.asarray(batch["tile"]), np.asarray(batch["side"])
            starts = np.flatnonzero(np.diff(2 * tiles.astype("int64") + sides, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(tiles)), strict=True):
                ids, values = np.asarray(batch["id"])[start:end], matrix(batch.slice(start, end - start))
                if tiles[start] != tile:
                    tile, held, block = tiles[start], [], None
                if sides[start] == 0:
                    held.append((ids, values))
                    continue
                if block is None and held:
                    members = np.concatenate([x[0] for x in held])
                    order = np.argsort(members, kind="stable")
                    block, held = (members[order], np.concatenate([x[1] for x in held])[order]), []
                least = np.asarray(batch["least"])[start:end]
                for at in range(0, end - start if block else 0, step):
                    some = slice(at, at + step)
                    scores = scored(values[some], ids[some], block[1], block[0])
                    rows, columns = best(scores, least[some], k)
                    found = [ids[some][rows], block[0][columns], scores[rows, columns]]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return answers


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64, block_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, none approximated.

    Both tables have ``vec_id`` and ``vector``, whole numbers of one length
    (:func:`floodwatch.llm.vectors.whole_vectors`). A query never finds its own id.
    Ties go to the smaller ``vec_id``; queries with fewer than ``k`` others get all.
    Cells of any size are cut into blocks of about ``block_rows``, the most vectors a
    task holds. Columns: ``query_id, rank, vec_id, score``.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample_ids, known = np.asarray(sample["vec_id"]), matrix(sample)
    centres = known[:pivots].astype("f8")

    def into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch).astype("f8")
            cell = ((centres**2).sum(axis=1) - 2 * values @ centres.T).argmin(axis=1) if len(values) else np.zeros(0, "int64")
            distance = np.linalg.norm(values - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(cell.astype("i4")), pa.array(distance)], ["vec_id", "vector", "cell", "distance"])

    cells = stored(vectors.select("vec_id", "vector").mapInArrow(into_cells, "vec_id long, vector array<long>, cell int, distance double"), "search-cells")
    radius, blocks = np.zeros(max(1, len(centres))), np.zeros(max(1, len(centres)), "int64")
    for row in cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[row.cell], blocks[row.cell] = row.radius, -(-row.n // block_rows)
    first = np.cumsum(blocks) - blocks

    def to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = np.asarray(batch["vec_id"]), matrix(batch)
            if not len(ids) or not len(known):
                continue
            least = kth_best(scored(values, ids, known, sample_ids), k)
            reach = values.astype("f8") @ centres.T + np.linalg.norm(values.astype("f8"), axis=1)[:, None] * radius
            needed = reach * (1 + 1e-9 * np.sign(reach)) + 1 >= least[:, None]  # room for rounding
            tiles = [np.concatenate([np.arange(f, f + n) for f, n in zip(first[row], blocks[row], strict=True)] or [first[:0]]) for row in needed]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(least), pa.array([t.tolist() for t in tiles], pa.list_(pa.int32()))], ["id", "vector", "least", "tiles"])

    sent = queries.select("vec_id", "vector").mapInArrow(to_tiles, "id long, vector array<long>, least long, tiles array<int>")
    sent = sent.select(F.explode("tiles").alias("tile"), F.lit(1).alias("side"), "id", "least", "vector")
    of_cell = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("cell") + 1)
    tile = of_cell(first) + F.pmod(F.xxhash64("vec_id"), of_cell(blocks))
    members = cells.select(tile.cast("int").alias("tile"), F.lit(0).alias("side"), F.col("vec_id").alias("id"), F.lit(NOTHING).cast("long").alias("least"), "vector")
    tasks = int(min(max(1, blocks.sum()), MOST_TASKS))
    met = members.unionByName(sent).repartition(tasks, "tile").sortWithinPartitions("tile", "side")
    found = met.mapInArrow(search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
