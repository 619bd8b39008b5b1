"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned on a sample turn vectors into balanced binary codes. The code is
cut into parts, one table each; vectors that agree in a part are candidates, and the
original vectors decide. A pair is counted in the first table where it meets.

Parts get one bit more with each doubling of the rows, so buckets stay small. Longer
parts agree less often, which more tables make up for: comparisons grow much slower
than the square of the rows, and recall depends neither on them nor on vector length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.components import with_components
from floodwatch.llm.tables import stored

LEAST_BITS = 8  # of a table's part of the code
SAMPLE_ROWS = 20_000  # rows the rotation is learned on, at most; every row is then encoded


def table_shape(rows: int, least: float, recall: float, block: int) -> tuple[int, int]:
    """How many tables, and bits for each, find a pair at the cosine ``least`` with chance ``recall``.

    The two signs of a coordinate differ with a chance of angle / pi.
    """
    bits = min(max(LEAST_BITS, int(math.log2(max(rows / block, 1)))), 31)
    agree = (1 - math.acos(least) / math.pi) ** bits
    return (1 if agree == 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))), bits


def learn_directions(sample: np.ndarray, bits: int) -> np.ndarray:
    """As many directions as the code has bits, from one learned rotation after another."""
    rotations = -(-bits // sample.shape[1])
    return np.hstack([learn_rotation(sample, start) for start in range(1, rotations + 1)])[:, :bits]


def learn_rotation(sample: np.ndarray, start: int = 1, rounds: int = 40) -> np.ndarray:
    """Principal directions, rotated so that the signs of the coordinates lose least.

    Different starts end in different rotations.
    """
    _, directions = np.linalg.eigh(sample.T @ sample)
    projected = sample @ directions
    rotation = np.linalg.qr(np.random.default_rng(start).normal(size=directions.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


def units(vectors: list[bytes]) -> np.ndarray:
    """Rows of unit length in double precision."""
    values = np.stack([np.frombuffer(v, "f4") for v in vectors]).astype("f8")
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def usable(embeddings: DataFrame) -> DataFrame:
    """Labelled vectors that have a direction, as packed 32-bit numbers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [np.array(v, "f4") for v in batch["embedding"]]
            good = [bool(len(v) and np.isfinite(v).all() and v.any()) for v in values]
            frame = pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "size": [len(v) for v in values], "vector": [v.tobytes() for v in values]})
            yield frame[good]

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.where("label is not null and embedding is not null and not exists(embedding, x -> x is null)")
    return rows.mapInPandas(pack, "vec_id long, label string, size int, vector binary")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least place connected with each of ``n`` places by the links ``a, b``."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93, recall: float = 0.97, block: int = 1000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Null labels, and vectors that are null, empty, zero or hold null or non-finite
    numbers, link with nothing; so do vectors of different lengths. Columns:
    ``vec_id, n_links`` (vectors linked directly), ``component_id`` (least id
    reachable) and ``kept``. A pair right at ``least`` is found with the chance
    ``recall``, nearer ones more often. Large buckets are compared block by block.
    """
    vectors = stored(usable(embeddings), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("size", "vector").toPandas()
    tables, bits = table_shape(vectors.count(), least, recall, block)
    learned = {size: learn_directions(units(list(rows["vector"])), tables * bits) for size, rows in sample.groupby("size")}

    @F.pandas_udf("array<int>")
    def code(size: pd.Series, vector: pd.Series) -> pd.Series:
        parts = pd.Series([None] * len(size), index=size.index, dtype=object)
        for n, rows in vector.groupby(size):
            # A length that the sample lacks gets random directions.
            directions = learned[n] if n in learned else np.random.default_rng(n).normal(size=(n, tables * bits))
            signs = (units(list(rows)) @ directions > 0).reshape(-1, tables, bits)
            parts.loc[rows.index] = list((signs @ (1 << np.arange(bits))).astype("int32"))
        return parts

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = (rows[rows["side"] == side] for side in (0, 1))
        table, inner = int(rows["table"].iloc[0]), rows["a"].iloc[0] == rows["b"].iloc[0]
        second = first if inner else second
        a = b = np.zeros(0, "int64")
        if len(first) and len(second):
            a, b = np.nonzero(units(list(first["vector"])) @ units(list(second["vector"])).T >= least)
            codes = [np.stack(side["code"].to_list()) for side in (first, second)]
            new = (codes[0][a] == codes[1][b]).argmax(axis=1) == table
            new &= (a < b) | (not inner)
            a, b = a[new], b[new] + (0 if inner else len(first))
        ids = np.concatenate([first["vec_id"], [] if inner else second["vec_id"]]).astype("int64")
        counts = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        linked = counts > 0
        return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked], "near": ids[local_roots(len(ids), a, b)][linked]})

    coded = stored(vectors.withColumn("code", code("size", "vector")), "vector-codes")
    entries = coded.select("*", F.posexplode("code").alias("table", "part"))
    bucket = ["label", "size", "table", "part"]
    sizes = entries.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    entries = entries.join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    met = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other"), "side": (F.col("own") > F.col("other")).cast("int")})
    found = met.groupBy(*bucket, "a", "b").applyInPandas(compare, "vec_id long, n_links long, near long")
    found = stored(found, "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(counts, "vec_id", "left").fillna(0, ["n_links"])
    return with_components(every, found.select(F.col("vec_id").alias("u"), F.col("near").alias("v")), "vec_id").select("vec_id", "n_links", "component_id", "kept")
