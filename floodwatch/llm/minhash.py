"""Near-duplicate documents: MinHash banding, signature and set verification, components.

Documents are sets of word shingles. Many universal hash minima are cut into bands;
documents that agree in a band are candidates, their signatures rule out most, and
full sets confirm the rest. Groups are found without comparing all pairs in a
bucket: every member meets the bucket's least member first, and only members that
are still in different components afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.components import components
from floodwatch.llm.tables import slices, stored, texts

BANDS, ROWS = 40, 6
# Odd multipliers and offsets of the universal hash functions, one for each signature place.
_random = np.random.default_rng(20240917)
MULTIPLIERS = _random.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
OFFSETS = _random.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)
SHINGLE_FACTORS = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
# Signatures agree in at least this share of places if the similarity is 0.8, but for a chance under one in a million.
SIGNATURE_SHARE = 0.67


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, "uint64")
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, len(words) if width < 4 else 0, "uint64")
    for i in range(width):
        total += hashes[i : len(words) - width + 1 + i] * SHINGLE_FACTORS[i]
    return np.unique(total ^ total >> np.uint64(32))


def minima(values: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set, 32 bits each."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, "uint64")
    for at in range(0, len(values), 512):
        least = np.minimum(least, (values[at : at + 512, None] * MULTIPLIERS + OFFSETS).min(axis=0))
    return (least >> np.uint64(32)).astype("uint32")


def signatures(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                values = shingles(text, width)
                least = minima(values)
                bands = (least.reshape(BANDS, ROWS).astype("uint64") * SHINGLE_FACTORS[:ROWS]).sum(axis=1, dtype="uint64")
                same = blake2b(values.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(values), same, least.tobytes(), bands.view("int64") if len(values) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "signature", "bands"])

    return sign


def shared_bands(members: DataFrame) -> DataFrame:
    """``band, value, doc_id, least`` for buckets with two documents or more."""
    rows = members.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = rows.groupBy("band", "value").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(buckets.drop("n"), ["band", "value"])


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose signatures agree often enough and whose full sets are similar."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([np.mean(np.frombuffer(x, "u4") == np.frombuffer(y, "u4")) >= SIGNATURE_SHARE for x, y in zip(a, b, strict=True)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), percent) for x, y in zip(a, b, strict=True)], dtype=bool)

    def both(frame: DataFrame, values: DataFrame, column: str) -> DataFrame:
        left = values.select(F.col("doc_id").alias("u"), F.col(column).alias("a"))
        right = values.select(F.col("doc_id").alias("v"), F.col(column).alias("b"))
        return frame.join(left, "u").join(right, "v")

    likely = stored(both(pairs, signed, "signature").where(alike("a", "b")).select("u", "v"), "minhash-likely")
    return both(likely, sets, "values").where(similar("a", "b")).select("u", "v")


def remaining_links(buckets: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, block: int = 256) -> DataFrame:
    """Links between members of a bucket that are still in different components.

    The members outside a bucket's largest component are compared with the whole
    bucket, in blocks of ``block`` by ``block`` documents. Only links that join
    components leave a block.
    """
    members = buckets.join(roots, buckets.doc_id == roots.node, "left").select("band", "value", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    parts = members.groupBy("band", "value", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    mixed = (
        parts.groupBy("band", "value")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.sum("who").alias("who"))
        .where("n > 2 and n > main.n")  # of two members, one is the least, which has met the other
        .groupBy("n", "who")  # buckets with the same members need one comparison
        .agg(F.min(F.struct("band", "value", "main")).alias("first"))
        .select("first.band", "first.value", F.col("first.main.component").alias("main"), F.ceil(F.col("n") / block).alias("m_blocks"), F.ceil((F.col("n") - F.col("first.main.n")) / block).alias("q_blocks"))
    )
    dealt = members.join(mixed, ["band", "value"])
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["band", "value", "doc_id", "component"]
    against = dealt.select(*columns, F.lit(False).alias("query"), own("m_blocks").alias("m"), every("q_blocks").alias("q"))
    queries = dealt.where("component != main").select(*columns, F.lit(True).alias("query"), every("m_blocks").alias("m"), own("q_blocks").alias("q"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = rows[rows["query"]], rows[~rows["query"]]
        joins = []
        if len(asked) and len(held):
            left, right = ([np.frombuffer(v, "u8") for v in side["values"]] for side in (asked, held))
            common = common_values(left, right)
            sizes = np.add.outer([len(x) for x in left], [len(x) for x in right])
            apart = asked["component"].to_numpy()[:, None] != held["component"].to_numpy()
            leader = {c: c for c in rows["component"]}
            for i, j in np.argwhere((100 * common >= percent * (sizes - common)) & apart):
                a, b = asked.iloc[i], held.iloc[j]
                ends = []
                for c in (a["component"], b["component"]):
                    while leader[c] != c:
                        c = leader[c]
                    ends.append(c)
                if ends[0] != ends[1]:
                    leader[max(ends)] = min(ends)
                    joins.append((a["doc_id"], b["doc_id"]))
        return pd.DataFrame(joins, columns=["u", "v"], dtype="int64")

    return against.union(queries).join(sets, "doc_id").groupBy("band", "value", "m", "q").applyInPandas(compare, "u long, v long")


def common_values(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left set with each right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), "float32")
    for at in range(0, len(shared), 8192):
        some = shared[at : at + 8192]
        sides = [np.stack([np.isin(some, values, assume_unique=True) for values in side]).astype("float32") for side in (left, right)]
        common += sides[0] @ sides[1].T
    return common.astype("int64")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of ``width``-word shingles.

    Two documents are linked if their sets share at least ``percent`` per cent of
    their union. Documents without words are linked with nothing. Documents with
    equal sets are handled as one. Columns: ``doc_id, n_shingles, component_id``
    (least id reachable) and ``kept`` (whether that is the document itself).
    """

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "values": [shingles(text, width).tobytes() for text in batch["text"]]})

    signed = stored(texts(documents).mapInPandas(signatures(width), "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>"), "minhash-signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    signed_classes = signed.join(classes, (signed.doc_id == classes.first_id) & (signed.set_hash == classes.set_hash), "left_semi")
    buckets = stored(shared_bands(signed_classes), "minhash-buckets")
    members = stored(buckets.select("doc_id").distinct(), "minhash-members")
    sets = stored(texts(documents).join(members, "doc_id", "left_semi").mapInPandas(full_sets, "doc_id long, values binary"), "minhash-sets")

    first_pairs = buckets.where("doc_id != least").select(F.col("doc_id").alias("u"), F.col("least").alias("v")).distinct()
    links = stored(confirmed(first_pairs, signed, sets, percent), "minhash-links")
    roots = stored(components(links), "minhash-roots")
    links = links.union(stored(remaining_links(buckets, roots, sets, percent), "minhash-more-links"))
    roots = components(links).select(F.col("node").alias("first_id"), "component_id")

    grouped = signed.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left").join(roots, "first_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
