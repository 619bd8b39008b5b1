"""Exact de-duplication through an extendible-hash index on shared files.

The index maps the 64-bit hash of a text to the documents that hold it. Its
directory is indexed by the hash's leading bits and doubles until no bucket holds
more than ``bucket_keys`` texts; buckets that are not full stay shared by several
directory entries. Each bucket is written by one owner task. Texts are compared
byte for byte, and different texts with one hash are chained under it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import stored, texts

# The directory never has more than 2 ** MAX_DEPTH entries, so it fits on the driver at any corpus size.
MAX_DEPTH = 12


def directory(loads: dict[int, int], bucket_keys: int) -> list[int]:
    """Bucket of each directory entry, from the number of keys under each ``MAX_DEPTH``-bit prefix.

    A bucket is named by the first entry that points to it. Buckets over
    ``bucket_keys`` split in two, which doubles the directory when needed.
    """
    buckets, pending = {}, [(0, 0)]
    while pending:
        prefix, depth = pending.pop()
        width = MAX_DEPTH - depth
        load = sum(loads.get(x, 0) for x in range(prefix << width, (prefix + 1) << width))
        if load > bucket_keys and depth < MAX_DEPTH:
            pending += [(prefix * 2, depth + 1), (prefix * 2 + 1, depth + 1)]
        else:
            buckets[prefix, depth] = load
    depth = max(d for _, d in buckets)
    entries = [0] * 2**depth
    for prefix, own in buckets:
        first = prefix << (depth - own)
        entries[first : first + 2 ** (depth - own)] = [first] * 2 ** (depth - own)
    return entries


def leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def text_index(documents: DataFrame, bucket_keys: int = 1_000_000) -> DataFrame:
    """One row per distinct text: bucket, key, place in the key's chain, digest, keeper, group size.

    Copies meet in partial aggregates before the shuffle, so a text that fills a
    third of the table reaches its owner as one row per task.
    """
    keyed = texts(documents, as_bytes=False).withColumn("key", F.xxhash64("text"))
    distinct = stored(
        keyed.groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-dedup-texts",
    )
    loads = {r.prefix: r["count"] for r in distinct.groupBy(leading_bits(F.col("key"), MAX_DEPTH).alias("prefix")).count().collect()}
    entries = directory(loads, bucket_keys)
    entry = leading_bits(F.col("key"), len(entries).bit_length() - 1)
    owned = distinct.withColumn("bucket", F.element_at(F.array(*map(F.lit, entries)), entry + 1))
    chained = (
        owned.groupBy("bucket", "key")
        .agg(F.sort_array(F.collect_list(F.struct("text_sha256", "keep_id", "group_size"))).alias("chain"))
        .select("bucket", "key", F.posexplode("chain").alias("link", "text"))
        .select("bucket", "key", "link", "text.*")
    )
    return stored(chained.repartition("bucket"), "exact-dedup-index", "bucket")


def exact_duplicates(documents: DataFrame, bucket_keys: int = 1_000_000) -> DataFrame:
    """Each document with the one that stays of its group of identical texts.

    The largest ``doc_id`` of a group stays. Null texts count as empty ones, which
    are copies of each other. An empty table gives an empty result. Columns:
    ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    index = text_index(documents, bucket_keys).select("key", "text_sha256", "keep_id", "group_size")
    keys = texts(documents, as_bytes=False).select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return keys.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
