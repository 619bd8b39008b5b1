"""Removing lines that many sites share.

A sketch of the distinct sites is kept for each line and merged by aggregation. Only
lines whose estimate is near the limit get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import stored, texts


def widespread_lines(lines: DataFrame, sites: int, margin: float = 0.2) -> DataFrame:
    """``line`` of every line on at least ``sites`` distinct sites, from rows of ``line`` and ``site``.

    Estimates within ``margin`` of the limit, several times the sketch's error, are
    replaced by exact counts.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= sites * (1 - margin)), "line-sites")
    near = F.col("sites") <= sites * (1 + margin)
    counted = lines.join(spread.where(near).select("line"), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return spread.where(~near).select("line").union(counted.where(F.col("sites") >= sites).select("line"))


def without_boilerplate(documents: DataFrame, sites: int = 5) -> DataFrame:
    """Remove lines that stand on at least ``sites`` distinct sites (column ``source``).

    Lines are compared without outer white space, by a 64-bit hash; blank lines stay.
    A null source is no site. Null texts count as empty and lose nothing. Columns:
    ``doc_id, n_lines, n_removed, text`` (what is left, in order).
    """
    cut = F.split("text", "\n")
    hashed = lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))
    corpus = texts(documents, as_bytes=False)
    sited = documents.select("doc_id", F.col("source").cast("string").alias("site"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = sited.select("site", F.explode(F.array_distinct(F.transform(cut, hashed))).alias("line")).where("line is not null")
    common = stored(widespread_lines(lines.where("site is not null"), sites), "line-boilerplate")

    places = corpus.select("doc_id", F.explode(F.array_distinct(F.transform(cut, hashed))).alias("line")).where("line is not null")
    gone = places.join(common, "line", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    joined = corpus.join(gone, "doc_id", "left").withColumn("lines", cut)
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("gone", hashed(line)), F.lit(False)))
    return joined.select("doc_id", "lines", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept).alias("kept")).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"), F.array_join("kept", "\n").alias("text")
    )
