"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import stored


def star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node it knows.

    ``links`` holds rows ``u > v``. The least neighbour comes from an aggregate and
    a join, so a node with very many neighbours is never gathered in one task.
    """
    near = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    least = near.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    joined = near.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    return moved.where("u != v").distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component_id``, the least node reachable, for every linked node.

    ``links`` has columns ``u`` and ``v`` in any order; loops and repeats are
    harmless. Without links the result is empty.
    """
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    state, before = stored(ordered, name), None
    while True:
        totals = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if totals == before or not totals[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(state.select("v", "v").distinct())
        before = totals
        state = stored(star(star(state, large=True), large=False), name)


def with_components(rows: DataFrame, links: DataFrame, key: str, name: str = "components") -> DataFrame:
    """Add ``component_id`` and ``kept``: every row's least reachable key, its own if nothing is linked."""
    roots = components(links, name).withColumnRenamed("node", key)
    joined = rows.join(roots, key, "left").withColumn("component_id", F.coalesce("component_id", key))
    return joined.withColumn("kept", F.col("component_id") == F.col(key))
