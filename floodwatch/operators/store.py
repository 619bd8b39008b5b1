"""The stored long-form window table: compaction, merges, reconciliation, resume.

The window store holds one row per write of a window result, so retried writes
leave exact repeats and a window may also have an earlier partial write. Its
final row per ``(dimension, key, window_start)`` is the one written last (the
larger count on a tie). Every operation here is one aggregate keyed by window,
which combines map-side, instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_KEY = ("dimension", "key", "window_start")
STORE_COLUMNS = ("dimension", "key", "window_start", "window_end", "count", "prev_count", "alarm_type", "written_at")


def compact(store: DataFrame) -> DataFrame:
    """One final row per stored window, all columns as written."""
    latest = F.max(F.struct("written_at", "count", "window_end", "prev_count", "alarm_type")).alias("_row")
    return store.groupBy(*WINDOW_KEY).agg(latest).select(
        *WINDOW_KEY,
        "_row.window_end",
        "_row.count",
        "_row.prev_count",
        "_row.alarm_type",
        "_row.written_at",
    )


def merge_windows(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store after merging fresh long-form rows: a fresh row replaces its window.

    Windows without a fresh row keep their final stored row. Fresh rows rank
    above every stored row of their window; one aggregate picks the winner.
    """
    ranked_store = store.select(
        *WINDOW_KEY,
        F.struct(
            F.lit(0).alias("fresh"), "written_at", "count", "window_end", "prev_count", "alarm_type"
        ).alias("_row"),
    )
    ranked_fresh = fresh.select(
        *WINDOW_KEY,
        F.struct(
            F.lit(1).alias("fresh"),
            F.lit(None).cast("timestamp").alias("written_at"),
            F.col("count").cast("long").alias("count"),
            "window_end",
            F.col("prev_count").cast("long").alias("prev_count"),
            "alarm_type",
        ).alias("_row"),
    )
    merged = ranked_store.unionByName(ranked_fresh).groupBy(*WINDOW_KEY).agg(F.max("_row").alias("_row"))
    return merged.select(*WINDOW_KEY, "_row.window_end", "_row.count", "_row.prev_count", "_row.alarm_type")


def reconcile(stored: DataFrame, computed: DataFrame, lo=None, hi=None) -> DataFrame:
    """Windows where stored and recomputed counts disagree, over the span both cover.

    ``stored`` is the compacted store and ``computed`` holds recomputed
    ``(dimension, key, window_start, count)``. The overlap runs from the earliest
    computed window through the latest stored window. Status is ``missing``
    (computed only), ``extra`` (stored only) or ``different``. Callers that know
    the bounds (the earliest alert window, the latest stored window) pass them in
    ``lo`` and ``hi`` and spare a job over the recomputed counts.
    """
    if lo is None:
        lo = computed.agg(F.min("window_start")).first()[0]
    if hi is None:
        hi = stored.agg(F.max("window_start")).first()[0]
    if lo is None or hi is None:
        return stored.sparkSession.createDataFrame(
            [], "dimension string, key string, window_start timestamp, stored_count bigint, computed_count bigint, status string"
        )

    def in_span(df: DataFrame) -> DataFrame:
        return df.where((F.col("window_start") >= F.lit(lo)) & (F.col("window_start") <= F.lit(hi)))

    both = in_span(stored).select(
        *WINDOW_KEY, F.col("count").cast("long").alias("stored_count"), F.lit(None).cast("long").alias("computed_count")
    ).unionByName(
        in_span(computed).select(
            *WINDOW_KEY, F.lit(None).cast("long").alias("stored_count"), F.col("count").cast("long").alias("computed_count")
        )
    )
    paired = both.groupBy(*WINDOW_KEY).agg(
        F.max("stored_count").alias("stored_count"), F.max("computed_count").alias("computed_count")
    )
    status = (
        F.when(F.col("stored_count").isNull(), F.lit("missing"))
        .when(F.col("computed_count").isNull(), F.lit("extra"))
        .when(F.col("stored_count") != F.col("computed_count"), F.lit("different"))
    )
    return paired.withColumn("status", status).where(F.col("status").isNotNull())


def resume_point(store: DataFrame):
    """The latest stored window end: windows starting there or later are new."""
    return store.agg(F.max("window_end")).first()[0]


def last_counts(compacted: DataFrame) -> DataFrame:
    """Each stored key's latest window count: the state a restarted monitor resumes from."""
    return compacted.groupBy("dimension", "key").agg(F.max_by("count", "window_start").alias("last_count"))
