"""Summaries over labelled windows: totals, timelines, offenders, incidents, ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.time import close_time, window_micros, window_start_micros
from floodwatch.operators.alarms import label_windows
from floodwatch.operators.counts import stack_dimensions
from floodwatch.settings import (
    ALARM_COUNT,
    ALARM_GROWTH,
    ALARM_TYPES,
    DEFAULT_DIMENSIONS,
    DEFAULT_SETTINGS,
    NORMAL_STATE,
    AlarmSettings,
    Dimension,
)


def label_grid(spark_df: DataFrame, columns: dict[str, Sequence]) -> DataFrame:
    """A small literal frame holding every combination of the given values.

    Built from literals in one row (no join), so its size is the product of the
    value lists and never grows with the data.
    """
    combos: list[dict] = [{}]
    for name, values in columns.items():
        combos = [{**c, name: v} for c in combos for v in values]
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in c.items()]) for c in combos]
    return spark_df.sparkSession.range(1).select(F.inline(F.array(*structs)))


def alarm_totals(
    labelled: DataFrame,
    dimensions: Sequence[str],
    by: dict[str, Sequence] | None = None,
    with_alerts: bool = True,
) -> DataFrame:
    """Windows (and alerts) per dimension and label, zeros included.

    ``by`` lists extra grouping columns with all their values, so that absent
    combinations still give a zero row.
    """
    by = by or {}
    keys = [*by, "dimension", "alarm_type"]
    aggs = [F.count(F.lit(1)).alias("windows")]
    if with_alerts:
        aggs.append(F.sum("count").alias("alerts"))
    totals = labelled.groupBy(*keys).agg(*aggs)
    grid = label_grid(labelled, {**by, "dimension": list(dimensions), "alarm_type": list(ALARM_TYPES)})
    # The grid has a fixed, small number of rows; the totals have at most as many.
    out = F.broadcast(grid).join(totals, keys, "left")
    cols = [*keys, F.coalesce("windows", F.lit(0)).cast("long").alias("windows")]
    if with_alerts:
        cols.append(F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"))
    return out.select(*cols)


def alarm_timeline(labelled: DataFrame) -> DataFrame:
    """Keys and alerts per dimension, window and label; dimensions are never summed."""
    return labelled.groupBy("dimension", "window_start", "alarm_type").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("count").cast("long").alias("alerts")
    )


def key_alarm_summary(labelled: DataFrame) -> DataFrame:
    """Per key: activity, alarm counts, peak window and first and last window."""
    return labelled.groupBy("dimension", "key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("count").cast("long").alias("alerts"),
        F.count(F.when(F.col("alarm_type") == ALARM_COUNT, 1)).alias("count_alarms"),
        F.count(F.when(F.col("alarm_type") == ALARM_GROWTH, 1)).alias("growth_alarms"),
        F.max("count").cast("long").alias("peak_count"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
    )


def alarm_episodes(labelled: DataFrame) -> DataFrame:
    """Back-to-back alarmed windows of a key merged into one incident.

    Alarmed windows whose window numbers run without a gap share the difference
    between window number and rank, so one ordered pass and one aggregate find
    every run. A normal or empty window between two alarms splits them.
    """
    alarmed = labelled.where(F.col("alarm_type") != NORMAL_STATE)
    start_us = F.unix_micros("window_start")
    index = (start_us / (F.unix_micros("window_end") - start_us)).cast("long")
    ordered = Window.partitionBy("dimension", "key").orderBy("window_start")
    islands = alarmed.withColumn("_island", index - F.row_number().over(ordered))
    return islands.groupBy("dimension", "key", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("count").cast("long").alias("alerts"),
        F.max("count").cast("long").alias("peak_count"),
    ).drop("_island")


def top_keys_per_window(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` highest counts of each window, ties by key in code-point order.

    A ``row_number() <= k`` filter lets Spark keep only each task's local top
    ``k`` per window before the shuffle, so a window with very many keys never
    reaches one task whole.
    """
    ordered = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), key, F.col("count").cast("long"))


def approx_distinct_per_window(
    alerts: DataFrame, column: str, window_seconds: int = 10, rsd: float = 0.01
) -> DataFrame:
    """Exact alerts and an estimate of distinct ``column`` values per window."""
    start = window_start_micros("ts", window_seconds).alias("_start_us")
    agg = alerts.groupBy(start).agg(
        F.count(F.lit(1)).alias("alerts"), F.approx_count_distinct(column, rsd).alias("sources")
    )
    return agg.select(F.timestamp_micros("_start_us").alias("window_start"), "alerts", F.col("sources").cast("long"))


def count_quantiles(
    labelled: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of window counts per dimension (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    agg = labelled.groupBy("dimension").agg(
        F.percentile_approx("count", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_values")
    )
    exploded = agg.select("dimension", F.posexplode("_values").alias("_i", "value"))
    q_of = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    return exploded.select("dimension", q_of.alias("q"), F.col("value").cast("long"))


def conservation_check(
    alerts: DataFrame, labelled: DataFrame, dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS
) -> DataFrame:
    """Per dimension: alerts it should count, alerts its windows hold, and whether equal."""
    expected_cols = []
    for d in dimensions:
        cond = F.lit(True) if d.condition is None else F.expr(d.condition)
        expected_cols.append(F.count(F.when(cond & F.col(d.key).isNotNull(), 1)).alias(d.name))
    expected = alerts.agg(*expected_cols)
    stack_args = []
    for d in dimensions:
        stack_args += [F.lit(d.name), F.col(d.name)]
    expected_rows = expected.select(F.stack(F.lit(len(dimensions)), *stack_args).alias("dimension", "expected"))
    counted = labelled.groupBy("dimension").agg(F.sum("count").cast("long").alias("counted"))
    # Both sides hold one row per dimension.
    out = expected_rows.join(F.broadcast(counted), "dimension", "left")
    counted_col = F.coalesce("counted", F.lit(0)).cast("long")
    return out.select(
        "dimension",
        F.col("expected").cast("long").alias("expected"),
        counted_col.alias("counted"),
        (F.col("expected") == counted_col).alias("ok"),
    )


def window_close_times(alerts: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Each window holding alerts with its end and its report time (end minus 1 ms)."""
    starts = alerts.select(window_start_micros("ts", window_seconds).alias("_s")).distinct()
    return starts.select(
        F.timestamp_micros("_s").alias("window_start"),
        F.timestamp_micros(F.col("_s") + window_micros(window_seconds)).alias("window_end"),
    ).withColumn("report_ts", close_time("window_end"))


def distinct_keys(alerts: DataFrame, dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Every analysed ``(dimension, key)`` pair."""
    return stack_dimensions(alerts, dimensions, keep=()).distinct()


def label_totals(
    labelled: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    with_alerts: bool = False,
) -> DataFrame:
    """Windows (and alerts) per group, dimension and label, zeros included.

    One aggregate makes a row per group with a conditional count for each
    dimension and label; ``stack`` turns it into one row per combination. Groups
    come from ``groups`` (one row per group), so a group without any window still
    gets its zero rows, and nothing is joined but one row per group.
    """
    combos = [(d, a) for d in dimensions for a in ALARM_TYPES]
    aggs = []
    for i, (d, a) in enumerate(combos):
        hit = (F.col("dimension") == d) & (F.col("alarm_type") == a)
        aggs.append(F.count(F.when(hit, 1)).alias(f"_w{i}"))
        if with_alerts:
            aggs.append(F.sum(F.when(hit, F.col("count"))).alias(f"_a{i}"))
    per_group = labelled.groupBy(*by).agg(*aggs)
    out = groups.select(*by).join(per_group, list(by), "left")
    args = []
    for i, (d, a) in enumerate(combos):
        args += [F.lit(d), F.lit(a), F.coalesce(F.col(f"_w{i}"), F.lit(0)).cast("long")]
        if with_alerts:
            args.append(F.coalesce(F.col(f"_a{i}"), F.lit(0)).cast("long"))
    names = ["dimension", "alarm_type", "windows"] + (["alerts"] if with_alerts else [])
    return out.select(*by, F.stack(F.lit(len(combos)), *args).alias(*names))


def settings_sweep(
    counts_with_prev: DataFrame,
    limits: Sequence[int],
    growth_factors: Sequence[int],
) -> DataFrame:
    """Labels every window under each (limit, growth factor) pair.

    The previous counts do not depend on the settings, so they are computed once
    and each window row is repeated per pair before labelling.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(int(lim)).alias("limit"), F.lit(int(g)).alias("growth_factor"))
            for lim in limits
            for g in growth_factors
        ]
    )
    swept = counts_with_prev.withColumn("_setting", F.explode(pairs)).select("*", "_setting.*").drop("_setting")
    label = (
        F.when(F.col("count") > F.col("limit"), F.lit(ALARM_COUNT))
        .when(F.col("count") > F.col("growth_factor") * F.col("prev_count"), F.lit(ALARM_GROWTH))
        .otherwise(F.lit(NORMAL_STATE))
    )
    return swept.withColumn("alarm_type", label)


def busiest_key_share(counts: DataFrame, key: str) -> DataFrame:
    """Per window: all alerts, the busiest key (ties by code point), its count and share.

    One aggregate gives both: the least ``(-count, key)`` is the busiest key, and
    it combines before the shuffle like the total does.
    """
    busiest = F.min(F.struct((-F.col("count")).alias("n"), F.col(key).alias("key"))).alias("top")
    windows = counts.groupBy("window_start").agg(F.sum("count").cast("long").alias("alerts"), busiest)
    named = windows.select("window_start", "alerts", F.col("top.key").alias(f"top_{key}"), (-F.col("top.n")).alias("top_count"))
    return named.withColumn("share", F.col("top_count") / F.col("alerts"))


def detection_delays(
    alerts: DataFrame,
    parts: Sequence[str],
    settings: AlarmSettings = DEFAULT_SETTINGS,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Whether, and how soon, the monitor alarms on each part of known traffic.

    ``parts`` names the columns that tell the parts apart, such as the phases of an
    attack exercise. All alerts share one monitor: a window is labelled by its whole
    count, and counts for every part with an alert in it. Per part, dimension and
    key: ``phase_start`` (first alert), ``windows`` it touches, how many are
    ``alarmed`` and how many of these are ``count_alarms``, and ``delay_us`` from the
    first alert to the end of the first alarmed window, null if there is none.
    """
    group, window_us = [*parts, "dimension", "key"], window_micros(settings.window_seconds)
    stacked = stack_dimensions(alerts.where(F.col("ts").isNotNull()), dimensions, keep=(*parts, "ts"))
    start = window_start_micros("ts", settings.window_seconds).alias("start")
    own = stacked.groupBy(*group, start).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
    # Rows of one window are peers in this order, so both frames see whole windows.
    key_windows = Window.partitionBy("dimension", "key").orderBy("start")
    pooled = own.withColumn("count", F.sum("n").over(key_windows.rangeBetween(0, 0)))
    before = F.last("count").over(key_windows.rangeBetween(Window.unboundedPreceding, -1))
    labelled = label_windows(pooled.withColumn("prev_count", F.coalesce(before, F.lit(0))), settings)
    alarmed = F.col("alarm_type") != NORMAL_STATE
    return labelled.groupBy(*group).agg(
        F.min("first_ts").alias("phase_start"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(alarmed).alias("alarmed"),
        F.count_if(F.col("alarm_type") == ALARM_COUNT).alias("count_alarms"),
        (F.min(F.when(alarmed, F.col("start") + window_us)) - F.unix_micros(F.min("first_ts"))).alias("delay_us"),
    )
