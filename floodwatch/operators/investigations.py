"""What fixed windows, single sources and single rules hide about a flood.

``highest_spans`` counts alerts in windows that may begin at any instant,
``spread_incidents`` shows the sources behind each flooded destination, and
``suppression_impact`` tries the monitor without each alert message in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.time import window_start_micros
from floodwatch.operators.alarms import label_windows, with_previous_count
from floodwatch.operators.counts import stack_dimensions, window_counts
from floodwatch.operators.rollups import alarm_episodes
from floodwatch.settings import (
    ALARM_COUNT,
    DEFAULT_DIMENSIONS,
    DEFAULT_SETTINGS,
    DESTINATION,
    NORMAL_STATE,
    SOURCE,
    AlarmSettings,
    Dimension,
)

# Windows per time block of the span sweep. One task orders one key's alerts of one
# block; alerts in a block's first window are copied to the block before it.
DEFAULT_BLOCK_WINDOWS = 6


def highest_spans(
    alerts: DataFrame,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
    block_windows: int = DEFAULT_BLOCK_WINDOWS,
) -> DataFrame:
    """Per key, the most alerts in any ``[t, t + w)`` beside its highest fixed window.

    The fullest span can always begin at an alert. Each alert adds one at its own
    time and takes it back a window later; the running sum just before that second
    moment is the number of alerts in the span that the alert begins. A key's
    history is swept in time blocks, so a key holding most of the alerts is spread
    over as many tasks as its time needs.
    """
    span = int(settings.window_seconds) * 1_000_000
    block_us = span * int(block_windows)
    stacked = stack_dimensions(alerts.where(F.col("ts").isNotNull()), dimensions)
    at = F.unix_micros("ts")
    block = at - F.pmod(at, F.lit(block_us))
    step = lambda number, time, change: F.struct(number.alias("block"), time.alias("at"), F.lit(change).alias("change"))
    begins, ends = step(block, at, 1), step(block, at + span, -1)
    early = F.pmod(at, F.lit(block_us)) < span
    steps = F.when(early, F.array(begins, ends, step(block - block_us, at, 1))).otherwise(F.array(begins, ends))
    swept = stacked.select("dimension", "key", F.explode(steps).alias("step")).select("dimension", "key", "step.*")
    before = Window.partitionBy("dimension", "key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    spans = swept.withColumn("held", F.sum("change").over(before)).where(F.col("change") == -1)
    start = F.col("at") - span
    # The fullest span, the earliest of equals: the least (-alerts, start).
    fullest = F.min(F.struct((-F.col("held")).alias("n"), start.alias("at")))
    windows = spans.groupBy("dimension", "key", "block", (start - F.pmod(start, F.lit(span))).alias("window")).agg(
        F.count(F.lit(1)).alias("count"), fullest.alias("fullest")
    )
    keys = windows.groupBy("dimension", "key").agg(F.max("count").alias("window_peak"), F.min("fullest").alias("fullest"))
    peak, limit = -F.col("fullest.n"), F.lit(int(settings.limit))
    return keys.select(
        "dimension",
        "key",
        peak.alias("peak_count"),
        F.timestamp_micros("fullest.at").alias("peak_start"),
        "window_peak",
        ((peak > limit) & (F.col("window_peak") <= limit)).alias("missed"),
    )


def spread_incidents(alerts: DataFrame, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each flooded or surging destination's incidents with the sources behind them.

    ``flooding_sources`` counts the incident's sources that exceed the limit on
    their own in one of its windows; where it is 0, no source stands out.
    """
    span = int(settings.window_seconds) * 1_000_000
    counts = window_counts(alerts, settings.window_seconds, [DESTINATION])
    incidents = alarm_episodes(label_windows(with_previous_count(counts), settings))
    incident = ["dst", "incident_start", "incident_end"]
    starts = F.sequence(F.unix_micros("episode_start"), F.unix_micros("episode_end") - span, F.lit(span))
    windows = incidents.select(
        F.col("key").alias("dst"),
        F.col("episode_start").alias("incident_start"),
        F.col("episode_end").alias("incident_end"),
        "peak_count",
        F.explode(starts).alias("start"),
    )
    pairs = alerts.groupBy("dst", "src", window_start_micros("ts", settings.window_seconds).alias("start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sources = pairs.join(windows, ["dst", "start"]).groupBy(*incident, "src").agg(
        F.sum("n").alias("n"), F.first("peak_count").alias("peak_count")
    )

    # A source floods in an incident if its latest flood window before the incident's end
    # is not before the incident's start: one ordered pass over each source's floods and incidents.
    floods = window_counts(alerts, settings.window_seconds, [SOURCE]).where(F.col("count") > int(settings.limit))
    floods = floods.select(F.col("key").alias("src"), F.col("window_start").alias("flood"), F.unix_micros("window_start").alias("at"))
    timeline = sources.withColumn("at", F.unix_micros("incident_end") - 1).unionByName(floods, allowMissingColumns=True)
    so_far = Window.partitionBy("src").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = timeline.withColumn("latest", F.max("flood").over(so_far)).where(F.col("flood").isNull())

    busiest = F.min(F.when(F.col("src").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("src").alias("src"))))
    totals = marked.groupBy(*incident).agg(
        F.sum("n").alias("alerts"),
        F.first("peak_count").alias("peak_count"),
        F.count("src").alias("sources"),
        busiest.alias("top"),
        F.count_if(F.col("latest") >= F.col("incident_start")).alias("flooding_sources"),
    )
    return totals.select(
        "dst",
        "incident_start",
        "incident_end",
        "alerts",
        "peak_count",
        "sources",
        F.col("top.src").alias("top_src"),
        (-F.col("top.n") / F.col("alerts")).alias("top_share"),
        "flooding_sources",
    )


def suppression_impact(
    alerts: DataFrame,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Per alert message and dimension, how the alarms change without that message.

    Leaving a message out changes only the windows that hold it and the window
    after each of these, whose previous count shrinks or comes from further back.
    So the work follows the windows that a message is in, not messages times windows.
    """
    names = F.array(*[F.lit(d.name) for d in dimensions])
    dated = alerts.where(F.col("ts").isNotNull())
    held = window_counts(dated, settings.window_seconds, dimensions, by=["msg"]).select(
        "msg", "dimension", "key", "window_start", F.col("count").alias("n")
    )
    labelled = label_windows(with_previous_count(window_counts(dated, settings.window_seconds, dimensions)), settings)
    in_key = Window.partitionBy("dimension", "key").orderBy("window_start")
    nexts = {f"next_{c}": F.lead(c).over(in_key) for c in ("window_start", "count", "alarm_type")}
    rows = held.join(labelled.withColumns(nexts), ["dimension", "key", "window_start"])

    ordered = Window.partitionBy("msg", "dimension", "key").orderBy("window_start")
    left = F.col("count") - F.col("n")
    follows = F.lag("next_window_start").over(ordered).eqNullSafe(F.col("window_start"))
    rows = rows.withColumns({"left": left, "follows": follows, "next_holds": F.lead("window_start").over(ordered).eqNullSafe(F.col("next_window_start"))})
    # What the next window is compared with: this one's rest or, if nothing is left, what came before.
    rest = F.when(F.col("left") > 0, F.col("left")).when(~F.col("follows"), F.col("prev_count"))
    rows = rows.withColumn("carry", F.last(rest, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("prev_left", F.when(F.col("follows"), F.lag("carry").over(ordered)).otherwise(F.col("prev_count")))

    limit, factor = F.lit(int(settings.limit)), F.lit(int(settings.growth_factor))
    alarmed = lambda count, previous: (count > limit) | (count > factor * previous)
    before, after = F.col("alarm_type") != NORMAL_STATE, (F.col("left") > 0) & alarmed(F.col("left"), F.col("prev_left"))
    only_next = F.col("next_window_start").isNotNull() & ~F.col("next_holds")
    next_before = only_next & (F.col("next_alarm_type") != NORMAL_STATE)
    next_after = only_next & alarmed(F.col("next_count"), F.col("carry"))
    flood_gone = (F.col("alarm_type") == ALARM_COUNT) & (F.col("left") <= limit)
    changes = rows.select(
        "msg",
        "dimension",
        F.col("n").alias("alerts"),
        ((before & ~after).cast("long") + F.coalesce(next_before & ~next_after, F.lit(False)).cast("long")).alias("alarms_gone"),
        ((~before & after).cast("long") + F.coalesce(~next_before & next_after, F.lit(False)).cast("long")).alias("alarms_new"),
        flood_gone.cast("long").alias("floods_gone"),
    )
    # A zero row for each message and dimension, so that those without any change are listed too.
    figures = ("alerts", "alarms_gone", "alarms_new", "floods_gone")
    zeros = alerts.select("msg").distinct().select("msg", F.explode(names).alias("dimension"), *[F.lit(0).cast("long").alias(c) for c in figures])
    return changes.unionByName(zeros).groupBy("msg", "dimension").agg(*[F.sum(c).alias(c) for c in figures])
