"""Tumbling-window alert counts per analysed key.

All dimensions come out of one scan: each alert row is expanded with ``stack``
into one ``(dimension, key)`` row per analysis, rows a dimension skips get a null
key and are dropped, and a single aggregate counts ``(dimension, key, window)``.
The aggregate combines map-side, so a flooding key shrinks to one partial count
per task and window before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.time import window_micros, window_start_micros
from floodwatch.settings import DEFAULT_DIMENSIONS, PORT, Dimension


def stack_dimensions(
    alerts: DataFrame,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
    keep: Sequence[str] = ("ts",),
) -> DataFrame:
    """One row per alert and dimension that counts it: ``*keep, dimension, key``."""
    if not dimensions:
        raise ValueError("at least one dimension is needed")
    if len(dimensions) == 1:
        d = dimensions[0]
        expanded = alerts.select(*keep, F.lit(d.name).alias("dimension"), d.key_or_null().cast("string").alias("key"))
    else:
        args: list[Column] = []
        for d in dimensions:
            args += [F.lit(d.name), d.key_or_null().cast("string")]
        expanded = alerts.select(*keep, F.stack(F.lit(len(dimensions)), *args).alias("dimension", "key"))
    return expanded.where(F.col("key").isNotNull())


def window_counts(
    alerts: DataFrame,
    window_seconds: int | Column = 10,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Alerts per ``(*by, dimension, key)`` in epoch-aligned ``[start, start + w)`` windows.

    Returns ``*by, dimension, key, window_start, window_end, count``, one row per
    key and window with at least one alert. ``window_seconds`` may be a column
    (listed in ``by``) to count several window lengths in one pass. A row without
    an event time belongs to no window and is not counted.
    """
    stacked = stack_dimensions(alerts.where(F.col("ts").isNotNull()), dimensions, keep=(*by, "ts"))
    start = window_start_micros("ts", window_seconds).alias("_start_us")
    counted = stacked.groupBy(*by, "dimension", "key", start).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *by,
        "dimension",
        "key",
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + window_micros(window_seconds)).alias("window_end"),
        "count",
    )


def keyed_counts(counts: DataFrame, key_column: str) -> DataFrame:
    """One dimension's counts with the key under its own column name."""
    return counts.select(F.col("key").alias(key_column), "window_start", "window_end", "count")


def exclude_icmp(alerts: DataFrame) -> DataFrame:
    """Alerts the port analysis counts: all but proto exactly ``ICMP``."""
    return alerts.where(F.expr(PORT.condition))


def packet_rate(counts: DataFrame) -> DataFrame:
    """Adds ``rate``, alerts per second of the window (one alert is one packet)."""
    seconds = (F.unix_micros("window_end") - F.unix_micros("window_start")) / 1_000_000
    return counts.withColumn("rate", F.col("count") / seconds)
