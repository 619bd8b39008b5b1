"""Batch jobs over the typed alert archive.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame. They all share one plan shape: a single scan of ``alerts``, one
aggregate into ``(dimension, key, window)`` counts, then the previous-count
carry and the labels, so Catalyst sees each job whole and prunes what a job does
not need (threshold alarms never compute previous counts, for instance).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.time import window_start_micros
from floodwatch.operators.alarms import count_alarms, growth_alarms, label_windows, with_previous_count
from floodwatch.operators.counts import exclude_icmp, keyed_counts, packet_rate, window_counts
from floodwatch.operators.reports import alarm_notices, report_lines, report_rows
from floodwatch.operators.rollups import (
    alarm_episodes,
    alarm_timeline,
    alarm_totals,
    approx_distinct_per_window,
    busiest_key_share,
    conservation_check,
    count_quantiles,
    distinct_keys,
    key_alarm_summary,
    top_keys_per_window,
    window_close_times,
)
from floodwatch.functions.routing import routed_columns
from floodwatch.functions.text import alert_summary as alert_summary_text
from floodwatch.settings import (
    DEFAULT_DIMENSIONS,
    DEFAULT_SETTINGS,
    DIMENSION_NAMES,
    PORT,
    PROTOCOL,
    SOURCE,
    AlarmSettings,
    Dimension,
)
from floodwatch.sinks import write_lines
from floodwatch.sources.tables import read_alerts
from floodwatch.workspace import run_folder

LONG_FORM = ("dimension", "key", "window_start", "window_end", "count", "prev_count", "alarm_type")


def classify(
    alerts: DataFrame,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """The labelled long form: one row per ``(dimension, key, window)`` with alerts."""
    counts = window_counts(alerts, settings.window_seconds, dimensions)
    return label_windows(with_previous_count(counts), settings).select(*LONG_FORM)


# ---------------------------------------------------------------- window counts


def count_by_source(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Alerts per source address per window."""
    return keyed_counts(window_counts(read_alerts(spark, folder), window_seconds, [SOURCE]), "src")


def count_by_protocol(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Alerts per protocol, exactly as logged, per window."""
    return keyed_counts(window_counts(read_alerts(spark, folder), window_seconds, [PROTOCOL]), "proto")


def count_by_port(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Non-ICMP alerts per destination port per window, TCP and UDP pooled."""
    return keyed_counts(window_counts(read_alerts(spark, folder), window_seconds, [PORT]), "dst_port")


def exclude_icmp_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts the port analysis sees: every protocol but exactly ``ICMP``."""
    return exclude_icmp(read_alerts(spark, folder)).select("alert_id", "proto", "dst_port")


def packet_rates(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Packets per second per key and window in each analysis."""
    counts = window_counts(read_alerts(spark, folder), window_seconds)
    return packet_rate(counts).select("dimension", "key", "window_start", "count", "rate")


# ---------------------------------------------------------------- labels


def classify_alarm(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every key window of the three analyses with its previous count and label."""
    return classify(read_alerts(spark, folder), settings)


def previous_window_count(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Each key window with the count of the key's previous non-empty window."""
    counts = window_counts(read_alerts(spark, folder), window_seconds)
    return with_previous_count(counts).select("dimension", "key", "window_start", "count", "prev_count")


def threshold_alarm(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Key windows with more alerts than the limit."""
    counts = window_counts(read_alerts(spark, folder), settings.window_seconds)
    return count_alarms(counts, settings.limit).select("dimension", "key", "window_start", "count")


def growth_alarm(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Key windows that grew more than ``growth_factor``-fold over the previous one."""
    counts = with_previous_count(window_counts(read_alerts(spark, folder), settings.window_seconds))
    return growth_alarms(counts, settings.growth_factor).select(
        "dimension", "key", "window_start", "count", "prev_count"
    )


def multi_window_report(
    spark: SparkSession,
    folder: str,
    window_lengths: Sequence[int] = (10, 60, 300),
    settings: AlarmSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The labelled long form at several window lengths, from one scan of the alerts.

    Alerts are counted once, in windows of the lengths' greatest common divisor,
    and those counts are added up. State is keyed by length, so the lengths never
    share a previous count. The fine counts are dealt by key over all shuffle
    partitions, where everything after that happens in place: a task then holds
    few keys, and only the fine counts move.
    """
    lengths = F.array(*[F.lit(int(w)) for w in window_lengths])
    fine = window_counts(read_alerts(spark, folder), gcd(*map(int, window_lengths)))
    dealt = fine.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "dimension", "key")
    fine = dealt.withColumn("w_seconds", F.explode(lengths))
    start = window_start_micros("window_start", F.col("w_seconds")).alias("start")
    counts = fine.groupBy("w_seconds", "dimension", "key", start).agg(F.sum("count").alias("count"))
    ends = F.timestamp_micros(F.col("start") + F.col("w_seconds") * 1_000_000)
    counts = counts.withColumns({"window_start": F.timestamp_micros("start"), "window_end": ends}).drop("start")
    labelled = label_windows(with_previous_count(counts, by=["w_seconds"]), settings)
    return labelled.select(F.col("w_seconds").cast("int"), *LONG_FORM)


# ---------------------------------------------------------------- reports


def source_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Six-column reports of the source analysis."""
    return report_rows(classify(read_alerts(spark, folder), settings, [SOURCE]))


def protocol_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Six-column reports of the protocol analysis."""
    return report_rows(classify(read_alerts(spark, folder), settings, [PROTOCOL]))


def port_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Six-column reports of the destination-port analysis (ICMP excluded)."""
    return report_rows(classify(read_alerts(spark, folder), settings, [PORT]))


def combined_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All three analyses in one report table, duplicates kept, from one scan."""
    return report_rows(classify(read_alerts(spark, folder), settings))


def dimension_routed_report(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The combined report with every key in the column of its own analysis."""
    return report_rows(classify(read_alerts(spark, folder), settings), routing="dimension")


def report_console_lines(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every combined report as the printed ``Report(...)`` line."""
    return report_lines(combined_report(spark, folder, settings))


def report_console_sink(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Writes every report line, normal reports too, to a text sink and reads it back.

    The console shows only a sample of rows, so the full output goes to a text
    table under the run folder.
    """
    path = f"{run_folder(spark, 'report_console_sink')}/lines"
    write_lines(report_console_lines(spark, folder, settings), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def route_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each analysed key and the report column its shape sends it to."""
    return distinct_keys(read_alerts(spark, folder)).select("dimension", "key", *routed_columns("key"))


def window_close_time(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Every window holding alerts with its end and report time."""
    return window_close_times(read_alerts(spark, folder), window_seconds)


def alarm_messages(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One printed notice per alarmed key window."""
    return alarm_notices(classify(read_alerts(spark, folder), settings))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert as ``<msg> source: <src> timestamp: <time>``."""
    return read_alerts(spark, folder).select("alert_id", alert_summary_text().alias("summary"))


# ---------------------------------------------------------------- summaries


def alarm_totals_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Windows and alerts per analysis and label, zeros included."""
    return alarm_totals(classify(read_alerts(spark, folder), settings), DIMENSION_NAMES)


def alarm_timeline_report(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keys and alerts per analysis, window and label: the dashboard feed."""
    return alarm_timeline(classify(read_alerts(spark, folder), settings))


def key_alarm_summary_report(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per key: windows, alerts, alarms, peak and first and last window."""
    return key_alarm_summary(classify(read_alerts(spark, folder), settings))


def alarm_episode_report(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of back-to-back alarmed windows per key, as incidents."""
    return alarm_episodes(classify(read_alerts(spark, folder), settings))


def count_conservation_check(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Whether each analysis's windows account for every alert it should count."""
    alerts = read_alerts(spark, folder)
    return conservation_check(alerts, classify(alerts, settings))


def top_sources_per_window(spark: SparkSession, folder: str, k: int = 10, window_seconds: int = 10) -> DataFrame:
    """The ``k`` busiest sources of each window."""
    counts = keyed_counts(window_counts(read_alerts(spark, folder), window_seconds, [SOURCE]), "src")
    return top_keys_per_window(counts, "src", k)


def approx_distinct_sources(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Alerts and estimated distinct sources per window."""
    return approx_distinct_per_window(read_alerts(spark, folder), "src", window_seconds)


def approx_window_count_quantiles(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Approximate quantiles of key window counts per analysis, to choose a limit."""
    return count_quantiles(window_counts(read_alerts(spark, folder), window_seconds))


def source_flood_share(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Per window: alerts, the busiest source, its count and its share of the window.

    A share near 1 marks a one-source flood; a flood with a low share comes from
    many sources at once.
    """
    counts = keyed_counts(window_counts(read_alerts(spark, folder), window_seconds, [SOURCE]), "src")
    return busiest_key_share(counts, "src").select("window_start", "alerts", "top_src", "top_count", "share")


def incident_targets(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What each flooding or surging source hit during its incidents: destination, protocol, port.

    Alerts are counted per source, window and target before they meet the incidents.
    """
    alerts, span = read_alerts(spark, folder), int(settings.window_seconds) * 1_000_000
    incidents = alarm_episodes(classify(alerts, settings, [SOURCE]))
    starts = F.sequence(F.unix_micros("episode_start"), F.unix_micros("episode_end") - span, F.lit(span))
    windows = incidents.select(F.col("key").alias("src"), "episode_start", "episode_end", F.col("alerts").alias("total"), F.explode(starts).alias("start"))
    target = ["dst", "proto", "dst_port"]
    hits = alerts.groupBy("src", window_start_micros("ts", settings.window_seconds).alias("start"), *target).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return (
        hits.join(windows, ["src", "start"])
        .groupBy("src", "episode_start", "episode_end", *target)
        .agg(F.sum("n").alias("alerts"), (F.sum("n") / F.first("total")).alias("share"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    )
