"""Batch jobs that look behind the monitor's alarms, over the typed alert archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodwatch.operators.investigations import highest_spans, spread_incidents, suppression_impact
from floodwatch.settings import DEFAULT_SETTINGS, AlarmSettings
from floodwatch.sources.tables import read_alerts


def true_traffic_peaks(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per key, the most alerts in any window length of time, to find floods that fixed windows cut in two."""
    return highest_spans(read_alerts(spark, folder), settings)


def destination_incidents(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """When and how hard each destination was flooded, and by how many sources, to find widely spread attacks."""
    return spread_incidents(read_alerts(spark, folder), settings)


def rule_suppression_impact(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which alarms would go or appear if sensors stopped raising a message, to choose noisy rules to switch off."""
    return suppression_impact(read_alerts(spark, folder), settings)
