"""Reading the monitor's stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodwatch.functions.time import wall_clock_as_utc

# Typed alert archive columns: event time and six text fields.
ALERT_FIELDS = ("msg", "proto", "src", "src_port", "dst", "dst_port")

# Alert files that one task reads at a time. Most sources send one alert in a window, so a
# task's first counts take about as much memory as its alerts, several times their file size.
SPLIT = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 32 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The typed alert archive: ``alert_id, ts`` and the six text fields.

    Event time is an instant (``TIMESTAMP``); a zone-less stored time is taken
    as UTC. A session without a split size of its own gets one that keeps the
    counts of a task small.
    """
    if spark.conf.get(SPLIT, None) is None:
        spark.conf.set(SPLIT, str(SPLIT_BYTES))
    alerts = read_table(spark, folder, "alerts")
    ts_type = alerts.schema["ts"].dataType.typeName()
    if ts_type == "timestamp_ntz":
        alerts = alerts.withColumn("ts", wall_clock_as_utc("ts"))
    return alerts
