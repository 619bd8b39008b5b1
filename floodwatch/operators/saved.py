"""Dashboard feeds and audits over the stored six-column report table.

The stored table has no key: retried inserts repeat rows, and a repeat cannot be
told from two real identical reports. The feeds read the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.operators.reports import STORED_REPORT_COLUMNS
from floodwatch.settings import ALARM_COUNT, ALARM_GROWTH


def reports_per_minute(saved: DataFrame) -> DataFrame:
    """Reports and alerts per minute (UTC) and alarm type."""
    us = F.unix_micros("timestamp")
    minute = F.timestamp_micros(us - F.pmod(us, F.lit(60_000_000)))
    return saved.groupBy(minute.alias("minute"), "alarmtype").agg(
        F.count(F.lit(1)).alias("reports"), F.sum(F.col("count").cast("long")).alias("alerts")
    )


def report_key_totals(saved: DataFrame) -> DataFrame:
    """Per reported value of ``ip``, ``port`` or ``protocol``: reports, alarms, alerts, last time.

    Rows with no key column set form the group ``none`` with a null value.
    """
    column = (
        F.when(F.col("ip").isNotNull(), F.lit("ip"))
        .when(F.col("port").isNotNull(), F.lit("port"))
        .when(F.col("protocol").isNotNull(), F.lit("protocol"))
        .otherwise(F.lit("none"))
    )
    value = F.coalesce("ip", "port", "protocol")
    return saved.groupBy(column.alias("column"), value.alias("value")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("alarmtype") == ALARM_COUNT, 1)).alias("count_alarms"),
        F.count(F.when(F.col("alarmtype") == ALARM_GROWTH, 1)).alias("growth_alarms"),
        F.sum(F.col("count").cast("long")).alias("alerts"),
        F.max("timestamp").alias("last_ts"),
    )


def duplicate_rows(saved: DataFrame) -> DataFrame:
    """Stored rows that occur more than once, with their number of copies.

    Grouping treats nulls as equal, as the audit needs.
    """
    return (
        saved.groupBy(*STORED_REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
