"""The stored six-column report and its renderings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.routing import routed_columns
from floodwatch.functions.text import alarm_message, report_line
from floodwatch.functions.time import close_time
from floodwatch.settings import NORMAL_STATE

REPORT_COLUMNS = ("alarm_type", "count", "protocol", "ip", "port", "report_ts")

# The report table's own column names, in the same order as REPORT_COLUMNS.
STORED_REPORT_COLUMNS = ("alarmtype", "count", "protocol", "ip", "port", "timestamp")


def report_rows(labelled: DataFrame, routing: str = "pattern") -> DataFrame:
    """One report per labelled key window: label, count, routed key, close time.

    ``routing="pattern"`` routes keys by shape, as the stored reports always have;
    ``"dimension"`` puts each key in the column of its analysis. Identical rows
    from different keys stay separate.
    """
    return labelled.select(
        "alarm_type",
        F.col("count").cast("long").alias("count"),
        *routed_columns("key", "dimension", routing),
        close_time("window_end").alias("report_ts"),
    )


def to_stored_reports(reports: DataFrame) -> DataFrame:
    """Reports under the report table's column names and types."""
    return reports.select(
        F.col("alarm_type").alias("alarmtype"),
        F.col("count").cast("int").alias("count"),
        "protocol",
        "ip",
        "port",
        F.col("report_ts").alias("timestamp"),
    )


def report_lines(reports: DataFrame) -> DataFrame:
    """Each report as one printed ``Report(...)`` line."""
    return reports.select(report_line().alias("line"))


def alarm_notices(labelled: DataFrame) -> DataFrame:
    """One notice per alarmed window, worded by its label; normal windows give none."""
    return labelled.where(F.col("alarm_type") != NORMAL_STATE).select(
        "dimension", "key", "window_start", "alarm_type", alarm_message().alias("message")
    )
