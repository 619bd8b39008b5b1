"""Text renderings the monitor prints: alarm notices, alert summaries, report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodwatch.functions.time import utc_text
from floodwatch.settings import ALARM_COUNT, ALARM_GROWTH

# Notice printed when a window alarms; the count follows the text.
COUNT_ALARM_TEXT = "Number of possible requests exceed limit! Requests: "
GROWTH_ALARM_TEXT = "Sudden increase of requests! Requests: "


def _null_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def alarm_message(alarm_type: Column | str = "alarm_type", count: Column | str = "count") -> Column:
    """The printed notice of an alarmed window; null for a normal window."""
    at = F.col(alarm_type) if isinstance(alarm_type, str) else alarm_type
    n = (F.col(count) if isinstance(count, str) else count).cast("string")
    return (
        F.when(at == ALARM_COUNT, F.concat(F.lit(COUNT_ALARM_TEXT), n))
        .when(at == ALARM_GROWTH, F.concat(F.lit(GROWTH_ALARM_TEXT), n))
    )


def alert_summary(msg: str = "msg", src: str = "src", ts: str = "ts") -> Column:
    """``<msg> source: <src> timestamp: <time>``; a null field prints as ``null``."""
    return F.concat(
        _null_text(F.col(msg)),
        F.lit(" source: "),
        _null_text(F.col(src)),
        F.lit(" timestamp: "),
        _null_text(utc_text(ts)),
    )


def report_line() -> Column:
    """``Report(type,count,protocol,ip,port,time)`` over the six report columns.

    No spaces; null fields print as ``null``; the time has milliseconds.
    """
    parts = [
        _null_text(F.col("alarm_type")),
        _null_text(F.col("count")),
        _null_text(F.col("protocol")),
        _null_text(F.col("ip")),
        _null_text(F.col("port")),
        _null_text(utc_text("report_ts", fraction="millis")),
    ]
    return F.concat(F.lit("Report("), F.concat_ws(",", *parts), F.lit(")"))
