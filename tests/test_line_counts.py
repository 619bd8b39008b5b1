"""What counting the lines of many log files costs."""

from __future__ import annotations

from datetime import datetime, timezone
from floodwatch.streaming.monitor import stream_window_counts

NOON = datetime(2022, 9, 12, 12, tzinfo=timezone.utc)


def test_lines_are_counted_once_without_a_sort(spark):
    # Made-up lines: the first comes twice, the last has no port.
    rows = [(1, "TCP", "a", "80"), (1, "TCP", "a", "80"), (2, "TCP", "a", "80"), (3, "ICMP", "b", None)]
    lines = spark.createDataFrame([(NOON, *row) for row in rows], "ts timestamp, line_id long, proto string, src string, dst_port string")
    counts = stream_window_counts(lines, distinct_by="line_id")
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()
    found = sorted((r["key"], r["count"]) for r in counts.collect())
    assert found == [("80", 2), ("ICMP", 1), ("TCP", 2), ("a", 2), ("b", 1)]
