"""Stream jobs against the batch jobs they must agree with, and stream-only behaviour."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F
from floodwatch.sources.tables import read_alerts
from floodwatch.streaming.state import BucketedPreviousCountProcessor

LONG = ["dimension", "key", "window_start", "window_end", "count", "prev_count", "alarm_type"]


def closed_by_last_event(spark, folder, batch_df):
    last = read_alerts(spark, folder).agg(F.max("ts")).first()[0]
    return batch_df.where(F.col("window_end") <= F.lit(last))


def test_previous_counts_of_a_new_bucket_need_no_look_up():
    class Counts(dict):
        looked_up = 0

        def exists(self) -> bool:
            return bool(self)

        def getValue(self, key):
            self.looked_up += 1
            return self.get(key)

        def updateValue(self, key, value) -> None:
            self[key] = value

    processor = BucketedPreviousCountProcessor()
    processor.last = counts = Counts()

    def previous(*windows) -> list[int]:
        start = [datetime(2022, 9, 12, 10, 0, second) for _, second, _ in windows]
        frame = pd.DataFrame({"dimension": "src", "key": [w[0] for w in windows], "window_start": start, "window_end": start, "count": [w[2] for w in windows]})
        return [n for out in processor.handleInputRows(None, iter([frame]), None) for n in out["prev_count"]]

    assert previous(("b", 20, 3), ("a", 10, 7), ("b", 10, 2)) == [2, 0, 0]
    assert counts.looked_up == 0
    assert previous(("c", 30, 1), ("b", 30, 5)) == [0, 3]
    assert counts == {("a",): (7,), ("b",): (5,), ("c",): (1,)}


def _alerts_file(spark, folder, seconds, mtime):
    base = datetime(2022, 6, 3, tzinfo=timezone.utc)
    # Made-up alerts for the test: one key, at the given seconds.
    rows = [(base + timedelta(seconds=s), "probe", "TCP", "192.168.248.1", "1", "192.168.248.2", "80") for s in seconds]
    df = spark.createDataFrame(rows, "ts timestamp, msg string, proto string, src string, src_port string, dst string, dst_port string")
    df.coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (mtime, mtime))
    return df.schema


def _source_windows(table):
    rows = table.where(F.col("dimension") == "src").collect()
    base = datetime(2022, 6, 3, tzinfo=timezone.utc)
    out = []
    for r in rows:
        start = r["window_start"] if r["window_start"].tzinfo else r["window_start"].replace(tzinfo=timezone.utc)
        out.append((int((start - base).total_seconds()), r["count"], r["prev_count"]))
    return sorted(out)
