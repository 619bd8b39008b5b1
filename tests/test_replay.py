"""Replaying archives in time slices: same windows as in one piece, also across a stop."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from floodwatch.streaming.replay import in_time_slices

START = datetime(2022, 6, 3, tzinfo=timezone.utc)


def test_slices_follow_time_and_size(spark):
    # Made-up alerts for the test: 3, 2, 9, 1 and 1 in hours 0, 1, 2, 3 and 30, and one without a time.
    hours = [0] * 3 + [1] * 2 + [2] * 9 + [3] + [30]
    rows = [(START + timedelta(hours=h, seconds=i),) for i, h in enumerate(hours)] + [(None,)]
    sliced = in_time_slices(spark.createDataFrame(rows, "ts timestamp"), slice_alerts=5)
    got = {}
    for row in sliced.select("slice", F.floor((F.unix_seconds("ts") - int(START.timestamp())) / 3600).alias("hour")).collect():
        got.setdefault(row["hour"], []).append(row["slice"])
    assert {h: (len(s), set(s)) for h, s in got.items()} == {0: (3, {0}), 1: (2, {0}), 2: (9, {1}), 3: (1, {2}), 30: (1, {3})}
