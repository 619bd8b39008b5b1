"""How many state partitions a stream over a stored archive starts with."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from floodwatch.streaming.monitor import PARTITIONS, state_partitions_for

START = datetime(2022, 9, 12, tzinfo=timezone.utc)
ALERT = "alert_id long, ts timestamp, msg string, proto string, src string, src_port string, dst string, dst_port string"
STORE = "dimension string, key string, window_start timestamp, window_end timestamp, count long, prev_count long, alarm_type string, written_at timestamp"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    """Made-up tables: 60 alerts, and a window store that ends before them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    alerts = [(i, START + timedelta(seconds=i), "scan", "TCP", f"s{i % 4}", "1", "x", "80") for i in range(60)]
    spark.createDataFrame(alerts, ALERT).write.parquet(f"{folder}/alerts.parquet")
    stored = [("src", "s0", START - timedelta(seconds=10), START, 3, 0, "NormalState", START)]
    spark.createDataFrame(stored, STORE).write.parquet(f"{folder}/window_store.parquet")
    return folder


def test_a_session_with_more_partitions_keeps_them(spark):
    before = spark.conf.get(PARTITIONS)
    with state_partitions_for(spark, 10):
        assert spark.conf.get(PARTITIONS) == before
    with state_partitions_for(spark, 500_000_001):
        assert spark.conf.get(PARTITIONS) == "501"
    assert spark.conf.get(PARTITIONS) == before
