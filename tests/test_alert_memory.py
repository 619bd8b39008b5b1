"""What the alert jobs keep small for a single task."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from floodwatch.plans import analyses
from floodwatch.settings import AlarmSettings
from floodwatch.sources.tables import SPLIT, read_alerts

START = datetime(2022, 9, 12, tzinfo=timezone.utc)
ALERT = "alert_id long, ts timestamp, msg string, proto string, src string, src_port string, dst string, dst_port string"


@pytest.fixture
def split_unset(spark):
    """A session as users start it, with files that each count as 16 MB."""
    before = spark.conf.get(SPLIT, None)
    spark.conf.unset(SPLIT)
    spark.conf.set("spark.sql.files.openCostInBytes", "16m")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset(SPLIT) if before is None else spark.conf.set(SPLIT, before)


def stored(spark, folder, seconds_and_targets) -> str:
    """Made-up alerts of one source, stored as an alert table of ten files."""
    rows = [(i, START + timedelta(seconds=s), "scan", "TCP", "a", "1", dst, "80") for i, (s, dst) in enumerate(seconds_and_targets)]
    spark.createDataFrame(rows, ALERT).repartition(10, "alert_id").write.parquet(f"{folder}/alerts.parquet")
    return str(folder)


def test_a_task_reads_a_bounded_part_of_the_alerts(split_unset, tmp_path):
    folder = stored(split_unset, tmp_path, [(s, "x") for s in range(200)])
    assert read_alerts(split_unset, folder).rdd.getNumPartitions() >= 5


def test_a_split_size_of_the_session_is_kept(split_unset, tmp_path):
    folder = stored(split_unset, tmp_path, [(0, "x")])
    split_unset.conf.set(SPLIT, "64m")
    read_alerts(split_unset, folder)
    assert split_unset.conf.get(SPLIT) == "64m"


def test_incident_targets_count_windows_of_sources_only(spark, tmp_path):
    # A first window of 2 alerts, then a flood of 6 on two destinations, then a quiet window.
    folder = stored(spark, tmp_path, [(0, "x"), (1, "x"), *[(10 + i, "xy"[i % 3 == 0]) for i in range(6)], (20, "x")])
    targets = analyses.incident_targets(spark, folder, AlarmSettings(limit=5, growth_factor=5))
    assert "stack(" not in targets._jdf.queryExecution().executedPlan().toString()
    found = {(r.src, r.dst): (r.alerts, r.share) for r in targets.collect()}
    assert found == {("a", "x"): (6, 0.75), ("a", "y"): (2, 0.25)}
