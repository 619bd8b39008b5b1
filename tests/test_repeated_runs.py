"""Jobs that write: further input, reruns, half-finished writes and restarts.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from floodwatch import sinks
from floodwatch.plans import ingestion
from floodwatch.plans import stored as stored_jobs
from floodwatch.workspace import checkpoint_root

LINES = "line_id long, file_id long, line_no int, value string"
GOOD = "09/12-10:00:0{} ,probe,TCP,10.0.0.1,1,10.0.0.2,80"


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame([(1, "a", "/logs/1"), (2, "a", "/logs/2")], "file_id long, sensor string, path string")


def day(spark, first: int, file_id: int = 1):
    """A good line and a rejected one."""
    return spark.createDataFrame([(first, file_id, 1, GOOD.format(first)), (first + 1, file_id, 2, "cut off")], LINES)


def land(lines, folder: str) -> None:
    lines.coalesce(1).write.mode("append").partitionBy("file_id").parquet(folder)


def ids(frame) -> list[int]:
    return sorted(r.line_id for r in frame.select("line_id").collect())


def test_ingestion_adds_only_what_is_new(spark, manifest, tmp_path):
    out = str(tmp_path / "out")
    for lines in (day(spark, 0), day(spark, 2), day(spark, 2), day(spark, 0).union(day(spark, 4))):
        alerts, quarantine = ingestion.ingest_alert_logs_to(spark, lines, manifest, out)
    assert ids(spark.read.parquet(alerts)) == [0, 2, 4]
    assert ids(spark.read.parquet(quarantine)) == [1, 3, 5]


def test_ingestion_completes_a_half_finished_write(spark, manifest, tmp_path):
    out = str(tmp_path / "out")
    lines = day(spark, 0).union(day(spark, 2))
    ingestion.typed_alerts(day(spark, 0), manifest).write.parquet(f"{out}/alerts")
    (tmp_path / "out" / "alerts" / "_SUCCESS").rename(tmp_path / "marker")
    alerts, _ = ingestion.ingest_alert_logs_to(spark, lines, manifest, out)
    assert ids(spark.read.parquet(alerts)) == [0, 2]


def test_batch_monitor_keeps_the_rejects_of_every_day(spark, manifest, tmp_path):
    for first in (0, 2):
        ingestion.run_batch_monitor(spark, day(spark, first), manifest, str(tmp_path / "out"))
    assert ids(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == [1, 3]


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    spark.range(3).write.parquet(table)
    sinks.append_batch_once(spark.range(10, 14).repartition(2), table, staging, 0)
    sinks.append_batch_once(spark.range(10, 14).repartition(3), table, staging, 0)
    sinks.append_batch_once(spark.range(20, 21), table, staging, 1)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [0, 1, 2, 10, 11, 12, 13, 20]


def test_interrupted_append_moves_only_the_rest(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    spark.range(1).write.parquet(table)
    sinks.write_once(spark.range(10, 14).repartition(2), f"{staging}/batch_id=0")
    moved = next((tmp_path / "staging" / "batch_id=0").glob("part-*"))
    moved.rename(tmp_path / "table" / moved.name)
    sinks.append_batch_once(spark.range(10, 14), table, staging, 0)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [0, 10, 11, 12, 13]


def land_times(spark, landing, files) -> None:
    """One landed file for each list of times, in this order of arrival."""
    for k, times in enumerate(files):
        rows = [(1000 * k + i, k, i, f"09/12-{t} ,probe,TCP,10.0.0.1,1,10.0.0.2,80") for i, t in enumerate(times)]
        land(spark.createDataFrame(rows + rows[:1], LINES), landing)
        for file in Path(landing).rglob("*.parquet"):
            if f"file_id={k}/" in str(file):
                os.utime(file, (1_000_000 + k, 1_000_000 + k))


def test_window_store_merges_into_what_the_last_run_left(spark, tmp_path):
    table, at = str(tmp_path / "table"), "2022-09-12 10:00:00"
    stored = "dimension string, key string, window_start timestamp, window_end timestamp, count long, prev_count long, alarm_type string, written_at timestamp"
    alerts = "alert_id long, ts timestamp, msg string, proto string, src string, src_port string, dst string, dst_port string"
    for day, store, source in (("one", [("src", "old", at, at, 3, 0, "AlarmGrowth", at)], "a"), ("two", [], "b")):
        times = lambda rows: spark.createDataFrame([tuple(datetime.fromisoformat(v) if v == at else v for v in row) for row in rows], stored)
        times(store).write.parquet(str(tmp_path / day / "window_store.parquet"))
        rows = [(1, datetime.fromisoformat(at), "m", "TCP", source, "1", "x", "80")]
        spark.createDataFrame(rows, alerts).write.parquet(str(tmp_path / day / "alerts.parquet"))
        merged_rows = stored_jobs.upsert_window_store(spark, str(tmp_path / day), out=table).collect()
    assert sorted((r.dimension, r.key) for r in merged_rows) == [("dst_port", "80"), ("proto", "TCP"), ("src", "a"), ("src", "b"), ("src", "old")]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
