"""The live log monitor and flushed delivery. All log lines are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest

from floodwatch.plans import live
from floodwatch.streaming.flushes import deliver_in_flushes, flushes

REPORTS = "alarmtype string, count int, protocol string, ip string, port string, timestamp timestamp"


def log(folder, name: str, *lines: str) -> None:
    (folder / "_draft").write_text("".join(f"{line}\n" for line in lines))
    (folder / "_draft").rename(folder / name)


def alerts(second: int, n: int) -> list[str]:
    return [f"09/12-10:00:{second:02} ,probe,TCP,111.112.113.4,1,10.0.0.2,80"] * n


def test_a_query_that_has_caught_up_stops_before_the_next_is_awaited():
    steps = []

    class Query:
        def __init__(self, name: str) -> None:
            self.name = name

        def processAllAvailable(self) -> None:
            steps.append(f"{self.name} caught up")

        def stop(self) -> None:
            steps.append(f"{self.name} stopped")

    live.catch_up_and_stop([Query("first"), Query("second")])
    assert steps[:3] == ["first caught up", "first stopped", "second caught up"]


def test_files_are_read_while_it_runs_and_while_it_is_stopped(spark, tmp_path):
    logs, out, table = tmp_path / "logs", str(tmp_path / "out"), str(tmp_path / "reports")
    logs.mkdir()
    spark.createDataFrame([], REPORTS).write.parquet(table)
    log(logs, "a.csv", *alerts(1, 2), "cut off")
    queries = live.start_log_monitor(spark, str(logs), out, table, run=1, console_rows=0)
    for query in queries:
        query.processAllAvailable()
    log(logs, "b.csv", *alerts(12, 3))  # closes the first window and opens one that the stop cuts in two
    live.catch_up_and_stop(queries)
    log(logs, "c.csv", *alerts(15, 4), *alerts(31, 1))
    live.catch_up_and_stop(live.start_log_monitor(spark, str(logs), out, table, run=2, console_rows=0))
    live.catch_up_and_stop(live.start_log_monitor(spark, str(logs), out, table, run=3, console_rows=0))  # nothing new
    found = live.reported_windows(spark, out).where("dimension = 'src'").orderBy("window_start").collect()
    assert [(r["count"], r.prev_count, r.alarm_type, r.run) for r in found] == [(2, 0, "AlarmGrowth", 1), (7, 2, "NormalState", 2)]
    assert sorted(r["count"] for r in spark.read.parquet(table).where("ip is not null").collect()) == [2, 7]
    rejects = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.value, r.reason, r.path.rsplit("/", 1)[1]) for r in rejects] == [("cut off", "too_few_fields", "a.csv")]


def test_a_flush_is_due_by_rows_or_by_time():
    times = iter([0.0, 0.1, 0.1, 0.35, 0.35, 0.35, 0.35])
    batches = [pa.RecordBatch.from_pydict({"x": list(range(n))}) for n in (2, 3, 1, 12)]
    assert [len(t) for t in flushes(iter(batches), rows=5, seconds=0.2, clock=lambda: next(times))] == [5, 1, 5, 5, 2]
    times = iter([0.0, 0.25, 0.25, 0.3, 0.6, 0.6])
    assert [len(t) for t in flushes(iter(batches[:3]), rows=100, seconds=0.2, clock=lambda: next(times))] == [2, 4]


def test_a_repeated_batch_is_delivered_once_and_leaves_no_failed_attempt(spark, tmp_path):
    def outage(flush: int, attempt: int) -> None:
        if attempt <= 2:
            raise OSError("made-up outage")

    table = str(tmp_path / "table")
    assert deliver_in_flushes(spark.range(25, numPartitions=2), table, 0, rows=10, disturb=outage)
    assert not deliver_in_flushes(spark.range(25), table, 0)
    assert deliver_in_flushes(spark.range(25, 26), table, 1)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.id for r in rows) == list(range(26))
    assert {r.attempts for r in rows if r.batch_id == 0} == {3} and len({r.flush for r in rows}) == 5
    with pytest.raises(Exception, match="made-up outage"):
        deliver_in_flushes(spark.range(5), table, 2, retries=1, disturb=outage)
    assert spark.read.parquet(table).count() == 26


def test_flushes_enter_the_table_by_the_folder(spark, tmp_path):
    assert deliver_in_flushes(spark.range(40, numPartitions=2), str(tmp_path / "table"), 0, rows=5)
    assert len([f for f in (tmp_path / "table" / "batch_id=0").iterdir() if not f.name.startswith(".")]) == 2  # of 8 flushes
    assert spark.read.parquet(str(tmp_path / "table")).where("batch_id = 0").count() == 40
