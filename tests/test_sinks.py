"""Sink behaviour: retried writes and appends that never create or alter a table."""

from __future__ import annotations

import tempfile

import pytest

from floodwatch.sinks import append_to_table, with_retries


def test_failed_write_is_retried_up_to_the_limit():
    calls = []

    def flaky(batch, batch_id):
        calls.append(batch_id)
        if len(calls) < 3:
            raise OSError("made-up transient failure for the test")

    with_retries(flaky, max_retries=5, backoff_s=0)(None, 7)
    assert calls == [7, 7, 7]

    def broken(batch, batch_id):
        calls.append(batch_id)
        raise OSError("made-up permanent failure for the test")

    calls.clear()
    with pytest.raises(OSError):
        with_retries(broken, max_retries=5, backoff_s=0)(None, 1)
    assert len(calls) == 6


def test_append_keeps_rows_and_schema_and_needs_an_existing_table(spark):
    table = tempfile.mkdtemp(prefix="report-table-") + "/reports"
    spark.createDataFrame([("AlarmGrowth", 3)], "alarmtype string, count int").write.parquet(table)
    new = spark.createDataFrame([(5, "NormalState", "extra"), (5, "NormalState", "extra")], "count long, alarmtype string, other string")
    append_to_table(new, table)
    got = spark.read.parquet(table)
    assert got.schema.simpleString() == "struct<alarmtype:string,count:int>"
    assert sorted(tuple(r) for r in got.collect()) == [("AlarmGrowth", 3), ("NormalState", 5), ("NormalState", 5)]
    with pytest.raises(FileNotFoundError):
        append_to_table(new, table + "_missing")
