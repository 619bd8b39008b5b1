"""Floods that fixed windows, single sources or single rules hide, on random made-up alerts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from floodwatch.functions.time import nearest_log_time
from floodwatch.operators.investigations import highest_spans, spread_incidents, suppression_impact
from floodwatch.plans.analyses import classify
from floodwatch.settings import AlarmSettings

SETTINGS = AlarmSettings(window_seconds=10, limit=6, growth_factor=2)
ALERT = "alert_id long, ts timestamp, msg string, proto string, src string, dst string, dst_port string"


def alert_rows(count: int = 900) -> list[tuple]:
    pick = random.Random(7)
    start = datetime(2022, 9, 12, tzinfo=timezone.utc)
    rows = []
    for i in range(count):
        # Few keys, messages in bursts and repeated instants, so that whole windows hang on one message.
        second = pick.randrange(1500)
        msg = pick.choice(["scan", "Scan", None]) if second % 70 < 15 else ["scan", "ping ", ""][second // 30 % 3]
        at = start + timedelta(seconds=second, microseconds=pick.choice([0, 0, 999_999]))
        rows.append((i, at, msg, pick.choice(["TCP", "ICMP"]), pick.choice("abc"), pick.choice(["x", "y", None]), pick.choice(["80", None])))
    return rows


@pytest.fixture(scope="module")
def alerts(spark):
    return spark.createDataFrame(alert_rows(), ALERT).cache()


def test_leaving_out_each_message_in_turn(spark, alerts):
    alarms = lambda rows: {
        (r.dimension, r.key, r.window_start): r.alarm_type for r in classify(rows, SETTINGS).where("alarm_type <> 'NormalState'").collect()
    }
    before = alarms(alerts)
    got = {(r.msg, r.dimension): r for r in suppression_impact(alerts, SETTINGS).collect()}
    assert len(got) == 5 * 3
    changed = 0
    for msg in ("scan", "Scan", None, "ping ", ""):
        after = alarms(alerts.where(~F.col("msg").eqNullSafe(F.lit(msg))))
        for dimension in ("src", "proto", "dst_port"):
            own = lambda found: {k for k in found if k[0] == dimension}
            row = got[msg, dimension]
            assert (row.alarms_gone, row.alarms_new) == (len(own(before) - own(after)), len(own(after) - own(before)))
            floods = {k for k in own(before) if before[k] == "AlarmCount"}
            assert row.floods_gone == sum(after.get(k) != "AlarmCount" for k in floods)
            changed += row.alarms_new
    assert changed > 0


@pytest.mark.parametrize("block_windows", [1, 6])
def test_fullest_span_of_each_key(alerts, block_windows):
    times: dict = {}
    for _, at, _, proto, src, _, port in alert_rows():
        for key in (("src", src), ("proto", proto), ("dst_port", port if proto != "ICMP" else None)):
            if key[1] is not None:
                times.setdefault(key, []).append(at)
    got = highest_spans(alerts, SETTINGS, block_windows=block_windows).withColumn("us", F.unix_micros("peak_start")).collect()
    assert len(got) == len(times)
    for row in got:
        at = sorted(times[row.dimension, row.key])
        spans = [(-sum(t <= other < t + timedelta(seconds=10) for other in at), t) for t in at]
        count, first = min(spans)
        assert (row.peak_count, row.us) == (-count, int(first.timestamp()) * 1_000_000 + first.microsecond)
        assert row.window_peak <= row.peak_count <= 2 * row.window_peak


def test_flood_across_a_window_edge_is_missed_by_fixed_windows(spark):
    rows = [(i, datetime(2022, 9, 12, 0, 0, 6 + i, tzinfo=timezone.utc), "m", "TCP", "a", "x", "80") for i in range(8)]
    got = highest_spans(spark.createDataFrame(rows, ALERT), SETTINGS).where("dimension = 'src'").first()
    assert (got.peak_count, got.window_peak, got.missed) == (8, 4, True)


def test_flood_from_many_sources(spark):
    """One source floods elsewhere while it touches the flooded destination only once."""
    at = lambda second: datetime(2022, 9, 12, 0, 0, second, tzinfo=timezone.utc)
    spread = [(i, at(i), "m", "TCP", f"s{i}", "x", "80") for i in range(9)]
    alone = [(100 + i, at(i), "m", "TCP", "s0", "y", "80") for i in range(8)]
    for rows, flooding in ((spread, 0), (spread + alone, 1)):
        got = spread_incidents(spark.createDataFrame(rows, ALERT), SETTINGS).where("dst = 'x'").collect()
        assert [(r.alerts, r.sources, r.top_src, r.flooding_sources) for r in got] == [(9, 9, "s0", flooding)]


def test_no_alerts(spark):
    empty = spark.createDataFrame([], ALERT)
    assert not any(job(empty).take(1) for job in (highest_spans, spread_incidents, suppression_impact))


def test_log_time_takes_the_year_nearest_to_its_file(spark):
    cases = [
        ("12/31-23:59:59", "2023-01-01 00:10:00", "2022-12-31 23:59:59"),
        ("01/01-00:00:01", "2022-12-31 23:00:00", "2023-01-01 00:00:01"),
        ("02/29-00:00:00", "2023-03-01 00:00:00", None),  # a year from the nearest leap day
        ("02/29-00:00:00", "2024-03-01 00:00:00", "2024-02-29 00:00:00"),
        ("01/01-00:00:00", "2024-07-02 00:00:00", "2024-01-01 00:00:00"),  # 183 days either way: the earlier
        ("13/01-00:00:00", "2022-12-31 23:00:00", None),
        ("12/31-23:59:59", None, None),
    ]
    rows = spark.createDataFrame([c[:2] for c in cases], "raw string, near string")
    got = rows.select(nearest_log_time("raw", F.col("near").cast("timestamp")).cast("string").alias("ts")).collect()
    assert [r.ts for r in got] == [c[2] for c in cases]


def test_log_time_of_any_year_is_parsed_once(spark):
    rows = spark.createDataFrame([("12/31-23:59:59", "2023-01-01 00:10:00")], "raw string, near string").repartition(1)
    plan = rows.select(nearest_log_time("raw", F.col("near").cast("timestamp")).alias("ts"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("gettimestamp(") == 1
