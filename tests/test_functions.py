"""Unit tests of the column functions and per-window rules on small built inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from floodwatch.functions.routing import routed_columns
from floodwatch.functions.text import alert_summary, report_line
from floodwatch.functions.time import close_time, parse_log_time, utc_text
from floodwatch.operators.alarms import label_windows, with_previous_count
from floodwatch.operators.ingest import accepted, parse_lines, rejected
from floodwatch.settings import AlarmSettings

UTC = timezone.utc


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def micros(dt: datetime) -> int:
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


TIMES = [
    ("06/03-03:46:46.152324", utc(2022, 6, 3, 3, 46, 46, 152324)),
    ("06/03-03:46:46.152324 ", utc(2022, 6, 3, 3, 46, 46, 152324)),
    ("06/03-03:46:46", utc(2022, 6, 3, 3, 46, 46)),
    ("6/3-3:46:46.1", utc(2022, 6, 3, 3, 46, 46, 100000)),
    ("06/03-03:46:46.123456789", utc(2022, 6, 3, 3, 46, 46, 123456)),
    ("02/29-00:00:00.0", None),
    ("06/03-25:00:00.0", None),
    ("13/01-00:00:00.0", None),
    ("06/03/22-03:46:46.152324", None),
    ("06/03", None),
    ("06/03-03:46:60.0", None),
    (" 06/03-03:46:46", None),
    ("006/03-03:46:46", None),
    ("06/03-03:46:46.", None),
    ("06/03-03:46:46.1234567890", None),
    ("timestamp", None),
    ("", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_log_time_is_utc_and_strict(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(raw,) for raw, _ in TIMES], "raw string")
        got = [r["us"] for r in df.select(F.unix_micros(parse_log_time("raw", 2022)).alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [None if want is None else micros(want) for _, want in TIMES]


def test_parse_log_time_uses_the_given_year(spark):
    df = spark.createDataFrame([("02/29-12:00:00",)], "raw string")
    got = df.select(F.unix_micros(parse_log_time("raw", 2024)).alias("us")).first()["us"]
    assert got == micros(utc(2024, 2, 29, 12))


LINES = [
    (1, "06/03-03:46:40.000000 ,probe,TCP,192.168.248.1,2001,192.168.248.2,80"),
    (2, "06/03-03:46:49.999999 ,probe,UDP,192.168.248.1,2002,192.168.248.2,80"),
    (3, "06/03-03:46:50.000000 ,ping,ICMP,192.168.248.1,,192.168.248.2,,64"),
    (4, "06/03-03:46:51.000000 ,ping,ICMP,192.168.248.1,,192.168.248.2,"),
    (5, '06/03-03:46:52.000000 ,"scan, fast",TCP,10.0.0.1,2003,192.168.248.2,443'),
    (6, "06/03-03:46:53.000000 ,short,TCP"),
    (7, "timestamp,msg,proto,src,srcport,dst,dstport"),
    (8, ""),
    (9, "06/03-03:46:54.5 ,cr,TCP,1.2.3.4,1,5.6.7.8,22\r"),
]


def test_parse_lines_split_and_reject(spark):
    df = spark.createDataFrame(LINES, "line_id long, value string")
    parsed = parse_lines(df, 2022)
    ok = {r["line_id"]: r for r in accepted(parsed).collect()}
    bad = {r["line_id"]: r["reason"] for r in rejected(parsed).collect()}
    assert sorted(ok) == [1, 2, 3, 4, 5, 9]
    assert bad == {6: "too_few_fields", 7: "bad_time", 8: "too_few_fields"}
    # An eighth field is ignored and empty fields stay empty strings.
    assert (ok[3]["src_port"], ok[3]["dst_port"]) == ("", "")
    # A trailing comma leaves an empty destination port.
    assert ok[4]["dst_port"] == ""
    # Quotes mean nothing: the comma in the message shifts later fields.
    assert (ok[5]["msg"], ok[5]["proto"], ok[5]["src"], ok[5]["dst_port"]) == ('"scan', ' fast"', "TCP", "192.168.248.2")
    # Fields are verbatim, a carriage return included.
    assert ok[9]["dst_port"] == "22\r"
    assert ok[2]["ts"].replace(tzinfo=None) == datetime(2022, 6, 3, 3, 46, 49, 999999)


# (window index, count, expected previous count, expected label); windows 9 to 11 are empty.
SEQUENCE = [
    (0, 1, 0, "AlarmGrowth"),
    (1, 5, 1, "NormalState"),
    (2, 26, 5, "AlarmGrowth"),
    (3, 100, 26, "NormalState"),
    (4, 500, 100, "NormalState"),
    (5, 501, 500, "AlarmCount"),
    (6, 10, 501, "NormalState"),
    (7, 600, 10, "AlarmCount"),
    (8, 400, 600, "NormalState"),
    (12, 300, 400, "NormalState"),
]


@pytest.mark.parametrize("segment_windows", [None, 1, 3, 4096])
def test_alarm_sequence_ties_gaps_and_precedence(spark, segment_windows):
    base = utc(2022, 9, 12)
    rows = [
        ("src", "k", base + timedelta(seconds=10 * i), base + timedelta(seconds=10 * i + 10), c)
        for i, c, _, _ in SEQUENCE
    ]
    # A second key and another dimension never share state with the first.
    rows += [("proto", "k", base, base + timedelta(seconds=10), 7), ("src", "other", base, base + timedelta(seconds=10), 3)]
    counts = spark.createDataFrame(rows, "dimension string, key string, window_start timestamp, window_end timestamp, count long")
    out = label_windows(with_previous_count(counts, segment_windows=segment_windows), AlarmSettings())
    got = {
        (r["dimension"], r["key"], r["window_start"].replace(tzinfo=UTC) if r["window_start"].tzinfo is None else r["window_start"]): (r["prev_count"], r["alarm_type"])
        for r in out.collect()
    }
    for i, _, prev, label in SEQUENCE:
        assert got[("src", "k", base + timedelta(seconds=10 * i))] == (prev, label)
    assert got[("proto", "k", base)] == (0, "AlarmGrowth")
    assert got[("src", "other", base)] == (0, "AlarmGrowth")


def test_previous_count_resumes_from_initial_state(spark):
    base = utc(2022, 9, 12)
    counts = spark.createDataFrame(
        [("src", "a", base, base + timedelta(seconds=10), 30), ("src", "b", base, base + timedelta(seconds=10), 30)],
        "dimension string, key string, window_start timestamp, window_end timestamp, count long",
    )
    seed = spark.createDataFrame([("src", "a", 5)], "dimension string, key string, last_count long")
    for seg in (None, 16):
        got = {r["key"]: r["prev_count"] for r in with_previous_count(counts, segment_windows=seg, initial=seed).collect()}
        assert got == {"a": 5, "b": 0}


ROUTES = [
    ("192.168.248.1", "ip"),
    ("999.999.999.9999", "ip"),
    ("192x168y248z1", "ip"),
    ("1234567890123", "ip"),
    ("80", "port"),
    ("6", "port"),
    ("TCP", "protocol"),
    ("10.0.0.1", None),
    ("192.168.1.5", None),
    ("fe80::1", None),
    ("IPV6-ICMP", None),
    ("80 ", None),
    ("", None),
    ("١٢٣", None),
]


def test_route_key_by_shape(spark):
    df = spark.createDataFrame([(k,) for k, _ in ROUTES], "key string")
    for row, (key, want) in zip(df.select("key", *routed_columns("key")).collect(), ROUTES):
        set_cols = [c for c in ("protocol", "ip", "port") if row[c] is not None]
        assert set_cols == ([want] if want else []), key
        if want:
            assert row[want] == key


def test_route_key_by_dimension(spark):
    df = spark.createDataFrame([("src", "10.0.0.1"), ("proto", "47"), ("dst_port", "")], "dimension string, key string")
    got = [(r["protocol"], r["ip"], r["port"]) for r in df.select(*routed_columns("key", "dimension", "dimension")).collect()]
    assert got == [(None, "10.0.0.1", None), ("47", None, None), (None, None, "")]


def test_text_renderings(spark):
    df = spark.createDataFrame(
        [
            ("AlarmGrowth", 7, None, None, "80", utc(2022, 9, 12, 0, 0, 10), None, "1.2.3.4", utc(2022, 9, 12, 0, 0, 5)),
            ("NormalState", 12, "TCP", None, None, utc(2022, 9, 12, 0, 1, 0), "x, \t y", "s", utc(2022, 9, 12, 0, 0, 5, 150000)),
        ],
        "alarm_type string, count long, protocol string, ip string, port string, window_end timestamp,"
        " msg string, src string, ts timestamp",
    )
    out = df.select(
        alert_summary().alias("summary"),
        utc_text(close_time("window_end"), "millis").alias("close"),
    ).collect()
    assert out[0]["summary"] == "null source: 1.2.3.4 timestamp: 2022-09-12 00:00:05.0"
    assert out[1]["summary"] == "x, \t y source: s timestamp: 2022-09-12 00:00:05.15"
    assert out[0]["close"] == "2022-09-12 00:00:09.999"

    reports = df.select(
        "alarm_type", "count", "protocol", "ip", "port", close_time("window_end").alias("report_ts")
    ).select(report_line().alias("line"))
    lines = [r["line"] for r in reports.collect()]
    assert lines == [
        "Report(AlarmGrowth,7,null,null,80,2022-09-12 00:00:09.999)",
        "Report(NormalState,12,TCP,null,null,2022-09-12 00:00:59.999)",
    ]


def test_late_lines_prefix_levels_agree_with_brute_force(spark):
    from floodwatch.operators.ingest import late_lines

    base = utc(2022, 9, 12)
    # Made-up arrival order: three files, small chunks and epochs to cross every level.
    manifest = spark.createDataFrame(
        [(1, base + timedelta(hours=0)), (2, base + timedelta(hours=0, minutes=5)), (3, base + timedelta(hours=3))],
        "file_id long, modified_at timestamp",
    )
    rows, line_id = [], 0
    offsets = {1: [0, 30, 12, 45, 44, 90], 2: [20, 95, 91, 120], 3: [5, 130, 200, 119, 210]}
    for file_id, secs in offsets.items():
        for no, sec in enumerate(secs, start=1):
            line_id += 1
            rows.append((line_id, file_id, no, base + timedelta(seconds=sec)))
    alerts = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, ts timestamp")
    got = {r["line_id"]: r["lateness_us"] for r in late_lines(alerts, manifest, 10, chunk_lines=2, epoch_seconds=600).collect()}

    want, running = {}, None
    for line_id, _, _, ts in rows:
        if running is not None:
            start = ts.replace(microsecond=0) - timedelta(seconds=ts.second % 10)
            if start + timedelta(seconds=10) <= running:
                want[line_id] = int((running - ts).total_seconds() * 1_000_000)
        running = ts if running is None else max(running, ts)
    assert got == want and want


def test_parse_lines_can_fail_on_a_bad_line(spark):
    from pyspark.errors import PySparkException

    good = spark.createDataFrame(LINES[:2], "line_id long, value string")
    assert accepted(parse_lines(good, 2022, on_error="fail")).count() == 2
    bad = spark.createDataFrame(LINES, "line_id long, value string")
    with pytest.raises(PySparkException):
        accepted(parse_lines(bad, 2022, on_error="fail")).count()
