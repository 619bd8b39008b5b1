"""Batch jobs over raw alert log lines and the file manifest.

``alert_lines`` holds the lines as read from the sensors' files (a re-read line
appears again under the same ``line_id``) and ``log_files`` the manifest of
those files. Jobs that write take an output folder; the ``(spark, folder)``
forms write into a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from floodwatch.functions.time import parse_log_time
from floodwatch.operators.ingest import (
    accepted,
    distinct_lines,
    ingest_quality,
    late_lines,
    parse_lines,
    raw_time,
    rejected,
    with_manifest,
)
from floodwatch.operators.reports import report_rows, to_stored_reports
from floodwatch.plans.analyses import classify
from floodwatch.settings import DEFAULT_SETTINGS, DEFAULT_YEAR, AlarmSettings
from floodwatch.sources.tables import ALERT_FIELDS, read_table
from floodwatch.sinks import append_new, write_version
from floodwatch.workspace import run_folder

TYPED_ALERT_COLUMNS = ("line_id", "file_id", "line_no", "sensor", "path", "ts", *ALERT_FIELDS)
QUARANTINE_COLUMNS = ("line_id", "file_id", "line_no", "value", "reason")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_lines")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")


def typed_alerts(lines: DataFrame, manifest: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One typed alert per distinct accepted line, with its file's sensor and path."""
    parsed = accepted(parse_lines(distinct_lines(lines), year))
    return with_manifest(parsed, manifest).select(*TYPED_ALERT_COLUMNS)


def quarantined(lines: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """One row per distinct rejected line, with the reason it was rejected."""
    return distinct_lines(rejected(parse_lines(lines, year))).select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- registered jobs


def alert_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct log line verbatim, with the path and sensor of its file."""
    lines = distinct_lines(read_lines(spark, folder))
    return with_manifest(lines, read_manifest(spark, folder)).select(
        "line_id", "file_id", "path", "sensor", "line_no", "value"
    )


def parse_alert_time(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each line's leading time text and its parsed instant (null when not real)."""
    raw = raw_time()
    return read_lines(spark, folder).select("line_id", raw.alias("raw"), parse_log_time(raw, year).alias("ts"))


def parse_alerts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every accepted line row (copies kept) as a typed alert."""
    parsed = accepted(parse_lines(read_lines(spark, folder), year))
    return parsed.select("line_id", "ts", *ALERT_FIELDS)


def quarantine_bad_lines(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The distinct lines that cannot become alerts, with the reason."""
    return quarantined(read_lines(spark, folder), year)


def log_ingest_quality(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per manifest file: rows, distinct lines, copies, accepted and rejected by reason."""
    return ingest_quality(read_lines(spark, folder), read_manifest(spark, folder), year)


def late_alert_audit(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, window_seconds: int = 10
) -> DataFrame:
    """Accepted lines arriving after later-dated lines had closed their window."""
    alerts = accepted(parse_lines(read_lines(spark, folder), year))
    # A copy of a line changes no running maximum, so only the late lines are made distinct.
    return distinct_lines(late_lines(alerts, read_manifest(spark, folder), window_seconds))


def ingest_alert_logs_to(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    out: str,
    year: int = DEFAULT_YEAR,
) -> tuple[str, str]:
    """Writes the typed alerts and the quarantine as tables under ``out``.

    Each holds one row per distinct ``line_id``. Only lines that the folder lacks
    are added, so new input joins what is stored, and a rerun or a restart after
    a half-finished write doubles nothing. Returns the two table paths.
    """
    alerts_path, quarantine_path = f"{out}/alerts", f"{out}/quarantine"
    append_new(typed_alerts(lines, manifest, year), alerts_path, "line_id")
    append_new(quarantined(lines, year), quarantine_path, "line_id")
    return alerts_path, quarantine_path


def ingest_alert_logs(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed alerts, one per distinct accepted line, written with their quarantine."""
    out = run_folder(spark, "ingest_alert_logs")
    alerts_path, _ = ingest_alert_logs_to(spark, read_lines(spark, folder), read_manifest(spark, folder), out, year)
    return spark.read.parquet(alerts_path)


def run_batch_monitor(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    out: str,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    year: int = DEFAULT_YEAR,
    report_table: str | None = None,
) -> str:
    """The whole job in batch: parse lines, quarantine rejects, report every window.

    Rejected lines go to ``out/quarantine`` with file, line number and reason;
    the reports are appended to ``report_table`` (default ``out/reports``) under
    the stored column names. Returns the report table path.
    """
    from floodwatch.sinks import append_to_table, table_exists

    parsed = parse_lines(distinct_lines(lines), year)
    append_new(quarantined(lines, year), f"{out}/quarantine", "line_id")
    reports = to_stored_reports(report_rows(classify(accepted(parsed), settings)))
    target = report_table or f"{out}/reports"
    if table_exists(spark, target):
        append_to_table(reports, target)
    else:
        reports.write.mode("errorifexists").parquet(target)
    return target


def monitor_dated_by_files(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    out: str | None = None,
    settings: AlarmSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The whole job on archives of any years: log times take their year from the file's modification time.

    Log times have no year, so with a fixed one an archive that runs over New Year
    jumps back a year. Lines too far from their file's time, or of a file that the
    manifest lacks, are set aside in ``out/quarantine`` like other lines without a
    real time. Windows go to ``out/windows`` and are returned; their reports are
    appended to ``out/reports``. ``out`` takes one archive: a second run into it fails.
    """
    out = out or run_folder(spark, "monitor_dated_by_files")
    dated = with_manifest(lines, manifest, ["modified_at"])
    # Parsed before copies are dropped: the aggregate then holds the results, and no later step parses a line again.
    windows = classify(accepted(distinct_lines(parse_lines(dated, None))), settings)
    windows.write.mode("errorifexists").parquet(f"{out}/windows")
    append_new(quarantined(dated, None), f"{out}/quarantine", "line_id")
    stored = spark.read.schema(windows.schema).parquet(f"{out}/windows")
    to_stored_reports(report_rows(stored)).write.mode("append").parquet(f"{out}/reports")
    return stored


def batch_monitor(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every window report of the three analyses over the archived logs."""
    out = run_folder(spark, "batch_monitor")
    target = run_batch_monitor(spark, read_lines(spark, folder), read_manifest(spark, folder), out, settings)
    stored = spark.read.parquet(target)
    return stored.select(
        F.col("alarmtype").alias("alarm_type"),
        F.col("count").cast("long").alias("count"),
        "protocol",
        "ip",
        "port",
        F.col("timestamp").alias("report_ts"),
    )


def log_lines(reader: DataFrameReader | DataStreamReader, log_folder: str) -> DataFrame:
    """Every line of every text file below a folder, with the file's path, at once or as a stream.

    A line ends at a line feed; one carriage return right before it is dropped.
    """
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(log_folder)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"), F.col("_metadata.file_path").alias("path"))


def log_folder_monitor(
    spark: SparkSession,
    log_folder: str,
    out: str | None = None,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """The whole job on a folder of plain-text alert logs: every window of every key reported.

    Lines have no ids here, so equal lines all count. Lines that cannot be parsed
    go to ``out/quarantine`` with their file and reason, the reports to ``out/reports``.
    Both are versioned tables: a further run reads the folder as it is then and writes
    the next version, so no file is counted twice.
    """
    out = out or run_folder(spark, "log_folder_monitor")
    parsed = parse_lines(log_lines(spark.read, log_folder), year)
    write_version(rejected(parsed).select("path", "value", "reason"), f"{out}/quarantine")
    reports = report_rows(classify(accepted(parsed), settings))
    return spark.read.schema(reports.schema).parquet(write_version(reports, f"{out}/reports"))


def late_line_corrections(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Windows that are wrong in a monitor that drops late lines, with what is right.

    A corrected count can also change the label of the key's next window.
    """
    alerts = accepted(parse_lines(distinct_lines(read_lines(spark, folder)), year))
    late = late_lines(alerts, read_manifest(spark, folder), int(settings.window_seconds)).select("line_id")
    key = ["dimension", "key", "window_start"]
    named = lambda rows, name: rows.select(*key, F.col("count").alias(f"{name}_count"), F.col("alarm_type").alias(f"{name}_alarm"))
    reported = named(classify(alerts.join(late, "line_id", "left_anti"), settings), "reported")
    both = named(classify(alerts, settings), "correct").join(reported, key, "left")
    changed = ~F.col("reported_count").eqNullSafe(F.col("correct_count")) | ~F.col("reported_alarm").eqNullSafe(F.col("correct_alarm"))
    return both.where(changed).select(*key, "reported_count", "reported_alarm", "correct_count", "correct_alarm")
