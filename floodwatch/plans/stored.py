"""Batch jobs over stored results: the window store and the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.time import window_start_micros
from floodwatch.operators.alarms import label_windows, with_previous_count
from floodwatch.operators.counts import window_counts
from floodwatch.operators.reports import STORED_REPORT_COLUMNS, report_rows, to_stored_reports
from floodwatch.operators.saved import duplicate_rows, report_key_totals, reports_per_minute
from floodwatch.operators.store import STORE_COLUMNS, compact, last_counts, merge_windows, reconcile, resume_point
from floodwatch.plans.analyses import LONG_FORM, classify
from floodwatch.settings import DEFAULT_SETTINGS, AlarmSettings
from floodwatch.sinks import append_to_table, current_version, write_version
from floodwatch.sources.tables import read_alerts, read_table
from floodwatch.workspace import run_folder


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "window_store")


def read_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_reports")


def compact_window_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored windows with retried repeats and partial writes removed."""
    return compact(read_store(spark, folder)).select(*STORE_COLUMNS)


def report_rows_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted stored windows as six-column reports."""
    return report_rows(compact(read_store(spark, folder)))


def upsert_window_store(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS, out: str | None = None
) -> DataFrame:
    """The store after merging freshly computed windows, one row per window.

    ``out`` is a versioned table: it starts from the folder's stored windows, and each
    further run merges into what the last one left.
    """
    table = out or f"{run_folder(spark, 'upsert_window_store')}/window_store"
    current = current_version(spark, table)
    store = spark.read.parquet(current) if current else read_store(spark, folder)
    merged = merge_windows(store, classify(read_alerts(spark, folder), settings))
    stamped = merged.select(*LONG_FORM, F.current_timestamp().alias("written_at"))
    return spark.read.schema(stamped.schema).parquet(write_version(stamped, table)).select(*LONG_FORM)


def store_reconcile(spark: SparkSession, folder: str, window_seconds: int = 10) -> DataFrame:
    """Stored windows checked against windows recomputed from the alerts.

    Only alerts before the end of the last stored window can meet a stored
    window, so the alerts are cut there with a plain time filter that reaches
    the Parquet scan.
    """
    stored = compact(read_store(spark, folder))
    alerts = read_alerts(spark, folder)
    last_start = stored.agg(F.max("window_start")).first()[0]
    # The earliest alert window, from a scan of one column rather than the counts.
    first_start = alerts.agg(
        F.timestamp_micros(F.min(window_start_micros("ts", window_seconds)))
    ).first()[0]
    if last_start is not None:
        alerts = alerts.where(F.col("ts") < F.lit(last_start) + F.expr(f"INTERVAL {int(window_seconds)} SECONDS"))
    return reconcile(stored, window_counts(alerts, window_seconds), lo=first_start, hi=last_start)


def spark_micros(value) -> int:
    """Epoch microseconds of a timestamp collected from Spark (naive values are local)."""
    from datetime import timezone

    if value.tzinfo is None:
        value = value.astimezone(timezone.utc)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


def resume_windows(
    alerts: DataFrame, store: DataFrame, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Long-form rows for windows after the store's resume point.

    Each key's previous count continues from its latest stored window; keys the
    store has never seen start at 0.
    """
    resume_at = resume_point(store)
    if resume_at is not None:
        # Windows starting at the resume point or later hold exactly the alerts at
        # or after the first window boundary not before it: a plain time filter
        # the Parquet scan can use.
        w_us = int(settings.window_seconds) * 1_000_000
        at_us = spark_micros(resume_at)
        first_start = -(-at_us // w_us) * w_us
        alerts = alerts.where(F.col("ts") >= F.timestamp_micros(F.lit(first_start)))
    counts = window_counts(alerts, settings.window_seconds)
    seeded = with_previous_count(counts, initial=last_counts(compact(store)))
    return label_windows(seeded, settings).select(*LONG_FORM)


def resume_monitor(spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """New windows after a restart, continuing each key's count from the store."""
    return resume_windows(read_alerts(spark, folder), read_store(spark, folder), settings)


def append_windows(new_rows: DataFrame, store_table: str) -> None:
    """Appends long-form window rows to an existing window table, stamped with the write time."""
    append_to_table(new_rows.withColumn("written_at", F.current_timestamp()), store_table)


def saved_report_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and alerts per minute and alarm type from the stored report table."""
    return reports_per_minute(read_saved_reports(spark, folder))


def saved_report_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per reported address, port and protocol: reports, alarms, alerts, last report."""
    return report_key_totals(read_saved_reports(spark, folder))


def sink_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report rows that occur more than once."""
    return duplicate_rows(read_saved_reports(spark, folder))


def append_reports(reports: DataFrame, table: str) -> None:
    """Appends six-column reports to an existing report table, without de-duplication."""
    append_to_table(to_stored_reports(reports), table)


def report_table_after_append(
    spark: SparkSession, table: str, alerts: DataFrame, settings: AlarmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Appends the combined report of ``alerts`` to the existing table and reads it back."""
    append_reports(report_rows(classify(alerts, settings)), table)
    return spark.read.parquet(table).select(*STORED_REPORT_COLUMNS)


def report_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The report table with one row per stored window, written anew for the dashboards.

    The table has no key, so equal rows are counted: as many stay as the final
    stored windows account for. Retried inserts and partial writes go.
    """
    columns = list(STORED_REPORT_COLUMNS)
    saved = read_table(spark, folder, "window_reports").select(*columns)
    due = to_stored_reports(report_rows(compact(read_store(spark, folder)))).select(*columns)
    tagged = saved.withColumn("saved", F.lit(1)).unionByName(due.withColumn("saved", F.lit(0)))
    copies = tagged.groupBy(*columns).agg(F.sum("saved").alias("held"), F.sum(1 - F.col("saved")).alias("due"))
    kept = copies.withColumn("copies", F.least("held", "due")).where("copies > 0")
    out = f"{run_folder(spark, 'report_table_compaction')}/reports"
    kept.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*columns).write.parquet(out)
    return spark.read.schema(saved.schema).parquet(out)
