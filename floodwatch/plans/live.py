"""The monitor as a lasting service: text logs in, reports out, across any number of stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from floodwatch.operators.ingest import accepted, parse_lines, rejected
from floodwatch.operators.reports import REPORT_COLUMNS, report_line, report_rows, to_stored_reports
from floodwatch.plans.analyses import LONG_FORM
from floodwatch.plans.ingestion import log_lines
from floodwatch.plans.streams import FLUSH_INTERVAL, alert_stream, print_report_lines, read_batches, run_batches, write_batch_idempotently
from floodwatch.settings import DEFAULT_SETTINGS, DEFAULT_YEAR, AlarmSettings
from floodwatch.sinks import MAX_RETRIES, append_batch_once, with_retries
from floodwatch.sources.tables import read_alerts
from floodwatch.streaming.flushes import Disturbance, deliver_in_flushes
from floodwatch.streaming.monitor import state_partitions_for, stream_classify, use_rocksdb_state
from floodwatch.streaming.state import COUNTS_WITH_PREVIOUS
from floodwatch.workspace import run_folder

WINDOWS = StructType([*COUNTS_WITH_PREVIOUS.fields, StructField("alarm_type", StringType()), StructField("run", IntegerType())])
FLUSHED = {"flush": LongType(), "attempts": IntegerType()}


def start_log_monitor(
    spark: SparkSession,
    log_folder: str,
    out: str,
    report_table: str,
    run: int = 1,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    year: int = DEFAULT_YEAR,
    console_rows: int | None = None,
    interval: str = FLUSH_INTERVAL,
) -> list[StreamingQuery]:
    """Watches a folder of text logs until it is stopped; started again with ``out``, it goes on.

    Every text file below ``log_folder`` is read once, whenever it arrived. Lines have no
    ids, so equal lines all count. Lines that cannot be parsed go to ``out/quarantine`` with
    file and reason. Closed windows go to ``out/windows``, marked with the number ``run`` of
    this start, and are printed as report lines and appended to the existing
    ``report_table``. Windows that a stop cuts in two, and each key's previous count,
    are kept in the checkpoint. Returns the two running queries.
    """
    use_rocksdb_state(spark)
    parsed = parse_lines(log_lines(spark.readStream, log_folder), year)
    windows = stream_classify(accepted(parsed), settings).select(*LONG_FORM)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(batch, f"{out}/quarantine", batch_id)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_idempotently(batch.withColumn("run", F.lit(run)), f"{out}/windows", batch_id)
            reports = report_rows(batch)
            print_report_lines(reports.select(report_line().alias("line")), console_rows)
            append_batch_once(to_stored_reports(reports), report_table, f"{out}/staged", batch_id)
        finally:
            batch.unpersist()

    return [
        stream.writeStream.queryName(name)
        .foreachBatch(with_retries(write, MAX_RETRIES))
        .option("checkpointLocation", f"{out}/checkpoint_{name}")
        .trigger(processingTime=interval)
        .start()
        for name, stream, write in (
            ("log_quarantine", rejected(parsed).select("path", "value", "reason"), quarantine),
            ("log_reports", windows, deliver),
        )
    ]


def catch_up_and_stop(queries: list[StreamingQuery]) -> None:
    """Lets the queries finish what has arrived and stops each as soon as it has.

    A query left running would list the whole folder again and again while others work.
    """
    try:
        for query in queries:
            query.processAllAvailable()
            query.stop()
    finally:
        for query in queries:
            query.stop()


def reported_windows(spark: SparkSession, out: str) -> DataFrame:
    """All windows that the starts of one log monitor have reported, with ``run``."""
    return read_batches(spark, f"{out}/windows", WINDOWS).select(*LONG_FORM, "run")


def flushed_reports(
    spark: SparkSession, folder: str, settings: AlarmSettings = DEFAULT_SETTINGS, disturb: Disturbance | None = None, out: str | None = None
) -> DataFrame:
    """The alert stream's reports, delivered in flushes of at most 1,000 rows or 200 ms.

    A failed flush is written again, up to 5 times (see
    :func:`floodwatch.streaming.flushes.deliver_in_flushes`). Run again with the same
    ``out``, it delivers only what is new. Returns the report table with each row's
    ``flush`` and ``attempts``.
    """
    use_rocksdb_state(spark)
    out = out or run_folder(spark, "flushed_reports")
    reports = report_rows(stream_classify(alert_stream(spark, folder), settings))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        deliver_in_flushes(batch, f"{out}/reports", batch_id, disturb=disturb)

    with state_partitions_for(spark, read_alerts(spark, folder).count()):
        run_batches(reports, deliver, f"{out}/checkpoint", "flushed_reports")
    schema = StructType([*reports.select(*REPORT_COLUMNS).schema, *(StructField(c, t) for c, t in FLUSHED.items())])
    return read_batches(spark, f"{out}/reports", schema)
