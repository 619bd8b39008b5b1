"""From raw alert log lines to typed alerts, with rejected lines kept aside.

A line is split at every comma: quotes mean nothing and empty fields are kept,
so a quoted message holding a comma shifts the later fields and an ICMP line
ending in a comma has an empty destination port. Field 0 is the year-less event
time; fields 1 to 6 are message, protocol, source, source port, destination and
destination port, kept verbatim; fields past the seventh are ignored. A line with
fewer than seven fields is rejected as ``too_few_fields`` (blank and cut-off
lines), one whose time is not a real instant as ``bad_time`` (headers too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.time import nearest_log_time, parse_log_time, window_micros, window_start_micros
from floodwatch.sources.tables import ALERT_FIELDS

MIN_FIELDS = 7
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_TIME)

# Late-line audit prefix scan: lines per ordering chunk of one file, and the
# arrival-time span whose chunk summaries are ordered together.
DEFAULT_AUDIT_CHUNK_LINES = 1 << 16
DEFAULT_AUDIT_EPOCH_SECONDS = 3600


def raw_time(value: str = "value"):
    """The text before the first comma, or the whole line without one."""
    return F.substring_index(F.col(value), ",", 1)


def parse_lines(lines: DataFrame, year: int | None, value: str = "value", on_error: str = "quarantine") -> DataFrame:
    """Adds ``ts``, the six alert fields and ``reason`` (null when accepted).

    Without a ``year``, a line gets the one that brings it nearest to its file's
    ``modified_at``, a column that the lines then need.

    ``on_error="fail"`` instead stops the job at the first line that cannot be
    parsed, as a monitor without a quarantine would.
    """
    parts = F.split(F.col(value), ",", -1)
    ts = nearest_log_time(F.get(parts, 0), "modified_at") if year is None else parse_log_time(F.get(parts, 0), year)
    reason = F.when(F.coalesce(F.size(parts), F.lit(0)) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS)).when(
        ts.isNull(), F.lit(BAD_TIME)
    )
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("unparseable alert line ("), reason, F.lit("): "), F.col(value)))
        reason = F.when(reason.isNotNull(), failure)
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error {on_error!r}")
    fields = [F.get(parts, i + 1).alias(name) for i, name in enumerate(ALERT_FIELDS)]
    return lines.select("*", ts.alias("ts"), *fields, reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing a line id are copies of one line.

    The de-duplication is an aggregate, so copies collapse map-side before the
    shuffle however many there are.
    """
    return lines.dropDuplicates(["line_id"])


def with_manifest(lines: DataFrame, manifest: DataFrame, columns=("sensor", "path")) -> DataFrame:
    """Adds the file's manifest columns to each line (join on ``file_id``).

    The manifest grows with the number of files, so it is joined as a table;
    adaptive execution broadcasts it when it turns out small at run time.
    """
    return lines.join(manifest.select("file_id", *columns), "file_id", "left")


def ingest_quality(lines: DataFrame, manifest: DataFrame, year: int) -> DataFrame:
    """Per file in the manifest: rows read, distinct lines, copies and outcomes.

    Copies of a line are counted, then reduced to one row per line id; the
    outcome counts are over distinct lines. Files without lines give zeros.
    """
    per_line = (
        parse_lines(lines.select("file_id", "line_id", "value"), year)
        .groupBy("file_id", "line_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("reason").alias("reason"))
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason") == TOO_FEW_FIELDS, 1)).alias("too_few_fields"),
        F.count(F.when(F.col("reason") == BAD_TIME, 1)).alias("bad_time"),
    )
    out = manifest.select("file_id", "sensor", "path").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    rows = F.coalesce("rows", zero).cast("long")
    lines_col = F.coalesce("lines", zero).cast("long")
    return out.select(
        "file_id",
        "sensor",
        "path",
        rows.alias("rows"),
        lines_col.alias("lines"),
        (rows - lines_col).alias("repeated"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("accepted", "too_few_fields", "bad_time")],
    )


def late_lines(
    alerts: DataFrame,
    manifest: DataFrame,
    window_seconds: int = 10,
    chunk_lines: int = DEFAULT_AUDIT_CHUNK_LINES,
    epoch_seconds: int = DEFAULT_AUDIT_EPOCH_SECONDS,
) -> DataFrame:
    """Accepted lines that arrive after their window was closed by later-dated lines.

    Arrival order is files by ``modified_at`` then ``file_id``, and lines by
    ``line_no`` within a file. ``before`` is the latest event time among the
    lines that arrived earlier; a line is late when its window ends at or before
    it. The running maximum is an exact prefix scan in three levels, so no task
    orders the whole log: lines within chunks of ``chunk_lines`` lines of a file;
    chunk maxima within arrival epochs of ``epoch_seconds``; epoch maxima, one
    row per epoch, across the whole span.
    """
    lines = alerts.select("line_id", "file_id", "line_no", "ts").join(
        manifest.select("file_id", "modified_at"), "file_id", "left"
    )
    lines = lines.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(int(chunk_lines))))
    earlier_in_chunk = (
        Window.partitionBy("file_id", "_chunk")
        .orderBy("line_no", "line_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines = lines.withColumn("_before_local", F.max("ts").over(earlier_in_chunk))

    epoch_us = F.lit(int(epoch_seconds) * 1_000_000)
    chunks = lines.groupBy("modified_at", "file_id", "_chunk").agg(F.max("ts").alias("_chunk_max"))
    chunks = chunks.withColumn("_epoch", F.floor(F.unix_micros("modified_at") / epoch_us))
    earlier_in_epoch = (
        Window.partitionBy("_epoch")
        .orderBy("modified_at", "file_id", "_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.withColumn("_before_epoch", F.max("_chunk_max").over(earlier_in_epoch))
    epochs = chunks.groupBy("_epoch").agg(F.max("_chunk_max").alias("_epoch_max"))
    earlier_epochs = Window.orderBy("_epoch").rowsBetween(Window.unboundedPreceding, -1)
    epochs = epochs.select("_epoch", F.max("_epoch_max").over(earlier_epochs).alias("_before_epochs"))
    carry = chunks.join(epochs, "_epoch", "left").select(
        "file_id", "_chunk", F.greatest("_before_epoch", "_before_epochs").alias("_before_chunks")
    )

    joined = lines.join(carry, ["file_id", "_chunk"], "left")
    before = F.greatest("_before_local", "_before_chunks")
    end_us = window_start_micros("ts", window_seconds) + window_micros(window_seconds)
    late = joined.withColumn("before", before).where(end_us <= F.unix_micros("before"))
    return late.select(
        "line_id",
        "file_id",
        F.col("line_no").cast("int"),
        "ts",
        "before",
        (F.unix_micros("before") - F.unix_micros("ts")).alias("lateness_us"),
    )
