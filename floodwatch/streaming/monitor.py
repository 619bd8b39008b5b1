"""The monitor on Structured Streaming.

The stream shares every expression with the batch jobs: the same ``stack`` of
dimensions, the same labels and report columns. Event time comes from the alerts
with a watermark (default delay 0, as the sensor log is written in time order);
a window is emitted once, when the watermark passes its end, and alerts for an
already emitted window are dropped. The previous count is carried in state by
``PreviousCountProcessor``. Every query keeps its progress in a checkpoint, so a
restart resumes without losing or repeating windows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodwatch.operators.alarms import label_windows
from floodwatch.operators.counts import stack_dimensions
from floodwatch.settings import DEFAULT_DIMENSIONS, DEFAULT_SETTINGS, AlarmSettings, Dimension
from floodwatch.streaming.state import COUNTS_WITH_PREVIOUS, BucketedPreviousCountProcessor, PreviousCountProcessor

log = logging.getLogger(__name__)

TRACK_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Alerts whose open windows one state partition holds, at most (about).
PARTITION_ALERTS = 1_000_000
PARTITIONS = "spark.sql.shuffle.partitions"

# Hash buckets per dimension for the previous-count state; fixed per checkpoint.
STATE_BUCKETS = 1024

# Reserved text of the end-of-input marker's key; its window is never emitted.
END_OF_INPUT_KEY = "\u0000end-of-input"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps stream state in RocksDB (required by the stateful processor).

    Also skips RocksDB's read-before-write row tracking, which only feeds a metric.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(TRACK_STATE_ROWS, "false")


@contextmanager
def state_partitions_for(spark: SparkSession, alerts: int) -> Iterator[None]:
    """Gives streams started inside enough state partitions for ``alerts`` alerts at once.

    The windows of a micro-batch are counted in as many tasks as there are state
    partitions, so these must grow with the archive for a task's memory to stay the
    same. A session that has more keeps them. A stream keeps the number it first
    started with, as its checkpoint fixes it.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(max(int(before), -(-alerts // PARTITION_ALERTS))))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def stream_window_counts(
    alerts: DataFrame,
    window_seconds: int = 10,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
    delay: str = "0 seconds",
    distinct_by: str | None = None,
) -> DataFrame:
    """Tumbling window counts per ``(dimension, key)`` for append-mode output.

    The watermark is set on the raw alerts and the dimension filters are applied
    after ``stack``, so alerts a dimension skips (ICMP for ports) still advance
    event time, as in the batch semantics.

    ``distinct_by`` counts each value of that column once per window (copies of
    a log line under one ``line_id``): a first aggregate keeps one row per value
    and window while the window is open, and the dimensions are counted from
    those rows. The de-duplication state lives only as long as the window,
    unlike a stream-wide de-duplication.
    """
    timed = alerts.withWatermark("ts", delay)
    window = F.window("ts", f"{int(window_seconds)} seconds").alias("window")
    if distinct_by is None:
        stacked = stack_dimensions(timed, dimensions, keep=("ts",))
        counted = stacked.groupBy("dimension", "key", window).count()
    else:
        # Copies are identical rows, so they also agree in the fields. Grouping by these
        # needs no sort, as picking a text of each group would.
        fields = sorted({d.key for d in dimensions} | {"proto"})
        once = timed.groupBy(window, distinct_by, *fields).count()
        stacked = stack_dimensions(once, dimensions, keep=("window",))
        counted = stacked.groupBy("dimension", "key", "window").count()
    return counted.select(
        "dimension",
        "key",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count").cast("long").alias("count"),
    )


def stream_previous_counts(
    counts: DataFrame, initial: DataFrame | None = None, buckets: int | None = STATE_BUCKETS
) -> DataFrame:
    """Closed windows with the key's previous emitted count, carried in state.

    ``initial`` holds ``(dimension, key, last_count)``, each key's count before the
    stream starts (for instance from a stored window table); it seeds state only
    when the query starts without a checkpoint. With ``buckets``, keys are handled
    in that many hash buckets per dimension (fixed for the life of a checkpoint);
    ``None`` handles each key in its own call.
    """
    if buckets:
        bucket = F.pmod(F.xxhash64("key"), F.lit(int(buckets)))
        seed = None
        if initial is not None:
            seed = (
                initial.select("dimension", "key", F.col("last_count").cast("long"))
                .withColumn("_bucket", bucket)
                .groupBy("dimension", "_bucket")
            )
        return (
            counts.withColumn("_bucket", bucket)
            .groupBy("dimension", "_bucket")
            .transformWithStateInPandas(
                statefulProcessor=BucketedPreviousCountProcessor(),
                outputStructType=COUNTS_WITH_PREVIOUS,
                outputMode="Append",
                timeMode="None",
                initialState=seed,
            )
        )
    seed = None
    if initial is not None:
        seed = initial.select("dimension", "key", F.col("last_count").cast("long")).groupBy("dimension", "key")
    return counts.groupBy("dimension", "key").transformWithState(
        statefulProcessor=PreviousCountProcessor(),
        outputStructType=COUNTS_WITH_PREVIOUS,
        outputMode="Append",
        timeMode="None",
        initialState=seed,
    )


def stream_classify(
    alerts: DataFrame,
    settings: AlarmSettings = DEFAULT_SETTINGS,
    dimensions: Sequence[Dimension] = DEFAULT_DIMENSIONS,
    delay: str = "0 seconds",
    initial: DataFrame | None = None,
    distinct_by: str | None = None,
    buckets: int | None = STATE_BUCKETS,
) -> DataFrame:
    """The labelled long form on a stream: each closed key window once, labelled.

    ``initial`` optionally seeds each key's previous count and ``buckets`` sets
    how keys are grouped for it (see ``stream_previous_counts``); ``distinct_by``
    counts each value of that column once per window (see ``stream_window_counts``).
    """
    counts = stream_window_counts(alerts, settings.window_seconds, dimensions, delay, distinct_by)
    labelled = label_windows(stream_previous_counts(counts, initial, buckets), settings)
    return labelled.where(F.col("key") != F.lit(END_OF_INPUT_KEY))


def end_of_input_row(spark: SparkSession, schema, at) -> DataFrame:
    """One marker alert at event time ``at``, to stand behind a finished archive.

    The marker moves the watermark past every real window so all of them close. Its
    own window never closes, and its key is reserved, so it adds no output row. Use it
    only for finished replays: the checkpoint's watermark stays past the marker for good.
    """
    values = {}
    for field in schema.fields:
        if field.name == "ts":
            values[field.name] = F.lit(at).cast("timestamp")
        elif field.name in ("src", "proto", "dst_port"):
            values[field.name] = F.lit(END_OF_INPUT_KEY)
        else:
            values[field.name] = F.lit(None).cast(field.dataType)
    return spark.range(1).select(*[values[f.name].alias(f.name) for f in schema.fields])


def end_of_input_marker(spark: SparkSession, folder: str, schema, at) -> str:
    """Writes the marker alert (see ``end_of_input_row``) into ``folder`` and returns it."""
    end_of_input_row(spark, schema, at).coalesce(1).write.mode("errorifexists").parquet(folder)
    return folder


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Waits for an ``availableNow`` query to finish and re-raises its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
