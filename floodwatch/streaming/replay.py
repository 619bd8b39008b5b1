"""Replaying a stored archive as a stream, one time slice after another.

An archive handed to a stream whole is a single micro-batch: all its windows are
open at once, and close at once. Here it is cut into slices of event time, and each
slice lands only after the one before it is processed. Open windows and the windows
that close in one batch are then bounded by a slice, whatever the archive's length.
No alert of a later slice can be late, so the result is that of the single batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from floodwatch.sinks import file_system, write_once

SLICE = "slice"


def in_time_slices(alerts: DataFrame, slice_alerts: int, step_seconds: int = 3600) -> DataFrame:
    """The alerts with the number of their time slice, which grows with event time.

    Whole steps of ``step_seconds`` are joined until a slice has about ``slice_alerts``
    alerts; a busier step is a slice of its own. Numbers may have gaps. Alerts without a
    time belong to no window and are left out.
    """
    stepped = alerts.withColumn("_step", F.floor(F.unix_seconds("ts") / step_seconds))
    # One row per step of the archive, so a single task can add them up.
    before = F.sum("count").over(Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1))
    steps = stepped.where(F.col("ts").isNotNull()).groupBy("_step").count()
    numbered = steps.select("_step", F.floor(F.coalesce(before, F.lit(0)) / slice_alerts).cast("int").alias(SLICE))
    return stepped.join(numbered, "_step").drop("_step")


class SlicedArchive:
    """An archive cut into slices below ``folder``, landed one by one for a stream to read.

    ``waiting`` holds the slices still to come and ``landed`` those the stream may read.
    Made again with the same ``folder``, it goes on with the slices that are left.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.waiting, self.landed = f"{folder}/waiting", f"{folder}/landed"

    def cut(self, alerts: DataFrame, slice_alerts: int) -> None:
        """Stores the alerts by slice, unless an earlier run has done so."""
        ordered = in_time_slices(alerts, slice_alerts).repartitionByRange("ts")
        write_once(ordered, self.waiting, partition_by=[SLICE])
        fs, landed = file_system(self.spark, self.landed)
        fs.mkdirs(landed)

    def stream(self, schema: StructType) -> DataFrame:
        """The landed alerts as a stream."""
        with_slice = StructType([*schema.fields, StructField(SLICE, IntegerType())])
        return self.spark.readStream.schema(with_slice).parquet(self.landed).drop(SLICE)

    def feed(self, query: StreamingQuery) -> int:
        """Lands every slice after the running query has processed the one before it.

        Stops the query at the end; returns the number of slices landed.
        """
        fs, waiting = file_system(self.spark, self.waiting)
        names = [status.getPath().getName() for status in fs.listStatus(waiting)]
        slices = sorted((n for n in names if n.startswith(f"{SLICE}=")), key=lambda n: int(n.partition("=")[2]))
        try:
            query.processAllAvailable()
            for name in slices:
                source, target = (file_system(self.spark, f"{root}/{name}")[1] for root in (self.waiting, self.landed))
                if not fs.rename(source, target):
                    raise OSError(f"could not move {source} to {target}")
                query.processAllAvailable()
        finally:
            query.stop()
        return len(slices)
