"""Delivering rows to a file table in small flushes, each retried, all committed once.

A flush is due when enough rows wait, or when the last one is long enough ago. Every
task writes the flushes of its own rows as separate files in a folder outside the table.
When all tasks of a micro-batch are done, these folders are moved into the table together,
so readers never see a failed attempt, and a repeated batch adds nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from floodwatch.sinks import MAX_RETRIES, file_system

FLUSH_ROWS, FLUSH_SECONDS = 1000, 0.2
Disturbance = Callable[[int, int], None]  # called with flush and attempt when half of a flush is written


def flushes(batches: Iterator[pa.RecordBatch], rows: int = FLUSH_ROWS, seconds: float = FLUSH_SECONDS, clock: Callable[[], float] = time.monotonic) -> Iterator[pa.Table]:
    """The rows in flushes of at most ``rows``; what waits longer than ``seconds`` goes before new rows are taken."""
    waiting, n, last = [], 0, clock()
    for batch in batches:
        if n and clock() - last >= seconds:
            yield pa.Table.from_batches(waiting)
            waiting, n, last = [], 0, clock()
        while len(batch):
            part = batch.slice(0, rows - n)
            waiting, n, batch = [*waiting, part], n + len(part), batch.slice(len(part))
            if n == rows:
                yield pa.Table.from_batches(waiting)
                waiting, n, last = [], 0, clock()
    if n:
        yield pa.Table.from_batches(waiting)


def written_flush(files: FileSystem, drafts: str, folder: str, table: pa.Table, flush: int, retries: int, disturb: Disturbance | None) -> None:
    """Writes one flush as a file of ``folder``, trying again after a failure; what a failure leaves stays in ``drafts``."""
    half = (len(table) + 1) // 2
    for attempt in range(1, retries + 2):
        tagged = table.append_column("flush", pa.array([flush] * len(table), pa.int64()))
        tagged = tagged.append_column("attempts", pa.array([attempt] * len(table), pa.int32()))
        draft = f"{drafts}/{uuid.uuid4().hex}"
        try:
            with files.open_output_stream(draft) as out, pq.ParquetWriter(out, tagged.schema) as writer:
                writer.write_table(tagged.slice(0, half))
                if disturb:
                    disturb(flush, attempt)
                writer.write_table(tagged.slice(half))
            files.move(draft, f"{folder}/part-{flush}.parquet")
            return
        except OSError:
            if attempt > retries:
                raise


def deliver_in_flushes(
    batch: DataFrame, table: str, batch_id: int, rows: int = FLUSH_ROWS, seconds: float = FLUSH_SECONDS, retries: int = MAX_RETRIES, disturb: Disturbance | None = None
) -> bool:
    """Adds a micro-batch to the file table ``table`` as its partition ``batch_id``, unless it is there.

    Columns ``flush`` (a number of its own for every flush, from 1) and ``attempts`` are
    added. ``disturb`` is called halfway through every attempt and may raise an
    ``OSError``, which is how failing storage is rehearsed. Returns whether it wrote.
    """
    hadoop, target = file_system(batch.sparkSession, f"{table}/batch_id={batch_id}")
    if hadoop.exists(target):
        return False
    attempt = str(hadoop.makeQualified(file_system(batch.sparkSession, f"{table}/_attempts/{uuid.uuid4().hex}")[1]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        local = attempt.startswith("file:")
        files, root = (LocalFileSystem(), "/" + attempt[5:].lstrip("/")) if local else FileSystem.from_uri(attempt)
        folder, drafts, first = f"{root}/{uuid.uuid4().hex}", f"{root}/drafts-{uuid.uuid4().hex}", (batch_id << 40) + (part << 20) + 1
        n = 0
        for n, table_part in enumerate(flushes(batches, rows, seconds), 1):
            if n == 1:
                files.create_dir(folder)
                files.create_dir(drafts)
            written_flush(files, drafts, folder, table_part, first + n - 1, retries, disturb)
        if n:
            yield pa.RecordBatch.from_pydict({"folder": [folder.rsplit("/", 1)[1]]})

    done = [row.folder for row in batch.mapInArrow(write, "folder string").collect()]  # one row per task
    path = lambda name: file_system(batch.sparkSession, f"{attempt}/{name}")[1]
    hadoop.mkdirs(path("done"))
    for folder in done:  # whole folders: there may be very many flushes
        if not hadoop.rename(path(folder), path(f"done/{folder}")):
            raise OSError(f"could not move the flushes in {folder}")
    if not hadoop.rename(path("done"), target):
        raise OSError(f"could not move the flushes of batch {batch_id} into {table}")
    return True
