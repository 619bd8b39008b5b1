"""Where reports go: console or text lines, existing tables (files or JDBC)."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# JDBC delivery defaults: rows per insert batch and attempts after a failure.
JDBC_BATCH_ROWS = 1000
MAX_RETRIES = 5


def conform_to(df: DataFrame, target_schema) -> DataFrame:
    """Selects ``df``'s columns by the target's names, cast to the target's types."""
    missing = [f.name for f in target_schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack the table's columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])


def append_to_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends rows to an existing file table without creating or altering it.

    The target's schema is read first; rows are matched to it by column name and
    cast to its types. A missing table is an error, never created.
    """
    spark = df.sparkSession
    try:
        target = spark.read.format(fmt).load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no table at {path}") from exc
    conform_to(df, target.schema).write.mode("append").format(fmt).save(path)


def append_to_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = JDBC_BATCH_ROWS,
) -> None:
    """Appends rows to an existing JDBC table, in insert batches of ``batch_rows``.

    The table must exist: its columns are read with an empty query first and
    the rows are matched to them by name, so no DDL is ever issued. Delivery is
    at least once; the report table has no key, so rows are never de-duplicated.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    target = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) existing_table", properties=props)
    known = {f.name.lower(): f.name for f in target.schema}
    if lost := [c for c in df.columns if c.lower() not in known]:
        raise ValueError(f"table {table} lacks the rows' columns {lost}")
    df.toDF(*[known[c.lower()] for c in df.columns]).write.mode("append").option("batchsize", str(batch_rows)).jdbc(url, table, properties=props)


def write_lines(lines: DataFrame, path: str) -> None:
    """Writes one text line per row (column ``line``), all rows, to ``path``."""
    lines.select("line").write.mode("errorifexists").text(path)


def with_retries(write: Callable[[DataFrame, int], None], max_retries: int = MAX_RETRIES, backoff_s: float = 0.2):
    """Wraps a micro-batch writer so a failed write is retried up to ``max_retries`` times.

    A retried batch may repeat rows a failed attempt had already committed
    (at-least-once); stores keyed by window make that harmless.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        attempt = 0
        while True:
            try:
                write(batch, batch_id)
                return
            except Exception:
                if attempt >= max_retries:
                    raise
                attempt += 1
                log.warning("write of batch %s failed; retry %d of %d", batch_id, attempt, max_retries)
                time.sleep(backoff_s * attempt)

    return run


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path on it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Writes ``df`` as the folder ``path``, whole or not at all, unless it exists.

    The rows go to an attempt folder of their own, which is renamed to ``path``
    when it is complete. A replayed writer finds the folder and skips; what a
    failed attempt left stays invisible to readers. Returns whether it wrote.
    """
    fs, target = file_system(df.sparkSession, path)
    if fs.exists(target):
        return False
    attempt = f"{path.rsplit('/', 1)[0]}/_attempts/{uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by or []).save(attempt)
    if not fs.rename(file_system(df.sparkSession, attempt)[1], target):
        raise OSError(f"could not move {attempt} to {path}")
    return True


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of a versioned table's latest version, or None before the first."""
    fs, root = file_system(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    numbers = [int(name.partition("=")[2]) for name in names if name.startswith("version=")]
    return f"{table}/version={max(numbers)}" if numbers else None


def write_version(df: DataFrame, table: str) -> str:
    """Writes ``df`` as the next version of a table; returns its folder.

    The version appears whole or not at all, so a table can be rebuilt from its own
    current version, and readers of that version are not disturbed.
    """
    latest = current_version(df.sparkSession, table)
    path = f"{table}/version={int(latest.rpartition('=')[2]) + 1 if latest else 1}"
    if not write_once(df, path):
        raise FileExistsError(f"another run wrote {path} at the same time")
    return path


def append_batch_once(df: DataFrame, table: str, staging: str, batch_id: int) -> None:
    """Appends a micro-batch to an existing Parquet table exactly once.

    The batch is staged under its id, then its files are moved into the table one
    by one. A replay finds the staged batch, moves only what is left of it, and
    never computes or adds its rows again. ``staging`` and ``table`` must be on
    one file system.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise FileNotFoundError(f"no table at {table}")
    write_once(conform_to(df, spark.read.parquet(table).schema), f"{staging}/batch_id={batch_id}")
    fs, staged = file_system(spark, f"{staging}/batch_id={batch_id}")
    for status in fs.listStatus(staged):
        name = status.getPath().getName()
        if name.startswith("part-") and not fs.rename(status.getPath(), file_system(spark, f"{table}/{name}")[1]):
            raise OSError(f"could not move {name} into {table}")


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Appends the rows whose ``key`` the table at ``path`` lacks; makes the table if there is none.

    A rerun adds nothing, and what an interrupted run had stored is not repeated.
    """
    if table_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.parquet(path).select(key), key, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception:
        return False
