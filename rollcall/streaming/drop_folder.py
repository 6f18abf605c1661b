"""Drop folders: every file dropped into a folder is processed exactly once.

A file stream source remembers consumed files in its checkpoint, so a stopped
and restarted ingest skips what it already applied; there is no need to delete
or move source files. ``trigger(availableNow=True)`` processes what is present
and stops, which suits scheduled runs.

Each micro-batch goes to ``foreachBatch``, which Spark may retry with the same
batch id. The batch functions here are idempotent for that reason: a date-range
reload applied twice equals once, and appends overwrite a partition keyed by
the batch id instead of adding rows. Results do not depend on the order in
which files arrive, nor on how many share a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.functions.dates import file_date_digits
from rollcall.sinks.dated import FILE, reload_files
from rollcall.sinks.tables import csv_writer, dynamic_partition_overwrite
from rollcall.sources.tables import distinct_rows

BATCH_ID = "batch_id"


def consume_drop_folder(spark: SparkSession, source: str, schema: StructType,
                        apply_batch: Callable[[DataFrame, int], None], checkpoint: str,
                        fmt: str = "parquet", files_per_batch: int | None = None,
                        options: dict | None = None, select: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Apply ``apply_batch`` to every file under ``source`` not yet consumed, then stop.

    ``files_per_batch`` bounds how many files one micro-batch holds. ``select`` picks what batches
    get of the rows read, such as the paths of their files.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (select(reader.load(source)).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def file_order(path_col: str) -> F.Column:
    """Sort key applying files by the yyyyMMdd date in their name, then by path."""
    return F.concat(F.coalesce(file_date_digits(F.col(path_col)), F.lit("00000000")), F.lit("|"), F.col(path_col))


def _by_file(rows: DataFrame, file_order_col: str) -> DataFrame:
    """Gather rows that were dealt out by their keys, as else every task would write a part of every file. Large files stay split."""
    return rows.hint("rebalance", F.col(file_order_col))


def _archive(rows: DataFrame, file_order_col: str, path: str) -> None:
    """Write a batch as CSV, one folder per export file, named by its date and a digest of its path."""
    order = F.col(file_order_col)
    name = F.concat(F.substring_index(order, "|", 1), F.lit("-"), F.md5(order.cast("binary")))
    csv_writer(rows.withColumn("file", name).drop(file_order_col), "overwrite").partitionBy("file").csv(path)


def reload_batches(table: str, typed: Callable[..., DataFrame], path_col: str = "export_file",
                   key: list[str] | None = None, archive_root: str | None = None,
                   archive_name: str = "batch") -> Callable[[DataFrame, int], None]:
    """Batch function: each file of the batch reloads its own date range, in file order.

    ``typed(rows, keep=...)`` turns raw rows into the table's columns. Rows
    sharing ``key`` within a file are copies and count once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_rows(batch, key) if key else batch
        rows = rows.withColumn("_file_order", file_order(path_col))
        stored, _ = reload_files(typed(rows, keep=("_file_order",)), table, "date", "_file_order")
        if archive_root:
            _archive(_by_file(stored, FILE.name) if key else stored, FILE.name, f"{archive_root}/{archive_name}-batch-{batch_id:06d}")

    return apply


def batch_keyed_table_schema(schema: StructType, key: StructType | None = None) -> StructType:
    """A table schema with the columns of ``key`` and the batch id partition column added."""
    extra = [f for f in (key or []) if f.name not in schema.fieldNames()]
    return StructType([*schema.fields, *extra, StructField(BATCH_ID, LongType(), True)])


def append_batches(table: str, transform: Callable[..., DataFrame], key: list[str] | None = None,
                   archive_root: str | None = None, archive_name: str = "batch") -> Callable[[DataFrame, int], None]:
    """Batch function appending ``transform(batch)`` to ``table`` under its batch id.

    ``table`` is partitioned by ``batch_id``; a retried batch overwrites its own
    partition, so it never adds rows twice. With ``key``, the table stores the key
    columns as well (``transform`` gets them as ``keep``), and rows that an earlier batch
    has delivered are left out, as when a file is dropped a second time. Archives need the key, which holds ``export_file``.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if key:
            earlier = spark.table(table).where(F.col(BATCH_ID) < batch_id).select(*key)
            rows = distinct_rows(batch, key).join(earlier, key, "left_anti")
        out = (transform(rows, keep=tuple(key)) if key else transform(rows)).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        with dynamic_partition_overwrite(spark):
            out.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        if archive_root:
            cleaned = spark.table(table).where(F.col(BATCH_ID) == batch_id).withColumn("_file_order", file_order("export_file"))
            _archive(_by_file(cleaned.drop(BATCH_ID, *key), "_file_order"), "_file_order", f"{archive_root}/{archive_name}-batch-{batch_id:06d}")

    return apply
