"""A run of a load: its own database of target tables and its archive folder."""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.session import run_root, shared_dir
from rollcall.sinks import dated, tables


_written: ContextVar[list[int] | None] = ContextVar("rows_written", default=None)


@contextlib.contextmanager
def rows_written() -> Iterator[list[int]]:
    """Collects the number of rows of every load made inside the block."""
    counts: list[int] = []
    token = _written.set(counts)
    try:
        yield counts
    finally:
        _written.reset(token)


class LoadRun:
    """Target tables and archives for one run, kept under the shared folder.

    Without ``database`` each run gets a fresh database, so its targets start
    empty. With it, targets are that database's tables (created when missing,
    a missing database below the shared folder), so successive runs load into
    the same tables.
    """

    def __init__(self, spark: SparkSession, dataset: str, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.dataset = dataset
        self.root = root or run_root(spark, dataset)
        self.started = _dt.datetime.now()
        if database:
            self.database = database
            if not spark.catalog.databaseExists(database):
                spark.sql(f"CREATE DATABASE {database} LOCATION '{shared_dir(spark)}/rollcall-warehouse/{database}'")
        else:
            self.database = f"rollcall_{dataset}_{uuid.uuid4().hex[:10]}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/warehouse'")

    def table(self, name: str, schema: StructType, reload_by: str | None = None) -> str:
        """The target's full name, created when missing; ``reload_by`` is the date column of reload targets."""
        full = f"{self.database}.{name}"
        if reload_by:
            dated.create_reload_table(self.spark, full, schema, reload_by)
        else:
            tables.create_table(self.spark, full, schema)
        return full

    def load(self, batch: DataFrame, table: str, mode: str, date_col: str | None = None,
             file_col: str | None = None, schema: StructType | None = None,
             archive_name: str | None = None) -> int:
        """Stage ``batch``, load it into ``table`` and archive it; returns its number of rows.

        ``mode`` is ``append``, ``refill``, ``replace`` (needs ``schema``) or
        ``reload`` (needs ``date_col``, and ``file_col`` with each row's export file).
        An empty batch leaves the table as it is. The staged
        copy is removed after the load and its archive have succeeded.
        """
        if mode not in ("append", "refill", "replace", "reload"):
            raise ValueError(f"unknown load mode: {mode}")
        path = f"{self.root}/staging/{uuid.uuid4().hex}"
        if mode == "reload":
            staged, rows = dated.reload_date_range(batch, table, date_col, file_col)
            staged = staged.drop(dated.FILE.name)
        else:
            staged, rows = tables.stage_counted(batch, path)
        if rows and mode == "append":
            tables.append(staged, table)
        elif rows and mode == "refill":
            tables.refill(staged, table)
        elif rows and mode == "replace":
            tables.replace(staged, table, schema)
        if archive_name:
            self.archive(staged, archive_name)
        if mode != "reload":
            tables.drop_staged(self.spark, path)
        if _written.get() is not None:
            _written.get().append(rows)
        return rows

    def archive(self, df: DataFrame, name: str) -> str:
        return tables.archive_snapshot(df, f"{self.root}/archive", name, self.started)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The table's content with the columns in declared order."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table).select(*[f.name for f in schema.fields])
