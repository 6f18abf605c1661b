"""Catalog-table loads: append, refill and replace.

* ``append``: add the batch under the declared schema.
* ``refill``: empty the table, keep its definition, then append.
* ``replace``: replace rows and definition.

An empty batch changes nothing under any of them. Date-range reloads have tables of their own kind (``sinks.dated``).

Every load first stages the batch: it is computed, validated by the declared
casts and written to the shared folder before the target is touched, so a
bad batch fails without changing stored rows and the target and the archive
read the same materialized rows.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.project import conform
from rollcall.session import shared_dir


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, table: str, schema: StructType,
                 partition_by: str | None = None) -> None:
    """Create a Parquet table with the declared schema unless it exists.

    A partition column moves to the end of the stored schema, as Spark stores it.
    """
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{parts}")


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute a batch once and write it as Parquet in the shared folder; returns the written rows.

    Cast failures surface here, before any target is touched, and the returned
    frame has no lineage back to the sources. ``path`` defaults to a new folder
    under ``spark.checkpoint.dir``; writing to an existing ``path`` replaces it,
    so a retried batch stages the same way.
    """
    spark = df.sparkSession
    path = path or f"{shared_dir(spark)}/rollcall-stage/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``stage`` with the number of rows, which is counted while they are written."""
    seen = Observation()
    staged = stage(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return staged, seen.get["rows"]


def drop_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` wrote for the caller and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _to_table_layout(df: DataFrame, table: str) -> DataFrame:
    target = df.sparkSession.table(table).schema
    return conform(df, target)


def partition_column(spark: SparkSession, table: str) -> str | None:
    """The table's partition column, if it has one."""
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    return parts[0] if parts else None


def append(df: DataFrame, table: str) -> None:
    """Append ``df`` (conformed to the table's schema) to ``table``.

    Rows for a partitioned table are first laid out by partition value (see
    ``spread_partitions``); the per-value counts that needs are one row per value.
    """
    rows = _to_table_layout(df, table)
    part = partition_column(df.sparkSession, table)
    if part is not None:
        counts = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
        if counts:
            rows = spread_partitions(rows, part, counts)
    rows.write.insertInto(table)


def refill(df: DataFrame, table: str) -> None:
    """Replace the rows of ``table`` with ``df`` in one overwrite, keeping its definition."""
    _to_table_layout(df, table).write.insertInto(table, overwrite=True)


def replace(df: DataFrame, table: str, schema: StructType) -> None:
    """Replace the rows and the definition of ``table`` with ``df`` under ``schema``."""
    conform(df, schema).write.mode("overwrite").format("parquet").saveAsTable(table)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the written rows, for this block only."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Rows per output file when a partitioned write spreads one partition value over several tasks.
ROWS_PER_FILE = 1_000_000


def spread_partitions(df: DataFrame, part_col: str, counts: dict, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Lay rows out for a partitioned write: each partition value goes to
    ``ceil(rows / rows_per_file)`` hash buckets, so a busy day is written by many
    tasks and a quiet one by a single task (one file).

    ``counts`` maps partition values to row counts; it has one entry per value
    (calendar days), which bounds its size. The explicit partition count keeps
    adaptive execution from folding many small partition values into one task.
    """
    spark = df.sparkSession
    buckets = {k: max(1, -(-n // rows_per_file)) for k, n in counts.items()}
    if max(buckets.values(), default=1) == 1:
        salt = F.lit(0)
    else:
        lookup = F.create_map(*[F.lit(x) for k, b in buckets.items() for x in (k, b)])
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(F.element_at(lookup, F.col(part_col)), F.lit(1)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.col(part_col), salt)


def csv_writer(df: DataFrame, mode: str):
    """A CSV writer with a header, in the form that other programs read.

    Quotes inside values are doubled, nulls are empty and empty text is ``""``; spaces stay.
    """
    return (df.write.mode(mode).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def archive_snapshot(df: DataFrame, root: str, name: str, as_of: _dt.datetime | None = None) -> str:
    """Write cleaned rows as a CSV snapshot ``<root>/<name>-yyyy-MM-dd_HH-mm-ss``; returns the path."""
    as_of = as_of or _dt.datetime.now()
    path = f"{root.rstrip('/')}/{name}-{as_of:%Y-%m-%d_%H-%M-%S}"
    csv_writer(df, "errorifexists").csv(path)
    return path


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header, replacing an earlier export at ``path``."""
    csv_writer(df, "overwrite").csv(path)


def exported(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Compute a result once, export it as CSV (by default to a new run folder), and
    return the computed rows."""
    from rollcall.session import run_root

    root = run_root(df.sparkSession, name)
    rows = stage(df, f"{root}/staging")
    export_csv(rows, path or f"{root}/export")
    return rows
