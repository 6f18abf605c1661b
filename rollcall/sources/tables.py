"""Reading export tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Rows per task where a whole table is dealt out by key.
ROWS_PER_TASK = 500_000


def dealt_by(table: DataFrame, *keys: str) -> DataFrame:
    """The rows of a stored table dealt out by the hash of ``keys``, to as many tasks as the number of rows asks for.

    Spark's own number of tasks is fixed, so what each must remember of its rows would grow with the table.
    Counting reads no columns.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))
    return table.repartition(tasks, *keys)


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for exports where rows sharing ``keys`` are copies.

    A file delivered twice repeats every row identically, so dropping duplicate
    rows keeps one per key; rows that share the key but differ are both kept
    rather than one being lost. Copies collapse in the map-side hash
    aggregation, so a file delivered many times never reaches one task whole.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not found: {missing}")
    return df.distinct()


def files_dated(df: DataFrame, path_col: str, run_date: str | None) -> DataFrame:
    """Rows of files whose name carries the date ``run_date`` (yyyyMMdd); all rows when None.

    The substring test reaches the Parquet scan as a pushed filter; the exact
    test then checks that it is the file name's date.
    """
    if run_date is None:
        return df
    from pyspark.sql import functions as F

    from rollcall.functions.dates import file_date_digits

    path = F.col(path_col)
    return df.where(path.contains(run_date) & (file_date_digits(path) == F.lit(run_date)))
