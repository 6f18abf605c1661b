"""Reading raw export files: flat CSV exports with a header, and every export in a drop tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.project import drop_empty_rows
from rollcall.sinks.tables import stage
from rollcall.sources.csv_records import LINES, csv_records
from rollcall.sources.grid import read_grid_files

# Texts read as missing values in flat exports, besides the empty cell.
DEFAULT_NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]


def read_report(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    """Read flat CSV exports with a header row; every cell stays text.

    Quoted cells may hold commas, doubled quotes and line breaks, and large files are read
    by many tasks. Files must agree on their header: a file whose
    columns are reordered fails instead of being read by position. Cells equal
    to a null token become null, and rows with nothing in any column are
    dropped. ``export_file`` and ``row_no`` (the 1-based data row within its
    file) are added. Columns without a name, or with one that is taken, are named by their position.
    """
    tokens = DEFAULT_NULL_TOKENS if null_tokens is None else null_tokens
    records = stage(csv_records(spark.read.options(**LINES).text(path)))
    # One row per different header, of which there may be one.
    heads = records.where("record_no = 1").groupBy("cells").agg(F.min("file").alias("file")).orderBy("file").take(2)
    if len(heads) > 1:
        raise ValueError(f"{heads[1]['file']} has other columns than {heads[0]['file']}")
    names: list[str] = []
    for i, name in enumerate(heads[0]["cells"] if heads else []):
        names.append(name if name and name not in names else f"{name}_c{i}")
    cells = [F.get("cells", F.lit(i)) for i in range(len(names))]
    rows = records.where("record_no > 1").select(
        F.col("file").alias("export_file"), (F.col("record_no") - 1).alias("row_no"),
        *[F.when(~cell.isin(tokens), cell).alias(name) for cell, name in zip(cells, names)])
    return drop_empty_rows(rows, names)


def collect_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` one folder below ``root`` as a grid, labelled with its folder.

    Files with the same name in different folders stay apart: ``folder`` and
    ``file_name`` come from each file's own path. The files need not share a layout.
    """
    grid = read_grid_files(spark, f"{root.rstrip('/')}/*/*.csv")
    parts = F.split(F.col("file"), "/")
    return grid.select(F.element_at(parts, -2).alias("folder"), F.element_at(parts, -1).alias("file_name"),
                       "file", "row_no", "cells")
