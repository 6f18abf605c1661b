"""Archiving each load's cleaned rows as dated CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans import attendance, reports, swipes
from rollcall.sinks.runs import LoadRun
from rollcall.sources.tables import read_table


def cleaned_batches(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The cleaned rows each load writes, by dataset name."""
    roster = read_table(spark, tables_dir, "student_exports")
    from rollcall.functions.dates import entry_id

    return {
        "attendance": attendance.typed_class_attendance(attendance.class_attendance_rows(spark, tables_dir)),
        "half_day": attendance.typed_half_day(read_table(spark, tables_dir, "half_day_marks")),
        "swipes": swipes.typed_swipes(swipes.swipe_rows(spark, tables_dir)),
        "roster": roster.select(entry_id(F.col("export_file"), "1").alias("entryID"),
                                F.col("student_id").alias("id"), "name", "yog", "homeroom"),
        "total_attendance": reports.repair_attendance_report(
            read_table(spark, tables_dir, "report_lines"), "total-attendance/", "W01").drop("file"),
    }


def cleaned_batch_archive(spark: SparkSession, tables_dir: str, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Write every dataset's cleaned rows as ``<dataset>-yyyy-MM-dd_HH-mm-ss`` CSV snapshots.

    Returns one row per snapshot: dataset, path and the number of rows read back
    from the written CSV files.
    """
    run = LoadRun(spark, "archive", run_root, database)
    snapshots = None
    for name, rows in cleaned_batches(spark, tables_dir).items():
        path = run.archive(rows, name)
        written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).select(
            F.lit(name).alias("dataset"), F.lit(path).alias("path"))
        snapshots = written if snapshots is None else snapshots.unionByName(written)
    return snapshots.groupBy("dataset", "path").agg(F.count(F.lit(1)).alias("rows"))
