"""Drop folders of raw CSV exports, each consumed into its own table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollcall import schemas
from rollcall.plans.attendance import typed_class_attendance, typed_half_day
from rollcall.plans.students import typed_roster
from rollcall.plans.swipes import typed_swipes
from rollcall.sinks.dated import create_reload_table, loaded_rows
from rollcall.sinks.tables import create_table
from rollcall.sources.csv_exports import by_heading, export_records
from rollcall.sources.csv_records import LINES
from rollcall.streaming.drop_folder import BATCH_ID, append_batches, batch_keyed_table_schema, consume_drop_folder, reload_batches
from rollcall.streaming.pipelines import EXPORT_KEY, EXPORT_KEY_SCHEMA

TEXT = StructType([StructField("value", StringType())])


def ingest_csv_folders(spark: SparkSession, folders: dict[str, str], database: str, checkpoints: str, archive_root: str | None = None,
                       week: str = "W01", senior_year: int = 2026, files_per_batch: int | None = None) -> DataFrame:
    """Apply every CSV file dropped since the last run to the tables of ``database``.

    ``folders`` maps ``class_attendance``, ``half_day_marks``, ``swipe_log`` and ``student_exports`` to drop folders. Attendance and
    half-day files reload their own date ranges, whatever the order in which they arrive; swipe and roster
    files add their rows once. Returns what became of each file so far: ``export_file, target, rows_loaded, rows_kept``.
    """
    reloads = {"class_attendance": ("attendance", schemas.CLASS_ATTENDANCE, typed_class_attendance),
               "half_day_marks": ("half_day", schemas.HALF_DAY, lambda rows, keep=(): typed_half_day(rows, week, senior_year, keep))}
    appends = {"swipe_log": ("swipes", schemas.SWIPES, typed_swipes), "student_exports": ("roster", schemas.ROSTER, typed_roster)}
    reports = []
    for export, folder in folders.items():
        target, schema, typed = (reloads | appends)[export]
        table = f"{database}.{target}"
        if export in reloads:
            create_reload_table(spark, table, schema, "date")
            apply = reload_batches(table, typed, archive_root=archive_root, archive_name=target)
        else:
            create_table(spark, table, batch_keyed_table_schema(schema, EXPORT_KEY_SCHEMA), partition_by=BATCH_ID)
            apply = append_batches(table, typed, key=EXPORT_KEY, archive_root=archive_root, archive_name=target)

        def apply_lines(lines: DataFrame, batch_id: int, apply=apply, export=export) -> None:
            apply(by_heading(export_records(lines), export), batch_id)

        consume_drop_folder(spark, folder, TEXT, apply_lines, f"{checkpoints}/{target}", "text", files_per_batch, LINES, lambda lines: lines.select("value", "_metadata"))
        if export in reloads:
            files = loaded_rows(spark, table).withColumn("export_file", F.expr("substr(export_file, instr(export_file, '|') + 1)"))
        else:
            spark.catalog.refreshTable(table)
            files = spark.table(table).groupBy("export_file").agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("rows_kept", F.col("rows_loaded"))
        reports.append(files.select("export_file", F.lit(target).alias("target"), "rows_loaded", "rows_kept"))
    return functools.reduce(DataFrame.unionByName, reports)
