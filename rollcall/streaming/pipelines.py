"""Drop-folder ingests of the report pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.plans.attendance import typed_class_attendance, typed_half_day
from rollcall.plans.reports import repair_attendance_report
from rollcall.plans.swipes import typed_swipes
from rollcall.streaming.drop_folder import (
    BATCH_ID, append_batches, batch_keyed_table_schema, consume_drop_folder, reload_batches,
)
from rollcall.sinks.dated import create_reload_table
from rollcall.sinks.tables import create_table

EXPORT_KEY_SCHEMA = schemas.schema("export_file string, row_no bigint")
EXPORT_KEY = EXPORT_KEY_SCHEMA.fieldNames()


def _read(spark: SparkSession, table: str, schema) -> DataFrame:
    """The table's declared columns. Batches write through the stream's own session,
    so this session's cached file listing is refreshed first."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*schema.fieldNames())


def ingest_class_attendance(spark: SparkSession, drop_folder: str, source_schema, table: str, checkpoint: str,
                            archive_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply each dropped class attendance file once, as a date-range reload of ``table``."""
    create_reload_table(spark, table, schemas.CLASS_ATTENDANCE, "date")
    apply = reload_batches(table, typed_class_attendance, key=EXPORT_KEY,
                           archive_root=archive_root, archive_name="attendance")
    consume_drop_folder(spark, drop_folder, source_schema, apply, checkpoint, files_per_batch=files_per_batch)
    return _read(spark, table, schemas.CLASS_ATTENDANCE)


def ingest_half_day(spark: SparkSession, drop_folder: str, source_schema, table: str, checkpoint: str,
                    week: str = "W01", senior_year: int = 2026, files_per_batch: int | None = None) -> DataFrame:
    """Apply each dropped half-day file once, as a date-range reload of ``table``."""
    create_reload_table(spark, table, schemas.HALF_DAY, "date")

    def typed(rows, keep=()):
        return typed_half_day(rows, week, senior_year, keep)

    apply = reload_batches(table, typed)
    consume_drop_folder(spark, drop_folder, source_schema, apply, checkpoint, files_per_batch=files_per_batch)
    return _read(spark, table, schemas.HALF_DAY)


def ingest_swipes(spark: SparkSession, drop_folder: str, source_schema, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Append each dropped swipe row once, also when its file is dropped again later."""
    create_table(spark, table, batch_keyed_table_schema(schemas.SWIPES, EXPORT_KEY_SCHEMA), partition_by=BATCH_ID)
    apply = append_batches(table, typed_swipes, key=EXPORT_KEY)
    consume_drop_folder(spark, drop_folder, source_schema, apply, checkpoint, files_per_batch=files_per_batch)
    return _read(spark, table, schemas.SWIPES)


def ingest_total_attendance(spark: SparkSession, drop_folder: str, source_schema, table: str, checkpoint: str,
                            week: str = "W01", files_per_batch: int | None = None) -> DataFrame:
    """Repair each dropped total attendance report once and append its rows."""
    create_table(spark, table, batch_keyed_table_schema(schemas.DAY_COUNTS), partition_by=BATCH_ID)

    def repair(lines: DataFrame) -> DataFrame:
        return repair_attendance_report(lines, "total-attendance/", week).drop("file")

    apply = append_batches(table, repair)
    consume_drop_folder(spark, drop_folder, source_schema, apply, checkpoint, files_per_batch=files_per_batch)
    return _read(spark, table, schemas.DAY_COUNTS)
