"""The weekly run: the attendance and grade loads for one export date, in sequence."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import file_date_digits
from rollcall.plans import attendance, grades, reports, swipes
from rollcall.sinks.runs import rows_written
from rollcall.sources.tables import read_table

log = logging.getLogger(__name__)

# The weekly loads, in the order they run.
WEEKLY_JOBS = [
    ("class_attendance_load", attendance.class_attendance_load),
    ("half_day_attendance_load", attendance.half_day_attendance_load),
    ("swipe_events_load", swipes.swipe_events_load),
    ("total_attendance_load", reports.total_attendance_load),
    ("weekly_attendance_load", reports.weekly_attendance_load),
    ("grades_load", grades.grades_load),
    ("assignments_load", grades.assignments_load),
]


def latest_export_date(spark: SparkSession, tables_dir: str) -> str | None:
    """The latest yyyyMMdd among class attendance export files."""
    files = read_table(spark, tables_dir, "class_attendance").select(file_date_digits(F.col("export_file")).alias("d"))
    return files.agg(F.max("d")).first()[0]


def weekly_report_run(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                      jobs: list | None = None, database: str | None = None) -> DataFrame:
    """Run each weekly load on the files dated ``run_date`` and report the rows it loaded.

    A failing job is logged and reported with a null count; the later jobs still
    run. ``run_date`` defaults to the latest class attendance export date; with
    ``database`` the loads go into that database's tables.
    """
    run_date = run_date or latest_export_date(spark, tables_dir)
    extra = {"database": database} if database else {}
    results = []
    for name, job in jobs or WEEKLY_JOBS:
        try:
            with rows_written() as counts:
                result = job(spark, tables_dir, run_date=run_date, **extra)
            # A job that only computes a result reports its rows.
            loaded = sum(counts) if counts else result.count()
        except Exception:
            log.exception("weekly job %s failed for %s", name, run_date)
            loaded = None
        results.append((name, loaded))
    return spark.createDataFrame(results, "job string, rows_loaded bigint")


def _count_sql(job: str, sql: str, entry: str) -> str:
    return f"SELECT '{job}' AS job, (SELECT count(*) FROM ({sql}) WHERE CAST(entryID AS VARCHAR) = {entry}) AS rows_loaded"


_CUT = ("(SELECT max(NULLIF(regexp_extract(regexp_extract(export_file, '[^/]*$'), "
        "'(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '')) FROM class_attendance)")

WEEKLY_REPORT_RUN_SQL = "\nUNION ALL\n".join([
    _count_sql("class_attendance_load", attendance.CLASS_ATTENDANCE_LOAD_SQL, _CUT),
    _count_sql("half_day_attendance_load", attendance.HALF_DAY_ATTENDANCE_LOAD_SQL, _CUT),
    _count_sql("swipe_events_load", swipes.SWIPE_EVENTS_LOAD_SQL, _CUT),
    _count_sql("total_attendance_load", reports.TOTAL_ATTENDANCE_LOAD_SQL, _CUT),
    _count_sql("weekly_attendance_load", reports.WEEKLY_ATTENDANCE_LOAD_SQL, f"({_CUT} || '1')"),
    _count_sql("grades_load", grades.GRADES_LOAD_SQL, _CUT),
    _count_sql("assignments_load", grades.ASSIGNMENTS_LOAD_SQL, _CUT),
])
