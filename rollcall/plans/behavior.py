"""Behavior events and referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import parse_mdy
from rollcall.functions.numbers import to_long
from rollcall.plans import sqlparts as q
from rollcall.sinks.runs import LoadRun
from rollcall.sources.tables import read_table


def _grade_and_yog(senior_year: int):
    grade = to_long(F.col("grade"))
    yog = F.when(grade.between(9, 12), F.lit(senior_year) + F.lit(12) - grade).cast("bigint")
    return grade.alias("grade"), yog.alias("yog")


def typed_events(raw: DataFrame, senior_year: int = 2024) -> DataFrame:
    """Event rows of the behavior log in the events table's columns."""
    grade, yog = _grade_and_yog(senior_year)
    return raw.where(F.col("record_kind") == "event").select(
        parse_mdy(F.col("incident_date")).alias("date"), F.col("student_id").alias("id"),
        F.col("student_name").alias("name"), grade, "race", "ethnicity", "gender", "event_group", "event_type",
        F.col("class_name").alias("class"), "teacher", "is_resolved", yog)


def typed_referrals(raw: DataFrame, senior_year: int = 2024) -> DataFrame:
    """Referral rows, renamed in one step so the student name and the referral type both survive."""
    grade, yog = _grade_and_yog(senior_year)
    return raw.where(F.col("record_kind") == "referral").select(
        parse_mdy(F.col("incident_date")).alias("date"), F.col("student_id").alias("id"),
        F.col("student_name").alias("name"), grade, "race", "ethnicity", "gender",
        F.col("name").alias("type"), "teacher", "is_resolved",
        F.col("teacher_that_resolved").alias("resolved_by"), yog)


def behavior_events_load(spark: SparkSession, tables_dir: str, senior_year: int = 2024,
                         run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Refill the behavior events table."""
    batch = typed_events(read_table(spark, tables_dir, "behavior_log"), senior_year)
    run = LoadRun(spark, "behavior_events", run_root, database)
    target = run.table("events", schemas.BEHAVIOR_EVENTS)
    run.load(batch, target, "refill")
    return run.read(target, schemas.BEHAVIOR_EVENTS)


def behavior_referrals_load(spark: SparkSession, tables_dir: str, senior_year: int = 2024,
                            run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Refill the referrals table."""
    batch = typed_referrals(read_table(spark, tables_dir, "behavior_log"), senior_year)
    run = LoadRun(spark, "behavior_referrals", run_root, database)
    target = run.table("referrals", schemas.BEHAVIOR_REFERRALS)
    run.load(batch, target, "refill")
    return run.read(target, schemas.BEHAVIOR_REFERRALS)


def _yog_sql(senior_year: int = 2024) -> str:
    g = q.to_long("grade")
    return f"(CASE WHEN {g} BETWEEN 9 AND 12 THEN {senior_year} + 12 - {g} END)"


BEHAVIOR_EVENTS_LOAD_SQL = f"""
SELECT {q.mdy('incident_date')} AS date, student_id AS id, student_name AS name, {q.to_long('grade')} AS grade,
       race, ethnicity, gender, event_group, event_type, class_name AS class, teacher, is_resolved,
       {_yog_sql()} AS yog
FROM behavior_log WHERE record_kind = 'event'"""

BEHAVIOR_REFERRALS_LOAD_SQL = f"""
SELECT {q.mdy('incident_date')} AS date, student_id AS id, student_name AS name, {q.to_long('grade')} AS grade,
       race, ethnicity, gender, name AS type, teacher, is_resolved, teacher_that_resolved AS resolved_by,
       {_yog_sql()} AS yog
FROM behavior_log WHERE record_kind = 'referral'"""
