"""Declared schemas of the target tables and result sets.

Loads conform every batch to these, in this column order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DoubleType, LongType, StringType, StructField, StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "string": StringType(), "date": DateType(),
    "double": DoubleType(), "boolean": BooleanType(), "array<string>": ArrayType(StringType()),
}


def schema(spec: str) -> StructType:
    """``"name type, name type"`` to a ``StructType``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)


CLASS_ATTENDANCE = schema(
    "entryID bigint, name string, id bigint, date date, code string, course string, class string, "
    "period string, sy string, semester string")
HALF_DAY = schema(
    "entryID bigint, week string, date date, name string, id bigint, yog bigint, code string, "
    "excused boolean, percentAbs double")
SWIPES = schema("entryID bigint, id bigint, name string, status string, period string, date date, time string")
TARDY_SWIPES = schema(
    "id bigint, name string, status string, period string, row_number bigint, student_tardy_count bigint, "
    "date date, time string")
DAY_COUNTS = schema(
    "entryID bigint, week string, id bigint, name string, daysEnrolled double, daysNotEnrolled double, "
    "daysPresent double, daysExcused double, daysNotExcused double")
LEGACY_RATES = schema(
    "id bigint, name string, daysEnrolled double, daysNotEnrolled double, daysPresent double, "
    "daysExcused double, daysNotExcused double, week string, sy string, attPercentage double, "
    "excusedPercentage double")
GRADES = schema(
    "entryID bigint, week string, date date, id bigint, name string, yog bigint, course string, "
    "teacher string, gradePercent double, letterGrade string, sy string")
ASSIGNMENTS = schema(
    "entryID bigint, term string, teacher string, class string, period string, assignment string, "
    "num_A bigint, num_B bigint, num_C bigint, num_D bigint, num_F bigint, num_blank bigint, "
    "special_codes bigint, num_grades bigint")
SIGNED_BALANCES = schema("name string, id bigint, yog bigint, balance double")
DATA_QUALITY = schema(
    "qualityArea string, measure string, weight double, errorCount bigint, percentError double, "
    "grade string, week string")
ROSTER = schema("entryID bigint, id bigint, name string, yog bigint, homeroom string")
ALL_STUDENTS = schema(
    "name string, id bigint, dob date, enrollment string, yog bigint, graduationDate date")
STUDENT_EMAILS = schema("entryID bigint, id bigint, emailAddress string")
SCHEDULES = schema(
    "entryID bigint, id bigint, classCode string, class string, teacher string, period string, "
    "semester string, sy string")
CATALOG_COLUMNS = schema(
    "Title string, S1_Course_Number string, S2_Course_Number string, Credit_Earned_1 double, "
    "Credit_Earned_2 double, Credit_Earned_3 double, Credit_Earned_4 double, Credit_Earned_5 double")
TRANSCRIPTS = schema(
    "name string, id bigint, gradeTaken bigint, courseCode string, courseName string, "
    "creditsEarned double, term string, finalGrade string, courseCodeAndSection string, teacher string, "
    "creditsPossible double, school string, Title string, S1_Course_Number string, "
    "S2_Course_Number string, Credit_Earned_1 double, Credit_Earned_2 double, Credit_Earned_3 double, "
    "Credit_Earned_4 double, Credit_Earned_5 double")
MEDICAL = schema("entryID bigint, id bigint, name string, reason string")
BEHAVIOR_EVENTS = schema(
    "date date, id bigint, name string, grade bigint, race string, ethnicity string, gender string, "
    "event_group string, event_type string, class string, teacher string, is_resolved string, yog bigint")
BEHAVIOR_REFERRALS = schema(
    "date date, id bigint, name string, grade bigint, race string, ethnicity string, gender string, "
    "type string, teacher string, is_resolved string, resolved_by string, yog bigint")
ACCOUNT_BALANCES = schema("entryID bigint, id bigint, balance double")
STATEMENT_BALANCES = schema("NAME string, BALANCE string")
CLASSES_OFFERED = schema(
    "export_file string, entryID bigint, classCode string, class string, teachers array<string>, "
    "periods array<string>, semester string, students bigint")
