"""Follow-up lists for the school: what the loaded exports say about classes and students."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import entry_id, file_date_digits, parse_mdy, parse_mdy_or_iso, parse_swipe_time
from rollcall.functions.numbers import digits_to_long, to_double
from rollcall.functions.text import is_blank, parse_flag, semester_from_class_code, strip
from rollcall.plans.attendance import typed_half_day
from rollcall.plans.balances import typed_account_balances
from rollcall.plans.behavior import typed_referrals
from rollcall.plans.grades import typed_grades
from rollcall.plans.health import typed_medical
from rollcall.plans.reports import attendance_rates_from_reports
from rollcall.plans.students import current_roster
from rollcall.plans.swipes import swipe_rows, typed_swipes
from rollcall.sinks.runs import LoadRun
from rollcall.sources.grid import report_grid
from rollcall.sources.tables import distinct_rows, read_table


def latest_attendance_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest exported version of every attendance mark, so that corrections apply.

    A mark is one student, day, class and period. Marks that later files no longer
    repeat stay. Rows combine before the shuffle, so a mark exported many times costs little.
    """
    # Copies of a row change none of the aggregates, so they need not be dropped first.
    rows = read_table(spark, tables_dir, "class_attendance")
    marks = rows.withColumns({"id": F.col("student_id"), "date": parse_mdy_or_iso(F.col("att_date"))}).where("id IS NOT NULL AND date IS NOT NULL")
    version = F.struct(F.coalesce(file_date_digits(F.col("export_file")), F.lit("")), "export_file", "row_no")
    given = F.struct("code", "absent", "tardy")
    latest = marks.groupBy("id", "date", "class_code", "period").agg(
        F.max_by(given, version).alias("last"), F.min_by(given, version).alias("first"),
        F.size(F.collect_set("export_file")).cast("bigint").alias("files"))
    return latest.select("id", "date", "class_code", "period", "last.*", F.col("first.code").alias("first_code"), "files")


def swiped_but_marked_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class absences of students who swiped at a kiosk on the same day."""
    swipes = typed_swipes(swipe_rows(spark, tables_dir)).where("id IS NOT NULL AND date IS NOT NULL")
    days = swipes.groupBy("id", "date").agg(F.min("time").alias("first_swipe"), F.max("time").alias("last_swipe"))
    absences = latest_attendance_marks(spark, tables_dir).where(F.col("absent") == "Y")
    return absences.join(days, ["id", "date"]).select("id", "date", "class_code", "period", "code", "first_swipe", "last_swipe")


def classes_offered_load(spark: SparkSession, tables_dir: str, run_root: str | None = None, database: str | None = None) -> DataFrame:
    """Refill the list of classes offered, with teachers, periods, semester and number of students."""
    rows = read_table(spark, tables_dir, "schedule_rows")
    by_class = ["export_file", "class_code"]
    # The most frequent description, in a tie the one that sorts first.
    named = rows.where("description IS NOT NULL").groupBy(*by_class, "description").agg(F.count("*").alias("n"))
    named = named.groupBy(*by_class).agg(F.min(F.struct(-F.col("n"), "description")).alias("best"))
    offered = rows.groupBy(*by_class).agg(
        F.sort_array(F.collect_set("teacher_name")).alias("teachers"), F.sort_array(F.collect_set("schedule")).alias("periods"),
        F.countDistinct("student_id").alias("students"))
    batch = offered.join(named, by_class, "left").select(
        "export_file", entry_id(F.col("export_file")).alias("entryID"), F.col("class_code").alias("classCode"),
        F.col("best.description").alias("class"), "teachers", "periods", semester_from_class_code(F.col("class_code")).alias("semester"), "students")
    run = LoadRun(spark, "classes_offered", run_root, database)
    target = run.table("classes_offered", schemas.CLASSES_OFFERED)
    run.load(batch, target, "refill")
    return run.read(target, schemas.CLASSES_OFFERED)


def grade_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's grade in a course next to the one in the previous snapshot that has it."""
    grades = typed_grades(report_grid(read_table(spark, tables_dir, "report_lines"), "grades/"), "", "").where("gradePercent IS NOT NULL")
    snapshots = grades.groupBy("id", "course", "entryID").agg(F.min("gradePercent").alias("gradePercent"))
    # A student has one row per snapshot and course here.
    in_time = Window.partitionBy("id", "course").orderBy("entryID")
    paired = snapshots.withColumns({"previous_entryID": F.lag("entryID").over(in_time), "previous_percent": F.lag("gradePercent").over(in_time)})
    return paired.where("previous_percent IS NOT NULL").withColumn("change", F.col("gradePercent") - F.col("previous_percent"))


def transcript_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: credits earned, courses still to be passed, passed twice, over-credited and unknown."""
    rows = read_table(spark, tables_dir, "transcript_rows").distinct()
    catalog = read_table(spark, tables_dir, "course_catalog")
    numbers = catalog.select(F.explode(F.array("s1_course_number", "s2_course_number")).alias("course_code")).where("course_code IS NOT NULL").distinct()
    passed = F.col("final_grade").isNotNull() & ~F.col("final_grade").isin("/", "F")
    earned, possible = to_double(F.col("credits_earned")), to_double(F.col("credits_possible"))
    courses = rows.groupBy("student_id", "course_code").agg(
        F.sum(F.when(passed, earned)).alias("credits"), F.max(passed).alias("passed"),
        F.countDistinct(F.when(passed, F.col("school_year"))).alias("years"), F.count_if(passed & (earned > possible)).alias("over"))
    courses = courses.join(numbers.withColumn("known", F.lit(True)), "course_code", "left")
    return courses.groupBy(F.col("student_id").alias("id")).agg(
        F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits_earned"), F.count_if(~F.col("passed")).alias("not_passed"),
        F.count_if(F.col("years") >= 2).alias("repeated"), F.sum("over").alias("over_credited"),
        F.count_if(F.col("passed") & F.col("known").isNull()).alias("unknown"))


def unreadable_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported value that a load turns into null although it is not blank."""
    checked = {
        "class_attendance": {"att_date": parse_mdy_or_iso},
        "half_day_marks": {"mark_date": parse_mdy, "excused": parse_flag, "pct_absent": to_double},
        "swipe_log": {"student_id": digits_to_long, "swipe_time": lambda c: parse_swipe_time(c)[0]},
        "student_exports": {"dob": parse_mdy, "graduation_date": parse_mdy},
    }
    found = []
    for table, columns in checked.items():
        rows = distinct_rows(read_table(spark, tables_dir, table).select("export_file", "row_no", *columns), ["export_file", "row_no"])
        values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                                    read(F.col(name)).isNull().alias("unread")) for name, read in columns.items()])
        found.append(rows.select(F.lit(table).alias("source_table"), "export_file", "row_no", F.explode(values).alias("v"))
                     .where(F.col("v.unread") & ~is_blank(F.col("v.value"))).select("source_table", "export_file", "row_no", "v.column_name", "v.value"))
    return functools.reduce(DataFrame.unionAll, found)


def student_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per student of the current roster with everything the weekly follow-up looks at."""
    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    def counted(rows: DataFrame, name: str, what: Column | None = None) -> DataFrame:
        return rows.groupBy("id").agg((F.count("*") if what is None else F.countDistinct(what)).alias(name))

    def newest(rows: DataFrame, value: str, choose) -> DataFrame:
        """The chosen value among those of each id's latest load."""
        loads = rows.where(F.col(value).isNotNull() & F.col("id").isNotNull()).groupBy("id", "entryID").agg(choose(value).alias(value))
        return loads.groupBy("id").agg(F.max_by(value, "entryID").alias(value))

    balances = typed_account_balances(report_grid(table("report_lines"), "balances/", first_line=2))
    referrals = typed_referrals(table("behavior_log")).where(F.lower(strip(F.col("is_resolved"))) == "no")
    counts = [
        counted(latest_attendance_marks(spark, tables_dir).where(F.col("absent") == "Y"), "absences"),
        counted(typed_half_day(table("half_day_marks")), "half_days"),
        counted(typed_swipes(swipe_rows(spark, tables_dir)), "swipes"),
        counted(referrals, "open_referrals"),
        counted(typed_medical(table("medical_notes")), "missing_health", strip(F.col("reason"))),
    ]
    result = current_roster(spark, tables_dir).select(F.col("student_id").alias("id"), "name", "yog", F.col("enr_status").alias("status"))
    for part in [*counts, newest(attendance_rates_from_reports(spark, tables_dir), "attPercentage", F.min), newest(balances, "balance", F.max)]:
        result = result.join(part, "id", "left")
    return result.fillna(0, ["absences", "half_days", "swipes", "open_referrals", "missing_health"])
