"""Follow-up lists on small made-up exports with results written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.plans import followup


@pytest.fixture
def exports(spark, tmp_path):
    """Writes tables: ``exports(name=(schema, rows), ...)`` returns their folder."""
    def write(**tables):
        for name, (schema, rows) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


ATTENDANCE = ("export_file string, row_no long, student_id long, att_date string, class_code string, period string, code string, "
              "absent string, tardy string")
MARKS = [
    ("a/x_20240112.csv", 1, 1, "1/9/24", "MAT", "01", "A", "Y", "N"),
    ("a/x_20240112.csv", 1, 1, "1/9/24", "MAT", "01", "A", "Y", "N"),  # the file delivered twice
    ("a/x_20240119.csv", 7, 1, "1/9/2024", "MAT", "01", "T", None, "Y"),  # corrected a week later
    ("b/x_20240105.csv", 2, 1, "1/9/24", "ART", None, "A", "Y", "N"),
    ("a/x_20240119.csv", 8, 2, "1/9/24", "ART", "02", "A", "Y", "N"),
    ("a/x_20240119.csv", 9, 2, "13/45/24", "ART", "02", "A", "Y", "N"),
    ("a/x_20240119.csv", 10, None, "1/9/24", "ART", "02", "A", "Y", "N"),
]
SWIPES = ("export_file string, row_no long, student_id string, student_name string, status string, period_cause string, swipe_time string")
DAY = dt.date(2024, 1, 9)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_attendance_marks_and_swipes(spark, exports):
    swipes = [("s_20240109.csv", i, " 1 ", "x", "Tardy", None, t) for i, t in enumerate(["2024-01-09 10:05:00", "1/9/2024 7:59:00 AM", "#Error"])]
    swipes += [("s_20240109.csv", 9, "2", "y", "Tardy", None, "2024-01-10 08:00:00")]
    folder = exports(class_attendance=(ATTENDANCE, MARKS), swipe_log=(SWIPES, swipes))
    assert rows(followup.latest_attendance_marks(spark, folder), "id", "class_code") == [
        (1, DAY, "ART", None, "A", "Y", "N", "A", 1), (1, DAY, "MAT", "01", "T", None, "Y", "A", 2), (2, DAY, "ART", "02", "A", "Y", "N", "A", 1)]
    assert rows(followup.swiped_but_marked_absent(spark, folder)) == [(1, DAY, "ART", None, "A", "07:59:00", "10:05:00")]


def test_classes_offered(spark, exports):
    schema = "export_file string, class_code string, description string, teacher_name string, schedule string, student_id long"
    data = [("s_20240901.csv", "MAT101R-01", d, t, p, i) for d, t, p, i in [("Math", "Lee", "02", 1), ("Algebra", "Lee", "01", 2), ("Math", "Kim", "01", 2), ("Algebra", "Lee", "01", 3)]]
    folder = exports(schedule_rows=(schema, data + [("s_20250201.csv", "LUNCH", "Lunch", "Lee", "Lu", 1)]))
    assert rows(followup.classes_offered_load(spark, folder), "entryID") == [
        ("s_20240901.csv", 20240901, "MAT101R-01", "Algebra", ["Kim", "Lee"], ["01", "02"], "S1", 3),
        ("s_20250201.csv", 20250201, "LUNCH", "Lunch", ["Lee"], ["Lu"], None, 1)]


def test_grade_changes(spark, exports):
    def line(student, course, score):
        return f'1,"Doe, A",,,{student},{course},,,,{score},'

    lines = [("grades/g_20240105.csv", 1, line(1, "Math", "90 A")), ("grades/g_20240105.csv", 2, line(1, "Math", "80 B")),
             ("grades/g_20240112.csv", 1, line(1, "Art", "70 C")), ("grades/g_20240119.csv", 1, line(1, "Math", "75.5 C")),
             ("grades/g_20240119.csv", 2, line(1, "Art", ""))]
    folder = exports(report_lines=("file string, line_no long, line string", lines))
    assert rows(followup.grade_changes(spark, folder)) == [(1, "Math", 20240119, 75.5, 20240105, 80.0, -4.5)]


def test_transcript_audit(spark, exports):
    schema = "student_id long, course_code string, school_year string, credits_earned string, credits_possible string, final_grade string"
    data = [(1, "A1", "2023-2024", "2.5", "2.5", "B"), (1, "A1", "2023-2024", "2.5", "2.5", "B"), (1, "A1", "2024-2025", "3", "2.5", "A"),
            (1, "B2", "2024-2025", "0", "2.5", "F"), (1, "XFR", "2024-2025", "n/a", "2.5", "P"), (2, "B2", "2024-2025", None, None, None)]
    folder = exports(transcript_rows=(schema, data), course_catalog=("s1_course_number string, s2_course_number string", [("A0", "A1"), ("A0", "A1"), ("B2", None)]))
    assert rows(followup.transcript_audit(spark, folder), "id") == [(1, 5.5, 1, 1, 1, 1), (2, 0.0, 1, 0, 0, 0)]


def test_unreadable_values(spark, exports):
    folder = exports(
        class_attendance=("export_file string, row_no long, att_date string", [("a", 1, "13/45/24"), ("a", 1, "13/45/24"), ("a", 2, " "), ("a", 3, None), ("a", 4, "1/2/24")]),
        half_day_marks=("export_file string, row_no long, mark_date string, excused string, pct_absent string", [("h", 1, "2/30/24", "maybe", "5"), ("h", 2, "1/2/24", "", "5%")]),
        swipe_log=("export_file string, row_no long, student_id string, swipe_time string", [("s", 1, "GUEST", "#Error"), ("s", 2, " 12 ", "2024-01-09 10:05:00")]),
        student_exports=("export_file string, row_no long, dob string, graduation_date string", [("r", 1, "1/2/09", "June")]))
    assert rows(followup.unreadable_values_report(spark, folder), "source_table", "row_no", "column_name") == [
        ("class_attendance", "a", 1, "att_date", "13/45/24"), ("half_day_marks", "h", 1, "excused", "maybe"), ("half_day_marks", "h", 1, "mark_date", "2/30/24"),
        ("half_day_marks", "h", 2, "pct_absent", "5%"), ("student_exports", "r", 1, "graduation_date", "June"),
        ("swipe_log", "s", 1, "student_id", "GUEST"), ("swipe_log", "s", 1, "swipe_time", "#Error")]


def test_latest_marks_are_shuffled_once(spark, data_root):
    plan = followup.latest_attendance_marks(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
