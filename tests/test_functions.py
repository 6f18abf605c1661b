"""Column functions against hand-worked cases, including odd and empty values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import dates, numbers, text
from rollcall.operators.layout import compact_left


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_mdy_century_rule_and_bad_dates(spark):
    got = one_col(spark, ["1/2/49", "1/2/50", "8/30/2023", None, "13/45/24", "2/30/25", "2023-08-30", " 3/4/24 ",
                          "1/2/123", ""], dates.parse_mdy)
    assert got == [dt.date(2049, 1, 2), dt.date(1950, 1, 2), dt.date(2023, 8, 30), None, None, None, None,
                   dt.date(2024, 3, 4), None, None]


def test_normalize_hms(spark):
    assert one_col(spark, ["8:5:0", "11:45:30", None, "7:5", " 9:05:1 ", "123:4:5"], dates.normalize_hms) == \
        ["08:05:00", "11:45:30", None, None, "09:05:01", "123:04:05"]


def test_swipe_time_formats(spark):
    df = spark.createDataFrame([("2023-08-30 08:15:00",), ("8/30/2023 1:15:00 PM",), ("8/30/2023 12:05:00 AM",),
                                ("8/30/2023 13:15:00",), ("junk",), ("",), (None,), ("#Error",)], "v string")
    d, t = dates.parse_swipe_time(F.col("v"))
    got = [tuple(r) for r in df.select(d, t).collect()]
    assert got == [(dt.date(2023, 8, 30), "08:15:00"), (dt.date(2023, 8, 30), "13:15:00"),
                   (dt.date(2023, 8, 30), "00:05:00"), (dt.date(2023, 8, 30), "13:15:00"),
                   (None, None), (None, None), (None, None), (None, None)]


def test_school_year_and_semester(spark):
    days = [dt.date(2025, 7, 31), dt.date(2025, 8, 1), dt.date(1999, 9, 1), dt.date(2001, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(dates.school_year(F.col("d")), dates.semester(F.col("d"))).collect()]
    assert got == [("SY25", "S2"), ("SY26", "S1"), ("SY100", "S1"), ("SY1", "S2"), (None, None)]


def test_file_dates_and_entry_ids(spark):
    paths = ["roster/C000/20240905_students.csv", "swipes/C001/next_20231006_swipes.csv", "x/y/no_date.csv",
             "x/123456789_20230101.csv", "x/y/20231341_bad.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [tuple(r) for r in df.select(dates.entry_id(F.col("p")), dates.entry_id(F.col("p"), "1"),
                                       dates.file_date(F.col("p"))).collect()]
    assert got == [(20240905, 202409051, dt.date(2024, 9, 5)), (20231006, 202310061, dt.date(2023, 10, 6)),
                   (None, None, None), (20230101, 202301011, dt.date(2023, 1, 1)), (20231341, 202313411, None)]


def test_graduation_year(spark):
    got = one_col(spark, ["9", "12", "8", "09", " 10 ", "PG", "Adult", "", None],
                  lambda c: text.graduation_year(c, 2026))
    assert got == [2029, 2026, None, 2029, 2028, None, None, None, None]


def test_period_recode(spark):
    assert one_col(spark, ["01", "Lu", "Ad", "09", "lu", None], text.recode_period) == \
        ["01(Reg)", "Lunch/Adv(Reg)", "Adv/Lunch(Reg)", "09", "lu", None]


def test_class_code_semester_and_course_term(spark):
    assert one_col(spark, ["ABCDE1N", "ABCDE1R", "ABCDE2R", "ABCDE3R", "LUNCH", "ABCDE2", None],
                   text.semester_from_class_code) == ["Other", "S1", "S2", None, None, "S2", None]
    assert one_col(spark, ["EN1 Lit", "EN2 Lit", "EN", "E", None], text.term_from_course_name) == \
        ["S1", "S2", "", "", ""]


def test_note_extraction(spark):
    notes = ["Student # 10000001 is not compliant for Dental", "Student # 10000002 is not compliant for Vision  ",
             "Parent contacted about dental form", None, "Student # x is not compliant for Hearing"]
    assert one_col(spark, notes, lambda c: text.number_after_first(c, "Student # ")) == \
        [10000001, 10000002, None, None, None]
    assert one_col(spark, notes, lambda c: text.text_after_first(c, "compliant for ")) == \
        ["Dental", "Vision  ", None, None, "Hearing"]


def test_amounts_and_numbers(spark):
    assert one_col(spark, ["due is  $ 45.00", "$ 1,234.50", "$45.00", None], text.extract_amount) == \
        [45.0, 1234.5, None, None]
    assert one_col(spark, ["(12.50)", "12.5", "abc", "", None, "(x)"], numbers.parse_accounting) == \
        [-12.5, 12.5, None, None, None, None]
    assert one_col(spark, ["2.5%", "7%%", "x%", ""], numbers.parse_percent) == [2.5, 7.0, None, None]
    assert one_col(spark, ["12d", "1e3", " 7 ", "-3", ".5"], numbers.to_double) == [None, 1000.0, 7.0, -3.0, 0.5]
    assert one_col(spark, [" 10001515 ", "GUEST", "-5", "", None, "0123"], numbers.digits_to_long) == \
        [10001515, None, None, None, None, 123]


def test_flags_and_scores(spark):
    assert one_col(spark, ["Y", " yes", "TRUE", "false", "0", "", None, "maybe"], text.parse_flag) == \
        [True, True, True, False, False, None, None, None]
    df = spark.createDataFrame([("93.5 A",), ("88",), ("",), (" 70  C ",)], "v string")
    p, letter = text.split_score(F.col("v"))
    assert [tuple(r) for r in df.select(p, letter).collect()] == [(93.5, "A"), (88.0, None), (None, None),
                                                                 (70.0, "C")]


def test_full_name_and_rates(spark):
    df = spark.createDataFrame([("Doe", "Sam"), ("Doe", ""), (None, "Sam")], "l string, f string")
    assert [r[0] for r in df.select(text.full_name(F.col("l"), F.col("f"))).collect()] == ["Doe, Sam", "Doe, ", None]
    df = spark.createDataFrame([(6.0, 8.0, 1.0), (0.0, 0.0, 0.0), (None, 5.0, 1.0)], "p double, e double, x double")
    got = df.select(numbers.rate_percent(F.col("p"), F.col("e")),
                    numbers.rate_percent(F.col("p") + F.col("x"), F.col("e"))).collect()
    assert [tuple(r) for r in got] == [(75.0, 87.5), (0.0, 0.0), (None, None)]


def test_compact_left(spark):
    df = spark.createDataFrame([(["", "a", " ", " b", None],)], "c array<string>")
    assert df.select(compact_left(F.col("c"))).first()[0] == ["a", "b"]


def test_swipe_times_ignore_the_session_time_zone(spark):
    times = ["3/10/2024 2:30:00", "3/10/2024 2:30:00 AM", "3/10/2024 12:05:09 AM", "3/10/2024 12:05:09 PM", "2024-02-30 10:00:00",
             "3/10/2024 2:30:00 pm", "3/10/2024 13:00:00 PM", "2024-03-10 02:30:00", "3/10/2024 24:00:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame(list(enumerate(times)), "i int, v string")
        rows = frame.select("i", *dates.parse_swipe_time(F.col("v"))).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[2] for r in rows] == ["02:30:00", "02:30:00", "00:05:09", "12:05:09", None, None, None, "02:30:00", None]
    assert {str(r[1]) for r in rows if r[2]} == {"2024-03-10"}


def test_assignment_lines_need_twelve_values(spark):
    from rollcall.plans.grades import typed_assignments

    line = ["Lee", "", "MAT101", "01", "Quiz 1", "1", "2", "3", "4", "5", "6", "7", "28"]
    good = spark.createDataFrame([("assignments/20240105.csv", 3, line), ("assignments/20240105.csv", 4, ["", " "])], "file string, row_no int, cells array<string>")
    assert [r["num_grades"] for r in typed_assignments(good).collect()] == [28]
    with pytest.raises(Exception, match="exactly 12 values"):
        typed_assignments(good.withColumn("cells", F.slice("cells", 1, 12))).collect()


def test_attendance_dates_may_be_iso(spark):
    texts = [" 2024-02-29 ", "2023-02-29", "2/29/24", "2024-2-29", "13/45/24", None, "2024-02-29 00:00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, v string").select("i", dates.parse_mdy_or_iso(F.col("v")).alias("d")).orderBy("i").collect()
    assert [str(r["d"]) for r in rows] == ["2024-02-29", "None", "2024-02-29", "None", "None", "None", "None"]
