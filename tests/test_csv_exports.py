"""Raw CSV exports with their own headings. All rows are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest


def write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_dropped_csv_files_report_what_became_of_them(spark, tmp_path):
    """Made-up attendance and roster files; the newest attendance file arrives first, and a restart finds one more."""
    from rollcall.sinks.runs import LoadRun
    from rollcall.streaming.csv_folders import ingest_csv_folders

    heading = ["Code", "Date", "Student > Name", "Student > Student ID", "Master > Class", "Master > Description", "Period", "Tardy?", "Absent?", "Student > YOG"]

    def drop(name, dates):
        (tmp_path / "marks").mkdir(exist_ok=True)
        with open(tmp_path / "marks" / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([heading, *[["T", d, "Doe, Sam", "10000001", "MAT101", "two\nlines", "01", "Y", "N", "2026"] for d in dates]])

    (tmp_path / "roster").mkdir()
    (tmp_path / "roster" / "all_20240101.csv").write_text("Name,Student ID,YOG,Homeroom\n\"Doe, Sam\",10000001,2026,H1\n")
    database = LoadRun(spark, "csv_folders").database
    folders = {"class_attendance": str(tmp_path / "marks"), "student_exports": str(tmp_path / "roster")}
    for name, dates in {"b_20240112.csv": ["1/3/24", "1/9/24"], "a_20240105.csv": ["1/2/24", "1/3/24", "1/4/24", "soon"]}.items():
        drop(name, dates)
        for _ in range(2):
            files = ingest_csv_folders(spark, folders, database, str(tmp_path / "checkpoints"), str(tmp_path / "archive")).collect()
    assert sorted((r["export_file"].rsplit("/", 1)[1], r["target"], r["rows_loaded"], r["rows_kept"]) for r in files) == [
        ("a_20240105.csv", "attendance", 4, 2), ("all_20240101.csv", "roster", 1, 1), ("b_20240112.csv", "attendance", 2, 2)]
    assert len(list((tmp_path / "archive").glob("*/file=*"))) == 3
