"""Readers of raw export files and the named projection, filter and lookup operators."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rollcall.operators.project import (
    coalesce_spill, drop_empty_columns, drop_total_rows, filter_matching, filter_valid_ids, rename_columns,
)
from rollcall.operators.reshape import pivot_measures
from rollcall.operators.windows import next_row_value
from rollcall.sources.files import collect_exports, read_report


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_read_report_types_nothing_and_keeps_row_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up roster export: a quoted line break, a null token and a blank row
    write(folder, "20240105_roster.csv",
          'Name,Student ID,Note\n"Doe, Sam",10000001,"two\nlines"\n,,\nRoe,N/A,x\n')
    df = read_report(spark, folder)
    rows = sorted((r["row_no"], r["Name"], r["Student ID"], r["Note"]) for r in df.collect())
    assert rows == [(1, "Doe, Sam", "10000001", "two\nlines"), (3, "Roe", None, "x")]
    assert all(isinstance(v, str) for v in df.schema.fieldNames())


def test_read_report_rejects_reordered_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    write(folder, "a.csv", "Name,Student ID\nDoe,1\n")
    write(folder, "b.csv", "Student ID,Name\n2,Roe\n")
    with pytest.raises(ValueError, match="b.csv has other columns than .*a.csv"):
        read_report(spark, folder)


def test_collect_exports_keeps_same_named_files_apart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write(root, "C000/20240105_x.csv", "a,b\n1,2\n")
    write(root, "C001/20240105_x.csv", "a,b\n3,4\n")
    got = sorted((r["folder"], r["file_name"], r["row_no"], list(r["cells"]))
                 for r in collect_exports(spark, root).collect())
    assert got == [("C000", "20240105_x.csv", 1, ["a", "b"]), ("C000", "20240105_x.csv", 2, ["1", "2"]),
                   ("C001", "20240105_x.csv", 1, ["a", "b"]), ("C001", "20240105_x.csv", 2, ["3", "4"])]


def test_renames_are_simultaneous_and_guarded(spark):
    df = spark.createDataFrame([("Doe", "Referral")], "student_name string, name string")
    at_once = rename_columns(df, {"student_name": "name", "name": "type"})
    assert at_once.columns == ["name", "type"] and tuple(at_once.first()) == ("Doe", "Referral")
    guarded = rename_columns(spark.createDataFrame([(1, 2)], "a int, b int"), {"a": "b"}, mode="guarded")
    assert guarded.columns == ["a", "b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"}, mode="strict")


def test_filters_and_empty_columns(spark):
    df = spark.createDataFrame([(" 10000001 ", "Active", "/Students/Class of 2026", "a", None),
                                ("1000001", "Active", "/Staff/x", None, None),
                                (None, None, None, None, None)],
                               "id string, status string, org string, v string, empty string")
    assert filter_valid_ids(df, "id").count() == 1
    assert filter_valid_ids(df, "id", None).count() == 2
    assert filter_matching(df, {"status": "Active"}, {"org": "/Students/Class of"}).count() == 1
    assert drop_empty_columns(df).columns == ["id", "status", "org", "v"]
    totals = spark.createDataFrame([("Class Totals",), ("x",), (None,)], "t string")
    assert totals.where(drop_total_rows(F.col("t"))).count() == 2
    spill = spark.createDataFrame([("93 A", "x"), ("", "88 B"), (None, "70")], "a string, b string")
    assert [r[0] for r in spill.select(coalesce_spill(F.col("a"), F.col("b"))).collect()] == ["93 A", "88 B", "70"]


def test_next_row_value_and_pivot_guard(spark):
    lines = spark.createDataFrame([("f", 1, "label"), ("f", 2, "Doe"), ("g", 1, "label")],
                                  "file string, row_no long, v string")
    labels = lines.where(F.col("v") == "label").select("file", "row_no")
    got = sorted((r["file"], r["name"]) for r in next_row_value(labels, lines, ["file"], "row_no", F.col("v"), "name")
                 .collect())
    assert got == [("f", "Doe"), ("g", None)]
    long = spark.createDataFrame([("2024", "A", 1.0, 2.0), ("2024", "A", 3.0, 4.0)],
                                 "yog string, code string, Excused double, Unexcused double")
    with pytest.raises(Exception, match="duplicate pivot pair"):
        pivot_measures(long, ["yog"], "code", ["Excused", "Unexcused"], ["A"]).collect()


def test_shift_first_run_moves_only_the_first_run(spark):
    from rollcall.operators.layout import shift_first_run
    from rollcall.sources.grid import skip_preamble

    # made-up gradebook cells: src is cell 2; the run is lines 1-2, line 3 is blank, line 4 stays
    rows = [("f", 1, ["x", "", "a"]), ("f", 2, ["x", "", "b"]), ("f", 3, ["x", "", ""]), ("f", 4, ["x", "", "c"]),
            ("g", 1, ["y"])]
    grid = spark.createDataFrame(rows, "file string, row_no long, cells array<string>")
    got = sorted((r["file"], r["row_no"], list(r["cells"])) for r in shift_first_run(grid, 2, 1, pad_to=3).collect())
    assert got == [("f", 1, ["x", "a", ""]), ("f", 2, ["x", "b", ""]), ("f", 3, ["x", "", ""]),
                   ("f", 4, ["x", "", "c"]), ("g", 1, ["y", "", ""])]
    assert skip_preamble(grid, 2).count() == 2


def test_coerce_numeric(spark):
    from rollcall.operators.project import coerce_numeric

    df = spark.createDataFrame([("1.5", "x"), ("", "2")], "a string, b string")
    assert [tuple(r) for r in coerce_numeric(df, ["a", "b"]).collect()] == [(1.5, None), (None, 2.0)]


def test_read_report_split_parallel_keeps_row_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up flat export long enough to be split into many blocks
    write(folder, "20240105_marks.csv", "id,code\n" + "".join(f'{10000000 + i},"A\nB"\n' for i in range(1, 300)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        rows = {r["row_no"]: r["id"] for r in read_report(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {i: str(10000000 + i) for i in range(1, 300)}


def test_long_chains_of_links_settle_in_few_rounds(spark, monkeypatch):
    from rollcall.operators import graph

    written = []
    monkeypatch.setattr(graph, "stage", lambda df, stage=graph.stage: written.append(1) or stage(df))
    # made-up ids in mixed order, each sharing a name with the next; one id stands alone
    ids = [(i * 2741) % 5003 for i in range(5003)]
    links = [(ids[i], f"name {i + k}") for i in range(5000) for k in (0, 1)] + [(9000, "alone")]
    found = graph.connected_components(spark.createDataFrame(links, "id long, name string"), "id", "name")
    groups = {(r["id"] == 9000, r["component"]) for r in found.collect()}
    assert groups == {(False, min(ids[:5000])), (True, 9000)}
    assert len(written) <= 18
