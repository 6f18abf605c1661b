"""Report grids: quote-aware splitting and whole-file reading with line order."""

from __future__ import annotations

import csv
import io
import os
import tempfile

from pyspark.sql import functions as F

from rollcall.sources.grid import read_grid_files, split_csv_line

LINES = [
    "a,b", ",a", "a,", "", '"x,y",z', '"a""b",c,"",d', "﻿q,w\r", ' "a,b"', ",,,", '"Doe, Sam",,10000001',
    '"unterminated,x', "only",
]


def test_split_matches_python_csv(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    for line, cells in zip(LINES, got):
        clean = line.removeprefix("﻿").removesuffix("\r")
        if line.startswith('"unterminated'):
            assert cells == ['"unterminated', "x"]
            continue
        expected = next(csv.reader(io.StringIO(clean))) if clean else [""]
        assert cells == expected, line


def test_read_grid_files_keeps_order_blank_lines_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "20240105_report.csv"), "w", newline="") as f:
        f.write('﻿Title line\r\n\r\nStudent ID,,Name\r\n10000001,,"Doe, Sam"\r\n')
    with open(os.path.join(folder, "20240112_report.csv"), "w", newline="") as f:
        f.write("x\n\ny,z\n\n")
    grid = read_grid_files(spark, folder).withColumn("name", F.substring_index("file", "/", -1))
    rows = sorted((r["name"], r["row_no"], list(r["cells"])) for r in grid.collect())
    assert rows == [
        ("20240105_report.csv", 1, ["Title line"]), ("20240105_report.csv", 2, [""]),
        ("20240105_report.csv", 3, ["Student ID", "", "Name"]),
        ("20240105_report.csv", 4, ["10000001", "", "Doe, Sam"]),
        ("20240112_report.csv", 1, ["x"]), ("20240112_report.csv", 2, [""]),
        ("20240112_report.csv", 3, ["y", "z"]), ("20240112_report.csv", 4, [""]),
    ]


def test_read_lines_numbers_lines_across_many_splits(spark):
    from rollcall.sources.grid import read_lines

    folder = tempfile.mkdtemp(prefix="run-")
    # made-up report text: numbered lines with blank lines between, long enough for many splits
    texts = {
        "a.csv": "\n".join(f"{i},row {i}" if i % 7 else "" for i in range(1, 400)) + "\n",
        "b.csv": "\r\n".join(f"x{i}" for i in range(1, 150)),
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"].rsplit("/", 1)[1], {})[r["line_no"]] = r["line"]
    for name, text in texts.items():
        expected = text.splitlines()
        assert by_file[name] == {i + 1: line for i, line in enumerate(expected)}
