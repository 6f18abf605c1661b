"""Queries without exact expected-result SQL, checked against brute-force results."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollcall.plans import archive
from rollcall.plans import weekly
from tests.conftest import rows_of


def test_cleaned_batch_archive_round_trip(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    listing = {r["dataset"]: (r["path"], r["rows"]) for r in archive.cleaned_batch_archive(spark, tables_dir).collect()}
    batches = archive.cleaned_batches(spark, tables_dir)
    assert set(listing) == set(batches)
    for name, df in batches.items():
        path, rows = listing[name]
        assert rows == df.count()
        assert os.path.basename(path).startswith(f"{name}-")
        back = spark.read.option("header", True).schema(df.schema).csv(path)
        assert rows_of(back.toPandas()) == rows_of(df.toPandas())
        assert glob.glob(path.removeprefix("file:") + "/*.csv")


def test_weekly_run_records_a_failed_job_and_continues(spark, data_root):
    def broken(spark, tables_dir, run_date=None):
        raise RuntimeError("made-up failure for the test")

    def counted(spark, tables_dir, run_date=None):
        return spark.range(3)

    out = weekly.weekly_report_run(spark, f"{data_root}/sf0.001", run_date="20240105",
                                   jobs=[("first", counted), ("broken", broken), ("last", counted)])
    assert [tuple(r) for r in out.collect()] == [("first", 3), ("broken", None), ("last", 3)]


def test_assignment_counts_must_be_integers(spark):
    from rollcall.plans.grades import typed_assignments
    from rollcall.sources.grid import split_csv_line

    # made-up assignment report line whose A count is not a number
    lines = spark.createDataFrame([("assignments/C000/20240105_a.csv", 3, '"Doe, Sam",Math,01,Quiz,x,1,2,3,4,5,6,7')],
                                  "file string, line_no long, line string")
    grid = lines.select("file", F.col("line_no").alias("row_no"), split_csv_line(F.col("line")).alias("cells"))
    with pytest.raises(Exception, match="not an integer"):
        typed_assignments(grid).collect()


def test_statement_before_any_id_fails_with_file_and_line(spark):
    from rollcall.plans.balances import typed_account_balances
    from rollcall.sources.grid import split_csv_line

    # made-up statement export: a balance line comes before any id line
    lines = spark.createDataFrame([
        ("balances/C000/20240105_b.csv", 2, ",This is a current statement.  The total amount due is  $ 1.00,,"),
        ("balances/C000/20240105_b.csv", 3, ',"Doe, Sam",,10000001'),
    ], "file string, line_no long, line string")
    grid = lines.select("file", F.col("line_no").alias("row_no"), split_csv_line(F.col("line")).alias("cells"))
    with pytest.raises(Exception, match="20240105_b.csv line 2"):
        typed_account_balances(grid).collect()
