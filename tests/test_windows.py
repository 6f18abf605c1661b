"""The chunked carry-forward scan against a direct scan, across chunks, files and partitionings."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.operators.windows import carry_forward, first_after


def brute_carry(rows):
    out, last = {}, {}
    for file, row_no, value in sorted(rows):
        if value is not None:
            last[file] = value
        out[(file, row_no)] = last.get(file)
    return out


def test_golden_forward_fill(spark):
    values = [None, 7, None, None, 9, None]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file string, row_no long, v long")
    got = carry_forward(df, ["file"], "row_no", {"c": F.col("v")}, chunk_rows=2).orderBy("row_no")
    assert [r["c"] for r in got.collect()] == [None, 7, 7, 7, 9, 9]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 5))),
                min_size=1, max_size=60),
       st.integers(1, 7), st.integers(1, 5))
def test_carry_forward_matches_direct_scan(spark, cells, chunk_rows, partitions):
    counters = {}
    rows = []
    for file, value in cells:
        counters[file] = counters.get(file, 0) + 1
        rows.append((file, counters[file], value))
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "file string, row_no long, v long").repartition(partitions)
    got = carry_forward(df, ["file"], "row_no", {"c": F.col("v")}, chunk_rows=chunk_rows)
    assert {(r["file"], r["row_no"]): r["c"] for r in got.collect()} == brute_carry(rows)


def test_first_after_pairs_like_printed_letters(spark):
    # made-up letter lines: label A, 5.00, 6.00, label B, label C, empty, 7.00
    lines = [("A", None), (None, "5.00"), (None, "6.00"), ("B", None), ("C", None), (None, None), (None, "7.00")]
    df = spark.createDataFrame([("f", i + 1, lab, bal) for i, (lab, bal) in enumerate(lines)],
                               "file string, row_no long, label string, bal string")
    got = first_after(df, ["file"], "row_no", F.col("label").isNotNull(), F.col("bal"), chunk_rows=2)
    assert sorted((r["opener_row"], r["value"]) for r in got.collect()) == [(1, "5.00"), (5, "7.00")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=1, max_size=25))
def test_forward_fill_is_idempotent(spark, values):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file string, row_no long, v long")
    once = carry_forward(df, ["file"], "row_no", {"c": F.col("v")}, chunk_rows=4)
    twice = carry_forward(once.select("file", "row_no", F.col("c").alias("v")), ["file"], "row_no",
                          {"c": F.col("v")}, chunk_rows=3)
    assert sorted((r["row_no"], r["c"]) for r in once.collect()) == \
        sorted((r["row_no"], r["c"]) for r in twice.collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.sampled_from(["", " ", "a", " b ", "\t"])), max_size=6),
                min_size=1, max_size=5))
def test_compaction_is_idempotent(spark, rows):
    from rollcall.operators.layout import compact_left

    df = spark.createDataFrame([(r,) for r in rows], "c array<string>")
    once = df.select(compact_left(F.col("c")).alias("c"))
    twice = once.select(compact_left(F.col("c")).alias("c"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    assert all("" not in r[0] for r in once.collect())
