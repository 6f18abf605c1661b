"""Load semantics: append, refill, replace and date-range reloads on catalog tables."""

from __future__ import annotations

import csv
import datetime as dt
import functools
import random
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schemas import schema
from rollcall.sinks import dated, tables
from rollcall.sinks.runs import LoadRun, rows_written
from rollcall.sources.files import read_report

DAYS = schema("id bigint, date date")


def day(n):
    return dt.date(2024, 1, n) if n else None


def frame(spark, rows):
    return spark.createDataFrame([(i, day(d)) for i, d in rows], DAYS)


def content(spark, table):
    return sorted(((r["id"], r["date"]) for r in spark.table(table).select("id", "date").collect()), key=repr)


def days(*rows):
    return sorted(((i, day(d)) for i, d in rows), key=repr)


@pytest.fixture
def run(spark):
    return LoadRun(spark, "test_loads")


def reload(spark, table, rows, file="f"):
    dated.reload_date_range(tables.stage(frame(spark, rows).withColumn("file", F.lit(file))), table, "date", "file")


def test_reload_replaces_the_batch_range_only(spark, run):
    target = run.table("att", DAYS, reload_by="date")
    reload(spark, target, [(1, 1), (2, 2), (3, 3), (4, 4), (5, None)], "old")
    for _ in range(3):
        reload(spark, target, [(10, 1), (30, 3), (60, None)], "new")
        assert content(spark, target) == days((4, 4), (5, None), (10, 1), (30, 3), (60, None))
    reload(spark, target, [(61, None), (62, None)], "new")
    assert content(spark, target) == days((4, 4), (5, None), (10, 1), (30, 3), (61, None), (62, None))


def test_files_give_the_same_table_in_any_order_and_batch(spark, run):
    files = {"f1": [(10, 2), (11, 6), (12, None)], "f2": [(20, 5), (21, None)], "f3": [(30, 1), (31, 3)], "f4": [(40, None)]}

    def rows(names):
        return functools.reduce(DataFrame.unionByName, [frame(spark, files[n]).withColumn("file", F.lit(n)) for n in names])

    one_by_one = run.table("one", DAYS, reload_by="date")
    for name in files:
        reload(spark, one_by_one, files[name], name)
    expected = content(spark, one_by_one)
    assert expected == days((11, 6), (12, None), (20, 5), (21, None), (30, 1), (31, 3), (40, None))
    for k, batches in enumerate([["f1 f2 f3 f4"], ["f4", "f3", "f2", "f1"], ["f3 f1", "f3 f1", "f2 f4", "f1"]]):
        target = run.table(f"many_{k}", DAYS, reload_by="date")
        for batch in batches:
            dated.reload_files(tables.stage(rows(batch.split())), target, "date", "file")
        assert content(spark, target) == expected


def test_an_empty_batch_changes_nothing(spark, run):
    for mode, extra in (("append", {}), ("refill", {}), ("replace", {"schema": DAYS}), ("reload", {"date_col": "date", "file_col": "file"})):
        target = run.table(mode, DAYS, reload_by="date" if mode == "reload" else None)
        full = frame(spark, [(1, 1), (2, None)]).withColumn("file", F.lit("f"))
        batch = full if mode == "reload" else full.drop("file")
        with rows_written() as counts:
            run.load(batch, target, mode, **extra)
            run.load(batch.limit(0), target, mode, **extra)
        assert counts == [2, 0]
        assert content(spark, target) == days((1, 1), (2, None))


def test_a_reload_broken_off_anywhere_leaves_the_old_table(spark, run, monkeypatch):
    """Every step of a reload fails once; readers see the old rows until the last step, then the new ones."""
    for reloading in (dated.reload_date_range, dated.reload_files):
        target = run.table(f"steps_{reloading.__name__}", DAYS, reload_by="date")
        old, new = frame(spark, [(1, 1), (2, 2), (3, None)]), frame(spark, [(10, 1), (30, 3), (40, None)])
        reloading(old.withColumn("file", F.lit("a")), target, "date", "file")
        save, define = dated._save, dated._define
        for failing in range(3):
            calls = []

            def broken(*args, step=save):
                calls.append(args)
                if len(calls) == failing + 1:
                    raise OSError("made up for the test")
                return step(*args)

            monkeypatch.setattr(dated, "_save", broken)
            monkeypatch.setattr(dated, "_define", lambda *args: broken(*args, step=define))
            with pytest.raises(OSError):
                reloading(new.withColumn("file", F.lit("a")), target, "date", "file")
            assert content(spark, target) == days((1, 1), (2, 2), (3, None))
        monkeypatch.setattr(dated, "_save", save)
        monkeypatch.setattr(dated, "_define", define)
        reloading(new.withColumn("file", F.lit("a")), target, "date", "file")
        assert content(spark, target) == days((10, 1), (30, 3), (40, None))


def test_latest_files_of_overlapping_spans():
    r = random.Random(6)
    for _ in range(200):
        spans = [dated.Span(a, a + r.randint(0, 9), r.choice("abcdef")) for a in (r.randint(1, 30) for _ in range(r.randint(0, 8)))]
        found = dated.latest_files(spans)
        assert all(x.last < y.first for x, y in zip(found, found[1:]))
        for day in range(0, 45):
            owners = [s.file for s in spans if s.first <= day <= s.last]
            assert [s.file for s in found if s.first <= day <= s.last] == ([max(owners)] if owners else [])


def test_failed_batch_leaves_stored_rows(spark, run):
    target = run.table("att", DAYS, reload_by="date")
    reload(spark, target, [(1, 1)])
    bad = spark.createDataFrame([("x", "2024-01-01")], "id string, date string").select(
        F.col("id").cast("bigint").alias("id"), F.col("date").cast("date").alias("date"), F.lit("f").alias("file"))
    with pytest.raises(Exception):
        run.load(bad, target, "reload", date_col="date", file_col="file")
    assert content(spark, target) == [(1, day(1))]


def test_refill_keeps_definition_and_replace_changes_it(spark, run):
    target = run.table("t", DAYS)
    tables.append(frame(spark, [(1, 1)]), target)
    tables.refill(frame(spark, [(2, 2), (3, None)]), target)
    assert content(spark, target) == sorted([(2, day(2)), (3, None)])
    assert spark.table(target).schema == DAYS
    wider = schema("id bigint, date date, note string")
    tables.replace(frame(spark, [(7, 7)]).withColumn("note", F.lit("x")), target, wider)
    assert [tuple(r) for r in spark.table(target).collect()] == [(7, day(7), "x")]


def test_archives_are_standard_csv(spark, run):
    """Made-up values with everything that CSV has to quote."""
    values = ['Doe "Sam", A', "back\\slash", "two\nlines", "", "  outer spaces  ", "NA", None, '"', "a,b"]
    rows = [(str(i), v, "end") for i, v in enumerate(values)]
    path = run.archive(spark.createDataFrame(rows, "n string, v string, e string").coalesce(1), "notes")
    assert path.rsplit("/", 1)[1].startswith("notes-")
    [file] = Path(path.removeprefix("file:")).glob("part-*.csv")
    with open(file, newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["n", "v", "e"], *([n, v or "", e] for n, v, e in rows)]
    back = read_report(spark, path, null_tokens=[""]).orderBy("row_no").select("n", "v", "e").collect()
    assert [tuple(r) for r in back] == [(n, v or None, e) for n, v, e in rows]


def test_a_busy_date_is_written_by_several_tasks(spark, tmp_path):
    import os

    from rollcall.sinks.tables import spread_partitions

    # made-up rows: one date holds 90% of them
    rows = [(i, day(1)) for i in range(900)] + [(1000 + i, day(2 + i % 5)) for i in range(100)]
    df = frame(spark, [(i, d.day) for i, d in rows])
    counts = {r[0]: r[1] for r in df.groupBy("date").count().collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        laid_out = spread_partitions(df, "date", counts, rows_per_file=100)
        laid_out.write.partitionBy("date").parquet(str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = {d: len([f for f in os.listdir(tmp_path / "t" / d) if f.endswith(".parquet")])
             for d in os.listdir(tmp_path / "t") if d.startswith("date=")}
    assert files["date=2024-01-01"] >= 5
    assert all(n == 1 for d, n in files.items() if d != "date=2024-01-01")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1000


def test_date_range_reload_twice_into_one_database(spark, data_root):
    from rollcall.plans.attendance import date_range_reload

    database = f"reload_{uuid.uuid4().hex[:8]}"
    once, twice = (sorted(map(str, date_range_reload(spark, f"{data_root}/sf0.001", database=database).collect())) for _ in range(2))
    assert once == twice
