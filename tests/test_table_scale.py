"""Queries over whole tables: what tasks must remember stays bounded as tables grow."""

from __future__ import annotations

from rollcall.plans.attendance import class_attendance_rows
from rollcall.plans.inventory import EXPORT_SOURCES, export_inventory
from rollcall.sources import tables


def test_rows_are_dealt_to_more_tasks_as_tables_grow(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    stored = tables.read_table(spark, root, "class_attendance")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    rows = class_attendance_rows(spark, root)
    assert rows.rdd.getNumPartitions() == -(-stored.count() // 100)
    assert rows.count() == stored.select("export_file", "row_no").distinct().count()

def test_inventory_counts_each_row_number_once(spark, tmp_path):
    numbers = [1, 1, 63, 64, 64, 65, 10**12, -1, None]
    for table, (path, row) in EXPORT_SOURCES.items():
        rows = [(f"{table}/C1/20240105_x.csv", n) for n in numbers] + [(f"{table}/C1/empty.csv", None), (None, 5)]
        spark.createDataFrame(rows, f"{path} string, {row} long").write.parquet(f"{tmp_path}/{table}.parquet")
    found = export_inventory(spark, str(tmp_path))
    assert "row_no" not in " ".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line)
    assert {(r["path"].split("/")[-1], r["rows"]) for r in found.collect()} == {("20240105_x.csv", 6), ("empty.csv", 0)}
    assert found.count() == 2 * len(EXPORT_SOURCES)
