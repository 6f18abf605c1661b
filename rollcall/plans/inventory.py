"""Inventory of every dropped export file across the drop folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import file_date, file_name
from rollcall.sources.tables import read_table

# Export tables and their (file, row) columns.
EXPORT_SOURCES = {
    "class_attendance": ("export_file", "row_no"), "half_day_marks": ("export_file", "row_no"),
    "swipe_log": ("export_file", "row_no"), "student_exports": ("export_file", "row_no"),
    "email_directory": ("export_file", "row_no"), "schedule_rows": ("export_file", "row_no"),
    "medical_notes": ("export_file", "row_no"), "report_lines": ("file", "line_no"),
}


def export_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file path: folder, campus, file name, export date and distinct rows.

    Paths are kept whole, so same-named files in different folders stay apart.
    """
    rows = None
    for table, (path_col, row_col) in EXPORT_SOURCES.items():
        part = read_table(spark, tables_dir, table).select(
            F.col(path_col).alias("path"), F.col(row_col).alias("row_no")).where(F.col("path").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    # 64 neighbouring row numbers are the bits of one number, so a row delivered again adds nothing and tasks remember little.
    bit = F.expr("shiftleft(1L, CAST(row_no & 63 AS INT))")
    seen = rows.groupBy("path", F.shiftright("row_no", 6).alias("block")).agg(F.bit_or(bit).alias("bits"))
    counts = seen.groupBy("path").agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("rows"))
    p = F.col("path")
    return counts.select(
        "path", F.split_part(p, F.lit("/"), F.lit(1)).alias("folder"),
        F.split_part(p, F.lit("/"), F.lit(2)).alias("campus"), file_name(p).alias("file_name"),
        file_date(p).alias("export_date"), "rows")


_UNION_SQL = " UNION ALL ".join(
    f"SELECT {p} AS path, {r} AS row_no FROM {t}" for t, (p, r) in EXPORT_SOURCES.items())

EXPORT_INVENTORY_SQL = f"""
SELECT path, split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS campus,
       regexp_extract(path, '[^/]*$') AS file_name,
       CAST(try_strptime(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), ''),
                         '%Y%m%d') AS DATE) AS export_date,
       count(DISTINCT row_no) AS rows
FROM ({_UNION_SQL}) WHERE path IS NOT NULL GROUP BY path"""
