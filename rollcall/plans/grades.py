"""Gradebooks and assignment grade distributions from printed report grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import entry_id
from rollcall.functions.numbers import to_long, to_long_strict
from rollcall.functions.text import is_blank, recode_period, split_score
from rollcall.operators.layout import compact_left, shift_first_run
from rollcall.operators.project import coalesce_spill, drop_total_rows
from rollcall.plans import sqlparts as q
from rollcall.sinks.runs import LoadRun
from rollcall.sources.grid import cell, report_grid
from rollcall.sources.tables import files_dated, read_table

# Gradebook cell positions: name, id, course, score, spilled score.
GRADEBOOK = {"name": 1, "id": 4, "course": 5, "score": 9, "spill": 10}


def typed_grades(grid: DataFrame, week: str, sy: str) -> DataFrame:
    """Gradebook grid lines to the grades table's columns.

    Lines without an integer id are dropped. The score sits in cell 9 or, when
    that is empty, has spilled into cell 10.
    """
    cells = F.col("cells")
    score = coalesce_spill(cell(cells, GRADEBOOK["score"]), cell(cells, GRADEBOOK["spill"]))
    percent, letter = split_score(score)
    rows = grid.withColumn("_id", to_long(cell(cells, GRADEBOOK["id"]))).where(F.col("_id").isNotNull())
    return rows.select(
        entry_id(F.col("file")).alias("entryID"),
        F.lit(week).alias("week"),
        F.lit(None).cast("date").alias("date"),
        F.col("_id").alias("id"),
        cell(cells, GRADEBOOK["name"]).alias("name"),
        F.lit(None).cast("bigint").alias("yog"),
        cell(cells, GRADEBOOK["course"]).alias("course"),
        F.lit(None).cast("string").alias("teacher"),
        percent.alias("gradePercent"),
        letter.alias("letterGrade"),
        F.lit(sy).alias("sy"),
    )


def grades_load(spark: SparkSession, tables_dir: str, week: str = "W01", sy: str = "SY26",
                run_date: str | None = None, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Append weekly grade snapshots from headerless gradebook exports; returns the table."""
    lines = files_dated(read_table(spark, tables_dir, "report_lines"), "file", run_date)
    grid = report_grid(lines, "grades/")
    run = LoadRun(spark, "grades", run_root, database)
    target = run.table("grades", schemas.GRADES)
    run.load(typed_grades(grid, week, sy), target, "append", archive_name="grades")
    return run.read(target, schemas.GRADES)


def _grades_sql(week: str = "W01", sy: str = "SY26") -> str:
    score = f"CASE WHEN {q.cell('cells', 9)} <> '' THEN {q.cell('cells', 9)} ELSE {q.cell('cells', 10)} END"
    return f"""
WITH g AS (SELECT file, {q.csv_cells('line')} AS cells FROM report_lines WHERE starts_with(file, 'grades/')),
s AS (SELECT *, {q.to_long(q.cell('cells', 4))} AS id, string_split_regex({q.strip(score)}, '\\s+') AS parts FROM g)
SELECT {q.entry_id('file')} AS entryID, '{week}' AS week, CAST(NULL AS DATE) AS date, id,
       {q.cell('cells', 1)} AS name, CAST(NULL AS BIGINT) AS yog, {q.cell('cells', 5)} AS course,
       CAST(NULL AS VARCHAR) AS teacher, {q.to_double('parts[1]')} AS gradePercent, parts[2] AS letterGrade,
       '{sy}' AS sy
FROM s WHERE id IS NOT NULL"""


GRADES_LOAD_SQL = _grades_sql()


def grades_first_run_shift(spark: SparkSession, tables_dir: str, src: int = 9, dst: int = 8) -> DataFrame:
    """Move each gradebook's score cell one place left over its first run of filled lines.

    The run ends at the file's first line whose cell ``src`` is empty; later lines
    are unchanged. Cells are padded to at least 11.
    """
    grid = report_grid(read_table(spark, tables_dir, "report_lines"), "grades/")
    return shift_first_run(grid, src, dst, pad_to=11)


GRADES_FIRST_RUN_SHIFT_SQL = f"""
WITH g AS (
  SELECT file, line_no AS row_no, {q.csv_cells('line')} AS c0 FROM report_lines WHERE starts_with(file, 'grades/')
), p AS (
  SELECT file, row_no, CASE WHEN len(c0) < 11 THEN list_concat(c0, list_transform(range(11 - len(c0)), lambda z: ''))
                            ELSE c0 END AS cells FROM g
), s AS (SELECT file, min(row_no) AS stop FROM p WHERE cells[10] = '' GROUP BY file)
SELECT p.file, p.row_no,
       CASE WHEN s.stop IS NULL OR p.row_no < s.stop
            THEN list_transform(cells, lambda x, i: CASE WHEN i = 9 THEN cells[10] WHEN i = 10 THEN '' ELSE x END)
            ELSE cells END AS cells
FROM p LEFT JOIN s USING (file)"""


# ---------------------------------------------------------------- assignments

ASSIGNMENT_FIELDS = ["teacher", "class", "period", "assignment"]
ASSIGNMENT_COUNTS = ["num_A", "num_B", "num_C", "num_D", "num_F", "num_blank", "special_codes", "num_grades"]


def typed_assignments(grid: DataFrame, term: str = "-") -> DataFrame:
    """Assignment report lines to the assignments table's columns.

    Each line's values are scattered among blank cells; compacting them leaves
    the twelve values in order. Empty lines and ``Totals`` lines are dropped; a line
    with more or fewer values, or a count that is not an integer, fails the load.
    """
    values = compact_left(F.col("cells"))
    rows = grid.withColumn("_v", values).where((F.size("_v") > 0) & drop_total_rows(F.get(F.col("_v"), 0)))
    expected = len(ASSIGNMENT_FIELDS) + len(ASSIGNMENT_COUNTS)
    wrong = F.concat(F.lit(f"assignment line without exactly {expected} values in "), F.col("file"))
    v = F.when(F.size("_v") == expected, F.col("_v")).otherwise(F.raise_error(wrong).cast("array<string>"))
    rows = rows.withColumn("_v", v)
    v = F.col("_v")
    text = [F.get(v, i).alias(n) for i, n in enumerate(ASSIGNMENT_FIELDS)]
    text[2] = recode_period(F.get(v, 2)).alias("period")
    counts = [to_long_strict(F.get(v, 4 + i), n).alias(n) for i, n in enumerate(ASSIGNMENT_COUNTS)]
    return rows.select(entry_id(F.col("file")).alias("entryID"), F.lit(term).alias("term"), *text, *counts)


def assignments_load(spark: SparkSession, tables_dir: str, term: str = "-", run_date: str | None = None,
                     run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Append one typed row per assignment from grade-distribution reports; returns the table."""
    lines = files_dated(read_table(spark, tables_dir, "report_lines"), "file", run_date)
    grid = report_grid(lines, "assignments/", first_line=3)
    run = LoadRun(spark, "assignments", run_root, database)
    target = run.table("assignments", schemas.ASSIGNMENTS)
    run.load(typed_assignments(grid, term), target, "append", archive_name="assignments")
    return run.read(target, schemas.ASSIGNMENTS)


def _assignments_sql(term: str = "-") -> str:
    counts = ", ".join(f"CAST(v[{5 + i}] AS BIGINT) AS {n}" for i, n in enumerate(ASSIGNMENT_COUNTS))
    period = ("CASE WHEN v[3] IN ('01','02','03','04','05','06','07','08') THEN v[3] || '(Reg)' "
              "WHEN v[3] = 'Lu' THEN 'Lunch/Adv(Reg)' WHEN v[3] = 'Ad' THEN 'Adv/Lunch(Reg)' ELSE v[3] END")
    return f"""
WITH g AS (
  SELECT file, list_filter({q.trimmed_cells('line')}, lambda x: x <> '') AS v FROM report_lines
  WHERE starts_with(file, 'assignments/') AND line_no >= 3
)
SELECT {q.entry_id('file')} AS entryID, '{term}' AS term, v[1] AS teacher, v[2] AS class, {period} AS period,
       v[4] AS assignment, {counts}
FROM g WHERE len(v) > 0 AND lower(v[1]) NOT LIKE '%totals%'"""


ASSIGNMENTS_LOAD_SQL = _assignments_sql()


def assignment_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell positions of each assignment report that are empty in every data line.

    Positions holding a value somewhere are collected as distinct (file,
    position) pairs, deduplicated map-side, and removed from each file's
    positions below its width.
    """
    grid = report_grid(read_table(spark, tables_dir, "report_lines"), "assignments/", first_line=3)
    filled = (grid.select("file", F.posexplode("cells").alias("position", "value"))
              .where(~is_blank(F.col("value"))).select("file", "position").distinct())
    widths = grid.groupBy("file").agg(F.max(F.size("cells")).alias("width"))
    every = widths.select("file", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    return every.join(filled, ["file", "position"], "left_anti").select(
        "file", F.col("position").cast("bigint").alias("position"))


ASSIGNMENT_EMPTY_COLUMNS_SQL = f"""
WITH g AS (
  SELECT file, {q.csv_cells('line')} AS cells FROM report_lines
  WHERE starts_with(file, 'assignments/') AND line_no >= 3
), w AS (SELECT file, max(len(cells)) AS width FROM g GROUP BY file),
p AS (SELECT file, unnest(range(width)) AS position FROM w),
f AS (SELECT DISTINCT file, pos - 1 AS position FROM (
        SELECT file, unnest(cells) AS value, generate_subscripts(cells, 1) AS pos FROM g)
      WHERE {q.strip('value')} <> '')
SELECT file, CAST(position AS BIGINT) AS position FROM p ANTI JOIN f USING (file, position)"""
