"""Account balances: statement exports, printed letters and accounting-notation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import entry_id
from rollcall.functions.numbers import parse_accounting, parse_percent, to_double, to_long
from rollcall.functions.text import extract_amount, strip, text_after_prefix
from rollcall.operators.reshape import append_summary_rows
from rollcall.operators.windows import DEFAULT_CHUNK_ROWS, carry_forward, first_after, next_row_value
from rollcall.plans import sqlparts as q
from rollcall.sinks.runs import LoadRun
from rollcall.sinks.tables import exported
from rollcall.sources.grid import cell, clean_line, report_grid
from rollcall.sources.tables import read_table

STATEMENT_START = "This is a"


def typed_account_balances(grid: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Statement lines with the id carried down from the nearest filled id cell above.

    A statement with no id above it fails the job, naming its file and line.
    """
    cells = F.col("cells")
    id_text = strip(cell(cells, 3))
    marked = carry_forward(grid, ["file"], "row_no", {"_id": F.when(id_text != "", id_text)}, chunk_rows)
    statements = marked.where(cell(cells, 1).startswith(STATEMENT_START))
    missing = F.raise_error(F.concat(F.lit("statement before any id: "), F.col("file"),
                                     F.lit(" line "), F.col("row_no").cast("string")))
    return statements.select(
        entry_id(F.col("file")).alias("entryID"),
        F.when(F.col("_id").isNull(), missing).otherwise(to_long(F.col("_id"))).cast("bigint").alias("id"),
        extract_amount(cell(cells, 1)).alias("balance"),
    )


def account_balances_load(spark: SparkSession, tables_dir: str, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Refill the balances table from statement exports whose id and amount sit on different lines."""
    grid = report_grid(read_table(spark, tables_dir, "report_lines"), "balances/", first_line=2)
    run = LoadRun(spark, "account_balances", run_root, database)
    target = run.table("balances", schemas.ACCOUNT_BALANCES)
    run.load(typed_account_balances(grid), target, "refill", archive_name="balances")
    return run.read(target, schemas.ACCOUNT_BALANCES)


ACCOUNT_BALANCES_LOAD_SQL = f"""
WITH g AS (
  SELECT file, line_no AS row_no, {q.csv_cells('line')} AS cells FROM report_lines
  WHERE starts_with(file, 'balances/') AND line_no >= 2
), m AS (
  SELECT *, {q.strip(q.cell('cells', 3))} AS idt,
         max(CASE WHEN {q.strip(q.cell('cells', 3))} <> '' THEN row_no END)
           OVER (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idrow
  FROM g
), a AS (SELECT file, row_no AS idrow, idt FROM m WHERE idt <> '')
SELECT {q.entry_id('m.file')} AS entryID, {q.to_long('a.idt')} AS id,
       TRY_CAST(replace(NULLIF(regexp_extract({q.cell('cells', 1)}, '\\$ ([0-9,]+\\.[0-9]{{2}})', 1), ''), ',', '') AS DOUBLE) AS balance
FROM m LEFT JOIN a ON m.file = a.file AND m.idrow = a.idrow
WHERE starts_with({q.cell('cells', 1)}, '{STATEMENT_START}')"""


# Exact texts of the printed letters: the addressee label and the start of the
# balance sentence (two spaces after the full stop and two at the end).
LABEL_TEXT = "To the parent/guardian of:"
BALANCE_TEXT = "This is a current statement of your account.  The total amount due is  "


def statement_balances(spark: SparkSession, tables_dir: str, export_path: str | None = None,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pair each addressee with the first amount due after their label, from printed letters.

    The name sits in cell 2 of the line after the label, found by joining on the
    next line number. The pairs are also written as CSV with a header, to
    ``export_path`` or a new run folder.
    """
    grid = report_grid(read_table(spark, tables_dir, "report_lines"), "statements/")
    c1 = cell(F.col("cells"), 1)
    balance = text_after_prefix(c1, BALANCE_TEXT)
    pairs = first_after(grid, ["file"], "row_no", c1.contains(LABEL_TEXT), F.when(balance != "", balance),
                        chunk_rows)
    labels = pairs.select("file", F.col("opener_row").alias("row_no"), F.col("value").alias("BALANCE"))
    out = next_row_value(labels, grid, ["file"], "row_no", cell(F.col("cells"), 2), "NAME").select("NAME", "BALANCE")
    return exported(out, "statement_balances", export_path)


STATEMENT_BALANCES_SQL = f"""
WITH g AS (
  SELECT file, line_no AS row_no, {q.csv_cells('line')} AS cells FROM report_lines WHERE starts_with(file, 'statements/')
), m AS (
  SELECT *, contains({q.cell('cells', 1)}, '{LABEL_TEXT}') AS is_label,
         CASE WHEN starts_with({q.cell('cells', 1)}, '{BALANCE_TEXT}')
              THEN {q.strip(f"substr({q.cell('cells', 1)}, {len(BALANCE_TEXT) + 1})")} END AS bal
  FROM g
), w AS (
  SELECT *, max(CASE WHEN is_label THEN row_no END)
              OVER (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lab
  FROM m
), p AS (
  SELECT file, lab, arg_min(bal, row_no) AS bal FROM w
  WHERE NOT is_label AND lab IS NOT NULL AND bal IS NOT NULL AND bal <> '' GROUP BY file, lab
)
SELECT {q.cell('n.cells', 2)} AS NAME, p.bal AS BALANCE
FROM p LEFT JOIN g n ON n.file = p.file AND n.row_no = p.lab + 1"""


def signed_balances_load(spark: SparkSession, tables_dir: str, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Append balances written in accounting notation (parentheses are negative)."""
    lines = read_table(spark, tables_dir, "report_lines")
    lines = lines.where(F.col("file").startswith("signed-balances/") & (F.col("line_no") >= 2)
                        & (clean_line(F.col("line")) != ""))
    grid = report_grid(lines)
    cells = F.col("cells")
    batch = grid.select(cell(cells, 0).alias("name"), to_long(cell(cells, 1)).alias("id"),
                        to_long(cell(cells, 2)).alias("yog"), parse_accounting(cell(cells, 3)).alias("balance"))
    run = LoadRun(spark, "signed_balances", run_root, database)
    target = run.table("signed_balances", schemas.SIGNED_BALANCES)
    run.load(batch, target, "append")
    return run.read(target, schemas.SIGNED_BALANCES)


def _accounting_sql(x: str) -> str:
    s = q.strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^\\(.*\\)$') THEN -{q.to_double(f'regexp_extract({s}, {chr(39)}^\\((.*)\\)${chr(39)}, 1)')} "
            f"ELSE {q.to_double(s)} END)")


SIGNED_BALANCES_LOAD_SQL = f"""
WITH g AS (
  SELECT {q.csv_cells('line')} AS cells FROM report_lines
  WHERE starts_with(file, 'signed-balances/') AND line_no >= 2
    AND regexp_replace(regexp_replace(line, '^\ufeff', ''), '\\r$', '') <> ''
)
SELECT {q.cell('cells', 0)} AS name, {q.to_long(q.cell('cells', 1))} AS id, {q.to_long(q.cell('cells', 2))} AS yog,
       {_accounting_sql(q.cell('cells', 3))} AS balance
FROM g"""


# ---------------------------------------------------------------- data quality

SUMMARY_MEASURES = ["totalErrors", "totalPercentErrors", "dataQualityGrade"]


def data_quality_load(spark: SparkSession, tables_dir: str, week: str = "W01", errors: int = 0,
                      percent: float = 0.0, grade: str = "N/A", run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Append scorecards with typed weights and percents, plus three supplied summary rows per file."""
    grid = report_grid(read_table(spark, tables_dir, "report_lines"), "data-quality/", first_line=2)
    cells = F.col("cells")
    rows = grid.select(
        "file",
        cell(cells, 0).alias("qualityArea"), cell(cells, 1).alias("measure"),
        to_double(cell(cells, 2)).alias("weight"), to_long(cell(cells, 3)).alias("errorCount"),
        parse_percent(cell(cells, 4)).alias("percentError"), cell(cells, 5).alias("grade"),
        F.lit(week).alias("week"))
    files = read_table(spark, tables_dir, "report_lines").where(
        F.col("file").startswith("data-quality/")).select("file").distinct()
    supplied = F.array(*[F.struct(F.lit(m).alias("measure"),
                                  F.lit(errors if i < 2 else None).cast("bigint").alias("errorCount"),
                                  F.lit(float(percent) if i < 2 else None).cast("double").alias("percentError"))
                         for i, m in enumerate(SUMMARY_MEASURES)])
    summary = files.select("file", F.inline(supplied)).select(
        "file", F.lit("total").alias("qualityArea"), "measure", F.lit(None).cast("double").alias("weight"),
        "errorCount", "percentError", F.lit(grade).alias("grade"), F.lit(week).alias("week"))
    batch = append_summary_rows(rows, summary).drop("file")
    run = LoadRun(spark, "data_quality", run_root, database)
    target = run.table("data_quality", schemas.DATA_QUALITY)
    run.load(batch, target, "append")
    return run.read(target, schemas.DATA_QUALITY)


DATA_QUALITY_LOAD_SQL = f"""
WITH g AS (
  SELECT file, {q.csv_cells('line')} AS cells FROM report_lines WHERE starts_with(file, 'data-quality/') AND line_no >= 2
), f AS (SELECT DISTINCT file FROM report_lines WHERE starts_with(file, 'data-quality/'))
SELECT {q.cell('cells', 0)} AS qualityArea, {q.cell('cells', 1)} AS measure, {q.to_double(q.cell('cells', 2))} AS weight,
       {q.to_long(q.cell('cells', 3))} AS errorCount,
       {q.to_double(f"regexp_replace({q.strip(q.cell('cells', 4))}, '%+$', '')")} AS percentError,
       {q.cell('cells', 5)} AS grade, 'W01' AS week
FROM g
UNION ALL
SELECT 'total', m.measure, CAST(NULL AS DOUBLE), m.e, m.p, 'N/A', 'W01'
FROM f CROSS JOIN (VALUES ('totalErrors', 0, 0.0), ('totalPercentErrors', 0, 0.0),
                          ('dataQualityGrade', NULL, NULL)) m(measure, e, p)"""
