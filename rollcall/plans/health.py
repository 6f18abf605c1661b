"""Health compliance notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import entry_id
from rollcall.functions.text import number_after_first, text_after_first
from rollcall.operators.lookups import enrich_by_id
from rollcall.plans import sqlparts as q
from rollcall.sinks.runs import LoadRun
from rollcall.sources.tables import read_table

# Fixed sentence parts of a compliance note: "Student # <id> is not compliant for <reason>".
ID_MARKER = "Student # "
REASON_MARKER = "compliant for "


def typed_medical(raw: DataFrame) -> DataFrame:
    """Student id and missing requirement extracted from each note (case-sensitive)."""
    return raw.select(
        entry_id(F.col("export_file")).alias("entryID"),
        number_after_first(F.col("notes"), ID_MARKER).alias("id"),
        F.lit(None).cast("string").alias("name"),
        text_after_first(F.col("notes"), REASON_MARKER).alias("reason"))


def medical_compliance_load(spark: SparkSession, tables_dir: str, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Refill the medical compliance table from health notes."""
    batch = typed_medical(read_table(spark, tables_dir, "medical_notes"))
    run = LoadRun(spark, "medical", run_root, database)
    target = run.table("medical", schemas.MEDICAL)
    run.load(batch, target, "refill", archive_name="medical")
    return run.read(target, schemas.MEDICAL)


def _after_sql(x: str, marker: str) -> str:
    return f"(CASE WHEN strpos({x}, '{marker}') > 0 THEN substr({x}, strpos({x}, '{marker}') + {len(marker)}) END)"


_ID_SQL = f"TRY_CAST(NULLIF(regexp_extract({_after_sql('notes', ID_MARKER)}, '^([0-9]+)', 1), '') AS BIGINT)"

MEDICAL_COMPLIANCE_LOAD_SQL = f"""
SELECT {q.entry_id('export_file')} AS entryID, {_ID_SQL} AS id, CAST(NULL AS VARCHAR) AS name,
       {_after_sql('notes', REASON_MARKER)} AS reason
FROM medical_notes"""


def medical_compliance_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance rows with every roster name recorded for the student id."""
    notes = typed_medical(read_table(spark, tables_dir, "medical_notes")).drop("name")
    roster = read_table(spark, tables_dir, "student_exports").select(F.col("student_id").alias("id"), "name")
    return enrich_by_id(notes, roster, "id", ["name"]).select("entryID", "id", "name", "reason")


MEDICAL_COMPLIANCE_NAMED_SQL = f"""
SELECT m.entryID, m.id, p.name, m.reason FROM (
  SELECT {q.entry_id('export_file')} AS entryID, {_ID_SQL} AS id, {_after_sql('notes', REASON_MARKER)} AS reason
  FROM medical_notes) m
LEFT JOIN (SELECT DISTINCT student_id, name FROM student_exports WHERE student_id IS NOT NULL) p ON p.student_id = m.id"""
