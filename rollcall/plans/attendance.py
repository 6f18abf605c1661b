"""Class and half-day attendance: typed loads with date-range reloads, and date analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.dates import entry_id, file_date, file_date_digits, normalize_hms, parse_mdy, \
    parse_mdy_or_iso, school_year, semester
from rollcall.functions.numbers import to_double
from rollcall.functions.text import graduation_year, parse_flag, recode_period
from rollcall.operators.lookups import lookup_override
from rollcall.plans import sqlparts as q
from rollcall.sinks.runs import LoadRun
from rollcall.sources.tables import dealt_by, distinct_rows, files_dated, read_table

EXPORT_KEY = ["export_file", "row_no"]


# ---------------------------------------------------------------- class attendance

def typed_class_attendance(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Class attendance export rows to the attendance table's columns (plus ``keep``)."""
    dated = raw.withColumn("_date", parse_mdy_or_iso(F.col("att_date")))
    d = F.col("_date")
    return dated.select(
        entry_id(F.col("export_file")).alias("entryID"),
        F.col("student_name").alias("name"),
        F.col("student_id").cast("bigint").alias("id"),
        d.alias("date"),
        F.col("code"),
        F.col("class_desc").alias("course"),
        F.col("class_code").alias("class"),
        F.col("period"),
        school_year(d).alias("sy"),
        semester(d).alias("semester"),
        *keep,
    )


# Export columns the attendance table is built from.
ATTENDANCE_COLUMNS = ["export_file", "row_no", "student_name", "student_id", "att_date", "code", "class_desc",
                      "class_code", "period"]


def class_attendance_rows(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                          cols: list[str] | None = None) -> DataFrame:
    """The class attendance export, one row per (file, row); only files dated ``run_date`` if given.

    Copies of a row are identical, so deduplicating just the needed ``cols``
    (the file and row always included) is the same and reads fewer columns.
    """
    raw = files_dated(read_table(spark, tables_dir, "class_attendance"), "export_file", run_date)
    cols = ATTENDANCE_COLUMNS if cols is None else cols
    return distinct_rows(dealt_by(raw.select(*dict.fromkeys([*EXPORT_KEY, *cols])), *EXPORT_KEY), EXPORT_KEY)


def class_attendance_load(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                          run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Load every class attendance export as one batch into an empty attendance table.

    Stored rows dated within the batch's range are replaced; the cleaned batch is
    archived. Returns the table after the load. ``run_date`` limits the batch to
    files dated that day.
    """
    batch = typed_class_attendance(class_attendance_rows(spark, tables_dir, run_date), keep=("export_file",))
    run = LoadRun(spark, "class_attendance", run_root, database)
    target = run.table("attendance", schemas.CLASS_ATTENDANCE, reload_by="date")
    run.load(batch, target, "reload", date_col="date", file_col="export_file", archive_name="attendance")
    return run.read(target, schemas.CLASS_ATTENDANCE)


def _typed_class_attendance_sql(source: str, extra: str = "") -> str:
    d = q.mdy_or_iso("att_date")
    return f"""
SELECT {extra}{q.entry_id('export_file')} AS entryID, student_name AS name, CAST(student_id AS BIGINT) AS id,
       {d} AS date, code, class_desc AS course, class_code AS class, period,
       {q.school_year(d)} AS sy, {q.semester(d)} AS semester
FROM (SELECT DISTINCT * FROM {source})"""


CLASS_ATTENDANCE_LOAD_SQL = _typed_class_attendance_sql("class_attendance")


def date_range_reload(spark: SparkSession, tables_dir: str, cutoff: str | None = None,
                      run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Store the files dated before ``cutoff``, then reload the files dated ``cutoff``.

    ``cutoff`` (yyyyMMdd) defaults to the latest export date. Stored rows dated
    within the new batch's range are replaced, others survive. The history is
    loaded as a reload too, so running this again changes nothing.
    """
    if cutoff is None:
        files = read_table(spark, tables_dir, "class_attendance").select("export_file").distinct()
        cutoff = files.agg(F.max(file_date_digits(F.col("export_file")))).first()[0]
    earlier = class_attendance_rows(spark, tables_dir).where(file_date_digits(F.col("export_file")) < F.lit(cutoff))
    latest = class_attendance_rows(spark, tables_dir, run_date=cutoff)
    run = LoadRun(spark, "date_range_reload", run_root, database)
    target = run.table("attendance", schemas.CLASS_ATTENDANCE, reload_by="date")
    for rows, name in ((earlier, None), (latest, "attendance")):
        run.load(typed_class_attendance(rows, keep=("export_file",)), target, "reload", date_col="date",
                 file_col="export_file", archive_name=name)
    return run.read(target, schemas.CLASS_ATTENDANCE)


DATE_RANGE_RELOAD_SQL = f"""
WITH rows AS (
  SELECT {q.file_digits('export_file')} AS fd, * FROM (SELECT DISTINCT * FROM class_attendance)
), cut AS (SELECT max(fd) AS c FROM rows),
stored AS ({_typed_class_attendance_sql('(SELECT * EXCLUDE (fd) FROM rows WHERE fd < (SELECT c FROM cut))')}),
batch AS ({_typed_class_attendance_sql('(SELECT * EXCLUDE (fd) FROM rows WHERE fd = (SELECT c FROM cut))')}),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM batch)
SELECT * FROM stored WHERE date IS NULL OR (SELECT lo FROM b) IS NULL
   OR date < (SELECT lo FROM b) OR date > (SELECT hi FROM b)
UNION ALL SELECT * FROM batch"""


def attendance_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attendance row's date text, its parsed date and whether the text is a valid date."""
    rows = class_attendance_rows(spark, tables_dir, cols=["att_date"])
    d = parse_mdy(F.col("att_date"))
    return rows.select("export_file", "row_no", "att_date", d.alias("date"),
                       F.when(F.col("att_date").isNotNull(), d.isNotNull()).alias("valid"))


ATTENDANCE_DATE_PARSE_SQL = f"""
SELECT export_file, row_no, att_date, {q.mdy('att_date')} AS date,
       CASE WHEN att_date IS NOT NULL THEN {q.mdy('att_date')} IS NOT NULL END AS valid
FROM (SELECT DISTINCT export_file, row_no, att_date FROM class_attendance)"""


def school_year_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School year and semester labels of every distinct valid attendance date."""
    dates = (read_table(spark, tables_dir, "class_attendance")
             .select(parse_mdy(F.col("att_date")).alias("date")).where(F.col("date").isNotNull()).distinct())
    return dates.select("date", school_year(F.col("date")).alias("sy"), semester(F.col("date")).alias("semester"))


SCHOOL_YEAR_LABELS_SQL = f"""
SELECT date, {q.school_year('date')} AS sy, {q.semester('date')} AS semester
FROM (SELECT DISTINCT {q.mdy('att_date')} AS date FROM class_attendance) WHERE date IS NOT NULL"""


def file_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attendance export file: earliest and latest valid date and the number of rows."""
    rows = read_table(spark, tables_dir, "class_attendance").select(
        "export_file", "row_no", parse_mdy(F.col("att_date")).alias("date"))
    return rows.groupBy("export_file").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.countDistinct("row_no").alias("rows"))


FILE_DATE_BOUNDS_SQL = f"""
SELECT export_file, min({q.mdy('att_date')}) AS min_date, max({q.mdy('att_date')}) AS max_date,
       count(DISTINCT row_no) AS rows
FROM class_attendance GROUP BY export_file"""


def late_attendance_rows(spark: SparkSession, tables_dir: str, late_after_days: int = 6) -> DataFrame:
    """Per export file: rows recording a date more than a week before the file's date."""
    rows = class_attendance_rows(spark, tables_dir, cols=["att_date"]).select(
        "export_file", "row_no", file_date(F.col("export_file")).alias("file_date"),
        parse_mdy(F.col("att_date")).alias("date"))
    late = F.col("date").isNotNull() & (F.col("date") < F.date_sub(F.col("file_date"), late_after_days))
    return rows.groupBy("export_file").agg(
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.min(F.when(late, F.col("date"))).alias("earliest_late"))


LATE_ATTENDANCE_ROWS_SQL = f"""
WITH r AS (
  SELECT export_file, row_no, {q.file_date('export_file')} AS file_date, {q.mdy('att_date')} AS date
  FROM (SELECT DISTINCT export_file, row_no, att_date FROM class_attendance)
), f AS (SELECT *, date IS NOT NULL AND date < file_date - INTERVAL 6 DAY AS late FROM r)
SELECT export_file, any_value(file_date) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE late) AS late_rows, CAST(min(date) FILTER (WHERE late) AS DATE) AS earliest_late
FROM f GROUP BY export_file"""


def period_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-schedule label of every distinct period code in class attendance."""
    periods = read_table(spark, tables_dir, "class_attendance").select("period").distinct()
    return periods.select("period", recode_period(F.col("period")).alias("label"))


PERIOD_RECODE_SQL = """
SELECT period, CASE WHEN period IN ('01','02','03','04','05','06','07','08') THEN period || '(Reg)'
                    WHEN period = 'Lu' THEN 'Lunch/Adv(Reg)' WHEN period = 'Ad' THEN 'Adv/Lunch(Reg)'
                    ELSE period END AS label
FROM (SELECT DISTINCT period FROM class_attendance)"""


def attendance_roster_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows with the id replaced by every roster id whose name matches exactly."""
    rows = class_attendance_rows(spark, tables_dir, cols=["student_name", "student_id"]).select(
        "export_file", "row_no", "student_name", F.col("student_id").alias("id"))
    roster = read_table(spark, tables_dir, "student_exports").select(
        F.col("name").alias("student_name"), F.col("student_id").alias("id"))
    return lookup_override(rows, roster, "student_name", "id").select("export_file", "row_no", "student_name", "id")


ATTENDANCE_ROSTER_OVERRIDE_SQL = """
SELECT a.export_file, a.row_no, a.student_name, r.student_id AS id
FROM (SELECT DISTINCT export_file, row_no, student_name FROM class_attendance) a
LEFT JOIN student_exports r ON a.student_name = r.name"""


# ---------------------------------------------------------------- half-day marks

def typed_half_day(raw: DataFrame, week: str = "W01", senior_year: int = 2026,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Half-day export rows to the half-day table's columns (plus ``keep``)."""
    return raw.select(
        entry_id(F.col("export_file")).alias("entryID"),
        F.lit(week).alias("week"),
        parse_mdy(F.col("mark_date")).alias("date"),
        F.col("student_name").alias("name"),
        F.col("student_id").cast("bigint").alias("id"),
        graduation_year(F.col("grade_level"), senior_year).alias("yog"),
        F.col("code"),
        parse_flag(F.col("excused")).alias("excused"),
        to_double(F.col("pct_absent")).alias("percentAbs"),
        *keep,
    )


def half_day_attendance_load(spark: SparkSession, tables_dir: str, week: str = "W01", senior_year: int = 2026,
                             run_date: str | None = None, run_root: str | None = None,
        database: str | None = None) -> DataFrame:
    """Load the half-day exports (of ``run_date`` if given) as one batch with a date-range reload."""
    raw = files_dated(read_table(spark, tables_dir, "half_day_marks"), "export_file", run_date)
    batch = typed_half_day(raw, week, senior_year, keep=("export_file",))
    run = LoadRun(spark, "half_day", run_root, database)
    target = run.table("half_day", schemas.HALF_DAY, reload_by="date")
    run.load(batch, target, "reload", date_col="date", file_col="export_file", archive_name="half_day")
    return run.read(target, schemas.HALF_DAY)


def _typed_half_day_sql(source: str, week: str = "W01", senior_year: int = 2026, extra: str = "") -> str:
    flag = f"upper({q.strip('excused')})"
    return f"""
SELECT {extra}{q.entry_id('export_file')} AS entryID, '{week}' AS week, {q.mdy('mark_date')} AS date,
       student_name AS name, CAST(student_id AS BIGINT) AS id,
       {q.graduation_year('grade_level', senior_year)} AS yog, code,
       CASE WHEN {flag} IN ('Y','YES','T','TRUE','1') THEN true
            WHEN {flag} IN ('N','NO','F','FALSE','0') THEN false END AS excused,
       {q.to_double('pct_absent')} AS percentAbs
FROM {source}"""


HALF_DAY_ATTENDANCE_LOAD_SQL = _typed_half_day_sql("half_day_marks")


def mark_time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-day mark times zero-padded to ``HH:mm:ss`` text."""
    marks = read_table(spark, tables_dir, "half_day_marks").select("export_file", "row_no", "mark_time")
    return marks.withColumn("time", normalize_hms(F.col("mark_time")))


_HMS = "^([0-9]+):([0-9]+):([0-9]+)$"


def _pad_sql(i: int) -> str:
    p = f"regexp_extract({q.strip('mark_time')}, '{_HMS}', {i})"
    return f"(CASE WHEN length({p}) < 2 THEN '0' || {p} ELSE {p} END)"


MARK_TIME_NORMALIZE_SQL = f"""
SELECT export_file, row_no, mark_time,
       CASE WHEN regexp_matches({q.strip('mark_time')}, '{_HMS}')
            THEN {_pad_sql(1)} || ':' || {_pad_sql(2)} || ':' || {_pad_sql(3)} END AS time
FROM half_day_marks"""


def graduation_year_from_grade(spark: SparkSession, tables_dir: str, senior_year: int = 2026) -> DataFrame:
    """Year of graduation of every distinct grade-level text for the given senior class year."""
    grades = read_table(spark, tables_dir, "half_day_marks").select("grade_level").distinct()
    return grades.select("grade_level", graduation_year(F.col("grade_level"), senior_year).alias("yog"))


GRADUATION_YEAR_FROM_GRADE_SQL = f"""
SELECT grade_level, {q.graduation_year('grade_level', 2026)} AS yog
FROM (SELECT DISTINCT grade_level FROM half_day_marks)"""
