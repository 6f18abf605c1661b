"""Tables for date-range reloads that change from one state to the next in a single step.

Such a table is a view over stored loads. A reload writes its rows into a folder of its own, beside
those of earlier loads, and then a small list that says which load each day belongs to. Nothing of this shows
until the view is replaced by one that reads the new list. A reload that is broken off before
leaves the table as it was, and the next one takes over its folders.

* ``reload_date_range``: the batch replaces all stored days between its first and its last date.
* ``reload_files``: every file of the batch does that for its own dates, as if files were applied in the order of their
  names. A list of date ranges that don't overlap keeps the last file of each, so the outcome depends
  neither on the order in which files arrive nor on how they share batches.

Rows without a date give way only to a new version of their own file. Every row keeps the name
of its file in ``export_file``. What the lists hold, and what passes through the driver program, is bounded by the calendar.
"""

from __future__ import annotations

import bisect
import datetime as _dt
import heapq
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.operators.project import conform

FILE = StructField("export_file", StringType(), True)
DAYS = "day date, load_no int, file string"
SPANS = "first int, last int, file string"


class State(NamedTuple):
    """What the current view reads: folder, number of the last load, date column."""

    root: str
    load_no: int
    date_col: str


class Span(NamedTuple):
    """Days, as ordinal numbers, that belong to a file."""

    first: int
    last: int
    file: str


def _define(spark: SparkSession, table: str, columns: list[str], state: State) -> None:
    """Make ``table`` show the given state; this is the one step that readers notice."""
    root, load_no, date = state
    kept = ", ".join(f"r.`{c}`" for c in columns)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('reload.root' = '{root}', 'reload.load_no' = '{load_no}', 'reload.date' = '{date}') AS
        SELECT {kept} FROM parquet.`{root}/loads` r JOIN parquet.`{root}/days/{load_no}` d
          ON r.load_no = d.load_no AND r.`{date}` = d.day AND (d.file IS NULL OR d.file = r.export_file)
        UNION ALL
        SELECT {kept} FROM parquet.`{root}/loads` r
          JOIN (SELECT export_file, max(load_no) AS load_no FROM parquet.`{root}/files` WHERE load_no <= {load_no} GROUP BY export_file) f
          ON r.load_no = f.load_no AND r.export_file = f.export_file WHERE r.`{date}` IS NULL""")


def current_state(spark: SparkSession, table: str) -> State:
    known = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return State(known["reload.root"], int(known["reload.load_no"]), known["reload.date"])


def _save(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(path)


def create_reload_table(spark: SparkSession, table: str, schema: StructType, date_col: str) -> None:
    """Create a table for date-range reloads, with ``export_file`` added, unless it exists."""
    if spark.catalog.tableExists(table):
        return
    database, name = table.split(".") if "." in table else (spark.catalog.currentDatabase(), table)
    state = State(f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}_reloads", 0, date_col)
    stored = StructType([*schema.fields, FILE])
    _save(spark.createDataFrame([], stored), f"{state.root}/loads/load_no=0")
    _save(spark.createDataFrame([], StructType([FILE])), f"{state.root}/files/load_no=0")
    _save(spark.createDataFrame([], DAYS), f"{state.root}/days/0")
    _save(spark.createDataFrame([], SPANS), f"{state.root}/spans/0")
    _define(spark, table, stored.fieldNames(), state)


def latest_files(spans: list[Span]) -> list[Span]:
    """Overlapping spans as spans that don't overlap, each with the last of its files by name."""
    spans = sorted(spans)
    borders = sorted({s.first for s in spans} | {s.last + 1 for s in spans})
    rank = {f: -i for i, f in enumerate(sorted({s.file for s in spans}))}
    found, open_spans, at = [], [], 0
    for first, after in zip(borders, borders[1:]):
        while at < len(spans) and spans[at].first <= first:
            heapq.heappush(open_spans, (rank[spans[at].file], spans[at].last, spans[at].file))
            at += 1
        while open_spans and open_spans[0][1] < first:
            heapq.heappop(open_spans)
        if open_spans:
            file = open_spans[0][2]
            if found and found[-1].file == file and found[-1].last == first - 1:
                found[-1] = found[-1]._replace(last=after - 1)
            else:
                found.append(Span(first, after - 1, file))
    return found


def _reload(rows: DataFrame, table: str, date_col: str, file_col: str, decide: Callable) -> tuple[DataFrame, int]:
    """Store ``rows`` beside earlier loads and switch the table to the days and spans that ``decide`` returns.

    Returns the stored rows and their number, which is counted while they are written.
    """
    spark = rows.sparkSession
    state = current_state(spark, table)
    load_no, columns = state.load_no + 1, spark.table(table).schema
    path = f"{state.root}/loads/load_no={load_no}"
    seen = Observation()
    named = rows.withColumn(FILE.name, F.coalesce(F.col(file_col), F.lit("")))
    counted = conform(named, columns).observe(seen, F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    # Sorted files let readers skip the dates that they don't ask for.
    counted.sortWithinPartitions(date_col).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(columns).parquet(path)
    if not seen.get["rows"]:
        return stored, 0
    before = {r["day"]: (r["load_no"], r["file"]) for r in spark.read.parquet(f"{state.root}/days/{state.load_no}").collect()}
    spans = [Span(*r) for r in spark.read.parquet(f"{state.root}/spans/{state.load_no}").collect()]
    days, spans = decide(stored, load_no, before, spans, seen.get["first"], seen.get["last"])
    _save(spark.createDataFrame([(d, *v) for d, v in sorted(days.items())], DAYS), f"{state.root}/days/{load_no}")
    _save(spark.createDataFrame(spans, SPANS), f"{state.root}/spans/{load_no}")
    stored.select(FILE.name).distinct().write.mode("overwrite").parquet(f"{state.root}/files/load_no={load_no}")
    _define(spark, table, columns.fieldNames(), state._replace(load_no=load_no))
    return stored, seen.get["rows"]


def reload_date_range(rows: DataFrame, table: str, date_col: str, file_col: str) -> tuple[DataFrame, int]:
    """Replace stored rows dated within the batch's first and last date (inclusive) by the batch.

    ``table`` comes from ``create_reload_table``. Rows without a date are added; those of an earlier
    load of the same ``file_col`` value are replaced. Running the same reload twice gives the same table. Returns
    the batch as stored and its number of rows; an empty one changes nothing.
    """
    def decide(stored: DataFrame, load_no: int, days: dict, spans: list[Span], first: _dt.date | None, last: _dt.date | None):
        if first is None:
            return days, spans
        present = stored.where(F.col(date_col).isNotNull()).select(date_col).distinct().collect()
        a, b = first.toordinal(), last.toordinal()
        outside = [part for s in spans for part in (s._replace(last=min(s.last, a - 1)), s._replace(first=max(s.first, b + 1))) if part.first <= part.last]
        return {d: v for d, v in days.items() if not first <= d <= last} | {r[0]: (load_no, None) for r in present}, outside

    return _reload(rows, table, date_col, file_col, decide)


def reload_files(rows: DataFrame, table: str, date_col: str, file_col: str) -> tuple[DataFrame, int]:
    """Reload many files at once, each its own date range, as if applied in ascending ``file_col``.

    A day belongs to the last file, by ``file_col``, whose dates reach around it, whenever that file came.
    Only that file's rows show for the day. Returns the batch as stored and its number of rows; applying it again changes nothing.
    """
    def decide(stored: DataFrame, load_no: int, days: dict, spans: list[Span], first: _dt.date | None, last: _dt.date | None):
        dated = stored.where(F.col(date_col).isNotNull())
        # Of files with the same range only the last one can own a day.
        ranges = dated.groupBy(FILE.name).agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).groupBy("lo", "hi").agg(F.max(FILE.name).alias("file")).collect()
        new = {r["file"] for r in ranges}
        spans = latest_files(spans + [Span(r["lo"].toordinal(), r["hi"].toordinal(), r["file"]) for r in ranges])
        starts = [s.first for s in spans]

        def owner(day: _dt.date) -> str | None:
            at = bisect.bisect_right(starts, day.toordinal()) - 1
            return spans[at].file if at >= 0 and spans[at].last >= day.toordinal() else None

        kept = {d: v for d, v in days.items() if owner(d) not in new and owner(d) in (None, v[1])}
        found = {r[0]: r[1] for r in dated.groupBy(date_col).agg(F.max(FILE.name)).collect()}
        return kept | {d: (load_no, file) for d, file in found.items() if owner(d) == file}, spans

    return _reload(rows, table, date_col, file_col, decide)


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """Per file: the rows of its last load, ``rows_loaded``, and how many of them ``table`` still shows, ``rows_kept``."""
    state = current_state(spark, table)
    loads = spark.read.parquet(f"{state.root}/loads").where(F.col("load_no") <= state.load_no).groupBy(FILE.name, "load_no").agg(F.count(F.lit(1)).alias("n"))
    last = loads.groupBy(FILE.name).agg(F.max(F.struct("load_no", "n"))["n"].alias("rows_loaded"))
    kept = spark.table(table).groupBy(FILE.name).agg(F.count(F.lit(1)).alias("rows_kept"))
    return last.join(kept, FILE.name, "left").fillna(0, "rows_kept")
