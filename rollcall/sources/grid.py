"""Report grids: raw CSV lines to ordered, ragged lists of cells.

A printed report's meaning depends on line order and cell position, so these
exports are read as a grid ``(file, row_no, cells ARRAY<STRING>)`` rather than
as a table with a header. Splitting is a native regular expression over each
line; nothing is padded or cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip

# One cell after its leading comma: a double-quoted cell (doubled quotes inside,
# anything up to the next comma after the closing quote) or plain text. A comma
# is put in front of every line, so each match starts with one and an empty
# line still gives one empty cell.
CELL = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'
QUOTED = r'^"((?:[^"]++|"")*+)"(.*)$'
BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return (plain prefix and
    suffix checks, no regular expression)."""
    no_bom = F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing double quotes and undouble the quotes inside."""
    inner = F.regexp_replace(F.regexp_extract(cell, QUOTED, 1), '""', '"')
    return F.when(cell.rlike(QUOTED), F.concat(inner, F.regexp_extract(cell, QUOTED, 2))).otherwise(cell)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line at commas outside double quotes into an array of cells."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), clean_line(line)), F.lit(CELL), F.lit(1))
    return F.transform(raw, lambda c: F.when(c.startswith('"'), unquote(c)).otherwise(c))


def strip_cells(cells: Column) -> Column:
    """Trim white space from every cell."""
    return F.transform(cells, strip)


def cell(cells: Column, pos: int | Column) -> Column:
    """Cell ``pos`` (from 0); a missing cell reads as the empty string."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    return F.coalesce(F.get(cells, p), F.lit(""))


def lines_of(lines: DataFrame, prefix: str | None = None, first_line: int = 1) -> DataFrame:
    """Report lines of one kind: files starting with ``prefix``, from ``first_line`` on.

    Both filters reach the Parquet scan as pushed predicates.
    """
    df = lines
    if prefix is not None:
        df = df.where(F.col("file").startswith(prefix))
    if first_line > 1:
        df = df.where(F.col("line_no") >= first_line)
    return df


def report_grid(lines: DataFrame, prefix: str | None = None, first_line: int = 1,
                trim: bool = False) -> DataFrame:
    """``(file, line_no, line)`` rows to a grid ``(file, row_no, cells)``.

    With ``trim`` every cell is stripped of white space.
    """
    df = lines_of(lines, prefix, first_line)
    cells = split_csv_line(F.col("line"))
    if trim:
        cells = strip_cells(cells)
    # The row is emitted by a generator so that later filters on cell values run
    # on the parsed cells; otherwise the optimizer pushes them below this
    # projection with the whole split inlined, and every line is split twice.
    row = F.struct(F.col("file"), F.col("line_no").alias("row_no"), cells.alias("cells"))
    return df.select(F.inline(F.array(row)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line into ``(file, line_no, line)`` with 1-based line numbers.

    Files are split into blocks and read in parallel, so a huge file is not one
    task. Within a block, rows get consecutive ids in file order; a small
    summary per (file, block) gives each block's first id and line count, and a
    running sum over a file's blocks gives the lines before it. Blank lines are
    kept; a line break at the very end of a file does not add a line.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = raw.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["file", "_block"])
    return numbered.select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def read_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV report files into a grid, keeping blank lines and line order.

    Quoted cells may not span lines (printed reports never break a cell).
    """
    return report_grid(read_lines(spark, path))


def skip_preamble(grid: DataFrame, lines: int) -> DataFrame:
    """Drop the first ``lines`` lines of every file of a grid (title blocks, print headers)."""
    return grid.where(F.col("row_no") > lines)
