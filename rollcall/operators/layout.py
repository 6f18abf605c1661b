"""Layout repair on report grids: compacting, clearing and padding cells, header binding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip


def compact_left(cells: Column) -> Column:
    """Strip every cell, then drop the empty and null ones, keeping the order."""
    return F.filter(F.transform(cells, strip), lambda x: x != F.lit(""))


def pad_cells(cells: Column, width: int, fill: str = "") -> Column:
    """Pad a cell list with ``fill`` up to ``width`` cells; longer lists stay as they are."""
    missing = F.greatest(F.lit(width) - F.size(cells), F.lit(0))
    return F.concat(cells, F.array_repeat(F.lit(fill), missing))


def positions_where(cells: Column, predicate) -> Column:
    """Positions (from 0, left to right) of the cells satisfying ``predicate``."""
    idx = F.sequence(F.lit(0), F.greatest(F.size(cells) - 1, F.lit(0)))
    return F.filter(idx, lambda i: F.coalesce(predicate(F.get(cells, i)), F.lit(False)))


def move_cell(cells: Column, src: int, dst: int, condition: Column) -> Column:
    """Where ``condition`` holds, move cell ``src`` to ``dst`` and leave ``src`` empty."""
    moved = F.transform(cells, lambda x, i: F.when(i == dst, F.get(cells, src))
                        .when(i == src, F.lit("")).otherwise(x))
    return F.when(condition, moved).otherwise(cells)


def shift_first_run(grid: DataFrame, src: int, dst: int, pad_to: int = 0) -> DataFrame:
    """Move cell ``src`` to ``dst`` (leaving ``src`` empty) on each file's first run of
    lines, from its first line up to the first line whose cell ``src`` is empty.

    The run's end is a per-file minimum, combined map-side and joined back, so a
    long file is never gathered into one task. Cells are padded to ``pad_to``.
    """
    cells = pad_cells(F.col("cells"), pad_to) if pad_to else F.col("cells")
    padded = grid.withColumn("cells", cells)
    src_cell = F.coalesce(F.get(F.col("cells"), F.lit(src)), F.lit(""))
    stop = padded.where(src_cell == "").groupBy("file").agg(F.min("row_no").alias("_stop"))
    marked = padded.join(stop, "file", "left")
    in_run = F.col("_stop").isNull() | (F.col("row_no") < F.col("_stop"))
    return marked.select("file", "row_no", move_cell(F.col("cells"), src, dst, in_run).alias("cells"))
