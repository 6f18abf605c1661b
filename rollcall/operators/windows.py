"""Order-dependent operators over ordered rows, built to scale past one task per file.

Printed reports are read in line order: an id is carried down to later lines,
a header governs the lines below it. A window over a whole file would put every
line of that file into one task. ``carry_forward`` instead runs a two-level
prefix scan: lines are cut into fixed ranges of the order column, each range is
scanned in its own task, and the last value of every earlier range is carried
in from a small per-range summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def carry_forward(df: DataFrame, by: list[str], order: str, values: dict[str, Column],
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add one column per ``values`` entry: the last non-null value of its expression
    at or before each row, within ``by`` and ordered by the integer column ``order``.
    """
    names = list(values)
    base = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    base = base.withColumns({f"_v_{n}": e for n, e in values.items()})

    in_chunk = (Window.partitionBy(*by, "_chunk").orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumns({f"_l_{n}": F.last(f"_v_{n}", ignorenulls=True).over(in_chunk) for n in names})

    # Last value of each chunk: the max of (order, value) over its non-null rows,
    # combined map-side before a shuffle of one row per chunk.
    summary = base.groupBy(*by, "_chunk").agg(*[
        F.max(F.when(F.col(f"_v_{n}").isNotNull(), F.struct(F.col(order).alias("o"), F.col(f"_v_{n}").alias("v"))))
        .getField("v").alias(f"_s_{n}") for n in names])
    before = (Window.partitionBy(*by).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*by, "_chunk", *[
        F.last(f"_s_{n}", ignorenulls=True).over(before).alias(f"_c_{n}") for n in names])

    joined = local.join(carried, on=[*by, "_chunk"], how="left")
    out = joined.withColumns({n: F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n in names})
    helper = ["_chunk"] + [f"_{k}_{n}" for n in names for k in ("v", "l", "c")]
    return out.drop(*helper)


def first_after(df: DataFrame, by: list[str], order: str, opener: Column, value: Column,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pair each opener row with the first non-null ``value`` after it and before the next opener.

    Returns ``(*by, opener_row, value_row, value)``; openers with no value give no row.
    """
    marked = df.select(*by, order, F.when(opener, F.col(order)).alias("_open"), value.alias("_value"))
    grouped = carry_forward(marked, by, order, {"opener_row": F.col("_open")}, chunk_rows)
    candidates = grouped.where(F.col("_value").isNotNull() & F.col("opener_row").isNotNull()
                               & F.col("_open").isNull())
    first = candidates.groupBy(*by, "opener_row").agg(
        F.min(F.struct(F.col(order).alias("row"), F.col("_value").alias("value"))).alias("_first"))
    return first.select(*by, "opener_row", F.col("_first.row").alias("value_row"),
                        F.col("_first.value").alias("value"))


def next_row_value(rows: DataFrame, source: DataFrame, by: list[str], order: str, value: Column,
                   alias: str) -> DataFrame:
    """Add ``alias`` to ``rows``: ``value`` of the ``source`` row whose integer ``order``
    is one more, within ``by``; null when there is no such row.

    An equi join on the next row number replaces a ``lead`` window, so no file
    is gathered into one task.
    """
    nxt = source.select(*by, (F.col(order) - 1).alias(order), value.alias(alias))
    return rows.join(nxt, [*by, order], "left")
