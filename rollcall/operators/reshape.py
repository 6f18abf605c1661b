"""Reshaping: pivots and summary rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_measures(df: DataFrame, index: list[str], column: str, measures: list[str],
                   values: list[str]) -> DataFrame:
    """Long to wide without aggregating: one column ``{value}-{measure}`` per pair.

    All columns of the first measure come first, then the next measure's.
    Absent pairs are null; a pair given twice for one ``index`` fails the job.
    ``values`` is passed explicitly so no job is spent discovering them. The
    pair counts are taken in the same aggregation, which combines map-side.
    """
    wide = df.groupBy(*index).pivot(column, values).agg(
        *[F.first(F.col(m)).alias(m) for m in measures], F.count(F.lit(1)).alias("n"))
    counts = [F.coalesce(F.col(f"`{v}_n`"), F.lit(0)) for v in values]
    repeated = F.greatest(*counts, F.lit(0)) > 1 if len(counts) > 1 else (counts[0] > 1 if counts else F.lit(False))
    failure = F.raise_error(F.concat(F.lit("duplicate pivot pair for "), F.to_json(F.struct(*index))))
    cols = [F.col(i) for i in index]
    for m in measures:
        for v in values:
            # The check sits inside every output column, so it cannot be pruned away.
            cols.append(F.when(repeated, failure).otherwise(F.col(f"`{v}_{m}`")).alias(f"{v}-{m}"))
    return wide.select(*cols)


def append_summary_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append supplied summary rows; columns they lack are null."""
    return df.unionByName(rows, allowMissingColumns=True)
