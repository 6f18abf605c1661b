"""Projection, renaming, filtering, batch stamping and conforming to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.text import is_blank, strip


def rename_columns(df: DataFrame, mapping: dict[str, str], mode: str = "lenient") -> DataFrame:
    """Rename all columns at once, so swapping or chaining names never loses a column.

    ``strict`` fails on a missing source name, ``lenient`` skips it, ``guarded``
    also skips a rename whose target name is already taken by a column that is
    not itself being renamed.
    """
    missing = [k for k in mapping if k not in df.columns]
    if missing and mode == "strict":
        raise ValueError(f"columns not found: {missing}")
    if mode == "guarded":
        staying = set(df.columns) - set(mapping)
        mapping = {k: v for k, v in mapping.items() if v not in staying}
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row (one aggregate pass, then a projection)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0])


def drop_empty_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows that are null or blank in every one of ``cols`` (default: all columns)."""
    cols = cols or df.columns
    any_value = F.lit(False)
    for c in cols:
        any_value = any_value | ~is_blank(F.col(f"`{c}`").cast("string"))
    return df.where(any_value)


def exclude_values(col: Column, values: list[str]) -> Column:
    """Predicate keeping non-null values outside ``values``."""
    return col.isNotNull() & ~col.isin(values)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to their types.

    Declared columns the frame never produced become typed nulls. Casts follow
    the session's ANSI setting, so a bad value fails the load.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def filter_valid_ids(df: DataFrame, col: str, digits: int | None = 8) -> DataFrame:
    """Keep detail rows whose trimmed id is exactly ``digits`` digits (any length when None)."""
    pattern = r"^[0-9]+$" if digits is None else rf"^[0-9]{{{digits}}}$"
    return df.where(strip(F.col(col)).rlike(pattern))


def filter_matching(df: DataFrame, equals: dict[str, str] | None = None,
                    prefix: dict[str, str] | None = None) -> DataFrame:
    """Keep rows whose columns equal the given values and start with the given prefixes
    (case-sensitive); nulls never match."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (prefix or {}).items():
        cond = cond & F.col(c).startswith(v)
    return df.where(F.coalesce(cond, F.lit(False)))


def drop_total_rows(col: Column, token: str = "totals") -> Column:
    """Predicate dropping rows whose value contains ``token`` in any case; nulls stay."""
    return ~F.coalesce(F.lower(col).contains(token.lower()), F.lit(False))


def coalesce_spill(col: Column, spill: Column) -> Column:
    """A value that spilled into the neighbouring cell: ``col`` when non-empty, else ``spill``."""
    return F.when(F.coalesce(col, F.lit("")) != F.lit(""), col).otherwise(spill)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert text columns to doubles; text that is not a number becomes null."""
    from rollcall.functions.numbers import to_double

    return df.withColumns({c: to_double(F.col(c)) for c in cols})
