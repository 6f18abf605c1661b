"""Numeric parsing with explicit rules instead of Spark's lenient casts.

``try_cast`` accepts forms such as ``12d`` or ``1e3`` for integers only in some
cases, so every parse first checks the text against a plain decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import strip

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
DIGITS = r"^[0-9]+$"


def to_double(col: Column) -> Column:
    """Stripped decimal text as a double; empty or non-numeric text gives null."""
    s = strip(col)
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def to_long(col: Column) -> Column:
    """Stripped integer text (optional sign, leading zeros allowed) as a bigint; else null."""
    s = strip(col)
    return F.when(s.rlike(INTEGER), s.try_cast("bigint"))


def digits_to_long(col: Column) -> Column:
    """Stripped all-digit text as a bigint; anything else (signs, letters, empty) is null."""
    s = strip(col)
    return F.when(s.rlike(DIGITS), s.try_cast("bigint"))


def to_long_strict(col: Column, what: str) -> Column:
    """Stripped integer text as a bigint; null stays null and anything else fails the job."""
    s = strip(col)
    return (F.when(s.isNull(), F.lit(None).cast("bigint"))
             .when(s.rlike(INTEGER), s.try_cast("bigint"))
             .otherwise(F.raise_error(F.concat(F.lit(f"{what}: not an integer: '"), s, F.lit("'"))))
             .cast("bigint"))


def parse_accounting(col: Column) -> Column:
    """Accounting notation to a double: ``(12.50)`` is -12.5; non-numbers give null."""
    s = strip(col)
    inner = F.regexp_extract(s, r"^\((.*)\)$", 1)
    negative = s.rlike(r"^\(.*\)$")
    return F.when(negative, -to_double(inner)).otherwise(to_double(s))


def parse_percent(col: Column) -> Column:
    """Strip trailing ``%`` signs and parse as a double (no division by 100)."""
    return to_double(F.regexp_replace(strip(col), r"%+$", ""))


def rate_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, 0 when ``whole`` is 0, null when either is null."""
    return (F.when(part.isNull() | whole.isNull(), F.lit(None).cast("double"))
             .when(whole == 0, F.lit(0.0))
             .otherwise(part / whole * F.lit(100.0)))
