"""Text columns: trimming, code lookups, fixed-position codes and extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of values: space, tab, newline, form feed, carriage return.
WHITE_SPACE = " \t\n\f\r"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too, not only spaces)."""
    return F.trim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the value is null, empty or only white space."""
    return F.coalesce(strip(col) == F.lit(""), F.lit(True))


def blank_to_null(col: Column) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip(col)
    return F.when(s != F.lit(""), s)


def normalize_name(col: Column) -> Column:
    """Name key for matching: trimmed, inner white-space runs made one space, lower case."""
    return F.lower(F.regexp_replace(strip(col), r"\s+", " "))


def full_name(last: Column, first: Column) -> Column:
    """``Last, First`` exactly as given; null when either part is null."""
    return F.concat(last, F.lit(", "), first)


# Period codes of the regular schedule and their labels in the assignments table.
PERIOD_LABELS = {
    "01": "01(Reg)", "02": "02(Reg)", "03": "03(Reg)", "04": "04(Reg)",
    "05": "05(Reg)", "06": "06(Reg)", "07": "07(Reg)", "08": "08(Reg)",
    "Lu": "Lunch/Adv(Reg)", "Ad": "Adv/Lunch(Reg)",
}


def recode_period(col: Column, labels: dict[str, str] | None = None) -> Column:
    """Map period codes to labels (exact, case-sensitive); other values pass unchanged."""
    labels = PERIOD_LABELS if labels is None else labels
    lookup = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, col), col)


def _char_at(col: Column, pos: int) -> Column:
    """Character ``pos`` (counted from 0), or null when the text is too short."""
    return F.when(F.length(col) > pos, F.substring(col, pos + 1, 1))


def semester_from_class_code(col: Column) -> Column:
    """``Other`` when character 6 is ``N``; else ``S1``/``S2`` from character 5; else null."""
    c6 = _char_at(col, 6)
    c5 = _char_at(col, 5)
    return (F.when(c6 == "N", F.lit("Other"))
             .when(c5 == "1", F.lit("S1"))
             .when(c5 == "2", F.lit("S2")))


def term_from_course_name(col: Column) -> Column:
    """``S1``/``S2`` from character 2 of a course name, otherwise the empty string."""
    c2 = _char_at(col, 2)
    return (F.when(c2 == "1", F.lit("S1"))
             .when(c2 == "2", F.lit("S2"))
             .otherwise(F.lit("")))


def text_after_first(col: Column, marker: str) -> Column:
    """Everything after the first ``marker`` (case-sensitive), or null when absent."""
    pos = F.instr(col, marker)
    return F.when(pos > 0, F.substr(col, pos + len(marker)))


def text_after_prefix(col: Column, prefix: str) -> Column:
    """Trimmed remainder of a value starting with ``prefix``; null otherwise."""
    return F.when(col.startswith(prefix), strip(F.substr(col, F.lit(len(prefix) + 1))))


def number_after_first(col: Column, marker: str) -> Column:
    """The digits right after the first ``marker``, as a bigint; null when there are none."""
    digits = F.regexp_extract(text_after_first(col, marker), r"^([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def extract_amount(col: Column) -> Column:
    """First ``$ 1,234.50``-style amount as a double (commas dropped, no sign); else null."""
    raw = F.regexp_extract(col, r"\$ ([0-9,]+\.[0-9]{2})", 1)
    return F.when(raw != F.lit(""), F.regexp_replace(raw, ",", "").try_cast("double"))


def graduation_year(grade_text: Column, senior_year: int) -> Column:
    """Year of graduation for grades 9 to 12 (leading zeros allowed); null otherwise."""
    s = strip(grade_text)
    g = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    return F.when(g.between(9, 12), F.lit(senior_year) + F.lit(12) - g).cast("bigint")


# Spellings of yes/no flags in exports (compared trimmed and upper-cased).
TRUE_WORDS = ["Y", "YES", "T", "TRUE", "1"]
FALSE_WORDS = ["N", "NO", "F", "FALSE", "0"]


def parse_flag(col: Column) -> Column:
    """Yes/no text to a boolean; anything else (empty, null, other words) is null."""
    s = F.upper(strip(col))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def split_score(col: Column) -> tuple[Column, Column]:
    """``93.5 A`` to (93.5, ``A``): first and second white-space-separated parts."""
    from rollcall.functions.numbers import to_double

    parts = F.split(strip(col), r"\s+")
    return to_double(F.get(parts, 0)), F.get(parts, 1)
