"""Dates and times: month/day/year text, file-name dates, swipe times, school labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import strip

# Month/day/year with a 1-2 digit month and day and a 2 or 4 digit year; and ISO dates. There is no year 0.
MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|(?!0000)[0-9]{4})$"
ISO = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Two-digit years below this are 20xx, the rest 19xx.
CENTURY_PIVOT = 50
# The first run of exactly eight digits in a file name.
EIGHT_DIGITS = r"(^|[^0-9])([0-9]{8})([^0-9]|$)"
# Kiosk swipe times: ISO, or month/day/year on a 24-hour clock or with AM or PM. There is no year 0.
SWIPE_TIME = (r"^(?!(?:.*/)?0000[- ])([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
              r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([0-9]{1,2}:[0-9]{2}:[0-9]{2}|(0?[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AP]M))$")


def _mdy_as_iso(s: Column, pivot: int) -> Column:
    """Month/day/year text in the order of ISO dates; null for other text."""
    century = F.when(s.rlike("/[0-9]{4}$"), "").when(F.right(s, F.lit(2)) < f"{pivot:02d}", "20").otherwise("19")
    return F.when(s.rlike(MDY), F.concat(century, F.regexp_replace(s, MDY, "$3-$1-$2")))


def parse_mdy(col: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """``M/D/YY`` or ``M/D/YYYY`` text to a date.

    Two-digit years below ``pivot`` are 20xx, the others 19xx. Null, other forms
    and impossible dates (``13/45/24``, ``2/30/25``) give null.
    """
    return _mdy_as_iso(strip(col), pivot).try_cast("date")


def parse_mdy_or_iso(col: Column) -> Column:
    """Text in month/day/year form (see ``parse_mdy``) or as ``yyyy-MM-dd`` to a date."""
    s = strip(col)
    return F.when(s.rlike(ISO), s).otherwise(_mdy_as_iso(s, CENTURY_PIVOT)).try_cast("date")


def file_name(path: Column) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def file_date_digits(path: Column) -> Column:
    """The first run of exactly 8 digits in the file name, as text (null when none)."""
    digits = F.regexp_extract(file_name(path), EIGHT_DIGITS, 2)
    return F.when(digits != F.lit(""), digits)


def file_date(path: Column) -> Column:
    """The ``yyyyMMdd`` date in a file name; null if none or not a real date."""
    return F.try_to_date(file_date_digits(path), "yyyyMMdd")


def entry_id(path: Column, suffix: str = "") -> Column:
    """Load id: the file's ``yyyyMMdd`` followed by ``suffix``, as a bigint."""
    return F.concat(file_date_digits(path), F.lit(suffix)).try_cast("bigint")


def school_year(date: Column) -> Column:
    """``SY`` + year mod 100, plus 1 from August; never padded or wrapped (SY100, SY1)."""
    number = F.year(date) % 100 + F.when(F.month(date) >= 8, 1).otherwise(0)
    return F.concat(F.lit("SY"), number.cast("string"))


def semester(date: Column) -> Column:
    """``S1`` for August to December, ``S2`` for January to July, null for null."""
    return F.when(F.month(date) >= 8, F.lit("S1")).when(F.month(date) < 8, F.lit("S2"))


def parse_swipe_time(col: Column) -> tuple[Column, Column]:
    """Swipe text to (date, ``HH:mm:ss`` text on a 24-hour clock); other text gives nulls.

    The text is put in the order of ISO dates and read without a time zone, so the session's plays no role.
    """
    iso = F.regexp_replace(F.when(col.rlike(SWIPE_TIME), col), r"^([0-9]+)/([0-9]+)/([0-9]+) ([0-9:]+).*$", "$3-$1-$2 $4")
    twelve = col.rlike(" 12:[0-9:]+ [AP]M$")
    hours = F.when(col.endswith("PM") & ~twelve, 12).when(col.endswith("AM") & twelve, -12).otherwise(0)
    moment = iso.try_cast("timestamp_ntz") + F.make_dt_interval(hours=hours)
    return moment.cast("date"), F.substring(moment.cast("string"), 12, 8)


def normalize_hms(col: Column) -> Column:
    """``H:M:S`` text with each part zero-padded to two digits; other forms give null."""
    s = strip(col)
    pattern = r"^([0-9]+):([0-9]+):([0-9]+)$"

    def part(i: int) -> Column:
        p = F.regexp_extract(s, pattern, i)
        return F.when(F.length(p) < 2, F.concat(F.lit("0"), p)).otherwise(p)

    return F.when(s.rlike(pattern), F.concat_ws(":", part(1), part(2), part(3)))
