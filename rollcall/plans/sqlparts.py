"""DuckDB SQL fragments for the expected-result SQL kept beside each query.

The expected-result SQL states each query's result over the same export tables in
plain SQL, so the Spark plans can be checked against an independent engine.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = "^[+-]?[0-9]+$"
DIGITS = "^[0-9]+$"


def mdy(x: str) -> str:
    s = strip(x)
    yt = f"regexp_extract({s}, '{MDY}', 3)"
    y = (f"(CASE WHEN length({yt}) = 4 THEN CAST({yt} AS INTEGER) WHEN CAST({yt} AS INTEGER) < 50 "
         f"THEN CAST({yt} AS INTEGER) + 2000 ELSE CAST({yt} AS INTEGER) + 1900 END)")
    m = f"CAST(regexp_extract({s}, '{MDY}', 1) AS INTEGER)"
    d = f"CAST(regexp_extract({s}, '{MDY}', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({s}, '{MDY}') THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)")


def mdy_or_iso(x: str) -> str:
    s = strip(x)
    iso = f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({s} AS DATE) END"
    return f"coalesce({mdy(x)}, {iso})"


def file_digits(path: str) -> str:
    name = f"regexp_extract({path}, '[^/]*$')"
    return f"NULLIF(regexp_extract({name}, '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), '')"


def entry_id(path: str, suffix: str = "") -> str:
    digits = file_digits(path)
    if suffix:
        digits = f"({digits} || '{suffix}')"
    return f"TRY_CAST({digits} AS BIGINT)"


def file_date(path: str) -> str:
    return f"CAST(try_strptime({file_digits(path)}, '%Y%m%d') AS DATE)"


def school_year(d: str) -> str:
    return f"('SY' || CAST(year({d}) % 100 + CASE WHEN month({d}) >= 8 THEN 1 ELSE 0 END AS VARCHAR))"


def semester(d: str) -> str:
    return f"(CASE WHEN month({d}) >= 8 THEN 'S1' WHEN month({d}) < 8 THEN 'S2' END)"


def to_double(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def to_long(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{INTEGER}') THEN TRY_CAST({s} AS BIGINT) END)"


def digits_to_long(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{DIGITS}') THEN TRY_CAST({s} AS BIGINT) END)"


def graduation_year(x: str, senior_year: int) -> str:
    s = strip(x)
    g = f"(CASE WHEN regexp_matches({s}, '{DIGITS}') THEN TRY_CAST({s} AS BIGINT) END)"
    return f"(CASE WHEN {g} BETWEEN 9 AND 12 THEN {senior_year} + 12 - {g} END)"


def rate(part: str, whole: str) -> str:
    return (f"(CASE WHEN {part} IS NULL OR {whole} IS NULL THEN NULL WHEN {whole} = 0 THEN 0.0 "
            f"ELSE {part} / {whole} * 100.0 END)")


_CELL = ',("(?:[^"]|"")*"[^,]*|[^,]*)'
_QUOTED = '^"((?:[^"]|"")*)"(.*)$'


def csv_cells(line: str) -> str:
    """CSV line to a list of cells (BOM and trailing CR removed, quotes undone)."""
    clean = f"regexp_replace(regexp_replace({line}, '^\ufeff', ''), '\\r$', '')"
    raw = f"regexp_extract_all(',' || {clean}, '{_CELL}', 1)"
    unq = (f"CASE WHEN regexp_matches(x, '{_QUOTED}') THEN replace(regexp_extract(x, '{_QUOTED}', 1), "
           f"'\"\"', '\"') || regexp_extract(x, '{_QUOTED}', 2) ELSE x END")
    return f"list_transform({raw}, lambda x: {unq})"


def trimmed_cells(line: str) -> str:
    return f"list_transform({csv_cells(line)}, lambda y: {strip('y')})"


def cell(cells: str, pos: int | str) -> str:
    """Cell at 0-based ``pos``; missing cells read as ''."""
    return f"coalesce({cells}[({pos}) + 1], '')"
