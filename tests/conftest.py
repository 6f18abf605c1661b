"""Shared fixtures: one local session and the folder holding the sample table sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from rollcall.session import build_session

EXPORT_TABLES = ["class_attendance", "half_day_marks", "swipe_log", "student_exports", "email_directory",
                 "schedule_rows", "transcript_rows", "course_catalog", "behavior_log", "medical_notes",
                 "report_lines"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every export table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _value(v):
    if isinstance(v, (list, tuple)) or (getattr(v, "ndim", 0) > 0 and hasattr(v, "tolist")):
        return tuple(_value(x) for x in list(v))
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 1e15 else round(v, 9)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples, sorted, with types normalised across engines."""
    rows = [tuple(_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y or all(_close(p, q) for p, q in zip(x, y)), (x, y)


def _close(p, q) -> bool:
    if isinstance(p, float) and isinstance(q, (int, float)):
        return math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)
    return p == q
