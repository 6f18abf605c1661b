"""Physical plans: native expressions only, pushed-down scans, partitioned windows."""

from __future__ import annotations

import re

import pytest

from rollcall.plans import attendance, balances


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    attendance.attendance_date_parse,
    balances.statement_balances,
])
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
