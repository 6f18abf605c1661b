"""The command line lists pipelines and runs one with typed parameters."""

from __future__ import annotations

from rollcall.__main__ import main, pipelines


def test_runs_a_pipeline_with_parameters(spark, data_root, capsys):
    assert main(["run", "graduation_year_from_grade", f"{data_root}/sf0.001", "--param", "senior_year=2030"]) == 0
    out = capsys.readouterr().out
    assert "rows" in out and "2033" in out
