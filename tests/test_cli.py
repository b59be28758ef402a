"""The command-line runner finds every job and runs one over a folder."""

from __future__ import annotations

from spendscope.__main__ import main


def test_runner_runs_a_job(spark, sf0001, capsys):
    main(["monthly_summary", sf0001, "--show", "3"])
    assert "total_cost" in capsys.readouterr().out
