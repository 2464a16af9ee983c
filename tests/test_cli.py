"""The command-line entry lists and runs jobs."""

import pytest

from starloom.__main__ import available, main


def test_every_job_is_listed():
    names = available()
    assert {"run_batch", "replay_batch", "daily_revenue", "fact_orders", "quality_report"} <= set(names)


def test_runs_a_job(spark, odd, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["status_spellings", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_replays_a_named_batch(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    assert main(["replay_batch", odd, "--batch-id", "2024-06-15_06-30", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 16


def test_refuses_an_option_that_the_job_does_not_take(odd):
    with pytest.raises(SystemExit):
        main(["daily_revenue", odd, "--strict"])
