"""The command-line job runner writes a job's result where it is told."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.__main__ import job_names, main


def test_runner_lists_jobs_only():
    names = job_names()
    assert "all_stocks_overview" in names and "ticker_validate" in names
    assert not [n for n in names if n.startswith("param_") or n.endswith("_of")]


def test_runner_writes_the_job_result(spark, scratch):
    out = os.path.join(scratch, "overview")
    main(["all_stocks_overview", "--tables", data_dir("sf0.001"), "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.all_stocks_overview(spark, data_dir("sf0.001")).collect()))
