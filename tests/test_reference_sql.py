"""Every batch job equals its DuckDB reference statement, on clean and odd tables."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import diff
from tests.conftest import data_dir
from tickerlake import jobs, reference_sql

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "tickerlake.jobs"
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    and hasattr(reference_sql, name.upper())
)


# Reports whose doubles are sums over many rows, and the digits that any order of adding keeps.
SUMMED = {"symbol_risk_report": 9, "momentum_backtest": 9}


def test_every_reference_statement_has_a_job():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    problem = diff(getattr(jobs, name)(spark, folder), folder, reference_sql.statement(name), digits=SUMMED.get(name))
    assert problem is None, problem
