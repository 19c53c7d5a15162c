"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

import duckdb
import pytest

from tests.conftest import data_dir
from tickerlake import jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_volume_quantiles_rank_error(spark, tables):
    folder = data_dir(tables)
    exact = {}
    for symbol, volumes in duckdb.sql(
        f"SELECT symbol, list_sort(list(share_volume)) FROM '{folder}/daily_price_record.parquet' "
        "WHERE share_volume IS NOT NULL GROUP BY symbol"
    ).fetchall():
        exact[symbol] = volumes
    got = jobs.approx_volume_quantiles(spark, folder).collect()
    assert {r["symbol"] for r in got} == set(exact)
    for row in got:
        volumes = exact[row["symbol"]]
        n = len(volumes)
        assert row["volume_rows"] == n
        for q, value in ((0.5, row["median_volume"]), (0.9, row["p90_volume"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(volumes) if v == value]
            assert positions, (row["symbol"], q)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_symbols_within_five_percent(spark, tables):
    folder = data_dir(tables)
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(timezone('UTC', requested_at) AS DATE), count(DISTINCT symbol) "
            f"FROM '{folder}/stock_query.parquet' GROUP BY 1"
        ).fetchall()
    )
    requests = dict(
        duckdb.sql(
            f"SELECT CAST(timezone('UTC', requested_at) AS DATE), count(DISTINCT request_id) "
            f"FROM '{folder}/stock_query.parquet' GROUP BY 1"
        ).fetchall()
    )
    got = jobs.approx_distinct_symbols_daily(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        day = row["request_day"]
        assert row["requests"] == requests[day]
        assert abs(row["distinct_symbols"] - exact[day]) <= 0.05 * exact[day]


def test_top_symbols_respect_thresholds(spark):
    folder = data_dir("sf0.01")
    counts = dict(
        duckdb.sql(
            f"SELECT symbol, count(DISTINCT request_id) FROM '{folder}/stock_query.parquet' "
            "WHERE symbol IS NOT NULL GROUP BY symbol"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r["symbol"]: r["requests"] for r in jobs.approx_top_requested_symbols(spark, folder).collect()}
    for symbol, c in counts.items():
        if c >= 0.011 * n:
            assert symbol in got
        if c < 0.009 * n:
            assert symbol not in got
    for symbol, estimate in got.items():
        assert abs(estimate - counts[symbol]) <= 0.001 * n
