"""Physical plans: one scan, pushed filters, pruned columns, no Python in the hot path."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.operators.asof import request_overviews


@pytest.fixture(autouse=True)
def full_metadata(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_all_stocks_overview_scans_prices_once_with_pushed_date(spark, tables):
    text = plan(jobs.all_stocks_overview(spark, tables))
    price_scans = [line for line in text.splitlines() if "daily_price_record" in line and "Scan" in line]
    assert len(price_scans) == 1
    assert "LessThan(recorded_date" in price_scans[0]
    assert "ReadSchema: struct<symbol:string,recorded_date:date,value:double,share_volume:int,year:int>" in (
        price_scans[0]
    )


def test_single_stock_pushes_symbol_and_date(spark, tables):
    text = plan(jobs.single_stock_overview(spark, tables))
    scan = next(line for line in text.splitlines() if "daily_price_record" in line and "Scan" in line)
    assert "EqualTo(symbol," in scan and "GreaterThanOrEqual(recorded_date" in scan


@pytest.mark.parametrize(
    "name",
    [
        "all_stocks_overview",
        "request_overviews",
        "request_all_stocks_overviews",
        "ticker_parse",
        "ticker_corrections",
        "rolling_overview",
        "request_symbol_counts",
    ],
)
def test_no_python_udf_in_plan(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_partial_aggregation_before_shuffle(spark, tables):
    text = plan(jobs.request_symbol_counts(spark, tables))
    assert text.count("HashAggregate") >= 2


def test_year_predicate_prunes_store_partitions(spark, tables, scratch):
    from tickerlake.plans.overviews import single_stock_overview
    from tickerlake.sources.price_store import load_price_table, read_price_store

    store = f"{scratch}/store"
    load_price_table(jobs.prices_of(spark, tables), store)
    df = single_stock_overview(read_price_store(spark, store), "QZV", as_of="2024-12-31")
    scan = next(line for line in plan(df).splitlines() if "Scan" in line and "store" in line)
    assert "PartitionFilters: [" in scan and "(year#" in scan.split("PartitionFilters: [")[1].split("]")[0]


def scans(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if table in line and "Scan" in line]


def test_request_reports_read_the_log_once(spark, tables):
    assert len(scans(plan(jobs.approx_distinct_symbols_daily(spark, tables)), "stock_query")) == 1


@pytest.mark.parametrize("name", ["request_unknown_symbols", "request_symbol_near_matches"])
def test_known_symbols_leave_before_requests_are_counted(spark, tables, name):
    lines = plan(getattr(jobs, name)(spark, tables)).splitlines()
    log = next(i for i, line in enumerate(lines) if "stock_query" in line and "Scan" in line)
    anti = max(i for i, line in enumerate(lines[:log]) if "LeftAnti" in line)
    assert not any("Aggregate" in line for line in lines[anti:log])


def test_requests_without_repeats_are_not_grouped(spark, tables):
    requests, prices = jobs.requests_of(spark, tables), jobs.prices_of(spark, tables)
    grouped = [
        "HashAggregate(keys=[request_id" in plan(request_overviews(requests, prices, repeated=repeated))
        for repeated in (True, False)
    ]
    assert grouped == [True, False]


def test_overview_parts_read_prices_twice(spark, tables):
    spark.conf.set("tickerlake.as_of", "2024-12-31")
    try:
        assert len(scans(plan(jobs.overview_projection(spark, tables)), "daily_price_record")) == 2
    finally:
        spark.conf.unset("tickerlake.as_of")


def test_change_report_bounds_reach_the_scan(spark, tables):
    (scan,) = scans(plan(jobs.ticker_corrections(spark, tables)), "daily_price_record")
    assert "GreaterThanOrEqual(recorded_date" in scan
