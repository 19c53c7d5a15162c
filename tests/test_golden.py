"""Worked examples on a small hand-made price history.

All rows here are made up for the tests.  The cases pin down the date
boundaries, the single-stock year limit, truncation of the average, 64-bit
volume totals, price ties and symbols without a company.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.formatting import overview_json, overview_line
from tickerlake.operators import ticker as tk
from tickerlake.plans import overviews
from tickerlake.schemas import COMPANY_SCHEMA, TICKER_LINE_SCHEMA

TICKER = """AAA|2016-12-30|50.0|49.0|1.0|2.04|1000
AAA|2017-05-30|10.0|8.0|2.0|25.0|100
AAA|2017-05-31|12.5|10.0|2.5|25.0|201
AAA|2017-06-01|99.0|12.5|86.5|692.0|9000
AAA|2017-06-02|20.0|99.0|-79.0|-79.8|300
AAA|2017-07-01|22.0|20.0|2.0|10.0|401
AAA|2017-07-02|1.0|22.0|-21.0|-95.45|7
BIG|2017-05-01|5.0|5.0|0.0|0.0|2000000000
BIG|2017-05-02|5.0|5.0|0.0|0.0|2000000000
NEW|2017-06-15|7.0|7.0|0.0|0.0|70
ORF|2017-05-15|3.0|3.0|0.0|0.0|30"""

COMPANIES = [
    ("AAA", "Alpha Inc", "1 First St"),
    ("BIG", "Big Volume Co", "2 Second St"),
    ("NEW", "Newcomer Ltd", "3 Third St"),
    ("NOP", "No Prices LLC", "4 Fourth St"),
]

AS_OF = dt.date(2017, 7, 1)


def lines_frame(spark, text: str, file_name: str = "f.psv"):
    at = dt.datetime(2017, 7, 3)
    rows = [(file_name, i + 1, at, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, TICKER_LINE_SCHEMA)


@pytest.fixture(scope="module")
def prices(spark):
    parsed = tk.ticker_parse(lines_frame(spark, TICKER))
    return parsed.drop("file_name", "line_no").cache()


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame(COMPANIES, COMPANY_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_stocks_before(prices, companies):
    got = rows(overviews.all_stocks_overview(prices, companies, as_of=AS_OF))
    assert got == [
        ("AAA", "Alpha Inc", 10.0, 50.0, 433),
        ("BIG", "Big Volume Co", 5.0, 5.0, 2000000000),
    ]


def test_all_stocks_trailing(prices, companies):
    got = rows(overviews.all_stocks_overview(prices, companies, as_of=AS_OF, period="trailing"))
    assert got == [
        ("AAA", "Alpha Inc", 20.0, 22.0, 350),
        ("NEW", "Newcomer Ltd", 7.0, 7.0, 70),
    ]


@pytest.mark.parametrize(
    "symbol,as_of,period,expected",
    [
        ("AAA", AS_OF, "before", ("AAA", None, 10.0, 12.5, 150)),
        ("ORF", AS_OF, "before", ("ORF", None, 3.0, 3.0, 30)),
        ("AAA", dt.date(2017, 1, 30), "before", ("AAA", None, 50.0, 50.0, 1000)),
        ("AAA", dt.date(2017, 1, 15), "trailing", ("AAA", None, 50.0, 50.0, 1000)),
    ],
)
def test_single_stock(prices, symbol, as_of, period, expected):
    got = rows(overviews.single_stock_overview(prices, symbol, as_of=as_of, period=period))
    assert got == [expected]


@pytest.mark.parametrize(
    "symbol,as_of", [("NEW", AS_OF), ("NOP", AS_OF), ("aaa", AS_OF), ("AAA", dt.date(2017, 1, 31))]
)
def test_single_stock_empty_selection_gives_no_row(prices, symbol, as_of):
    assert overviews.single_stock_overview(prices, symbol, as_of=as_of).count() == 0


def test_single_stock_named_fills_name(prices, companies):
    got = rows(overviews.single_stock_overview(prices, "AAA", as_of=AS_OF, companies=companies))
    assert got == [("AAA", "Alpha Inc", 10.0, 12.5, 150)]
    orphan = rows(overviews.single_stock_overview(prices, "ORF", as_of=AS_OF, companies=companies))
    assert orphan == [("ORF", None, 3.0, 3.0, 30)]


def test_json_and_text_renderings(prices):
    single = overviews.single_stock_overview(prices, "AAA", as_of=AS_OF)
    row = single.select(overview_json().alias("j"), overview_line().alias("t")).first()
    assert json.loads(row["j"]) == {
        "symbol": "AAA",
        "companyName": None,
        "thirtyDayLow": 10.0,
        "thirtyDayHigh": 12.5,
        "thirtyDayAverageVolume": 150,
    }
    assert row["t"] == "AAA (null) 30 day low: 10.0, high: 12.5 avg volume: 150"


def test_text_uses_java_double_notation(spark):
    df = spark.createDataFrame(
        [("X", None, 1.0e7, 0.00015, None)],
        "symbol string, company_name string, thirty_day_low double, thirty_day_high double, "
        "thirty_day_average_volume int",
    )
    assert overviews.overview_as_text(df).first()["line"] == (
        "X (null) 30 day low: 1.0E7, high: 1.5E-4 avg volume: null"
    )


def test_breakdown_equals_fused_overview(prices, companies):
    fused = rows(overviews.all_stocks_overview(prices, companies, as_of=AS_OF))
    assert rows(overviews.breakdown_overview(prices, companies, as_of=AS_OF)) == fused


def test_breakdown_keeps_symbols_whose_prices_are_all_null(spark, prices, companies):
    unpriced = prices.where("symbol = 'BIG'").withColumn("value", F.lit(None).cast("double"))
    history = prices.where("symbol <> 'BIG'").unionByName(unpriced)
    got = rows(overviews.breakdown_overview(history, companies, as_of=AS_OF))
    assert got == rows(overviews.all_stocks_overview(history, companies, as_of=AS_OF))
    assert any("BIG" in row for row in got)
