"""The overview pipelines: all stocks, one stock, their renderings and breakdowns.

Each function takes DataFrames and returns a lazy DataFrame; nothing runs
until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_DAYS
from tickerlake.functions.formatting import overview_json, overview_line
from tickerlake.operators import overview as ov


def all_stocks_overview(
    prices: DataFrame,
    companies: DataFrame,
    *,
    as_of=None,
    days: int = DEFAULT_DAYS,
    period: str = ov.PERIOD_BEFORE,
) -> DataFrame:
    """Low, high and average volume per symbol that has a company.

    period="before" keeps rows recorded before start = as_of - days (the
    service's stored behaviour); period="trailing" keeps start < date <= as_of.
    One scan of prices, one partial+final aggregate, one join with the
    deduplicated company names (broadcast when small, checked by Spark at run
    time).
    """
    selected = prices.where(ov.period_filter(period, as_of, days))
    return ov.overview_from_selection(selected, companies, how="inner")


def single_stock_overview(
    prices: DataFrame,
    symbol: str,
    *,
    as_of=None,
    days: int = DEFAULT_DAYS,
    period: str = ov.PERIOD_BEFORE,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Overview of one symbol: zero rows when nothing is selected, else one.

    "before" selects 1 January of start's year up to the day before start;
    "trailing" selects start < date <= as_of across New Year.  company_name
    stays null unless `companies` is given, in which case it is filled by a
    left join so that a symbol without a company still gets its row.
    """
    selected = prices.where(
        (F.col("symbol") == F.lit(symbol)) & ov.single_stock_filter(period, as_of, days)
    )
    if companies is None:
        return ov.overview_from_selection(selected, None, how="inner")
    named = companies.where(F.col("symbol") == F.lit(symbol))
    return ov.overview_from_selection(selected, named, how="left")


def selection_summary(prices: DataFrame, symbol: str, *, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The raw figures behind one symbol's single-stock overview."""
    selected = prices.where(
        (F.col("symbol") == F.lit(symbol)) & ov.single_stock_filter(ov.PERIOD_BEFORE, as_of, days)
    )
    return selected.groupBy("symbol").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.coalesce(F.sum(F.col("share_volume").cast("long")), F.lit(0)).alias("total_volume"),
        F.count("share_volume").alias("volume_rows"),
        F.count(F.lit(1)).alias("price_rows"),
    )


def overview_as_json(overview: DataFrame) -> DataFrame:
    """(symbol, json) with the service's camel-case keys, nulls written as null."""
    return overview.select("symbol", overview_json().alias("json"))


def write_json_lines(rendered: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write the JSON objects as JSON Lines text files, one object per line."""
    rendered.select("json").write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """(symbol, json) of written JSON Lines files."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.symbol").alias("symbol"), F.col("value").alias("json"))


def overview_as_text(overview: DataFrame) -> DataFrame:
    """(symbol, line): the one-line summary the service prints for an overview."""
    return overview.select("symbol", overview_line().alias("line"))


def breakdown_overview(prices: DataFrame, companies: DataFrame, *, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The all-stocks overview assembled from its stand-alone parts.

    It takes the highest and lowest rows and the volume totals per symbol.  It
    equals all_stocks_overview with the "before" period; that single-aggregate
    plan is the one to run, this one documents and checks the decomposition.
    """
    extremes = ov.symbol_extremes(ov.price_date_filter(prices, as_of=as_of, days=days), companies)
    return extremes.select(
        "symbol",
        "company_name",
        F.col("low.value").alias("thirty_day_low"),
        F.col("high.value").alias("thirty_day_high"),
        ov.average_volume().alias("thirty_day_average_volume"),
    )
