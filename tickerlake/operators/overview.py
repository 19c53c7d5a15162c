"""Selections and aggregates behind the stock overviews.

An overview is the lowest price, the highest price and the average daily
volume of a selection of price rows.  All aggregates here are algebraic
(min, max, sum, count), so Spark computes them in two phases: a partial
aggregate in every scan task and a final merge after a shuffle of one small
row per group and task.  A hot symbol therefore never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_DAYS, as_date, lookback_start

PERIOD_BEFORE = "before"
PERIOD_TRAILING = "trailing"


# ---------------------------------------------------------------- selections


def before_start(start: dt.date, *, date_col: str = "recorded_date", year_col: str | None = "year") -> Column:
    """Rows recorded strictly before `start`, with no lower bound.

    The redundant year bound lets a year-partitioned store skip later years;
    Catalyst does not derive it from the date predicate on its own.
    """
    cond = F.col(date_col) < F.lit(start)
    if year_col is not None:
        cond = cond & (F.col(year_col) <= F.lit(start.year))
    return cond


def trailing_window(
    start: dt.date, as_of: dt.date, *, date_col: str = "recorded_date", year_col: str | None = "year"
) -> Column:
    """Rows with start < recorded_date <= as_of: the look-back window itself."""
    cond = (F.col(date_col) > F.lit(start)) & (F.col(date_col) <= F.lit(as_of))
    if year_col is not None:
        cond = cond & F.col(year_col).between(F.lit(start.year), F.lit(as_of.year))
    return cond


def year_to_start(start: dt.date, *, date_col: str = "recorded_date", year_col: str | None = "year") -> Column:
    """Rows from 1 January of start's year up to the day before start.

    This is the single-stock selection; a start on 1 January selects nothing.
    """
    cond = (F.col(date_col) >= F.lit(dt.date(start.year, 1, 1))) & (F.col(date_col) < F.lit(start))
    if year_col is not None:
        cond = cond & (F.col(year_col) == F.lit(start.year))
    return cond


def period_filter(
    period: str, as_of: dt.date | str | None, days: int, *, year_col: str | None = "year"
) -> Column:
    """Selection of the all-stocks overview for a period ("before" or "trailing")."""
    as_of = as_date(as_of)
    start = lookback_start(as_of, days)
    if period == PERIOD_BEFORE:
        return before_start(start, year_col=year_col)
    if period == PERIOD_TRAILING:
        return trailing_window(start, as_of, year_col=year_col)
    raise ValueError(f"unknown period {period!r}; use 'before' or 'trailing'")


def single_stock_filter(
    period: str, as_of: dt.date | str | None, days: int, *, year_col: str | None = "year"
) -> Column:
    """Selection of the single-stock overview: the year-to-start or the trailing window."""
    as_of = as_date(as_of)
    start = lookback_start(as_of, days)
    if period == PERIOD_BEFORE:
        return year_to_start(start, year_col=year_col)
    if period == PERIOD_TRAILING:
        return trailing_window(start, as_of, year_col=year_col)
    raise ValueError(f"unknown period {period!r}; use 'before' or 'trailing'")


def price_date_filter(prices: DataFrame, *, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every price row recorded strictly before the look-back start, nulls kept."""
    return prices.where(before_start(lookback_start(as_of, days)))


def price_values(prices: DataFrame, symbol: str, *, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The (recorded_date, value) rows one symbol's single-stock overview is computed from."""
    start = lookback_start(as_of, days)
    return prices.where((F.col("symbol") == F.lit(symbol)) & year_to_start(start)).select(
        "recorded_date", "value"
    )


# ---------------------------------------------------------------- aggregates


def range_volume_aggregates(value: str = "value", volume: str = "share_volume") -> list[Column]:
    """low, high, 64-bit volume total and the number of non-null volumes."""
    return [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(F.col(volume).cast("long")).alias("total_volume"),
        F.count(volume).alias("volume_rows"),
    ]


def average_volume(total: str = "total_volume", rows: str = "volume_rows") -> Column:
    """Average volume truncated toward zero; the divisor is the number of volumes."""
    return F.when(F.col(rows) > 0, F.expr(f"`{total}` div `{rows}`").cast("int"))


def overview_columns(name: Column | None = None) -> list[Column]:
    """The five overview columns from an aggregate of range_volume_aggregates."""
    return [
        F.col("symbol"),
        (name if name is not None else F.lit(None).cast("string")).alias("company_name"),
        F.col("low").alias("thirty_day_low"),
        F.col("high").alias("thirty_day_high"),
        average_volume().alias("thirty_day_average_volume"),
    ]


def company_names(companies: DataFrame) -> DataFrame:
    """One row per exact symbol with the greatest non-null name in code-point order.

    Repeated company rows then cannot multiply prices in a join.
    """
    return companies.groupBy("symbol").agg(F.max("name").alias("company_name"))


def overview_from_selection(selected: DataFrame, companies: DataFrame | None, *, how: str) -> DataFrame:
    """Aggregate selected price rows per symbol, then attach the company name.

    Aggregating first shrinks the price side to one row per symbol before the
    join, so only that small result and the deduplicated companies meet.
    """
    per_symbol = selected.groupBy("symbol").agg(*range_volume_aggregates())
    if companies is None:
        return per_symbol.select(*overview_columns())
    joined = per_symbol.join(company_names(companies), "symbol", how)
    return joined.select(*overview_columns(F.col("company_name")))


def volume_totals() -> list[Column]:
    """Exact 64-bit volume total, number of volumes and number of rows."""
    return [
        F.coalesce(F.sum(F.col("share_volume").cast("long")), F.lit(0)).alias("total_volume"),
        F.count("share_volume").alias("volume_rows"),
        F.count(F.lit(1)).alias("price_rows"),
    ]


def symbol_volume_totals(enriched: DataFrame) -> DataFrame:
    """Per symbol: exact 64-bit volume total, number of volumes and number of rows."""
    return enriched.groupBy("symbol").agg(*volume_totals())


def symbol_extremes(selected: DataFrame, companies: DataFrame) -> DataFrame:
    """Per symbol with a company: its name, volume totals, and the rows with its `high` and `low` price.

    Ties on value go to the greater volume for the high and the smaller one for
    the low (a null volume ranks below every number), then to the earliest day.
    Both rows are null for a symbol without any price.

    A max over a struct is aggregated by sorting every row, so the picks run in
    two steps: one hash aggregate of the highest and lowest value and the volume
    totals, then a join back that keeps only the rows with one of those values.
    Only those few reach the struct tie-break, and the names are attached last.
    """
    per_symbol = selected.groupBy(F.col("symbol").alias("best_symbol")).agg(
        F.max("value").alias("highest"), F.min("value").alias("lowest"), *volume_totals()
    )
    value = F.col("value")
    candidates = selected.join(
        per_symbol,
        (F.col("symbol") == F.col("best_symbol"))
        & ((value == F.col("highest")) | (value == F.col("lowest")) | F.col("highest").isNull()),
    )
    day = F.unix_date("recorded_date")
    rank = [F.col("share_volume").isNotNull().alias("known"), F.coalesce("share_volume", F.lit(0)).alias("volume")]
    row = ["recorded_date", "value", "share_volume"]
    high = F.max(F.when(value == F.col("highest"), F.struct(*rank, (-day).alias("day"), *row)))
    low = F.min(F.when(value == F.col("lowest"), F.struct(*rank, day.alias("day"), *row)))
    picked = candidates.groupBy("symbol", "total_volume", "volume_rows", "price_rows").agg(high.alias("high"), low.alias("low"))
    return picked.join(company_names(companies), "symbol")


def extreme_row(extremes: DataFrame, which: str) -> DataFrame:
    """The enriched price rows in column `which` ("high" or "low") of symbol_extremes."""
    return extremes.where(F.col(which).isNotNull()).select(
        "symbol", "company_name", f"{which}.recorded_date", f"{which}.value", f"{which}.share_volume"
    )


def price_enriched(prices: DataFrame, companies: DataFrame, *, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Prices before the look-back start with their company name.

    One row per price whose symbol exactly matches a company; companies are
    reduced to one row per symbol first, so duplicates never multiply prices.
    """
    selected = price_date_filter(prices, as_of=as_of, days=days)
    return selected.join(company_names(companies), "symbol", "inner").select(
        "symbol", "recorded_date", "company_name", "value", "share_volume"
    )

