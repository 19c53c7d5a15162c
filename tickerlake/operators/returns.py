"""Daily returns of stocks, alone and against the market.

A return compares a price with the symbol's price before it, however many days
lie between.  Rows whose price is not a finite number above 0 do not count.  All
windows are partitioned by symbol, which holds one row per trading day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _over(amount: Column, divisor: Column) -> Column:
    return F.when(divisor != 0, amount / divisor)


def daily_returns(prices: DataFrame) -> DataFrame:
    """(symbol, recorded_date, value, daily_return, fall) of every usable price.

    daily_return is null on a symbol's first day.  fall is how far the price
    lies below the symbol's highest price so far, as a share of that.
    """
    history = Window.partitionBy("symbol").orderBy("recorded_date")
    value = F.col("value")
    return prices.where((value > 0) & (value < float("inf"))).select(
        "symbol",
        "recorded_date",
        "value",
        (value / F.lag("value").over(history) - 1).alias("daily_return"),
        (1 - value / F.max("value").over(history)).alias("fall"),
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """(recorded_date, market_return): the plain mean of all returns on each day."""
    return (
        returns.where(F.col("daily_return").isNotNull())
        .groupBy("recorded_date")
        .agg(F.avg("daily_return").alias("market_return"))
    )


def symbol_risk_report(prices: DataFrame) -> DataFrame:
    """Per symbol: returns, their standard deviation, beta against the market and the worst fall from a peak.

    The market has one row per trading day, a set that the calendar bounds, so
    Spark can join it without moving the returns.
    """
    returns = daily_returns(prices)
    own, market = F.col("daily_return"), F.when(F.col("daily_return").isNotNull(), F.col("market_return"))
    return (
        returns.join(market_returns(returns), "recorded_date", "left")
        .groupBy("symbol")
        .agg(
            F.count(own).alias("returns"),
            F.stddev_samp(own).alias("deviation"),
            F.covar_pop(own, market).alias("together"),
            F.var_pop(market).alias("spread"),
            F.max("fall").alias("max_drawdown"),
        )
        .select(
            "symbol",
            "returns",
            F.when(F.col("returns") >= 2, F.col("deviation")).alias("volatility"),
            F.when(F.col("returns") >= 2, _over(F.col("together"), F.col("spread"))).alias("beta"),
            "max_drawdown",
        )
    )


def momentum_backtest(prices: DataFrame, *, months_back: int = 12) -> DataFrame:
    """Whether stocks that rose most over the past year do better in the next month.

    Every month, the stocks are put in order of their rise over `months_back`
    months and cut into tenths.  One row per month and tenth gives the number of
    stocks, how many have a price in the following month, and their mean return
    until then.  Only past prices decide a stock's tenth.
    """
    value, month = F.col("value"), F.year("recorded_date") * 12 + F.month("recorded_date") - 1
    closes = (
        prices.where((value > 0) & (value < float("inf")))
        .groupBy("symbol", month.alias("month"))
        .agg(F.max(F.struct("recorded_date", "value"))["value"].alias("close"))
    )
    history = Window.partitionBy("symbol").orderBy("month")

    def close_at(months: int) -> Column:
        return F.first("close").over(history.rangeBetween(months, months))

    rises = closes.select(
        "symbol", "month", (F.col("close") / close_at(-months_back)).alias("rise"), (close_at(1) / F.col("close") - 1).alias("next")
    ).where(F.col("rise").isNotNull())
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy("rise", "symbol"))
    tenth = F.ceil(10 * place / F.count(F.lit(1)).over(in_month)).cast("int")
    return (
        rises.select("month", "next", tenth.alias("tenth"))
        .groupBy("month", "tenth")
        .agg(F.count(F.lit(1)).alias("stocks"), F.count("next").alias("stocks_next"), F.avg("next").alias("next_return"))
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("year"),
            (F.col("month") % 12 + 1).cast("int").alias("month"),
            "tenth",
            "stocks",
            "stocks_next",
            "next_return",
        )
    )
