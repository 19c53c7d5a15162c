"""Whole-history views of the price store: calendar rollups, rolling windows,
market breadth, point-in-time lookups and coverage.

Windows here are partitioned by symbol.  A symbol holds at most one row per
trading day, so a window partition is bounded by the fixed date span (about
2,600 rows per decade) however many symbols the store grows to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_DAYS, as_date, weekdays_between
from tickerlake.operators.overview import average_volume, range_volume_aggregates


def _calendar_overview(prices: DataFrame, keys: list) -> DataFrame:
    return prices.groupBy(*keys).agg(
        *range_volume_aggregates(), F.count(F.lit(1)).alias("trading_days")
    )


def yearly_overview(prices: DataFrame) -> DataFrame:
    """Per symbol and calendar year: low, high, average volume, trading days."""
    keys = ["symbol", F.year("recorded_date").alias("year")]
    return _calendar_overview(prices, keys).select(
        "symbol", "year", "low", "high", average_volume().alias("average_volume"), "trading_days"
    )


def monthly_overview(prices: DataFrame) -> DataFrame:
    """Per symbol and calendar month: low, high, average volume, trading days."""
    keys = ["symbol", F.year("recorded_date").alias("year"), F.month("recorded_date").alias("month")]
    return _calendar_overview(prices, keys).select(
        "symbol", "year", "month", "low", "high", average_volume().alias("average_volume"), "trading_days"
    )


def rolling_overview(prices: DataFrame, *, days: int = DEFAULT_DAYS) -> DataFrame:
    """For every stored day d of a symbol, the overview of d - days < date <= d.

    A range frame over the day number counts calendar days, so gaps and
    weekends shorten the window instead of reaching further back.
    """
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("recorded_date"))
        .rangeBetween(-(int(days) - 1), 0)
    )
    return prices.select(
        "symbol",
        "recorded_date",
        F.min("value").over(window).alias("low"),
        F.max("value").over(window).alias("high"),
        F.sum(F.col("share_volume").cast("long")).over(window).alias("total_volume"),
        F.count("share_volume").over(window).alias("volume_rows"),
        F.count(F.lit(1)).over(window).alias("window_rows"),
    ).select(
        "symbol", "recorded_date", "low", "high", average_volume().alias("average_volume"), "window_rows"
    )


def market_daily_summary(prices: DataFrame) -> DataFrame:
    """Per trading day: symbols traded, total volume, advancers, decliners, unchanged."""
    change = F.col("value_change")
    return prices.groupBy("recorded_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.coalesce(F.sum(F.col("share_volume").cast("long")), F.lit(0)).alias("total_volume"),
        F.count_if(change > 0).alias("advancers"),
        F.count_if(change < 0).alias("decliners"),
        F.count_if(change == 0).alias("unchanged"),
    )


def volume_by_date(prices: DataFrame, written: list) -> DataFrame:
    """Per date: rows, total volume, and whether it is among the dates `written` again."""
    return prices.groupBy("recorded_date").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.coalesce(F.sum(F.col("share_volume").cast("long")), F.lit(0)).alias("total_volume"),
    ).withColumn("rewritten", F.col("recorded_date").isin(written))


def latest_price_as_of(prices: DataFrame, *, as_of=None) -> DataFrame:
    """Each symbol's most recent non-null price on or before `as_of`.

    A hash aggregate finds each symbol's latest date (map-side combined); a
    semi-join on (symbol, date) against that one-row-per-symbol result then
    picks the rows.  Dates are unique per symbol, so the pick is exact and no
    aggregate has to sort rows.
    """
    as_of = as_date(as_of)
    eligible = prices.where((F.col("recorded_date") <= F.lit(as_of)) & F.col("value").isNotNull())
    latest = eligible.groupBy(F.col("symbol").alias("latest_symbol")).agg(
        F.max("recorded_date").alias("latest_date")
    )
    picked = eligible.join(
        latest,
        (F.col("symbol") == F.col("latest_symbol")) & (F.col("recorded_date") == F.col("latest_date")),
        "left_semi",
    )
    return picked.select("symbol", "recorded_date", "value", "previous_value", "share_volume")


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: first and last day, rows, and weekdays in that span with no row.

    A symbol has one row a day, so its weekday rows are counted as they are.
    """
    spans = prices.groupBy("symbol").agg(
        F.min("recorded_date").alias("first_date"),
        F.max("recorded_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.weekday("recorded_date") < 5).alias("weekday_rows"),
    )
    return spans.select(
        "symbol",
        "first_date",
        "last_date",
        "rows",
        (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("weekday_rows")).alias(
            "missing_weekdays"
        ),
    )


def price_consistency_check(prices: DataFrame) -> DataFrame:
    """One row per (price row, problem) where delivered figures disagree.

    missing: a price figure is null (nothing else is checked then).
    change: value_change differs from value - previous_value by more than 1e-4.
    percent: percent_change differs from the implied percent by more than 0.01.
    previous: previous_value differs from the symbol's preceding stored value.
    """
    ordered = Window.partitionBy("symbol").orderBy("recorded_date")
    value, prev = F.col("value"), F.col("previous_value")
    change, percent = F.col("value_change"), F.col("percent_change")
    preceding = F.lag("value").over(ordered)
    checked = prices.select(
        "symbol",
        "recorded_date",
        value.alias("value"),
        prev.alias("previous_value"),
        change.alias("value_change"),
        percent.alias("percent_change"),
        preceding.alias("preceding_value"),
    )
    missing = value.isNull() | prev.isNull() | change.isNull() | percent.isNull()
    problems = F.array(
        F.when(missing, F.lit("missing")),
        F.when(~missing & (F.abs(change - (value - prev)) > 0.0001), F.lit("change")),
        F.when(
            ~missing & (prev != 0) & (F.abs(percent - change / prev * 100) > 0.01), F.lit("percent")
        ),
        F.when(
            ~missing & F.col("preceding_value").isNotNull() & (F.col("preceding_value") != prev),
            F.lit("previous"),
        ),
    )
    return (
        checked.select("symbol", "recorded_date", F.explode(F.array_compact(problems)).alias("problem"))
    )


def volume_overflow_symbols(enriched: DataFrame) -> DataFrame:
    """Symbols whose exact volume total exceeds 2^31 - 1, with the wrapped 32-bit total."""
    totals = enriched.groupBy("symbol").agg(
        F.sum(F.col("share_volume").cast("long")).alias("total_volume"),
        F.count("share_volume").alias("volume_rows"),
    )
    wrapped = F.expr("cast(((total_volume + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 as int)")
    return totals.where(F.col("total_volume") > F.lit(2147483647)).select(
        "symbol", "total_volume", "volume_rows", wrapped.alias("wrapped_total")
    )


def approx_volume_quantiles(prices: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile volume per symbol.

    percentile_approx keeps a mergeable quantile summary per group, so the
    aggregate is partial on the map side like any other; its rank error is at
    most n / accuracy.  A symbol holds at most one volume per trading day, a
    few thousand values, well under the default accuracy, so the answer is
    the exact value at position ceil(q * n).
    """
    return (
        prices.where(F.col("share_volume").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("share_volume").alias("volume_rows"),
            F.percentile_approx("share_volume", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "symbol",
            "volume_rows",
            F.col("q")[0].cast("int").alias("median_volume"),
            F.col("q")[1].cast("int").alias("p90_volume"),
        )
    )


def price_gaps_report(prices: DataFrame) -> DataFrame:
    """Per symbol and month, the weekdays without a price and the nearest known prices before and after each.

    Each known price looks ahead to the next one, and only the days between are
    expanded.  Two marks without a price, one day outside the symbol's first and
    last row, turn missing days at either end into gaps like any other.
    """
    known = prices.where(F.col("value").isNotNull()).select("symbol", "recorded_date", "value")
    ends = prices.groupBy("symbol").agg(F.min("recorded_date").alias("first"), F.max("recorded_date").alias("last"))
    marks = ends.select(
        "symbol",
        F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("recorded_date"),
        F.lit(None).cast("double").alias("value"),
    )
    order = Window.partitionBy("symbol").orderBy("recorded_date")
    day = F.explode(F.sequence(F.date_add("recorded_date", 1), F.date_sub("next_date", 1))).alias("day")
    missing = (
        known.unionByName(marks)
        .select(
            "symbol",
            "recorded_date",
            F.col("value").alias("before"),
            F.lead("recorded_date").over(order).alias("next_date"),
            F.lead("value").over(order).alias("after"),
        )
        .where(F.datediff("next_date", "recorded_date") > 1)
        .select("symbol", "before", "after", day)
        .where(F.weekday("day") < 5)
    )
    # A month has 23 weekdays at most, so these lists stay short.
    days = F.array_sort(F.collect_list(F.struct("day", "before", "after")))
    return (
        missing.groupBy("symbol", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(days.alias("days"))
        .select(
            "symbol",
            "year",
            "month",
            F.col("days.day").alias("missing_days"),
            F.col("days.before").alias("prices_before"),
            F.col("days.after").alias("prices_after"),
        )
    )


def repaired_changes(prices: DataFrame) -> DataFrame:
    """All price rows with previous value and changes worked out anew from the stored prices.

    The previous value is the symbol's last known price before the row.  Where
    there is none, the delivered one stays, as the store may not reach back far
    enough.  Changes are not rounded; the percentage of a previous value of 0 is null.
    """
    earlier = Window.partitionBy("symbol").orderBy("recorded_date").rowsBetween(Window.unboundedPreceding, -1)
    known = F.last("value", ignorenulls=True).over(earlier)
    previous = F.col("previous_value")
    return (
        prices.withColumn("previous_value", F.coalesce(known, previous))
        .withColumn("value_change", F.col("value") - previous)
        .withColumn("percent_change", F.when(previous != 0, F.col("value_change") / previous * 100))
        .select(*prices.columns)
    )
