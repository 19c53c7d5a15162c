"""Batch answers to logged overview requests: one overview per request.

Each request asks for the overview of its own look-back, so a naive plan
joins every request to every price row of its symbol (a range join whose size
is requests x trading days).  Instead, the distinct (symbol, start) pairs the
requests carry become *anchor* rows that are unioned into the price rows of
the same symbol; one window pass over each symbol's history then leaves the
answer on each anchor, and requests pick it up with an equi-join on
(symbol, start).  Work grows with prices + distinct anchors, not with their
product, and the per-symbol windows are bounded by the fixed date span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_DAYS
from tickerlake.operators.overview import average_volume, company_names


def _single_requests(requests: DataFrame, *, repeated: bool = True) -> DataFrame:
    """One row per single-stock request: request_id, symbol, start.

    Pass repeated=False for requests that hold each request_id once, which saves a shuffle.
    """
    single = requests.where(F.col("symbol").isNotNull()).select("request_id", "symbol", "start")
    return single.distinct() if repeated else single


def _anchors(requests: DataFrame) -> DataFrame:
    """Distinct (symbol, start) pairs of single-stock requests.

    Taken from the raw log: repeated rows carry the same pair, so no
    de-duplication is needed first, and the distinct is combined map-side,
    which collapses a hot symbol's requests before the shuffle.
    """
    return requests.where(F.col("symbol").isNotNull()).select("symbol", "start").distinct()


def _anchored(prices: DataFrame, anchors: DataFrame, anchor_date, *, by_year: bool, prune: bool) -> DataFrame:
    """Union anchors (symbol, start) at `anchor_date` with the price rows they need.

    With prune=True, prices are first cut to the anchors' symbols (and years,
    for the year-to-start period) by a semi-join against that small distinct
    set, so a micro-batch of a few requests does not window the whole store;
    on a year-partitioned store the year key also lets Spark prune
    partitions.  Over a whole log nearly every symbol and year is needed, and
    the cut would only cost another pass over the log.
    """
    if prune and by_year:
        needed = anchors.select("symbol", F.year("start").alias("year")).distinct()
        prices = prices.join(needed, ["symbol", "year"], "left_semi")
    elif prune:
        prices = prices.join(anchors.select("symbol").distinct(), "symbol", "left_semi")
    price_rows = prices.select(
        "symbol",
        "recorded_date",
        "value",
        "share_volume",
        F.lit(None).cast("date").alias("start"),
        F.lit(0).alias("is_anchor"),
    )
    anchor_rows = anchors.select(
        "symbol",
        anchor_date.alias("recorded_date"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("int").alias("share_volume"),
        "start",
        F.lit(1).alias("is_anchor"),
    )
    return price_rows.unionByName(anchor_rows)


def _answers(rows: DataFrame, window: Window) -> DataFrame:
    """Overview columns of every anchor row under `window`."""
    return (
        rows.select(
            "symbol",
            "start",
            "is_anchor",
            F.min("value").over(window).alias("low"),
            F.max("value").over(window).alias("high"),
            F.sum(F.col("share_volume").cast("long")).over(window).alias("total_volume"),
            F.count("share_volume").over(window).alias("volume_rows"),
        )
        .where(F.col("is_anchor") == 1)
        .select(
            "symbol",
            "start",
            F.col("low").alias("thirty_day_low"),
            F.col("high").alias("thirty_day_high"),
            average_volume().alias("thirty_day_average_volume"),
        )
    )


def _year_to_start(anchors: DataFrame, prices: DataFrame, *, prune: bool = False) -> DataFrame:
    """The overview of each (symbol, start) from 1 January of start's year up to the day before start.

    Anchors sort before same-day prices, so a frame ending at the anchor holds
    exactly the earlier rows of that year.
    """
    rows = _anchored(prices, anchors, F.col("start"), by_year=True, prune=prune)
    window = (
        Window.partitionBy("symbol", F.year("recorded_date"))
        .orderBy(F.col("recorded_date"), F.col("is_anchor").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _answers(rows, window)


def request_overviews(
    requests: DataFrame, prices: DataFrame, *, prune_prices: bool = False, repeated: bool = True
) -> DataFrame:
    """Per single-stock request: the year-to-start overview of its exact symbol.

    With repeated=False, `requests` must hold each request_id once.
    """
    answers = _year_to_start(_anchors(requests), prices, prune=prune_prices)
    return _single_requests(requests, repeated=repeated).join(answers, ["symbol", "start"], "left").select(
        "request_id", "symbol", "thirty_day_low", "thirty_day_high", "thirty_day_average_volume"
    )


def restated_request_answers(requests: DataFrame, stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Single-stock requests whose year-to-start overview a load has changed, with the old and the new answer.

    `stored` is the price store before the load.  `changed` holds the loaded rows
    that are new or differ from it, and should be saved, as it is read several
    times.  A row can only change answers of its own symbol and year, so nothing
    but these symbol-years is windowed, once as they were and once as they are.
    """
    symbol_years = changed.select("symbol", "year").distinct()
    before = stored.join(symbol_years, ["symbol", "year"], "left_semi")
    after = before.join(changed.select("symbol", "recorded_date"), ["symbol", "recorded_date"], "left_anti").unionByName(changed)
    anchors = (
        _anchors(requests)
        .withColumn("year", F.year("start"))
        .join(symbol_years, ["symbol", "year"], "left_semi")
        .select("symbol", "start")
    )
    names = ["low", "high", "average_volume"]
    old, new = (
        _year_to_start(anchors, prices).toDF("symbol", "start", *[f"{time}_{name}" for name in names])
        for time, prices in (("old", before), ("new", after))
    )
    differs = F.lit(False)
    for name in names:
        differs = differs | ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    restated = old.join(new, ["symbol", "start"]).where(differs)
    return (
        _single_requests(requests)
        .join(restated, ["symbol", "start"])
        .select("request_id", "symbol", "start", *[f"{time}_{name}" for time in ("old", "new") for name in names])
    )


def request_overviews_trailing(
    requests: DataFrame, prices: DataFrame, *, days: int = DEFAULT_DAYS, prune_prices: bool = False
) -> DataFrame:
    """Per single-stock request: the overview of start < date <= start + days."""
    single = _single_requests(requests)
    rows = _anchored(
        prices, _anchors(requests), F.date_add(F.col("start"), int(days)), by_year=False, prune=prune_prices
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("recorded_date"))
        .rangeBetween(-(int(days) - 1), 0)
    )
    answers = _answers(rows, window)
    return single.join(answers, ["symbol", "start"], "left").select(
        "request_id", "symbol", "thirty_day_low", "thirty_day_high", "thirty_day_average_volume"
    )


def all_stocks_overviews_for_starts(
    starts: DataFrame, prices: DataFrame, companies: DataFrame
) -> DataFrame:
    """The all-stocks overview (rows before start) for each date in `starts`.

    A running aggregate per symbol is valid for every start between the day
    after a trading day and the next trading day.  Each running row is
    expanded over those calendar days only (about 1.4 rows per price row) and
    meets the distinct starts in an equi-join; starts are distinct calendar
    dates, a set bounded by the calendar, and Spark broadcasts it when its
    measured size allows.
    """
    starts = starts.select("start").where(F.col("start").isNotNull()).distinct()
    # The two bounds are fetched once (one small aggregate over the starts) and
    # then act as literals, so the scan below is cut at the last start.
    bounds = starts.agg(F.min("start").alias("first"), F.max("start").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        return _empty_all_stocks(starts.sparkSession)
    first_start, last_start = F.lit(bounds["first"]), F.lit(bounds["last"])
    names = company_names(companies)
    listed = prices.where(F.col("recorded_date") < last_start).join(names.select("symbol"), "symbol", "left_semi")
    history = Window.partitionBy("symbol").orderBy("recorded_date")
    running_frame = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = listed.select(
        "symbol",
        "recorded_date",
        F.min("value").over(running_frame).alias("low"),
        F.max("value").over(running_frame).alias("high"),
        F.sum(F.col("share_volume").cast("long")).over(running_frame).alias("total_volume"),
        F.count("share_volume").over(running_frame).alias("volume_rows"),
        F.lead("recorded_date").over(history).alias("next_date"),
    )
    valid_from = F.greatest(F.date_add("recorded_date", 1), first_start)
    valid_to = F.least(F.coalesce(F.col("next_date"), last_start), last_start)
    expanded = running.where(valid_from <= valid_to).select(
        "symbol",
        F.explode(F.sequence(valid_from, valid_to)).alias("start"),
        "low",
        "high",
        "total_volume",
        "volume_rows",
    )
    return (
        expanded.join(starts, "start")
        .join(names, "symbol")
        .select(
            "start",
            "symbol",
            "company_name",
            F.col("low").alias("thirty_day_low"),
            F.col("high").alias("thirty_day_high"),
            average_volume().alias("thirty_day_average_volume"),
        )
    )


def _empty_all_stocks(spark) -> DataFrame:
    return spark.createDataFrame(
        [],
        "start date, symbol string, company_name string, thirty_day_low double, "
        "thirty_day_high double, thirty_day_average_volume int",
    )


def request_all_stocks_overviews(requests: DataFrame, prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The all-stocks overview for each distinct start of logged all-stocks requests."""
    starts = requests.where(F.col("symbol").isNull()).select("start")
    return all_stocks_overviews_for_starts(starts, prices, companies)
