"""The overview request log: cleaning, demand counts and symbol repair.

The log is the largest table and is skewed: one symbol can carry a large
share of all requests.  Everything here is therefore either a shuffle on
request_id (unique per request, so never skewed) or an aggregate that Spark
combines on the map side before the shuffle, so a hot symbol costs one
partial row per task, not one task for all its rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tickerlake.functions.dates import utc_day, utc_hour_start
from tickerlake.operators.dimension import price_symbols
from tickerlake.schemas import REQUEST_COLUMNS


def request_dedup(requests: DataFrame) -> DataFrame:
    """One row per request_id; the log's repeated rows are identical copies.

    Because repeats are whole-row copies, a distinct over the row gives one
    row per request_id through a hash aggregate combined map-side, with no
    sort (keeping the first row per request_id would need one).
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def request_symbol_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per UTC day and symbol as typed (null = all-stocks)."""
    return requests.groupBy(utc_day(F.col("requested_at")).alias("request_day"), "symbol").agg(
        F.count_distinct("request_id").alias("requests")
    )


def unknown_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Single-stock requests whose symbol text equals no price symbol.

    The price symbols are few, so known requests go before anything is shuffled
    as long as Spark measures that side small enough to broadcast.
    """
    return requests.where(F.col("symbol").isNotNull()).join(price_symbols(prices), "symbol", "left_anti")


def request_unknown_symbols(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Requested symbol texts that equal no price symbol exactly, with demand.

    The unknown requests are reduced per (symbol, request_id), which removes
    repeated log rows and combines a hot spelling's rows map-side.
    """
    per_request = (
        unknown_requests(requests, prices)
        .groupBy("symbol", "request_id")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    return per_request.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


@pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters become ASCII)."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def normalised_symbol(symbol: Column) -> Column:
    """NFKC, then surrounding white space removed, then upper case."""
    return F.upper(F.regexp_replace(nfkc(symbol), r"^\s+|\s+\z", ""))


def request_symbol_near_matches(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Logged spellings that miss every price symbol only by case, spaces or width.

    The Python normaliser runs once per distinct unknown spelling, a small
    set, after the JVM has reduced the log to (symbol, request count).
    """
    known = price_symbols(prices)
    per_symbol = (
        unknown_requests(requests, prices)
        .groupBy("symbol")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    return (
        per_symbol.withColumn("normalised", normalised_symbol(F.col("symbol")))
        .join(known.select(F.col("symbol").alias("price_symbol")), F.col("normalised") == F.col("price_symbol"))
        .select("symbol", "price_symbol", "requests")
    )


def approx_distinct_symbols_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day: distinct requests and distinct symbol texts requested.

    Both counts are exact, which meets any error bound.  Repeated log rows are
    identical, so a request belongs to one (day, symbol) pair.  Distinct
    requests are counted per pair first; the pairs, bounded by days x symbols,
    then roll up to days.  The log is read once.
    """
    pairs = requests.groupBy(utc_day(F.col("requested_at")).alias("request_day"), "symbol").agg(
        F.count_distinct("request_id").alias("requests")
    )
    return pairs.groupBy("request_day").agg(
        F.sum("requests").alias("requests"), F.count("symbol").alias("distinct_symbols")
    )


def approx_top_requested_symbols(requests: DataFrame, *, share: float = 0.01) -> DataFrame:
    """Symbols asked for in at least `share` of single-stock requests.

    Counts are exact: one request per request_id, then a map-side-combined
    count per symbol, which is cheaper at scale than a sketch that would
    still need the same pass.  N comes from a scalar subquery over the same
    per-symbol counts.
    """
    single = requests.where(F.col("symbol").isNotNull()).select("request_id", "symbol").distinct()
    counts = single.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    return counts.where(F.col("requests") >= F.lit(share) * total)


def request_counts_by_hour(requests: DataFrame, *, lateness_seconds: int = 3600) -> DataFrame:
    """Batch form of the streaming hourly counts: distinct on-time requests per
    UTC hour and kind ('all' for all-stocks requests, else 'single')."""
    on_time = requests.where(
        F.unix_micros("logged_at") - F.unix_micros("requested_at") <= F.lit(lateness_seconds * 1_000_000)
    )
    kind = F.when(F.col("symbol").isNull(), F.lit("all")).otherwise(F.lit("single"))
    return on_time.groupBy(
        utc_hour_start(F.col("requested_at")).alias("hour_start"), kind.alias("kind")
    ).agg(F.count_distinct("request_id").alias("requests"))


def request_latency_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day of the request: how many requests reached the log on time, minutes, hours or days late.

    `longest_delay_us` is the lateness bound that would lose none of the day's requests.
    """
    delay = F.unix_micros("logged_at") - F.unix_micros("requested_at")
    once = requests.select("request_id", utc_day(F.col("requested_at")).alias("request_day"), delay.alias("delay")).distinct()
    minute, hour, day, delay = 60_000_000, 3_600_000_000, 86_400_000_000, F.col("delay")
    return once.groupBy("request_day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(delay <= minute).alias("on_time"),
        F.count_if((delay > minute) & (delay <= hour)).alias("minutes_late"),
        F.count_if((delay > hour) & (delay <= day)).alias("hours_late"),
        F.count_if(delay > day).alias("days_late"),
        F.max(delay).alias("longest_delay_us"),
    )


SERVICE_UTC_OFFSET_HOURS = -5


def request_lookback(requests: DataFrame, *, days: int = 30, utc_offset_hours: int = SERVICE_UTC_OFFSET_HOURS) -> DataFrame:
    """Per request: the service's local date at request time and the start it implies.

    The local date is taken from the instant shifted by the service's fixed
    UTC offset, independent of the session time zone.
    """
    micros = F.unix_micros("requested_at") + F.lit(utc_offset_hours * 3_600_000_000)
    local_day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    return (
        requests.select("request_id", "requested_at", "start")
        .distinct()
        .select(
            "request_id",
            "requested_at",
            local_day.alias("as_of"),
            F.date_sub(local_day, int(days)).alias("start"),
            F.col("start").alias("logged_start"),
        )
    )
