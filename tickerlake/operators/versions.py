"""Every value that the price store held for a symbol and day, with the time it became known.

A history has one row per version: the key, its version number, when and from
which file it became known, until when it held, and the measures.  A version
starts only where a measure changes; a return to older values is a new version.
Rows that were in the store before its first load are known from the start, so
their time and file are null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_part_columns
from tickerlake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_MEASURES

HISTORY_COLUMNS = [*PRICE_KEY, "version", "known_from", "known_until", "file_name", *PRICE_MEASURES]


def file_rows(rows: DataFrame) -> DataFrame:
    """The row that each file leaves for a key: the one with the greatest measures, as in a load."""
    return (
        rows.groupBy(*PRICE_KEY, "received_at", "file_name")
        .agg(F.max(F.struct(*PRICE_MEASURES)).alias("row"))
        .select(*PRICE_KEY, F.col("received_at").alias("known_from"), "file_name", "row.*")
    )


def first_versions(prices: DataFrame) -> DataFrame:
    """A history in which every stored row is the first and only version of its key."""
    never = F.lit(None).cast("timestamp")
    return prices.select(
        *PRICE_KEY,
        F.lit(1).alias("version"),
        never.alias("known_from"),
        never.alias("known_until"),
        F.lit(None).cast("string").alias("file_name"),
        *PRICE_MEASURES,
    )


def deliveries(prices: DataFrame, loaded: DataFrame) -> DataFrame:
    """All that a store was ever given: the prices it began with, and the rows of each file from file_rows."""
    columns = [*PRICE_KEY, "known_from", "file_name", *PRICE_MEASURES]
    return first_versions(prices).select(*columns).unionByName(loaded.select(*columns))


def extend_versions(history: DataFrame, loaded: DataFrame) -> DataFrame:
    """The history after further files have been applied in order of arrival, then name.

    `loaded` comes from file_rows and should be saved, as it is read several
    times.  Files that the history has already seen add nothing.  Others must
    have arrived after those, since values that never made a version are gone.

    Only the keys that the files deliver are put in order again.  All other
    versions pass through as they are, without a shuffle while the delivered
    keys are few enough to broadcast.
    """
    touched = loaded.select(*PRICE_KEY).distinct()
    moments = [*PRICE_KEY, "known_from", "file_name", *PRICE_MEASURES]
    order = Window.partitionBy(*PRICE_KEY).orderBy(F.asc_nulls_first("known_from"), F.asc_nulls_first("file_name"))
    measures = F.struct(*PRICE_MEASURES)
    chains = (
        history.join(touched, PRICE_KEY, "left_semi")
        .select(*moments)
        .unionByName(loaded.select(*moments))
        .select("*", F.row_number().over(order).alias("place"), F.lag(measures).over(order).alias("before"))
        .where((F.col("place") == 1) | ~measures.eqNullSafe(F.col("before")))
        .select("*", F.row_number().over(order).alias("version"), F.lead("known_from").over(order).alias("known_until"))
    )
    others = history.join(touched, PRICE_KEY, "left_anti")
    return others.select(*HISTORY_COLUMNS).unionByName(chains.select(*HISTORY_COLUMNS))


def prices_known_at(history: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The price store as it was at a moment, or as it is now."""
    held = F.col("known_until").isNull()
    if moment is not None:
        begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(moment))
        held = begun & (held | (F.col("known_until") > F.lit(moment)))
    return history.where(held).select("*", *date_part_columns(F.col("recorded_date"))).select(*PRICE_COLUMNS)
