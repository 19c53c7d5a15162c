"""A second copy of the price store, arranged by date, that follows the store load by load.

The rows lie in files sorted by date, so a question about some days reads little
else.  Each load that changes some dates writes these dates in full as a new
generation, one folder, and the newest generation of a date is the one that
counts.  A generation appears by one rename, so a stopped run leaves the copy as it
was and is simply run again.  Fill the copy anew when much of it is out of date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE_SCHEMA
from tickerlake.session import fs_path
from tickerlake.sources.price_store import new_or_changed
from tickerlake.sources.tables import conform

GENERATION = "generation"


def _add_generation(prices: DataFrame, path: str) -> None:
    spark, hidden = prices.sparkSession, f"{path}/_writing-{uuid.uuid4().hex}"
    order = ["recorded_date", "symbol"]
    prices.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(hidden)
    fs, root = fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    number = 1 + max((int(name.split("=")[1]) for name in names if name.startswith(f"{GENERATION}=")), default=0)
    if not fs.rename(fs_path(spark, hidden)[1], fs_path(spark, f"{path}/{GENERATION}={number}")[1]):
        raise OSError(f"could not add generation {number} to {path}")


def fill_date_copy(prices: DataFrame, path: str) -> None:
    """Write all rows of the store to a copy; in an existing copy they replace every date that the store has."""
    _add_generation(prices, path)


def read_date_copy(spark: SparkSession, path: str) -> DataFrame:
    """The rows that count.  Filters on recorded_date reach the scan."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy("recorded_date").agg(F.max(GENERATION).alias(GENERATION))
    return conform(rows.join(newest, ["recorded_date", GENERATION]), PRICE_SCHEMA)


def follow_store(prices: DataFrame, path: str, loaded: DataFrame) -> list[dt.date]:
    """Write again the dates of the copy that differ from the store, among those that `loaded` delivered.

    Loads add and change rows but never remove any, so looking for store rows that
    the copy lacks finds every difference.  Returns the dates written, a list
    that the calendar bounds.
    """
    delivered = [row[0] for row in loaded.select("recorded_date").distinct().collect()]
    if not delivered:
        return []
    copied = read_date_copy(prices.sparkSession, path)
    stored, copied = (df.where(F.col("recorded_date").isin(delivered)) for df in (prices, copied))
    dates = sorted(row[0] for row in new_or_changed(stored, copied).select("recorded_date").distinct().collect())
    if dates:
        _add_generation(prices.where(F.col("recorded_date").isin(dates)), path)
    return dates
