"""Repairs of the stored tables: derived figures that the feed left stale, and symbols it misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_part_columns
from tickerlake.operators.dimension import misspelled_symbols
from tickerlake.operators.history import repaired_changes
from tickerlake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_MEASURES
from tickerlake.session import path_exists
from tickerlake.sources.price_store import read_price_store, upsert_prices
from tickerlake.sources.store import Store


def repair_price_changes(
    spark: SparkSession, path: str, *, format: str = "parquet", options: dict[str, str] | None = None
) -> list[int]:
    """Bring previous values and changes in the store at `path` in line with its prices.

    Only rows that change are upserted, so only their months are written, and
    repairing a repaired store writes nothing.  A stopped run can be run again:
    prices themselves never change, so it comes to the same figures.  Returns
    the years written.
    """
    prices = read_price_store(spark, path, format=format, options=options)
    return upsert_prices(repaired_changes(prices), path, format=format, options=options)


def last_words(deliveries: DataFrame, wrong: DataFrame, keys: DataFrame) -> DataFrame:
    """The row that each key ends with if all `deliveries` had carried the right symbol.

    The last file counts, and within it the greatest measures.  Rows that were in
    the store from the start count only where no file delivers the key; of those,
    the one that was spelled right comes first.
    """
    right = wrong.select(F.col("symbol").alias("misspelled"), "symbol").distinct()
    from_start = F.col("known_from").isNull() & (F.col("misspelled") == F.col("symbol"))
    return (
        deliveries.withColumnRenamed("symbol", "misspelled")
        .join(wrong.unionByName(right), "misspelled")
        .join(keys, PRICE_KEY, "left_semi")
        .groupBy(*PRICE_KEY)
        .agg(F.max(F.struct("known_from", "file_name", from_start.alias("right"), *PRICE_MEASURES)).alias("row"))
        .select(*PRICE_KEY, *[F.col(f"row.{m}").alias(m) for m in PRICE_MEASURES])
    )


def _plan_symbol_repair(spark: SparkSession, store: Store, deliveries: DataFrame, plan_path: str) -> None:
    prices, companies = store.prices(spark), store.companies(spark)
    misspelled_symbols(prices, companies).write.parquet(f"{plan_path}/symbols")
    wrong = spark.read.parquet(f"{plan_path}/symbols")
    symbol = F.coalesce(F.col("right"), F.col("symbol")).alias("symbol")
    renamed = wrong.select(F.col("misspelled").alias("symbol"), F.col("symbol").alias("right"))
    companies.join(renamed, "symbol", "left").select(symbol, "name", "address").write.parquet(f"{plan_path}/company")
    moved = prices.select(F.col("symbol").alias("misspelled"), "recorded_date").join(wrong, "misspelled")
    old = prices.select(*PRICE_KEY, F.col("value").alias("old_value"))
    moved.join(old, PRICE_KEY, "left").join(last_words(deliveries, wrong, moved), PRICE_KEY).write.parquet(f"{plan_path}/prices")


def repair_symbols(spark: SparkSession, store: Store, deliveries: DataFrame, plan_path: str) -> DataFrame:
    """Fold misspelled symbols of both stored tables into the right ones.

    `deliveries` holds all that the store was ever given, as in
    operators.versions: the key, `known_from`, `file_name` and the measures.  It
    tells which of two spellings had the last word on a day.  Returns one row per
    misspelled symbol and day, with the value under the right symbol before and after.

    The whole repair is written to `plan_path` before a table changes.  After a
    stop, run it again with the same folder: it applies the same plan.  If it
    stopped while the plan was being written, nothing has changed yet, and the
    next run needs another folder.
    """
    if not path_exists(spark, f"{plan_path}/prices/_SUCCESS"):
        _plan_symbol_repair(spark, store, deliveries, plan_path)
    changes = spark.read.parquet(f"{plan_path}/prices")
    rows = changes.select("*", *date_part_columns(F.col("recorded_date"))).select(*PRICE_COLUMNS).distinct()
    store.upsert_prices(rows, changes.select(F.col("misspelled").alias("symbol"), "recorded_date"))
    store.load_companies(spark.read.parquet(f"{plan_path}/company"))
    return changes.select("misspelled", "recorded_date", "symbol", "old_value", F.col("value").alias("new_value"))
