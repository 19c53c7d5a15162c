"""A history of price versions on disk, in step with the price store.

It has one folder per year and month of the recorded date, like the store, and
each load rewrites only the months that it delivers.  Months change places as in
partition_swap, so a stopped load can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.versions import HISTORY_COLUMNS, extend_versions, first_versions
from tickerlake.schemas import PRICE_KEY
from tickerlake.sources.partition_swap import finish_replacement, replace_partitions

MONTH = ["year", "month"]


def _arranged(history: DataFrame) -> DataFrame:
    order = [*MONTH, *PRICE_KEY, "version"]
    dated = history.select("*", F.year("recorded_date").alias("year"), F.month("recorded_date").alias("month"))
    return dated.repartitionByRange(*order).sortWithinPartitions(*order)


def start_history(prices: DataFrame, path: str) -> None:
    """Begin a history with the rows that the store holds now."""
    _arranged(first_versions(prices)).write.mode("overwrite").partitionBy(*MONTH).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def record_load(loaded: DataFrame, path: str) -> None:
    """Add the rows of newly arrived files (see file_rows) to the history at `path`."""
    spark = loaded.sparkSession
    finish_replacement(spark, path, len(MONTH))
    month = F.year("recorded_date") * 100 + F.month("recorded_date")
    months = [row[0] for row in loaded.select(month).distinct().collect()]
    if months:
        current = spark.read.parquet(path).where((F.col("year") * 100 + F.col("month")).isin(months))
        replace_partitions(_arranged(extend_versions(current.select(*HISTORY_COLUMNS), loaded)), path, MONTH)
