"""Recovery of good lines from rejected ticker files, after the load that rejected them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import ticker as tk
from tickerlake.schemas import PRICE_KEY, PRICE_MEASURES
from tickerlake.sources.store import Store


def late_rows(checked: DataFrame) -> DataFrame:
    """Rows of rejected files that are still the last word on their key.

    `checked` holds the lines of all files.  A row that a later file delivers
    again, whether that was accepted or not, is out of date and stays out.
    """
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return tk.last_deliveries(tk.parse_checked(checked)).join(rejected, "file_name", "left_semi")


def release_quarantined(checked: DataFrame, store: Store, report_path: str) -> DataFrame:
    """Load the late rows into the store and report each: its file, and whether it was new, changed a row or repeated it.

    The report is written before the store changes, and the store is filled from
    it.  After a stop, run it again with another report path: rows that already
    got through are then reported as the same.  Invalid lines stay in quarantine.
    """
    spark = checked.sparkSession
    late = late_rows(checked)
    kinds = tk.corrections(store.prices(spark), late).select(*PRICE_KEY, "kind")
    late.join(kinds, PRICE_KEY).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    store.upsert_prices(report.drop("file_name", "kind"))
    return report.select(*PRICE_KEY, "file_name", "kind", *PRICE_MEASURES)
