"""The all-stocks overview kept current while price rows stream in.

Rows are selected by the fixed look-back, joined to the (static, small)
company names and folded into a per-symbol aggregate held in the streaming
state store: min, max, volume total and count, all mergeable, so rows may
arrive in any order and any batch split.  After every micro-batch the
complete current result replaces the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.dates import DEFAULT_DAYS
from tickerlake.operators import overview as ov
from tickerlake.schemas import PRICE_SCHEMA
from tickerlake.streaming.batches import limit_batches


def read_price_stream(spark: SparkSession, source_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    reader = limit_batches(spark.readStream.schema(PRICE_SCHEMA), files_per_batch)
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def live_overview(prices: DataFrame, companies: DataFrame, *, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Streaming all-stocks overview ("before" period) of a price stream."""
    selected = prices.where(ov.period_filter(ov.PERIOD_BEFORE, as_of, days))
    named = selected.join(ov.company_names(companies), "symbol")
    return named.groupBy("symbol", "company_name").agg(*ov.range_volume_aggregates()).select(
        *ov.overview_columns(F.col("company_name"))
    )


def start_live_overview(
    spark: SparkSession,
    source_dir: str,
    companies: DataFrame,
    output_path: str,
    *,
    as_of,
    days: int = DEFAULT_DAYS,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    overview = live_overview(
        read_price_stream(spark, source_dir, files_per_batch=files_per_batch), companies, as_of=as_of, days=days
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        overview.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
