"""Continuous ticker ingest: watch a folder, load each arriving file once.

A Structured Streaming file source discovers new files (oldest modification
time first) and records which files it has handed out in its checkpoint.
Each micro-batch runs the same load as the batch job: number the lines,
check every line, quarantine rejected files, log counts, upsert accepted
rows.  The upsert replaces keys, and quarantine and log rows are written only
for files not already recorded, so a micro-batch that is replayed after a
stop leaves the store exactly as one run would: no file is skipped and none
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.plans.ingest import ingest_lines
from tickerlake.sources.ticker_files import (
    located_lines,
    number_located_lines,
    root_path,
    read_text_tree,
)
from tickerlake.streaming.batches import limit_batches


def start_ticker_ingest(
    spark: SparkSession,
    watch_dir: str,
    store_path: str,
    *,
    checkpoint_path: str,
    quarantine_path: str,
    log_path: str,
    arrivals: DataFrame | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
    store_format: str = "parquet",
    store_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the watcher; returns the running query.

    With available_now=True the query loads every file present and stops,
    which suits a scheduled job; otherwise it polls every `processing_time`.
    Each micro-batch rewrites the months it changes, so one takes in as many
    files as limit_batches allows unless `files_per_batch` is given.
    """
    root = root_path(spark, watch_dir)
    reader = limit_batches(spark.readStream, files_per_batch).option("maxFileAge", "36500d")
    located = located_lines(read_text_tree(reader, watch_dir))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_located_lines(batch, root, arrivals=arrivals)
        ingest_lines(
            lines,
            store_path,
            quarantine_path=quarantine_path,
            log_path=log_path,
            strip_cr=False,
            store_format=store_format,
            store_options=store_options,
        )

    writer = (
        located.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
