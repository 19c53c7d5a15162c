"""Streaming jobs over the request log.

The log is at-least-once: a request's row can be repeated at any later point
and in any order.

* Exactly-once tables (clean log, answers): the stream is reduced to one row
  per request_id by Spark's streaming de-duplication, whose state store keeps
  every request_id seen, hash-partitioned across tasks, so a repeat is
  recognised however late it comes and each micro-batch costs in proportion
  to its own size.  The clean log goes to the file sink, whose commit log
  makes the output exactly-once across stops; answers are computed per
  micro-batch and written to that batch's own partition, which a replay
  overwrites rather than duplicates.  The key set lives on the executors' disks.

* Hourly counts: running totals per hour, exact however the log's rows are
  ordered.  The state holds the request_ids of an hour together instead of a
  row for each, because all copies of a request name the same hour.  Only rows logged more than an hour after the request are left out,
  which is judged row by row; no watermark drops anything.  An hour is emitted
  when the log has passed the last moment at which a row for it could be
  logged, and corrected if such a row comes after all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerlake.functions.dates import utc_day, utc_hour_start
from tickerlake.operators.asof import request_overviews
from tickerlake.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from tickerlake.session import path_exists
from tickerlake.sources.partition_swap import finish_replacement, replace_partitions
from tickerlake.streaming.batches import limit_batches, planned_by_size, state_on_disk

BATCH = "batch_id"
HOUR_YEAR = "hour_year"
SLICE = "slice"
SLICES = 8


def read_request_stream(spark: SparkSession, source_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files, oldest first."""
    reader = limit_batches(spark.readStream.schema(REQUEST_SCHEMA), files_per_batch)
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool, processing_time: str) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    with state_on_disk(spark):
        return writer.trigger(**trigger).start()


def start_request_dedup(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    *,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep a clean request table with exactly one row per request_id."""
    stream = read_request_stream(spark, source_dir, files_per_batch=files_per_batch)
    clean = stream.dropDuplicates(["request_id"]).select(*REQUEST_COLUMNS)
    writer = (
        clean.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start(spark, writer, available_now, processing_time)


def read_clean_requests(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*REQUEST_COLUMNS)


def start_request_overviews(
    spark: SparkSession,
    source_dir: str,
    prices: DataFrame,
    output_path: str,
    *,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Answer each single-stock request once, against the (static) price store."""
    stream = read_request_stream(spark, source_dir, files_per_batch=files_per_batch)
    single = stream.where(F.col("symbol").isNotNull()).select("request_id", "symbol", "start")
    fresh = single.dropDuplicates(["request_id"])

    def answer(batch: DataFrame) -> None:
        # Reads every row, so that the batch is in the cache before several stages use it at the same time.
        number = batch.agg(F.max(BATCH)).first()[0]
        if number is None:
            return
        answers = request_overviews(batch, prices, prune_prices=True, repeated=False).withColumn(BATCH, F.lit(number))
        (
            answers.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(output_path)
        )

    writer = fresh.writeStream.foreachBatch(_once(answer)).option("checkpointLocation", checkpoint_path)
    return _start(spark, writer, available_now, processing_time)


def read_request_answers(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(
        "request_id", "symbol", "thirty_day_low", "thirty_day_high", "thirty_day_average_volume"
    )


def _running_counts(stream: DataFrame, lateness_seconds: int) -> DataFrame:
    """Distinct on-time requests per UTC hour and kind so far, and when the last request of any kind was logged.

    Requests logged too late count as none but still show how far the log has come.
    An hour is counted in slices of its request_ids, so that a busy one is shared by several tasks.
    """
    on_time = F.unix_micros("logged_at") - F.unix_micros("requested_at") <= F.lit(lateness_seconds * 1_000_000)
    kind = F.when(F.col("symbol").isNull(), F.lit("all")).otherwise(F.lit("single"))
    return stream.groupBy(
        utc_hour_start(F.col("requested_at")).alias("hour_start"),
        kind.alias("kind"),
        F.pmod(F.xxhash64("request_id"), F.lit(SLICES)).alias(SLICE),
    ).agg(
        F.size(F.collect_set(F.when(on_time, F.col("request_id")))).cast("long").alias("requests"),
        F.max("logged_at").alias("last_logged_at"),
    )


def _once(use: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that computes its batch once, however often `use` reads it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(BATCH, F.lit(int(batch_id))).persist()
        try:
            with planned_by_size(batch.sparkSession):
                use(batch)
        finally:
            batch.unpersist()

    return run


def _replace_hours(spark: SparkSession, path: str, changed: DataFrame) -> None:
    """Put changed hours, or slices of hours, in the place of the same ones in a table partitioned by UTC year.

    A year holds two rows per hour and slice at most, which one task can write however large the log grows.
    """
    keys = [c for c in ("hour_start", "kind", SLICE) if c in changed.columns]
    changed = changed.withColumn(HOUR_YEAR, F.trunc(utc_day(F.col("hour_start")), "year"))
    years = [r[HOUR_YEAR] for r in changed.select(HOUR_YEAR).distinct().collect()]
    if not years:
        return
    finish_replacement(spark, path, 1)
    if path_exists(spark, path):
        # One join reads `changed` once; Spark does not find a second use of a micro-batch in its cache and computes it again.
        stored = spark.read.parquet(path).where(F.col(HOUR_YEAR).isin(years)).alias("stored")
        newest = [F.coalesce(f"new.{c}", f"stored.{c}").alias(c) for c in changed.columns if c not in keys]
        changed = stored.join(changed.alias("new"), keys, "full_outer").select(*keys, *newest)
    replace_partitions(changed.repartition(HOUR_YEAR), path, [HOUR_YEAR])


def _running_path(output_path: str) -> str:
    return f"{output_path.rstrip('/')}-running"


def _emit_hours(spark: SparkSession, output_path: str, lateness_seconds: int | None) -> None:
    """Bring hours that are closed, or all if no lateness is given, from the running counts to the output."""
    running = _running_path(output_path)
    finish_replacement(spark, output_path, 1)
    if not path_exists(spark, running):
        return
    hours = (
        spark.read.parquet(running)
        .groupBy("hour_start", "kind")
        .agg(F.sum("requests").alias("requests"), F.max("last_logged_at").alias("last_logged_at"))
    )
    if lateness_seconds is not None:
        log_time = hours.agg(F.max(F.unix_micros("last_logged_at"))).first()[0]
        closes = F.unix_micros("hour_start") + F.lit((3600 + lateness_seconds) * 1_000_000)
        hours = hours.where(closes <= F.lit(log_time))
    hours = hours.where("requests > 0").select("hour_start", "kind", "requests")
    if path_exists(spark, output_path):
        emitted = spark.read.parquet(output_path).select("hour_start", "kind", "requests")
        hours = hours.join(emitted, hours.columns, "left_anti")
    _replace_hours(spark, output_path, hours)


def start_request_counts(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    *,
    checkpoint_path: str,
    lateness_seconds: int = 3600,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Write each hour's counts when the hour closes, and correct them if a row that counts comes later.

    From a log in logged order each hour is written once.  The counts of hours
    still open are kept in a table beside the output; release_open_hours adds
    them when the log has ended.
    """
    counts = _running_counts(read_request_stream(spark, source_dir, files_per_batch=files_per_batch), lateness_seconds)

    def publish(batch: DataFrame) -> None:
        _replace_hours(spark, _running_path(output_path), batch.drop(BATCH))
        _emit_hours(spark, output_path, lateness_seconds)

    writer = counts.writeStream.outputMode("update").foreachBatch(_once(publish)).option("checkpointLocation", checkpoint_path)
    return _start(spark, writer, available_now, processing_time)


def release_open_hours(spark: SparkSession, output_path: str) -> None:
    """Write the counts of the hours still open, once the log has ended and its stream has stopped."""
    _emit_hours(spark, output_path, None)


def start_request_counts_any_order(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    *,
    checkpoint_path: str,
    lateness_seconds: int = 3600,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Hourly counts so far, open hours included, updated in place after every micro-batch.

    A replayed batch writes the same result.  Use start_request_counts for
    counts that appear only when their hour has closed.
    """
    counts = _running_counts(read_request_stream(spark, source_dir, files_per_batch=files_per_batch), lateness_seconds)

    def publish(batch: DataFrame) -> None:
        _replace_hours(spark, _running_path(output_path), batch.drop(BATCH))
        _emit_hours(spark, output_path, None)

    writer = counts.writeStream.outputMode("update").foreachBatch(_once(publish)).option("checkpointLocation", checkpoint_path)
    return _start(spark, writer, available_now, processing_time)


def read_request_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("hour_start", "kind", "requests")
