"""The keyed price store as a year-partitioned Parquet table.

Layout: one folder per year and, inside it, per month (year=2024/month=3/),
with rows sorted by (symbol, recorded_date) inside the files.  A
symbol-and-year lookup touches one year and reads few row groups, a date
cut-off prunes whole years, and a daily load rewrites only the months it
touches instead of whole years.  Partitioning by symbol, as a keyed store
would, makes many tiny files instead.

Writes are single-writer.  An upsert first drops the rows that the store
already holds, so loading the same files again writes nothing, and then rewrites
only the (year, month) partitions that change.  The merged months are written in full beside the
old ones before any of them changes places, and the next upsert first finishes
a replacement that was stopped (see partition_swap), so a stopped load loses no
stored row and can simply be run again.

A keyed store with its own Spark connector (for example Cassandra) is used
through `format` and `options` on reads and appends instead; its primary key
gives the replace-on-write upsert directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_part_columns
from tickerlake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_MEASURES, PRICE_SCHEMA
from tickerlake.session import new_work_dir, path_exists, remove_own_path
from tickerlake.sources.partition_swap import finish_replacement, replace_partitions
from tickerlake.sources.tables import conform


class DuplicateKeyError(ValueError):
    """Raised when a load would store two rows under one (symbol, recorded_date)."""


def with_date_parts(prices: DataFrame) -> DataFrame:
    """Recompute year, month and day from recorded_date, keep everything else."""
    parts = date_part_columns(F.col("recorded_date"))
    return conform(prices.drop("year", "month", "day").select("*", *parts), PRICE_SCHEMA)


def read_price_store(
    spark: SparkSession, path: str | None, *, format: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """The store in its declared column order (partition columns read back last)."""
    reader = spark.read.schema(_stored_schema()).format(format).options(**(options or {}))
    return conform(reader.load(path) if path else reader.load(), PRICE_SCHEMA)


def _stored_schema() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRICE_SCHEMA.fields)


PARTITION_COLUMNS = ["year", "month"]


def _arranged(prices: DataFrame) -> DataFrame:
    """Rows laid out for (year, month) partitions of files sorted by (symbol, recorded_date).

    Range partitioning on (year, month, symbol, recorded_date) gives every
    task a contiguous, similarly sized slice of the key space, so a partition
    is written by as many tasks as its size needs (never one task per year)
    and each file covers a narrow symbol range, which keeps row-group
    statistics selective for symbol lookups.
    """
    order = [*PARTITION_COLUMNS, *PRICE_KEY]
    return prices.repartitionByRange(*order).sortWithinPartitions(*order)


def key_violations(prices: DataFrame) -> DataFrame:
    """Keys that are null or held by more than one row (empty when the key is sound)."""
    return (
        prices.groupBy(*PRICE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("symbol").isNull() | F.col("recorded_date").isNull() | (F.col("rows") > 1))
    )


def load_price_table(
    prices: DataFrame, path: str | None, *, format: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Initial load or full rewrite of the store from a price table.

    The key is checked first and nothing is written when it fails.  year,
    month and day are recomputed from recorded_date.  Returns the store as
    read back.  A store with its own connector is appended to.
    """
    violations = key_violations(prices.select(*PRICE_KEY)).limit(1).collect()
    if violations:
        row = violations[0]
        raise DuplicateKeyError(
            f"price key ({row['symbol']!r}, {row['recorded_date']}) is null or repeated; nothing written"
        )
    spark = prices.sparkSession
    if format in FILE_FORMATS:
        writer = _arranged(with_date_parts(prices)).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS)
        writer.format(format).options(**(options or {})).save(path)
    else:
        _append(with_date_parts(prices), path, format, options)
    return read_price_store(spark, path, format=format, options=options)


FILE_FORMATS = ("parquet", "orc", "json", "csv")


def _append(rows: DataFrame, path: str | None, format: str, options: dict[str, str] | None) -> None:
    writer = rows.select(*PRICE_COLUMNS).write.format(format).options(**(options or {})).mode("append")
    writer.save(path) if path else writer.save()


def new_or_changed(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """The updates that `stored` does not hold already; a null equals only a null."""
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in [*PRICE_KEY, *PRICE_MEASURES]])
    same = F.lit(True)
    for column in PRICE_KEY:
        same = same & (F.col(column) == F.col(f"old_{column}"))
    for column in PRICE_MEASURES:
        same = same & F.col(column).eqNullSafe(F.col(f"old_{column}"))
    return updates.join(old, same, "left_anti")


def _months(rows: DataFrame) -> list[int]:
    """Months of the rows as year * 100 + month, a set that the calendar bounds."""
    return sorted(row[0] for row in rows.select(F.col("year") * 100 + F.col("month")).distinct().collect())


def upsert_prices(
    updates: DataFrame,
    path: str | None,
    *,
    superseded: DataFrame | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> list[int]:
    """Replace or insert `updates` (one row per key) into the store at `path`.

    For a file store, only the (year, month) partitions that the batch changes
    are merged and rewritten.  For a keyed store reached through its own Spark
    connector (any other `format`), the rows are appended and the store's
    primary key replaces existing rows.  Returns the years written.

    `superseded` holds keys that leave a file store in the same step.  Each needs
    an update on its date, under another symbol, so that no month becomes empty.
    """
    spark = updates.sparkSession
    updates = with_date_parts(updates)
    if format not in FILE_FORMATS:
        if superseded is not None:
            raise ValueError(f"a store of format {format!r} cannot remove rows")
        _append(updates, path, format, options)
        return sorted(r["year"] for r in updates.select("year").distinct().collect())
    finish_replacement(spark, path, len(PARTITION_COLUMNS))
    if not path_exists(spark, path):
        years = sorted({month // 100 for month in _months(updates)})
        if years:
            replace_partitions(_arranged(updates), path, PARTITION_COLUMNS, format=format, options=options)
        return years

    def stored_in(months: list[int]) -> DataFrame:
        # The years prune whole folders; the months within them are a partition filter too.
        held = read_price_store(spark, path, format=format, options=options)
        return held.where(F.col("year").isin({m // 100 for m in months}) & (F.col("year") * 100 + F.col("month")).isin(months))

    work = new_work_dir(spark, "upsert")
    try:
        touched = _months(updates)
        new_or_changed(updates, stored_in(touched)).write.parquet(f"{work}/changed")
        changed = spark.read.schema(updates.schema).parquet(f"{work}/changed")
        months, leaving = _months(changed), changed.select(*PRICE_KEY)
        if superseded is not None:
            stored_in(touched).join(superseded.select(*PRICE_KEY), PRICE_KEY, "left_semi").write.parquet(f"{work}/superseded")
            old = spark.read.schema(updates.schema).parquet(f"{work}/superseded")
            months, leaving = sorted({*months, *_months(old)}), leaving.unionByName(old.select(*PRICE_KEY))
        if months:
            kept = stored_in(months).join(leaving, PRICE_KEY, "left_anti")
            merged = _arranged(kept.unionByName(changed).select(*PRICE_COLUMNS))
            replace_partitions(merged, path, PARTITION_COLUMNS, format=format, options=options)
    finally:
        remove_own_path(spark, work)
    return sorted({month // 100 for month in months})
