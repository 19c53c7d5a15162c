"""Typed reads of the price store, the company dimension and the request log.

Each reader loads a table through any Spark data source (Parquet by default;
a keyed store such as Cassandra through its own format name and options) and
casts it to the declared schema, columns in declared order.  Selections that
callers add afterwards are plain column predicates, so Catalyst pushes them
into the scan and prunes the columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import (
    COMPANY_SCHEMA,
    PRICE_SCHEMA,
    REQUEST_SCHEMA,
    TICKER_LINE_SCHEMA,
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    reader = spark.read.format(format).options(**(options or {}))
    df = reader.load(path) if path is not None else reader.load()
    return conform(df, schema)


def read_prices(spark: SparkSession, path: str | None, **kwargs) -> DataFrame:
    """The price store in its ten-column schema (partition column restored to its place)."""
    return read_table(spark, path, PRICE_SCHEMA, **kwargs)


def read_companies(spark: SparkSession, path: str | None, **kwargs) -> DataFrame:
    return read_table(spark, path, COMPANY_SCHEMA, **kwargs)


def read_requests(spark: SparkSession, path: str | None, **kwargs) -> DataFrame:
    return read_table(spark, path, REQUEST_SCHEMA, **kwargs)


def read_ticker_lines(spark: SparkSession, path: str | None, **kwargs) -> DataFrame:
    """Ticker lines already landed as a table: file_name, line_no, received_at, line."""
    return read_table(spark, path, TICKER_LINE_SCHEMA, **kwargs)


def price_scan(prices: DataFrame) -> DataFrame:
    """Full typed read of the price store: every row, all ten columns, nulls kept."""
    return conform(prices, PRICE_SCHEMA)


def company_scan(companies: DataFrame) -> DataFrame:
    """Full typed read of the company table, nothing trimmed, folded or dropped."""
    return conform(companies, COMPANY_SCHEMA)


def price_scan_symbol_year(prices: DataFrame, symbol: str, year: int) -> DataFrame:
    """All rows of one symbol (exact text) in one year, as a keyed lookup reads them.

    Both predicates reach the scan: the symbol as a pushed filter and the year
    as a partition filter on a year-partitioned store.
    """
    return conform(prices, PRICE_SCHEMA).where(
        (F.col("symbol") == F.lit(symbol)) & (F.col("year") == F.lit(int(year)))
    )
