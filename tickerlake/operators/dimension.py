"""Checks and repairs of the company dimension against the price store.

Symbols compare exactly as written unless a function says otherwise.  Every
match here is an equi-join or a grouped aggregate on symbol text; the
price side is reduced to its distinct symbols (a map-side-combined
aggregate) before it meets the company table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_symbols(prices: DataFrame) -> DataFrame:
    """The distinct symbols of the price store."""
    return prices.select("symbol").distinct()


def prices_without_company(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Price symbols with no exactly matching company row, with their row count and span."""
    per_symbol = prices.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("recorded_date").alias("first_date"),
        F.max("recorded_date").alias("last_date"),
    )
    return per_symbol.join(companies.select("symbol"), "symbol", "left_anti")


def companies_without_prices(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Company rows (repeats kept) whose symbol has no stored price."""
    return companies.join(price_symbols(prices), "symbol", "left_anti").select(
        "symbol", "name", "address"
    )


def company_dedup(companies: DataFrame) -> DataFrame:
    """One company row per exact symbol, chosen deterministically.

    name is the greatest non-null name; address the greatest non-null address
    among the rows carrying that name (all rows when the name is null).
    Done in one aggregate: the max of (name, address) structs picks the name
    first, and a null name ranks below every name.
    """
    best = F.max(F.struct(F.col("name").isNotNull().alias("named"), "name", "address"))
    grouped = companies.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), best.alias("best"))
    # A null field orders below any value, so the max prefers a named row,
    # then the greatest name, then a non-null and the greatest address.
    return grouped.select(
        "symbol",
        F.col("best.name").alias("name"),
        F.col("best.address").alias("address"),
        "rows",
    )


def company_duplicates(companies: DataFrame) -> DataFrame:
    """Symbols with two or more company rows and their distinct names, sorted."""
    return (
        companies.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )


def cleaned_symbol(symbol) -> F.Column:
    """Trim surrounding white space and upper-case."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+\z", ""))


def misspelled_symbols(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """(misspelled, symbol): spellings of a stored symbol that differ by case, or by white space or double quotes around it."""
    known = price_symbols(prices)
    clean = F.upper(F.regexp_replace("symbol", r'^[\s"]+|[\s"]+\z', ""))
    return (
        known.union(companies.select("symbol"))
        .distinct()
        .select(F.col("symbol").alias("misspelled"), clean.alias("symbol"))
        .where(F.col("misspelled") != F.col("symbol"))
        .join(known, "symbol", "left_semi")
        .select("misspelled", "symbol")
    )


def company_symbol_near_matches(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Company symbols that miss every price symbol only by case or surrounding spaces."""
    known = price_symbols(prices)
    candidates = (
        companies.select(F.col("symbol").alias("company_symbol"))
        .distinct()
        .join(known, F.col("company_symbol") == F.col("symbol"), "left_anti")
        .withColumn("cleaned", cleaned_symbol(F.col("company_symbol")))
    )
    return candidates.join(
        known.select(F.col("symbol").alias("price_symbol")),
        F.col("cleaned") == F.col("price_symbol"),
    ).select("company_symbol", "price_symbol")

