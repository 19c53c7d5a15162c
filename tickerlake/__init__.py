"""tickerlake: daily stock-price analytics on Spark.

Load pipe-delimited ticker files into a keyed, year-partitioned price store,
join prices to company data, and compute each stock's low price, high price
and average traded volume over a look-back period, for one symbol, for the
whole market or for every logged request, with results as DataFrames, JSON
or text.  Everything is expressed with Spark's own DataFrame operations.
"""

from tickerlake.plans.ingest import IngestReport, ingest_lines, ingest_ticker_files
from tickerlake.plans.overviews import all_stocks_overview, single_stock_overview
from tickerlake.sources.price_store import load_price_table, read_price_store, upsert_prices

__all__ = [
    "IngestReport",
    "all_stocks_overview",
    "ingest_lines",
    "ingest_ticker_files",
    "load_price_table",
    "read_price_store",
    "single_stock_overview",
    "upsert_prices",
]
