"""What the price service does from its start: load the waiting ticker files, then answer from the same store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.dates import DEFAULT_DAYS
from tickerlake.plans.ingest import IngestReport, ingest_ticker_files
from tickerlake.plans.overviews import all_stocks_overview, single_stock_overview
from tickerlake.sources.store import Store


@dataclass
class Answers:
    """The load's report and the two overviews, which read the store when they are used."""

    report: IngestReport
    all_stocks: DataFrame
    single_stock: DataFrame


def load_and_answer(
    spark: SparkSession,
    store: Store,
    inbound: str,
    *,
    symbol: str,
    as_of=None,
    days: int = DEFAULT_DAYS,
    quarantine_path: str,
    log_path: str,
    arrivals: DataFrame | None = None,
) -> Answers:
    """Load every ticker file under `inbound` into the store, then answer both overviews from it.

    A file with an invalid line loads nothing and goes to the quarantine with
    the reason for each line.  Loading the same files again changes nothing, so
    a stopped service can simply start again.
    """
    path, how = store.place("daily_price_record")
    report = ingest_ticker_files(
        spark,
        inbound,
        path,
        quarantine_path=quarantine_path,
        log_path=log_path,
        arrivals=arrivals,
        store_format=how["format"],
        store_options=how["options"],
    )
    prices, companies = store.prices(spark), store.companies(spark)
    return Answers(
        report,
        all_stocks_overview(prices, companies, as_of=as_of, days=days),
        single_stock_overview(prices, symbol, as_of=as_of, days=days, companies=companies),
    )
