"""Batch jobs over a folder of tables: one function per report or load.

Every job takes the SparkSession and the folder holding the tables as
``<folder>/<table>.parquet`` (daily_price_record, company, ticker_lines,
stock_query) and returns a DataFrame.  Parameters come from session settings
so the same job runs unchanged from spark-submit:

    tickerlake.as_of   look-back end date (default: the latest stored price date)
    tickerlake.days    look-back length in calendar days (default 30)
    tickerlake.symbol  symbol of single-stock jobs (default: the symbol with
                       the most stored rows, ties to the smallest text)
    tickerlake.year    year of the keyed lookup (default: the year of as_of)
    tickerlake.output  folder for the files a job writes (default: a new
                       folder under spark.checkpoint.dir)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import parsing
from tickerlake.functions.dates import DEFAULT_DAYS, as_date, date_part_columns
from tickerlake.operators import asof, dimension, history, overview, peers, requests, returns, ticker, versions
from tickerlake.plans import overviews
from tickerlake.plans.release import release_quarantined
from tickerlake.plans.repair import repair_price_changes, repair_symbols
from tickerlake.session import new_work_dir
from tickerlake.sources import tables
from tickerlake.sources.date_copy import follow_store, read_date_copy, fill_date_copy
from tickerlake.sources.price_store import load_price_table, new_or_changed, read_price_store
from tickerlake.sources.store import Store

PRICES = "daily_price_record"
COMPANIES = "company"
TICKER_LINES = "ticker_lines"
REQUESTS = "stock_query"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def prices_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_prices(spark, table_path(tables_dir, PRICES))


def companies_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_companies(spark, table_path(tables_dir, COMPANIES))


def requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_requests(spark, table_path(tables_dir, REQUESTS))


def ticker_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_ticker_lines(spark, table_path(tables_dir, TICKER_LINES))


# ---------------------------------------------------------------- parameters


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(f"tickerlake.{key}", None)
    return value if value not in (None, "") else None


def param_days(spark: SparkSession) -> int:
    return int(_setting(spark, "days") or DEFAULT_DAYS)


def param_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """as_of from the session, else the latest stored price date (one scalar)."""
    configured = _setting(spark, "as_of")
    if configured:
        return as_date(configured)
    latest = prices_of(spark, tables_dir).agg(F.max("recorded_date")).first()[0]
    return latest or dt.date.today()


def param_symbol(spark: SparkSession, tables_dir: str) -> str:
    """symbol from the session, else the symbol with the most stored rows."""
    configured = _setting(spark, "symbol")
    if configured:
        return configured
    busiest = (
        prices_of(spark, tables_dir)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("symbol"))
        .first()
    )
    return busiest["symbol"] if busiest else ""


def param_year(spark: SparkSession, tables_dir: str) -> int:
    configured = _setting(spark, "year")
    return int(configured) if configured else param_as_of(spark, tables_dir).year


def output_dir(spark: SparkSession, purpose: str) -> str:
    configured = _setting(spark, "output")
    if configured:
        return f"{configured.rstrip('/')}/{purpose}"
    return new_work_dir(spark, purpose)


# ---------------------------------------------------------------- overviews


def all_stocks_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol with a company: low, high, average volume of prices before start."""
    return overviews.all_stocks_overview(
        prices_of(spark, tables_dir),
        companies_of(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
        period=overview.PERIOD_BEFORE,
    )


def all_stocks_overview_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-stocks overview over start < date <= as_of."""
    return overviews.all_stocks_overview(
        prices_of(spark, tables_dir),
        companies_of(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
        period=overview.PERIOD_TRAILING,
    )


def single_stock_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One symbol, 1 January of start's year up to the day before start."""
    return overviews.single_stock_overview(
        prices_of(spark, tables_dir),
        param_symbol(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
    )


def single_stock_overview_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One symbol over start < date <= as_of, across New Year."""
    return overviews.single_stock_overview(
        prices_of(spark, tables_dir),
        param_symbol(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
        period=overview.PERIOD_TRAILING,
    )


def single_stock_overview_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-stock overview with the company name filled in."""
    return overviews.single_stock_overview(
        prices_of(spark, tables_dir),
        param_symbol(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
        companies=companies_of(spark, tables_dir),
    )


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overviews.selection_summary(
        prices_of(spark, tables_dir),
        param_symbol(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
    )


def overview_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-stocks overview as camel-case JSON, also written as JSON Lines files."""
    rendered = overviews.overview_as_json(all_stocks_overview(spark, tables_dir))
    path = output_dir(spark, "overview-json")
    overviews.write_json_lines(rendered, path)
    return overviews.read_json_lines(spark, path)


def overview_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overviews.overview_as_text(all_stocks_overview(spark, tables_dir))


def single_stock_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overviews.overview_as_json(single_stock_overview(spark, tables_dir))


# ---------------------------------------------------------------- scans and parts


def price_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.price_scan(prices_of(spark, tables_dir))


def company_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.company_scan(companies_of(spark, tables_dir))


def price_scan_symbol_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.price_scan_symbol_year(
        prices_of(spark, tables_dir), param_symbol(spark, tables_dir), param_year(spark, tables_dir)
    )


def price_date_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.price_date_filter(
        prices_of(spark, tables_dir), as_of=param_as_of(spark, tables_dir), days=param_days(spark)
    )


def price_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.price_values(
        prices_of(spark, tables_dir),
        param_symbol(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
    )


def price_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.price_enriched(
        prices_of(spark, tables_dir),
        companies_of(spark, tables_dir),
        as_of=param_as_of(spark, tables_dir),
        days=param_days(spark),
    )


def _symbol_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.symbol_extremes(price_date_filter(spark, tables_dir), companies_of(spark, tables_dir))


def symbol_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the enriched row with the highest price before the look-back start."""
    return overview.extreme_row(_symbol_extremes(spark, tables_dir), "high")


def symbol_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the enriched row with the lowest price before the look-back start."""
    return overview.extreme_row(_symbol_extremes(spark, tables_dir), "low")


def symbol_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.symbol_volume_totals(price_enriched(spark, tables_dir))


def volume_overflow_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.volume_overflow_symbols(price_enriched(spark, tables_dir))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices_of(spark, tables_dir).select(
        "symbol", "recorded_date", *date_part_columns(F.col("recorded_date"))
    )


# ---------------------------------------------------------------- history


def yearly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.yearly_overview(prices_of(spark, tables_dir))


def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_overview(prices_of(spark, tables_dir))


def rolling_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_overview(prices_of(spark, tables_dir), days=param_days(spark))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.market_daily_summary(prices_of(spark, tables_dir))


def latest_price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_price_as_of(prices_of(spark, tables_dir), as_of=param_as_of(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.symbol_coverage(prices_of(spark, tables_dir))


def price_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_consistency_check(prices_of(spark, tables_dir))


def price_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_gaps_report(prices_of(spark, tables_dir))


def symbol_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.symbol_risk_report(prices_of(spark, tables_dir))


def price_change_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the price table, repair its previous values and changes in place, and read it back."""
    store = output_dir(spark, "repaired-prices")
    load_price_table(prices_of(spark, tables_dir), store)
    repair_price_changes(spark, store)
    return read_price_store(spark, store)


def symbol_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.symbol_peers(prices_of(spark, tables_dir))


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.momentum_backtest(prices_of(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.approx_volume_quantiles(prices_of(spark, tables_dir))


# ---------------------------------------------------------------- dimension


def prices_without_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.prices_without_company(prices_of(spark, tables_dir), companies_of(spark, tables_dir))


def companies_without_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.companies_without_prices(companies_of(spark, tables_dir), prices_of(spark, tables_dir))


def company_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.company_dedup(companies_of(spark, tables_dir))


def company_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.company_duplicates(companies_of(spark, tables_dir))


def company_symbol_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.company_symbol_near_matches(companies_of(spark, tables_dir), prices_of(spark, tables_dir))


# ---------------------------------------------------------------- requests


def request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_dedup(requests_of(spark, tables_dir))


def request_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_symbol_counts(requests_of(spark, tables_dir))


def request_unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_unknown_symbols(requests_of(spark, tables_dir), prices_of(spark, tables_dir))


def request_symbol_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_symbol_near_matches(requests_of(spark, tables_dir), prices_of(spark, tables_dir))


def request_overviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof.request_overviews(requests_of(spark, tables_dir), prices_of(spark, tables_dir))


def request_overviews_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof.request_overviews_trailing(
        requests_of(spark, tables_dir), prices_of(spark, tables_dir), days=param_days(spark)
    )


def request_all_stocks_overviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof.request_all_stocks_overviews(
        requests_of(spark, tables_dir), prices_of(spark, tables_dir), companies_of(spark, tables_dir)
    )


def approx_distinct_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.approx_distinct_symbols_daily(requests_of(spark, tables_dir))


def approx_top_requested_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.approx_top_requested_symbols(requests_of(spark, tables_dir))


def request_latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_latency_summary(requests_of(spark, tables_dir))


def request_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_counts_by_hour(requests_of(spark, tables_dir))


# ---------------------------------------------------------------- ticker lines


def ticker_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_split(ticker_lines_of(spark, tables_dir))


def ticker_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_validate(ticker_lines_of(spark, tables_dir))


def ticker_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_parse(ticker_lines_of(spark, tables_dir))


def ingest_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.file_line_counts(ticker_lines_of(spark, tables_dir))


def ticker_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_file_audit(ticker_lines_of(spark, tables_dir))


def ticker_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of rejected files, written to a quarantine folder and returned."""
    quarantined = ticker.ticker_quarantine(ticker_lines_of(spark, tables_dir))
    path = output_dir(spark, "quarantine")
    quarantined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ticker_conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_conflicting_keys(ticker_lines_of(spark, tables_dir))


def ticker_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_corrections(ticker_lines_of(spark, tables_dir), prices_of(spark, tables_dir))


def _saved(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows read back from the checkpoint folder, for results that a job reads several times."""
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def price_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that the price store ever held of a symbol and day, after loading the ticker lines."""
    accepted = ticker.accepted_rows(ticker.checked_lines(ticker_lines_of(spark, tables_dir)))
    loaded = _saved(versions.file_rows(accepted), "file-rows")
    return versions.extend_versions(versions.first_versions(prices_of(spark, tables_dir)), loaded)


def restated_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered single-stock requests whose overview differs after loading the ticker lines."""
    stored = prices_of(spark, tables_dir)
    accepted = ticker.accepted_rows(ticker.checked_lines(ticker_lines_of(spark, tables_dir)))
    changed = _saved(new_or_changed(ticker.winning_rows(accepted), stored), "changed-prices")
    return asof.restated_request_answers(requests_of(spark, tables_dir), stored, changed)


def _loaded_store(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[Store, str, DataFrame]:
    """A store filled from the price table, the folder around it, and the checked ticker lines, not loaded yet."""
    work = output_dir(spark, purpose)
    store = Store(f"{work}/store")
    store.load_prices(prices_of(spark, tables_dir))
    return store, work, _saved(ticker.checked_lines(ticker_lines_of(spark, tables_dir)), "checked-lines")


def price_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and volume of each date, from a copy of the store by date that followed the load of the ticker lines."""
    store, work, checked = _loaded_store(spark, tables_dir, "price-by-date")
    fill_date_copy(store.prices(spark), f"{work}/by-date")
    loaded = _saved(ticker.winning_rows(ticker.accepted_rows(checked)), "winners")
    store.upsert_prices(loaded)
    written = follow_store(store.prices(spark), f"{work}/by-date", loaded)
    return history.volume_by_date(read_date_copy(spark, f"{work}/by-date"), written)


def ticker_quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of rejected ticker files that were loaded after the accepted ones, and what each did to the store."""
    store, work, checked = _loaded_store(spark, tables_dir, "release")
    ticker.quarantined_lines(checked).where("reason is not null").write.parquet(f"{work}/quarantine")
    store.upsert_prices(_saved(ticker.winning_rows(ticker.accepted_rows(checked)), "winners"))
    return release_quarantined(checked, store, f"{work}/released")


def symbol_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ticker lines, fold misspelled symbols of prices and companies into the right ones, and report each price moved."""
    store, work, checked = _loaded_store(spark, tables_dir, "symbol-repair")
    store.load_companies(companies_of(spark, tables_dir))
    accepted = ticker.accepted_rows(checked)
    store.upsert_prices(_saved(ticker.winning_rows(accepted), "winners"))
    deliveries = versions.deliveries(prices_of(spark, tables_dir), versions.file_rows(accepted))
    return repair_symbols(spark, store, deliveries, f"{work}/repair")


def price_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the price table into a year-partitioned store and read it back."""
    return load_price_table(prices_of(spark, tables_dir), output_dir(spark, "price-store"))


def price_ticker_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.export_ticker_lines(prices_of(spark, tables_dir))


# ---------------------------------------------------------------- building blocks of the overviews


def price_company_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price row whose symbol exactly matches a company, with the company name."""
    prices = prices_of(spark, tables_dir)
    return prices.join(overview.company_names(companies_of(spark, tables_dir)), "symbol").select(
        "symbol", "recorded_date", "company_name", "value", "share_volume"
    )


def high_low_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, its highest and lowest enriched rows side by side."""
    return _symbol_extremes(spark, tables_dir).where(F.col("high").isNotNull()).select(
        "symbol",
        "company_name",
        F.col("high.value").alias("thirty_day_high"),
        F.col("high.recorded_date").alias("high_date"),
        F.col("low.value").alias("thirty_day_low"),
        F.col("low.recorded_date").alias("low_date"),
    )


def range_volume_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's volume totals with its high and low price, which are null if it has no price."""
    return _symbol_extremes(spark, tables_dir).select(
        "symbol",
        "company_name",
        F.col("low.value").alias("thirty_day_low"),
        F.col("high.value").alias("thirty_day_high"),
        "total_volume",
        "volume_rows",
    )


def overview_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five overview fields assembled from the joined parts."""
    return range_volume_join(spark, tables_dir).select(
        "symbol",
        "company_name",
        "thirty_day_low",
        "thirty_day_high",
        overview.average_volume().alias("thirty_day_average_volume"),
    )


def _single_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices_of(spark, tables_dir).where(
        (F.col("symbol") == F.lit(param_symbol(spark, tables_dir)))
        & overview.single_stock_filter(
            overview.PERIOD_BEFORE, param_as_of(spark, tables_dir), param_days(spark)
        )
    )


def selection_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest price of the single-stock selection (no row when it is empty)."""
    return _single_selection(spark, tables_dir).groupBy("symbol").agg(F.max("value").alias("high"))


def selection_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest price of the single-stock selection (no row when it is empty)."""
    return _single_selection(spark, tables_dir).groupBy("symbol").agg(F.min("value").alias("low"))


def selection_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact volume total and number of volumes of the single-stock selection."""
    return _single_selection(spark, tables_dir).groupBy("symbol").agg(
        F.coalesce(F.sum(F.col("share_volume").cast("long")), F.lit(0)).alias("total_volume"),
        F.count("share_volume").alias("volume_rows"),
    )


def average_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol over its whole history: volume total, count and truncated average."""
    return (
        prices_of(spark, tables_dir)
        .groupBy("symbol")
        .agg(
            F.sum(F.col("share_volume").cast("long")).alias("total_volume"),
            F.count("share_volume").alias("volume_rows"),
        )
        .select("symbol", "total_volume", "volume_rows", overview.average_volume().alias("average_volume"))
    )


def lookback_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the server-local request date and the look-back start it implies.

    The service takes today's date in its own time zone (UTC-5) and goes back
    `days` calendar days; logged_start is the start the log recorded.
    """
    return requests.request_lookback(requests_of(spark, tables_dir), days=param_days(spark))


# ---------------------------------------------------------------- ticker field parsers


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker.ticker_split(ticker_lines_of(spark, tables_dir))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 2 of every line and its strict ISO date (null when not a real yyyy-MM-dd date)."""
    text = parsing.field(F.col("fields"), 1)
    return _fields(spark, tables_dir).select(
        "file_name", "line_no", text.alias("date_text"), parsing.parse_date(text).alias("recorded_date")
    )


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 3 to 6 of every line read as doubles (null when a field is not a decimal)."""
    columns = [
        parsing.parse_price(parsing.field(F.col("fields"), i)).alias(name)
        for i, name in enumerate(["value", "previous_value", "value_change", "percent_change"], start=2)
    ]
    return _fields(spark, tables_dir).select("file_name", "line_no", *columns)


def parse_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 7 of every line and its 32-bit integer (null when malformed or out of range)."""
    text = parsing.field(F.col("fields"), 6)
    return _fields(spark, tables_dir).select(
        "file_name", "line_no", text.alias("volume_text"), parsing.parse_volume(text).alias("share_volume")
    )
