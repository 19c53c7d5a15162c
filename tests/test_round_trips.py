"""Exact round trips: exported ticker lines parse back to the stored rows, and
a load of a small made-up history followed by a correction batch gives the
expected store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_golden import TICKER
from tickerlake import jobs
from tickerlake.operators import ticker as tk
from tickerlake.schemas import PRICE_COLUMNS, TICKER_LINE_SCHEMA
from tickerlake.sources.price_store import load_price_table, read_price_store, upsert_prices


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_exported_lines_parse_back_to_stored_rows(spark, tables):
    prices = jobs.prices_of(spark, data_dir(tables))
    exported = tk.export_ticker_lines(prices)
    lines = exported.select(
        F.lit("export.psv").alias("file_name"),
        F.monotonically_increasing_id().cast("int").alias("line_no"),
        F.lit(dt.datetime(2025, 1, 1)).alias("received_at"),
        "line",
    )
    assert tk.ticker_validate(lines).count() == 0
    parsed = tk.ticker_parse(lines).select(*PRICE_COLUMNS)
    complete = prices.dropna(subset=["value", "previous_value", "value_change", "percent_change", "share_volume"])
    assert parsed.exceptAll(complete).count() == 0
    assert complete.exceptAll(parsed).count() == 0


def test_load_then_correction_batch(spark, scratch):
    at = dt.datetime(2017, 7, 3)

    def rows(text, name):
        frame = spark.createDataFrame(
            [(name, i + 1, at, line) for i, line in enumerate(text.split("\n"))], TICKER_LINE_SCHEMA
        )
        return tk.winning_rows(tk.ticker_parse_rows(frame))

    store = os.path.join(scratch, "store")
    load_price_table(rows(TICKER, "first.psv"), store)
    batch = "\n".join(
        [
            "AAA|2017-05-31|13.0|10.0|3.0|30.0|250",
            "AAA|2017-05-29|8.0|8.0|0.0|0.0|10",
            "AAA|2017-05-29|8.5|8.0|0.5|6.25|20",
        ]
    )
    upsert_prices(rows(batch, "batch.psv"), store)
    stored = {(r["symbol"], r["recorded_date"].isoformat()): r["value"] for r in read_price_store(spark, store).collect()}
    assert len(stored) == 12
    assert stored[("AAA", "2017-05-31")] == 13.0 and stored[("AAA", "2017-05-29")] == 8.5
    assert stored[("AAA", "2016-12-30")] == 50.0
    before = sorted(map(tuple, read_price_store(spark, store).collect()))
    upsert_prices(rows(batch, "batch.psv"), store)
    assert sorted(map(tuple, read_price_store(spark, store).collect())) == before
