"""Stopped loads lose nothing, and every delivery of a file is recorded."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake import jobs
from tickerlake.operators import ticker as tk
from tickerlake.plans.ingest import ingest_lines
from tickerlake.plans.overviews import all_stocks_overview
from tickerlake.schemas import COMPANY_SCHEMA, PRICE_SCHEMA, TICKER_LINE_SCHEMA
from tickerlake.sources import partition_swap
from tickerlake.sources.price_store import load_price_table, read_price_store, upsert_prices

STORED = [f"AAA|2017-{m:02d}-{d:02d}|{m}.0|1.0|0.0|0.0|{d}" for m in (3, 4, 5) for d in (1, 2, 3)]
BATCH = [f"AAA|2017-{m:02d}-02|99.0|1.0|0.0|0.0|5" for m in (3, 4, 5)]


def lines(spark, texts, name="f.psv", at=dt.datetime(2017, 6, 1)):
    return spark.createDataFrame([(name, i + 1, at, t) for i, t in enumerate(texts)], TICKER_LINE_SCHEMA)


def prices(spark, texts):
    return tk.winning_rows(tk.ticker_parse_rows(lines(spark, texts)))


@pytest.mark.parametrize("stop_at", [1, 2, 3, 5, 8])
def test_a_load_stopped_at_any_move_keeps_every_row(spark, scratch, monkeypatch, stop_at):
    store, move, moves = f"{scratch}/store", partition_swap._move, []
    load_price_table(prices(spark, STORED), store)

    def stopping(fs, source, target):
        moves.append(target)
        if len(moves) == stop_at:
            raise OSError("stopped")
        move(fs, source, target)

    monkeypatch.setattr(partition_swap, "_move", stopping)
    with pytest.raises(OSError, match="stopped"):
        upsert_prices(prices(spark, BATCH), store)
    monkeypatch.setattr(partition_swap, "_move", move)
    upsert_prices(prices(spark, BATCH[:1]), store)
    upsert_prices(prices(spark, BATCH), store)
    found = {r["recorded_date"].isoformat(): r["value"] for r in read_price_store(spark, store).collect()}
    assert found == {f"2017-{m:02d}-{d:02d}": 99.0 if d == 2 else float(m) for m in (3, 4, 5) for d in (1, 2, 3)}


def test_a_corrected_file_sent_again_is_logged_again(spark, scratch):
    places = {"quarantine_path": f"{scratch}/quarantine", "log_path": f"{scratch}/log"}
    first = lines(spark, ["AAA|2017-5-1|bad"], at=dt.datetime(2017, 6, 1))
    second = lines(spark, BATCH, at=dt.datetime(2017, 6, 2))
    for batch in (first, second, second, first):
        ingest_lines(batch, f"{scratch}/store", **places)
    log = spark.read.parquet(places["log_path"]).orderBy("received_at").collect()
    assert [(r["line_count"], r["accepted"]) for r in log] == [(1, False), (3, True)]
    assert spark.read.parquet(places["quarantine_path"]).count() == 1


def test_projection_keeps_symbols_without_any_price(spark, scratch):
    day = dt.date(2017, 5, 1)
    rows = [("AAA", day, 5.0, None, None, None, 7, 2017, 5, 1), ("NIL", day, None, None, None, None, 9, 2017, 5, 1)]
    rows.append(("AAA", dt.date(2017, 12, 1), 6.0, None, None, None, 7, 2017, 12, 1))
    spark.createDataFrame(rows, PRICE_SCHEMA).write.parquet(f"{scratch}/daily_price_record.parquet")
    names = [("AAA", "A", None), ("NIL", "N", None)]
    spark.createDataFrame(names, COMPANY_SCHEMA).write.parquet(f"{scratch}/company.parquet")
    whole = all_stocks_overview(jobs.prices_of(spark, scratch), jobs.companies_of(spark, scratch), as_of="2017-12-01")
    parts = jobs.overview_projection(spark, scratch)
    assert parts.where(F.col("symbol") == "NIL").count() == 1
    assert sorted(map(tuple, parts.select(*whole.columns).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
