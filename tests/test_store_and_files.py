"""The year-partitioned price store and reading ticker text files.

All prices and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickerlake.operators import ticker as tk
from tickerlake.plans.ingest import ingest_ticker_files
from tickerlake.schemas import TICKER_LINE_SCHEMA
from tickerlake.sources.price_store import DuplicateKeyError, load_price_table, read_price_store, upsert_prices

BASE = [
    "AAA|2016-12-30|50.0|49.0|1.0|2.04|1000",
    "AAA|2017-05-30|10.0|8.0|2.0|25.0|100",
    "AAA|2017-05-31|12.5|10.0|2.5|25.0|201",
    "BIG|2017-05-01|5.0|5.0|0.0|0.0|2000000000",
]
BATCH = [
    "AAA|2017-05-31|13.0|10.0|3.0|30.0|250",
    "AAA|2017-05-29|8.0|8.0|0.0|0.0|10",
    "AAA|2017-05-29|8.5|8.0|0.5|6.25|20",
]


def parsed(spark, lines, name="f.psv", at=dt.datetime(2017, 6, 1)):
    frame = spark.createDataFrame([(name, i + 1, at, t) for i, t in enumerate(lines)], TICKER_LINE_SCHEMA)
    return tk.winning_rows(tk.ticker_parse_rows(frame))


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_and_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "store")
    load_price_table(parsed(spark, BASE), store)
    years = upsert_prices(parsed(spark, BATCH), store)
    assert years == [2017]
    after = read_price_store(spark, store)
    values = {(r["symbol"], r["recorded_date"].isoformat()): r["value"] for r in after.collect()}
    assert len(values) == 5
    assert values[("AAA", "2017-05-31")] == 13.0 and values[("AAA", "2017-05-29")] == 8.5
    assert values[("AAA", "2016-12-30")] == 50.0
    first = snapshot(after)
    upsert_prices(parsed(spark, BATCH), store)
    assert snapshot(read_price_store(spark, store)) == first
    assert after.columns[-3:] == ["year", "month", "day"]


def test_untouched_partitions_keep_their_files(spark, scratch):
    store = os.path.join(scratch, "store")
    load_price_table(parsed(spark, BASE), store)
    untouched = [os.path.join(store, "year=2016", "month=12"), os.path.join(store, "year=2017", "month=6")]
    load_more = parsed(spark, ["AAA|2017-06-01|99.0|12.5|86.5|692.0|9000"])
    upsert_prices(load_more, store)
    before = [sorted(os.listdir(p)) for p in untouched]
    touched = os.path.join(store, "year=2017", "month=5")
    touched_before = sorted(os.listdir(touched))
    upsert_prices(parsed(spark, BATCH), store)
    assert [sorted(os.listdir(p)) for p in untouched] == before
    assert sorted(os.listdir(touched)) != touched_before


def test_duplicate_key_writes_nothing(spark, scratch):
    store = os.path.join(scratch, "store")
    rows = parsed(spark, BASE)
    with pytest.raises(DuplicateKeyError):
        load_price_table(rows.unionByName(rows), store)
    assert not os.path.exists(store)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_strict_ingest_rejects_whole_files(spark, scratch):
    root = os.path.join(scratch, "in")
    write(os.path.join(root, "good.psv"), "\n".join(BATCH) + "\n")
    write(os.path.join(root, "bad.psv"), "BIG|2017-05-02|6.0|5.0|1.0|20.0|7\nBIG|2017-5-3|1|1|0|0|1\n")
    store = os.path.join(scratch, "store")
    load_price_table(parsed(spark, BASE), store)
    report = ingest_ticker_files(
        spark,
        root,
        store,
        quarantine_path=os.path.join(scratch, "quarantine"),
        log_path=os.path.join(scratch, "log"),
    )
    assert (report.lines, report.accepted_files, report.rejected_files) == (5, 1, 1)
    stored = {(r["symbol"], r["recorded_date"].isoformat()) for r in read_price_store(spark, store).collect()}
    assert ("BIG", "2017-05-02") not in stored and ("AAA", "2017-05-29") in stored
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert sorted((r["line_no"], r["reason"]) for r in quarantine) == [(1, None), (2, "date")]
    again = ingest_ticker_files(
        spark,
        root,
        store,
        quarantine_path=os.path.join(scratch, "quarantine"),
        log_path=os.path.join(scratch, "log"),
    )
    assert again.rejected_files == 1
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 2
    assert spark.read.parquet(os.path.join(scratch, "log")).count() == 2
