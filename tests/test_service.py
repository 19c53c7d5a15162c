"""One store for loading and answering: the same answers in every format, and no write without a change.

All prices and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.test_store_and_files import BASE, BATCH, parsed, write
from tickerlake.operators import ticker as tk
from tickerlake.plans.release import release_quarantined
from tickerlake.plans.repair import repair_price_changes
from tickerlake.plans.service import load_and_answer
from tickerlake.schemas import COMPANY_SCHEMA, TICKER_LINE_SCHEMA
from tickerlake.sources.date_copy import fill_date_copy, follow_store, read_date_copy
from tickerlake.sources.price_store import load_price_table, read_price_store, upsert_prices
from tickerlake.sources.store import Store

COMPANIES = [("AAA", "  Alpha, \"Inc\"\t", ""), ("BIG", None, None), ("NOP", "No prices", "x")]
FORMATS = [
    ("parquet", {}),
    ("orc", {"compression": "zstd"}),
    ("json", {}),
    ("csv", {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}),
]


def files_of(path):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names]
    return {name: os.stat(name).st_mtime_ns for name in found}


@pytest.mark.parametrize("format, options", FORMATS)
def test_every_format_gives_the_same_answers(spark, scratch, format, options):
    store = Store(os.path.join(scratch, "store"), format, options)
    store.load_prices(parsed(spark, BASE))
    store.load_companies(spark.createDataFrame(COMPANIES, COMPANY_SCHEMA))
    inbound = os.path.join(scratch, "in")
    write(os.path.join(inbound, "good.psv"), "\n".join(BATCH) + "\n")
    write(os.path.join(inbound, "bad.psv"), "AAA|2017-05-02|600.0|5.0|1.0|20.0|7\nbroken\n")
    places = {"quarantine_path": os.path.join(scratch, "quarantine"), "log_path": os.path.join(scratch, "log")}

    def run():
        answers = load_and_answer(spark, store, inbound, symbol="AAA", as_of="2017-07-01", **places)
        return answers.report, [sorted(map(tuple, df.collect())) for df in (answers.all_stocks, answers.single_stock)]

    report, first = run()
    written = files_of(store.root)
    again, second = run()
    name = COMPANIES[0][1]
    assert first == second == [
        [("AAA", name, 8.5, 50.0, (1000 + 100 + 250 + 20) // 4), ("BIG", None, 5.0, 5.0, 2_000_000_000)],
        [("AAA", name, 8.5, 13.0, (100 + 250 + 20) // 3)],
    ]
    assert (report.rejected_files, report.years, again.years) == (1, [2017], [])
    assert files_of(store.root) == written
    assert sorted(r.line_no for r in spark.read.parquet(places["quarantine_path"]).collect()) == [1, 2]


def test_only_months_that_change_are_written(spark, scratch):
    store = os.path.join(scratch, "store")
    load_price_table(parsed(spark, BASE), store)
    before = files_of(store)
    # One row as stored, and one new row in another month.
    assert upsert_prices(parsed(spark, [BASE[0], "AAA|2017-06-01|9.0|8.0|1.0|12.5|1"]), store) == [2017]
    after = files_of(store)
    assert before.items() <= after.items() and len(after) > len(before)


def test_repair_carries_known_prices_forward_and_settles(spark, scratch):
    day = [dt.date(2023, 12, 29), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    rows = [
        ("A", day[0], 0.0, 9.0, -9.0, -100.0, 1),
        ("A", day[1], 4.0, 3.0, 1.0, 0.33, None),
        ("A", day[2], None, 4.0, 0.0, 0.0, 3),
        ("A", day[3], 5.0, 4.5, 0.5, 11.1, 4),
        ("B", day[3], 2.0, None, None, None, 4),
    ]
    measures = "value double, previous_value double, value_change double, percent_change double, share_volume int"
    frame = spark.createDataFrame(rows, f"symbol string, recorded_date date, {measures}")
    store = os.path.join(scratch, "store")
    load_price_table(frame.selectExpr("*", "0 as year", "0 as month", "0 as day"), store)
    assert repair_price_changes(spark, store) == [2024]
    repaired = {(r.symbol, r.recorded_date): tuple(r)[2:7] for r in read_price_store(spark, store).collect()}
    assert repaired == {
        ("A", day[0]): (0.0, 9.0, -9.0, -100.0, 1),
        ("A", day[1]): (4.0, 0.0, 4.0, None, None),
        ("A", day[2]): (None, 4.0, None, None, 3),
        ("A", day[3]): (5.0, 4.0, 1.0, 25.0, 4),
        ("B", day[3]): (2.0, None, None, None, 4),
    }
    assert repair_price_changes(spark, store) == []


def test_copy_by_date_follows_the_store(spark, scratch):
    store, copy = Store(os.path.join(scratch, "store")), os.path.join(scratch, "by-date")
    store.load_prices(parsed(spark, BASE))
    fill_date_copy(store.prices(spark), copy)
    loaded = parsed(spark, [*BATCH, BASE[0]])
    store.upsert_prices(loaded)
    written = follow_store(store.prices(spark), copy, loaded)
    assert written == [dt.date(2017, 5, 29), dt.date(2017, 5, 31)]
    assert sorted(map(tuple, read_date_copy(spark, copy).collect())) == sorted(map(tuple, store.prices(spark).collect()))
    assert follow_store(store.prices(spark), copy, loaded) == []


def test_released_rows_do_not_undo_later_deliveries(spark, scratch):
    store = Store(os.path.join(scratch, "store"))
    store.load_prices(parsed(spark, BASE))
    row = "AAA|2017-05-{}|{}|8.0|0.0|0.0|10"
    files = {
        "1-bad": [row.format(30, 1.0), row.format(29, 2.0), "broken", BASE[3]],
        "2-good": [row.format(30, 3.0)],
        "3-bad": [row.format(28, 4.0), row.format(28, 5.0), ""],
    }
    lines = [(name, i, dt.datetime(2017, 7, 1), line) for name, own in files.items() for i, line in enumerate(own)]
    checked = tk.checked_lines(spark.createDataFrame(lines, TICKER_LINE_SCHEMA))
    store.upsert_prices(tk.winning_rows(tk.accepted_rows(checked)))
    released = release_quarantined(checked, store, os.path.join(scratch, "report"))
    found = {(r.symbol, r.recorded_date.day, r.file_name, r.kind, r.value) for r in released.collect()}
    assert found == {("AAA", 29, "1-bad", "insert", 2.0), ("AAA", 28, "3-bad", "insert", 5.0), ("BIG", 1, "1-bad", "same", 5.0)}
    after = sorted(map(tuple, store.prices(spark).collect()))
    again = release_quarantined(checked, store, os.path.join(scratch, "again"))
    assert {r.kind for r in again.collect()} == {"same"} and sorted(map(tuple, store.prices(spark).collect())) == after
    # The store is now the one that applies every valid line.
    lenient = Store(os.path.join(scratch, "lenient"))
    lenient.load_prices(parsed(spark, BASE))
    lenient.upsert_prices(tk.winning_rows(tk.parse_checked(checked)))
    assert sorted(map(tuple, lenient.prices(spark).collect())) == after
