"""Price versions and restated answers against plain Python versions, and the history kept on disk.

All prices, files and requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tickerlake.functions.dates import date_part_columns
from tickerlake.operators import ticker as tk
from tickerlake.operators.asof import restated_request_answers
from tickerlake.operators.versions import extend_versions, file_rows, first_versions, prices_known_at
from tickerlake.schemas import PRICE_COLUMNS, REQUEST_SCHEMA
from tickerlake.sources.price_store import new_or_changed
from tickerlake.sources.version_store import read_history, record_load, start_history

ROW = "symbol string, recorded_date date, value double, previous_value double, value_change double, percent_change double, share_volume int"
FIRST = dt.date(2023, 12, 28)


def price_table(spark, rows):
    frame = spark.createDataFrame(rows, ROW)
    return frame.select("*", *date_part_columns(frame.recorded_date)).select(*PRICE_COLUMNS)


def made_up(seed):
    """Stored rows, and files that deliver few different values, so that repeats and returns to old ones are common."""
    rng = random.Random(seed)

    def row():
        measures = (rng.choice([1.0, 2.0, None]), 1.0, rng.choice([0.0, None]), 0.0, rng.choice([5, 6]))
        return (rng.choice("AB"), FIRST + dt.timedelta(rng.randrange(8)), *measures)

    stored = {r[:2]: r for r in (row() for _ in range(8))}
    files = [(dt.datetime(2024, 2, 1 + i // 2), f"f{i % 2}-{i}", [row() for _ in range(12)]) for i in range(8)]
    return list(stored.values()), files


def typed(spark, files):
    rows = [(*r, at, name) for at, name, lines in files for r in lines]
    return spark.createDataFrame(rows, ROW + ", received_at timestamp, file_name string")


def plain_history(stored, files):
    chains = {r[:2]: [(None, None, r[2:])] for r in stored}
    for at, name, lines in sorted(files, key=lambda f: f[:2]):
        by_key = {}
        for line in lines:
            by_key.setdefault(line[:2], []).append(line[2:])
        for key, found in by_key.items():
            best = max(found, key=lambda m: tuple((v is not None, v or 0) for v in m))
            chain = chains.setdefault(key, [])
            if not chain or chain[-1][2] != best:
                chain.append((at, name, best))
    return {
        (*key, i + 1, at, chain[i + 1][0] if i + 1 < len(chain) else None, name, *measures)
        for key, chain in chains.items()
        for i, (at, name, measures) in enumerate(chain)
    }


def rows_of(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_match_a_plain_version(spark, seed):
    stored, files = made_up(seed)
    history = extend_versions(first_versions(price_table(spark, stored)), file_rows(typed(spark, files)))
    assert rows_of(history) == plain_history(stored, files)


def test_history_on_disk_follows_each_load(spark, scratch):
    stored, files = made_up(3)
    path = os.path.join(scratch, "history")
    prices = price_table(spark, stored)
    start_history(prices, path)
    for part in (files[:3], files[3:4], files[3:4], files[4:], []):
        record_load(file_rows(typed(spark, part)), path)
    history = read_history(spark, path)
    assert rows_of(history) == plain_history(stored, files)
    # What is known at the end is the store after the load, and before the first file the store before it.
    loaded = {r[:2]: r for r in rows_of(tk.winning_rows(typed(spark, files)))}
    assert rows_of(prices_known_at(history)) == set(({r[:2]: r for r in rows_of(prices)} | loaded).values())
    assert rows_of(prices_known_at(history, dt.datetime(2024, 1, 1))) == rows_of(prices)
    early = {r[:2]: r for r in rows_of(tk.winning_rows(typed(spark, files[:4])))}
    known = rows_of(prices_known_at(history, dt.datetime(2024, 2, 2, 12)))
    assert known == set(({r[:2]: r for r in rows_of(prices)} | early).values())


def test_a_load_rewrites_only_its_months_of_the_history(spark, scratch):
    path = os.path.join(scratch, "history")
    start_history(price_table(spark, [("A", dt.date(2024, m, 3), 1.0, 1.0, 0.0, 0.0, 5) for m in (1, 2)]), path)
    january = os.path.join(path, "year=2024", "month=1")
    before = os.listdir(january)
    record_load(file_rows(typed(spark, [(dt.datetime(2024, 3, 1), "f", [("A", dt.date(2024, 2, 3), 2.0, 1.0, 1.0, 100.0, 5)])])), path)
    assert os.listdir(january) == before and read_history(spark, path).count() == 3


def plain_answer(prices, symbol, start):
    chosen = [r for r in prices.values() if r[0] == symbol and dt.date(start.year, 1, 1) <= r[1] < start]
    values, volumes = [r[2] for r in chosen if r[2] is not None], [r[6] for r in chosen if r[6] is not None]
    return min(values, default=None), max(values, default=None), sum(volumes) // len(volumes) if volumes else None


def test_restated_answers_equal_a_comparison_of_all_answers(spark):
    stored, files = made_up(4)
    rng, at = random.Random(5), dt.datetime(2024, 3, 1)
    asked = [(i, at, at, rng.choice(["A", "B", "C", "a", None]), FIRST + dt.timedelta(rng.randrange(12))) for i in range(60)]
    before = price_table(spark, stored)
    changed = new_or_changed(tk.winning_rows(typed(spark, files[:1])), before)
    found = restated_request_answers(spark.createDataFrame(asked + asked[:9], REQUEST_SCHEMA), before, changed)
    old = {r[:2]: r for r in stored}
    new = old | {tuple(r)[:2]: tuple(r)[:7] for r in changed.collect()}
    pairs = [(i, s, day, plain_answer(old, s, day), plain_answer(new, s, day)) for i, _, _, s, day in asked if s]
    expected = {(i, s, day, *a, *b) for i, s, day, a, b in pairs if a != b}
    assert expected and rows_of(found) == expected and found.count() == len(expected)
