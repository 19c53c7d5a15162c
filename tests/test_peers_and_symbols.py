"""Closest symbols and the repair of misspelled ones, against plain Python versions.

All symbols, prices and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics as st

import pytest

from tests.test_versions import price_table, rows_of, typed
from tickerlake.operators import peers
from tickerlake.operators import ticker as tk
from tickerlake.operators.versions import deliveries, file_rows
from tickerlake.plans.repair import repair_symbols
from tickerlake.sources.store import Store

FIRST = dt.date(2023, 12, 28)


def plain_peers(rows, k, min_days):
    returns = {}
    for symbol in {r[0] for r in rows}:
        usable = sorted((d, v) for s, d, v in rows if s == symbol and v is not None and 0 < v < math.inf)
        returns[symbol] = {d: math.log(v / before) for (_, before), (d, v) in zip(usable, usable[1:])}
    for symbol, own in returns.items():
        found = []
        for peer, other in returns.items():
            days = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in days], [other[d] for d in days]
            if peer != symbol and len(days) >= min_days and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(st.correlation(x, y), 6), peer, len(days)))
        for rank, (value, peer, days) in enumerate(sorted(found)[:k], start=1):
            yield symbol, rank, peer, -value + 0.0, days


@pytest.mark.parametrize("block", [256, 3])
def test_peers_match_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng, days = random.Random(block), [FIRST + dt.timedelta(i) for i in range(40)]
    rows = [(s, d, rng.choice([None, 0.0, math.nan, math.inf, 1.0, 1.5, 2.0, 3.5])) for s in "ABCDEFG" for d in days if rng.random() < 0.9]
    # Steady growth, a twin of A, one that moves on a single day, and one with too short a history.
    rows += [("STEADY", d, 2.0**i) for i, d in enumerate(days)] + [("a", d, v) for s, d, v in rows if s == "A"]
    rows += [("JUMP", d, 1.0 if i < 30 else 4.0) for i, d in enumerate(days)] + [("SHORT", d, 1.0 + i) for i, d in enumerate(days[:4])]
    table = spark.createDataFrame(rows, "symbol string, recorded_date date, value double")
    found = {tuple(r) for r in peers.symbol_peers(table, k=3, min_days=8).collect()}
    assert found == set(plain_peers(rows, 3, 8)) and {"STEADY", "SHORT"}.isdisjoint(r[0] for r in found)
    assert peers.symbol_peers(table.limit(0)).collect() == []


def test_histories_are_shuffled_once_however_many_blocks_there_are(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 2)
    rows = [(s, FIRST + dt.timedelta(i), 1.0 + (i * k) % 7) for k, s in enumerate("ABCDEFGH", 1) for i in range(20)]
    table = spark.createDataFrame(rows, "symbol string, recorded_date date, value double")
    plan = peers.symbol_peers(table, min_days=5)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate explode" not in plan


def test_repaired_store_is_what_rightly_spelled_files_leave(spark, scratch):
    rng = random.Random(7)
    spellings = {"AB": "AB", "ab": "AB", ' "Ab" ': "AB", "CD": "CD", "cd\t": "CD", "only": "only", "EF": "EF"}

    def row():
        return (rng.choice(list(spellings)), FIRST + dt.timedelta(rng.randrange(9)), rng.choice([1.0, 2.0, 3.0, None]), 1.0, 0.0, 0.0, rng.choice([5, 6]))

    stored = list({r[:2]: r for r in (row() for _ in range(40))}.values())
    files = [(dt.datetime(2024, 2, 1 + i // 2), f"f{i % 2}-{i}", [row() for _ in range(5)]) for i in range(4)]
    companies = [(" ef", "E", None), ("CD", "C", "x"), ("cd\t", "C", "x"), ("none", None, None)]

    def loaded(rows, batches):
        held = {r[:2]: r for r in rows}
        for _, _, lines in sorted(batches, key=lambda f: f[:2]):
            best = {}
            for line in sorted(lines, key=lambda r: tuple((v is not None, v or 0) for v in r[2:])):
                best[line[:2]] = line
            held |= best
        return held

    def right(rows):
        return [(spellings[r[0]], *r[1:]) for r in rows]

    # Of stored rows that come to share a key, the rightly spelled one counts, else the greatest.
    first = sorted(stored, key=lambda r: (r[0] == spellings[r[0]], *((v is not None, v or 0) for v in r[2:])))
    before = loaded(stored, files)
    after = loaded(right(first), [(at, name, right(lines)) for at, name, lines in files])

    store, prices, rows = Store(f"{scratch}/store"), price_table(spark, stored), typed(spark, files)
    store.load_prices(prices)
    store.load_companies(spark.createDataFrame(companies, "symbol string, name string, address string"))
    store.upsert_prices(tk.winning_rows(rows))
    given = deliveries(prices, file_rows(rows))
    report = repair_symbols(spark, store, given, f"{scratch}/plan")
    expected = {
        (s, d, spellings[s], before.get((spellings[s], d), (None,) * 3)[2], after[spellings[s], d][2]) for s, d in before if s != spellings[s]
    }
    assert expected and rows_of(report) == expected
    for _ in range(2):
        assert {r[:7] for r in rows_of(store.prices(spark))} == set(after.values())
        assert sorted(map(tuple, store.companies(spark).collect()), key=str) == sorted([("EF", "E", None), *companies[1:2] * 2, companies[3]], key=str)
        # A run that was stopped is run again with its plan.
        repair_symbols(spark, store, given, f"{scratch}/plan")
    assert repair_symbols(spark, store, given, f"{scratch}/again").collect() == []
