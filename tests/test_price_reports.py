"""Risk, gap and latency reports and price texts on made-up rows, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics as st

from pyspark.sql import functions as F

from tickerlake.functions.formatting import price_text
from tickerlake.operators.history import price_consistency_check, price_gaps_report, repaired_changes
from tickerlake.operators.requests import request_counts_by_hour, request_latency_summary
from tickerlake.operators.returns import symbol_risk_report
from tickerlake.schemas import REQUEST_SCHEMA

FIRST = dt.date(2023, 12, 20)


def values(spark, rows):
    return spark.createDataFrame(rows, "symbol string, recorded_date date, value double")


def random_values(seed, odd=(None,)):
    rng = random.Random(seed)
    days = [FIRST + dt.timedelta(i) for i in range(50)]
    return [(s, d, rng.choice([*odd, 1.0, 2.0, 2.5, 4.0])) for s in "ABC" for d in days if rng.random() < 0.5]


def test_risk_report_matches_a_plain_version(spark):
    rows = random_values(1, [None, 0.0, -1.0, math.nan, math.inf])
    rows += [("FLAT", FIRST, 3.0), ("ONE", FIRST, 1.0), ("ONE", FIRST + dt.timedelta(400), 2.0), ("NONE", FIRST, None)]
    returns, falls = {}, {}
    for symbol in {r[0] for r in rows}:
        usable = sorted((d, v) for s, d, v in rows if s == symbol and v is not None and 0 < v < math.inf)
        if usable:
            returns[symbol] = {d: v / before - 1 for (_, before), (d, v) in zip(usable, usable[1:])}
            falls[symbol] = max(1 - v / max(p for _, p in usable[: i + 1]) for i, (_, v) in enumerate(usable))
    days = {d for own in returns.values() for d in own}
    market = {d: st.fmean(own[d] for own in returns.values() if d in own) for d in days}
    found = {r.symbol: tuple(r)[1:] for r in symbol_risk_report(values(spark, rows)).collect()}
    assert found.keys() == returns.keys() and found["FLAT"] == (0, None, None, 0.0) and found["ONE"][:3] == (1, None, None)
    for symbol, own in returns.items():
        n, deviation, beta, fall = found[symbol]
        assert n == len(own) and fall == falls[symbol]
        if n >= 2:
            x, y = [market[d] for d in own], list(own.values())
            assert math.isclose(deviation, st.stdev(y)) and math.isclose(beta, st.covariance(x, y) / st.variance(x), rel_tol=1e-9)


def test_market_without_movement_gives_no_beta(spark):
    rows = [("A", FIRST + dt.timedelta(i), float(2**i)) for i in range(4)]
    assert [tuple(r) for r in symbol_risk_report(values(spark, rows)).collect()] == [("A", 3, 0.0, None, 0.0)]


def test_gaps_carry_the_prices_on_either_side(spark):
    rows = random_values(2) + [("LATE", FIRST, None), ("LATE", FIRST + dt.timedelta(1), 7.0), ("VOID", FIRST, None)]
    expected = {}
    for symbol in {r[0] for r in rows}:
        own = {d: v for s, d, v in rows if s == symbol}
        known = sorted(d for d, v in own.items() if v is not None)
        day = min(own)
        while day <= max(own):
            if day.weekday() < 5 and own.get(day) is None:
                before, after = [d for d in known if d < day], [d for d in known if d > day]
                month = expected.setdefault((symbol, day.year, day.month), ([], [], []))
                for column, value in zip(month, (day, own[before[-1]] if before else None, own[after[0]] if after else None)):
                    column.append(value)
            day += dt.timedelta(1)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in price_gaps_report(values(spark, rows)).collect()}
    assert found == expected and ("VOID", 2023, 12) in found


def test_repaired_rows_have_no_problem_but_missing_figures(spark):
    rows = values(spark, random_values(3)).select(
        "*", F.lit(9.0).alias("previous_value"), F.lit(1.0).alias("value_change"), F.lit(None).cast("double").alias("percent_change")
    )
    assert {r.problem for r in price_consistency_check(repaired_changes(rows)).collect()} == {"missing"}


def test_latency_classes_add_up_and_agree_with_the_hourly_counts(spark):
    at, second = dt.datetime(2024, 5, 5, 23, 30), dt.timedelta(seconds=1)
    delays = [0, 60, 61, 3600, 3601, 86400, 86401, 200000]
    rows = [(i, at, at + d * second, None if i % 2 else "A", at.date()) for i, d in enumerate(delays)]
    log = spark.createDataFrame(rows + rows[:3], REQUEST_SCHEMA)
    assert [tuple(r) for r in request_latency_summary(log).collect()] == [(at.date(), 8, 2, 2, 2, 2, 200_000_000_000)]
    assert request_counts_by_hour(log).agg(F.sum("requests")).first()[0] == 4


def test_prices_print_as_the_shortest_text_that_reads_back(spark):
    texts = ["5.4E22", "2.0E23", "-1.0E23", "1.0E7", "9999999.9", "0.001", "9.9E-4", "10.0", "0.1", "0.0", "1.7976931348623157E308", "123456.789"]
    rng = random.Random(4)
    texts += [f"{rng.randrange(1, 10)}.{rng.randrange(1, 10**4):04d}".rstrip("0") + f"E{rng.randrange(7, 23)}" for _ in range(2000)]
    frame = spark.createDataFrame([(t, float(t)) for t in texts], "text string, x double")
    assert frame.where(F.col("text") != price_text(F.col("x"))).collect() == []
