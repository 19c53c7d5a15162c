"""Properties of the overviews on random small price histories.

The histories are made up by Hypothesis for the tests.  Each result is
checked against a plain-Python computation of the same definition, and
against the same query over a reshuffled, repartitioned copy of the input.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerlake.operators import asof, history
from tickerlake.plans import overviews
from tickerlake.schemas import COMPANY_SCHEMA, PRICE_SCHEMA, REQUEST_SCHEMA

SYMBOLS = ["AAA", "BBB", "aaa", "C.B"]
FIRST = dt.date(2016, 12, 1)

price_row = st.tuples(
    st.sampled_from(SYMBOLS),
    st.integers(min_value=0, max_value=120),
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.integers(min_value=0, max_value=2_147_483_647)),
)
histories = st.lists(price_row, min_size=0, max_size=40, unique_by=lambda r: (r[0], r[1]))
AS_OF = FIRST + dt.timedelta(days=70)
START = AS_OF - dt.timedelta(days=30)


def frame(spark, rows):
    data = []
    for symbol, offset, value, volume in rows:
        day = FIRST + dt.timedelta(days=offset)
        data.append((symbol, day, value, value, 0.0, 0.0, volume, day.year, day.month, day.day))
    return spark.createDataFrame(data, PRICE_SCHEMA)


def brute_overview(rows, keep):
    groups = {}
    for symbol, offset, value, volume in rows:
        day = FIRST + dt.timedelta(days=offset)
        if keep(day):
            groups.setdefault(symbol, []).append((value, volume))
    out = {}
    for symbol, items in groups.items():
        values = [v for v, _ in items if v is not None]
        volumes = [w for _, w in items if w is not None]
        average = sum(volumes) // len(volumes) if volumes else None
        out[symbol] = (min(values) if values else None, max(values) if values else None, average)
    return out


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=histories)
def test_all_stocks_overview_matches_definition(spark, rows):
    prices = frame(spark, rows)
    companies = spark.createDataFrame([(s, f"{s} Corp", None) for s in SYMBOLS[:3]], COMPANY_SCHEMA)
    for period, keep in (
        ("before", lambda d: d < START),
        ("trailing", lambda d: START < d <= AS_OF),
    ):
        got = {
            r["symbol"]: (r["thirty_day_low"], r["thirty_day_high"], r["thirty_day_average_volume"])
            for r in overviews.all_stocks_overview(prices, companies, as_of=AS_OF, period=period).collect()
        }
        expected = {s: v for s, v in brute_overview(rows, keep).items() if s in SYMBOLS[:3]}
        assert got == expected
        shuffled = prices.orderBy("value").repartition(3)
        again = overviews.all_stocks_overview(shuffled, companies, as_of=AS_OF, period=period).collect()
        assert sorted(map(tuple, again)) == sorted(
            map(tuple, overviews.all_stocks_overview(prices, companies, as_of=AS_OF, period=period).collect())
        )
        for low, high, average in got.values():
            if low is not None:
                assert low <= high


@SETTINGS
@given(rows=histories)
def test_rolling_overview_matches_definition(spark, rows):
    got = {
        (r["symbol"], r["recorded_date"]): (r["low"], r["high"], r["average_volume"], r["window_rows"])
        for r in history.rolling_overview(frame(spark, rows), days=7).collect()
    }
    for symbol, offset, _, _ in rows:
        day = FIRST + dt.timedelta(days=offset)
        window = [
            (v, w) for s, o, v, w in rows if s == symbol and day - dt.timedelta(days=7) < FIRST + dt.timedelta(days=o) <= day
        ]
        values = [v for v, _ in window if v is not None]
        volumes = [w for _, w in window if w is not None]
        expected = (
            min(values) if values else None,
            max(values) if values else None,
            sum(volumes) // len(volumes) if volumes else None,
            len(window),
        )
        assert got[(symbol, day)] == expected
        if volumes:
            assert min(volumes) <= expected[2] <= max(volumes)


@SETTINGS
@given(rows=histories, starts=st.lists(st.integers(min_value=0, max_value=130), min_size=1, max_size=6))
def test_request_overviews_match_definition(spark, rows, starts):
    prices = frame(spark, rows)
    at = dt.datetime(2017, 3, 1)
    requests = [
        (i, at, at, SYMBOLS[i % len(SYMBOLS)], FIRST + dt.timedelta(days=o)) for i, o in enumerate(starts)
    ]
    requests += requests[:2]
    log = spark.createDataFrame(requests, REQUEST_SCHEMA)
    got = {r["request_id"]: tuple(r)[2:] for r in asof.request_overviews(log, prices).collect()}
    pruned = {r["request_id"]: tuple(r)[2:] for r in asof.request_overviews(log, prices, prune_prices=True).collect()}
    assert pruned == got
    got_trailing = {r["request_id"]: tuple(r)[2:] for r in asof.request_overviews_trailing(log, prices).collect()}
    assert len(got) == len(starts) and len(got_trailing) == len(starts)
    for request_id, _, _, symbol, start in requests:
        mine = [(s, o, v, w) for s, o, v, w in rows if s == symbol]
        year_to_start = brute_overview(
            mine, lambda d, start=start: d.year == start.year and d < start
        ).get(symbol, (None, None, None))
        trailing = brute_overview(
            mine, lambda d, start=start: start < d <= start + dt.timedelta(days=30)
        ).get(symbol, (None, None, None))
        assert got[request_id] == year_to_start
        assert got_trailing[request_id] == trailing


@SETTINGS
@given(rows=histories, starts=st.lists(st.integers(min_value=-5, max_value=130), min_size=1, max_size=6))
def test_all_stocks_overviews_per_start_match_definition(spark, rows, starts):
    prices = frame(spark, rows)
    companies = spark.createDataFrame([(s, f"{s} Corp", None) for s in SYMBOLS[:3]], COMPANY_SCHEMA)
    at = dt.datetime(2017, 3, 1)
    log = spark.createDataFrame(
        [(i, at, at, None, FIRST + dt.timedelta(days=o)) for i, o in enumerate(starts)], REQUEST_SCHEMA
    )
    got = {
        (r["start"], r["symbol"]): (r["thirty_day_low"], r["thirty_day_high"], r["thirty_day_average_volume"])
        for r in asof.request_all_stocks_overviews(log, prices, companies).collect()
    }
    expected = {}
    for offset in set(starts):
        start = FIRST + dt.timedelta(days=offset)
        for symbol, value in brute_overview(rows, lambda d, start=start: d < start).items():
            if symbol in SYMBOLS[:3]:
                expected[(start, symbol)] = value
    assert got == expected
