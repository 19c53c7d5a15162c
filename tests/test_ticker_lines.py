"""Line checks, parsing and the per-file roll-ups on hand-made ticker lines.

Every line here is made up for the tests; several are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators import ticker as tk
from tickerlake.schemas import TICKER_LINE_SCHEMA

CASES = [
    ("ok", "AAA|2017-05-01|1.5|1.0|0.5|50.0|10"),
    ("ok", "AAA|2017-05-01|1.5|1.0|0.5|50.0|10||"),
    ("ok", "|2017-05-01|1.5|1.0|0.5|50.0|10"),
    ("ok", '"AAA"|2017-05-01|1.5|1.0|0.5|50.0|10'),
    ("ok", "AAA|2016-02-29| 1.5 |1e0|0.5d|50|+10"),
    ("ok", "AAA|2017-05-01|-1.5|1.0|0.5|50.0|-10"),
    ("ok", "AAA|2017-05-01|1.|.5|5.512500e+02|7F|0010\r"),
    ("field_count", ""),
    ("field_count", "|||"),
    ("field_count", "AAA|2017-05-01|1.5|1.0|0.5|50.0"),
    ("field_count", "AAA|2017-05-01|1.5|1.0|0.5|50.0|"),
    ("field_count", "AAA|2017-05-01|1.5|1.0|0.5|50.0|10|x"),
    ("field_count", "AAA,2017-05-01,1.5,1.0,0.5,50.0,10"),
    ("date", "symbol|date|value|previous|change|percent|volume"),
    ("date", "AAA|2017-5-1|1.5|1.0|0.5|50.0|10"),
    ("date", "AAA|2017-02-30|1.5|1.0|0.5|50.0|10"),
    ("date", "AAA|2017-05-01T00:00|1.5|1.0|0.5|50.0|10"),
    ("price", "AAA|2017-05-01||1.0|0.5|50.0|10"),
    ("price", "AAA|2017-05-01|1.5|1.0|0.5|50%|10"),
    ("price", "AAA|2017-05-01|NaN|1.0|0.5|50.0|10"),
    ("price", "AAA|2017-05-01|Infinity|1.0|0.5|50.0|10"),
    ("price", "AAA|2017-05-01|1.5|1.0|0.5|1e|10"),
    ("volume", "AAA|2017-05-01|1.5|1.0|0.5|50.0| 10"),
    ("volume", "AAA|2017-05-01|1.5|1.0|0.5|50.0|10.0"),
    ("volume", "AAA|2017-05-01|1.5|1.0|0.5|50.0|2147483648"),
    ("volume", "AAA|2017-05-01|1.5|1.0|0.5|50.0|99999999999999999999"),
]


@pytest.fixture(scope="module")
def lines(spark):
    at = dt.datetime(2017, 5, 2)
    rows = [("cases.psv", i + 1, at, line) for i, (_, line) in enumerate(CASES)]
    return spark.createDataFrame(rows, TICKER_LINE_SCHEMA)


def test_reasons(lines):
    reasons = {r["line_no"]: r["reason"] for r in tk.ticker_validate(lines).collect()}
    for i, (expected, line) in enumerate(CASES):
        got = reasons.get(i + 1, "ok")
        assert got == expected, (line, got)


def test_split_keeps_inner_and_leading_empties(spark):
    at = dt.datetime(2017, 5, 2)
    texts = ["A|B||", "A||B", "|A", "", "|||", "x\r"]
    df = spark.createDataFrame([("s", i, at, t) for i, t in enumerate(texts)], TICKER_LINE_SCHEMA)
    got = [r["fields"] for r in tk.ticker_split(df).orderBy("line_no").collect()]
    assert got == [["A", "B"], ["A", "", "B"], ["", "A"], [""], [], ["x"]]


def test_parse_values(lines):
    parsed = {r["line_no"]: r for r in tk.ticker_parse(lines).collect()}
    spaced = parsed[5]
    assert (spaced["value"], spaced["previous_value"], spaced["value_change"]) == (1.5, 1.0, 0.5)
    assert spaced["share_volume"] == 10 and spaced["recorded_date"] == dt.date(2016, 2, 29)
    assert (spaced["year"], spaced["month"], spaced["day"]) == (2016, 2, 29)
    assert parsed[4]["symbol"] == '"AAA"' and parsed[3]["symbol"] == ""
    odd = parsed[7]
    assert (odd["value"], odd["previous_value"], odd["value_change"], odd["percent_change"]) == (
        1.0,
        0.5,
        551.25,
        7.0,
    )
    assert odd["share_volume"] == 10
    assert len(parsed) == sum(1 for expected, _ in CASES if expected == "ok")


def test_file_audit_and_quarantine(spark, lines):
    good_at = dt.datetime(2017, 5, 1)
    good = spark.createDataFrame(
        [("good.psv", 1, good_at, "AAA|2017-05-01|1.5|1.0|0.5|50.0|10")], TICKER_LINE_SCHEMA
    )
    both = lines.unionByName(good)
    audit = {r["file_name"]: r for r in tk.ticker_file_audit(both).collect()}
    assert audit["good.psv"]["accepted"] and audit["good.psv"]["first_bad_line_no"] is None
    bad = audit["cases.psv"]
    assert not bad["accepted"] and bad["line_count"] == len(CASES)
    assert (bad["first_bad_line_no"], bad["first_bad_reason"]) == (8, "field_count")
    quarantined = tk.ticker_quarantine(both).collect()
    assert {r["file_name"] for r in quarantined} == {"cases.psv"} and len(quarantined) == len(CASES)


def test_winner_is_latest_file_then_greatest_row(spark):
    rows = [
        ("a.psv", 1, dt.datetime(2025, 1, 2, 10), "AAA|2025-01-02|10.0|9.0|1.0|11.11|100"),
        ("a.psv", 2, dt.datetime(2025, 1, 2, 10), "AAA|2025-01-02|10.5|9.0|1.5|16.67|100"),
        ("b.psv", 1, dt.datetime(2025, 1, 2, 9), "AAA|2025-01-02|99.0|9.0|90.0|1000.0|1"),
        ("c.psv", 1, dt.datetime(2025, 1, 2, 10), "AAA|2025-01-03|1.0|1.0|0.0|0.0|1"),
        ("d.psv", 1, dt.datetime(2025, 1, 2, 10), "AAA|2025-01-03|2.0|1.0|1.0|100.0|1"),
    ]
    lines = spark.createDataFrame(rows, TICKER_LINE_SCHEMA)
    won = {r["recorded_date"].day: r["value"] for r in tk.winning_rows(tk.ticker_parse_rows(lines)).collect()}
    assert won == {2: 10.5, 3: 2.0}
    conflicts = tk.ticker_conflicting_keys(lines).collect()
    assert [(r["file_name"], r["line_count"], r["versions"]) for r in conflicts] == [("a.psv", 2, 2)]
