"""Line checks and parsing against a plain-Python model of the line rules.

Hypothesis makes up the ticker lines, mixing well-formed and corrupt fields,
trailing pipes and carriage returns.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerlake.operators import ticker as tk
from tickerlake.schemas import TICKER_LINE_SCHEMA

PRICE = re.compile(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[ \t]*")


def model_fields(line: str) -> list[str]:
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return [""]
    parts = body.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_date(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def model_volume(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def model_price(text: str) -> float:
    return float(text.strip(" \t").rstrip("dDfF"))


def model_reason(fields: list[str]):
    if len(fields) != 7:
        return "field_count"
    if model_date(fields[1]) is None:
        return "date"
    if not all(PRICE.fullmatch(f) for f in fields[2:6]):
        return "price"
    if model_volume(fields[6]) is None:
        return "volume"
    return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
good_price = st.builds(
    lambda lead, sign, whole, frac, exp, suffix, trail: f"{lead}{sign}{whole}{frac}{exp}{suffix}{trail}",
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", ".", ".5", ".25"]),
    st.sampled_from(["", "e2", "E-1", "e+0"]),
    st.sampled_from(["", "d", "F"]),
    st.sampled_from(["", " "]),
)
bad_price = st.sampled_from(["", "NaN", "Infinity", "1e", "--1", "1.2.3", "50%", "0x10", "1,5", "."])
good_date = st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.isoformat())
bad_date = st.sampled_from(["2017-5-1", "2017-02-30", "2017-13-01", "20170501", "2017-05-01T00:00", "date", ""])
volume = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1).map(str),
    st.integers(min_value=0, max_value=99).map(lambda v: f"+{v:03d}"),
    st.sampled_from(["2147483648", "-2147483649", " 10", "10.0", "1e3", "", "99999999999999999999"]),
)
symbol = st.text(alphabet='ABCxyz" .', max_size=5)


@st.composite
def lines(draw):
    fields = [
        draw(symbol),
        draw(st.one_of(good_date, good_date, bad_date)),
        *[draw(st.one_of(good_price, good_price, good_price, bad_price)) for _ in range(4)],
        draw(volume),
    ]
    cut = draw(st.sampled_from([7, 7, 7, 7, 6, 8, 0]))
    fields = fields[:cut] if cut <= 7 else fields + ["x"]
    line = "|".join(fields) + draw(st.sampled_from(["", "", "|", "||"])) + draw(st.sampled_from(["", "", "\r"]))
    return line


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines(), min_size=1, max_size=120))
def test_checks_and_parse_follow_the_model(spark, batch):
    at = dt.datetime(2025, 1, 2)
    frame = spark.createDataFrame([("m.psv", i + 1, at, line) for i, line in enumerate(batch)], TICKER_LINE_SCHEMA)
    checked = {r["line_no"]: (r["fields"], r["reason"]) for r in tk.checked_lines(frame).collect()}
    parsed = {r["line_no"]: r for r in tk.ticker_parse(frame).collect()}
    for i, line in enumerate(batch, start=1):
        fields = model_fields(line)
        reason = model_reason(fields)
        assert checked[i] == (fields, reason), line
        if reason is None:
            row = parsed[i]
            assert row["symbol"] == fields[0]
            assert row["recorded_date"] == model_date(fields[1])
            got = [row["value"], row["previous_value"], row["value_change"], row["percent_change"]]
            assert got == [model_price(f) for f in fields[2:6]], line
            assert row["share_volume"] == model_volume(fields[6])
        else:
            assert i not in parsed
