"""Date helpers: the look-back window, calendar parts and UTC buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def as_date(value: dt.date | str | None) -> dt.date:
    """A calendar date from a date or an ISO string; None means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback_start(as_of: dt.date | str | None = None, days: int = DEFAULT_DAYS) -> dt.date:
    """Start of the look-back: as_of minus `days` calendar days."""
    return as_date(as_of) - dt.timedelta(days=int(days))


def date_part_columns(recorded_date: Column) -> list[Column]:
    """Proleptic Gregorian year, month (1-12) and day of month of a date."""
    return [
        F.year(recorded_date).alias("year"),
        F.month(recorded_date).alias("month"),
        F.dayofmonth(recorded_date).alias("day"),
    ]


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def weekdays_between(first: Column, last: Column) -> Column:
    """Number of Monday-to-Friday dates from `first` to `last`, both included."""
    span = F.datediff(last, first) + 1
    full_weeks = F.floor(span / 7).cast("long")
    rest = span - full_weeks * 7
    first_weekday = F.weekday(first)  # 0 = Monday ... 6 = Sunday
    rest_weekdays = F.greatest(F.least(rest, 5 - first_weekday), F.lit(0)) + F.greatest(
        rest - (7 - first_weekday), F.lit(0)
    )
    return (full_weeks * 5 + rest_weekdays).cast("long")
