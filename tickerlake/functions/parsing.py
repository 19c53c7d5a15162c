"""Column expressions that split, check and type pipe-delimited ticker lines.

A ticker line is ``symbol|date|value|previous_value|value_change|percent_change|share_volume``
with no header, quoting or escaping.  Everything here is a built-in Spark
expression, so parsing runs on the executors with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE_MEASURES

FIELD_COUNT = 7

# Reasons a line is rejected, in the order the checks run.
REASON_FIELD_COUNT = "field_count"
REASON_DATE = "date"
REASON_PRICE = "price"
REASON_VOLUME = "volume"

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional blanks, optional sign, digits with an optional decimal point,
# optional exponent, optional one-letter type suffix, optional blanks.
_PRICE_SHAPE = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[ \t]*\z"
_VOLUME_SHAPE = r"^[+-]?[0-9]+\z"


def bind(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a Column -> Column function).

    Catalyst substitutes a projected expression into every later reference,
    and a filter pushed below the projection gets no common-subexpression
    elimination, so a line split referenced a dozen times would be split a
    dozen times per row.  A higher-order function over a one-element array
    binds the split to a lambda variable, evaluated once per row.
    """
    return F.transform(F.array(value), body)[0]


def strip_line_break(line: Column) -> Column:
    """Drop one carriage return at the very end of a line (CR-LF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line at every pipe and drop empty fields from the end only.

    A blank line gives one empty field and a line of nothing but pipes gives
    an empty list, the way a regular-expression split without a limit does.
    """
    trimmed = F.regexp_replace(line, r"\|+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\|", -1))
    )


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, or null when the line is too short."""
    return F.get(fields, position)


def parse_date(text: Column) -> Column:
    """Strict ISO date: exactly yyyy-MM-dd forming a real calendar day, else null."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_price_text(text: Column) -> Column:
    return F.coalesce(text.rlike(_PRICE_SHAPE), F.lit(False))


def parse_price(text: Column) -> Column:
    """Decimal text to the nearest double; blanks and a d/D/f/F suffix are ignored."""
    core = F.regexp_replace(F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", ""), r"[dDfF]\z", "")
    return F.when(is_price_text(text), core.try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Signed ASCII-digit text to a 32-bit integer, null when malformed or out of range."""
    return F.when(text.rlike(_VOLUME_SHAPE), text.try_cast("int"))


def checked_fields(line: Column) -> Column:
    """struct(fields, reason) of a line, with the split evaluated once."""
    return bind(
        split_fields(line),
        lambda fields: F.struct(fields.alias("fields"), reject_reason(fields).alias("reason")),
    )


def reject_reason(fields: Column) -> Column:
    """Why a split line cannot be loaded, or null when it can.

    The first failing check wins: field count, then the date, then the four
    prices, then the volume.  The symbol is taken as it is.
    """
    prices_ok = F.lit(True)
    for position in range(2, 6):
        prices_ok = prices_ok & is_price_text(field(fields, position))
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(parse_date(field(fields, 1)).isNull(), F.lit(REASON_DATE))
        .when(~prices_ok, F.lit(REASON_PRICE))
        .when(parse_volume(field(fields, 6)).isNull(), F.lit(REASON_VOLUME))
    )


def typed_price_columns(fields: Column) -> list[Column]:
    """Key and measures of a valid split line, in the store's column order."""
    columns = [field(fields, 0).alias("symbol"), parse_date(field(fields, 1)).alias("recorded_date")]
    for position, name in enumerate(PRICE_MEASURES[:4], start=2):
        columns.append(parse_price(field(fields, position)).alias(name))
    columns.append(parse_volume(field(fields, 6)).alias("share_volume"))
    return columns
