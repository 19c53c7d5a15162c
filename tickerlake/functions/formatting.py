"""Renderings of an overview: the service's JSON object and its one-line text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import OVERVIEW_JSON_KEYS

_TEXT_TEMPLATE = "%s (%s) 30 day low: %s, high: %s avg volume: %s"


def overview_json(prefix: str = "") -> Column:
    """One JSON object with the camel-case keys; nulls are written, never omitted.

    Doubles are written in their shortest round-trip form, so every price
    reads back as the same double.
    """
    fields = [F.col(prefix + column).alias(key) for key, column in OVERVIEW_JSON_KEYS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def overview_line() -> Column:
    """``SYM (Name) 30 day low: 10.0, high: 12.5 avg volume: 150``; a null prints as null.

    Prices print as price_text writes them, the volume as a plain integer.
    """
    return F.format_string(
        _TEXT_TEMPLATE,
        F.col("symbol"),
        F.col("company_name"),
        price_text(F.col("thirty_day_low")),
        price_text(F.col("thirty_day_high")),
        F.col("thirty_day_average_volume"),
    )


# Significant digits that tell any double from its neighbours.
_DIGITS = 17


def price_text(value: Column) -> Column:
    """A double as the shortest decimal text that parses back to exactly the same double.

    Notation is plain from 0.001 up to 10^7 and otherwise like 1.5E10, with one
    fraction digit at least.  Spark's own text has this notation but, before Java
    19, sometimes needless digits beyond 10^7, as in 5.4000000000000004E22.  A
    shorter text is looked for only if there are so many that one could exist.
    Beyond 10^17 a text of 16 or more digits may still have one digit too many.
    """
    text = value.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "E.*", ""), "^[-0.]+|[.]", ""))
    forms = F.array(*[F.format_string(f"%.{n}e", value) for n in range(_DIGITS)])
    shortest = F.element_at(F.filter(forms, lambda form: form.cast("double") == value), 1)
    mantissa, exponent = F.split_part(shortest, F.lit("e"), F.lit(1)), F.split_part(shortest, F.lit("e"), F.lit(2))
    mantissa = F.when(F.contains(mantissa, F.lit(".")), mantissa).otherwise(F.concat(mantissa, F.lit(".0")))
    scientific = F.concat(mantissa, F.lit("E"), exponent.cast("int").cast("string"))
    return F.when((digits >= _DIGITS - 1) & F.contains(text, F.lit("E")), scientific).otherwise(text)
