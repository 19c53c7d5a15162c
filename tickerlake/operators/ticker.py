"""Ticker-line checks and parsing as table-wide operations.

The input is any DataFrame of (file_name, line_no, received_at, line), whether
read from text files by `scan_ticker_files` or landed as a table.  Splitting,
checking and typing are column expressions; the per-file roll-ups are
aggregates keyed by file name, partially combined on the map side, so one
very large file is summarised by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_part_columns
from tickerlake.functions.formatting import price_text
from tickerlake.functions.parsing import (
    REASON_DATE,
    REASON_FIELD_COUNT,
    REASON_PRICE,
    REASON_VOLUME,
    bind,
    checked_fields,
    split_fields,
    strip_line_break,
    typed_price_columns,
)
from tickerlake.schemas import PRICE_COLUMNS, PRICE_KEY, PRICE_MEASURES
from tickerlake.session import new_work_dir

# The four reasons a line is rejected, in the order the checks run.
REASONS = [REASON_FIELD_COUNT, REASON_DATE, REASON_PRICE, REASON_VOLUME]


def ticker_split(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, fields): pipe-split fields, trailing empties dropped."""
    return lines.select(
        "file_name", "line_no", split_fields(strip_line_break(F.col("line"))).alias("fields")
    )


def checked_lines(lines: DataFrame, *, strip_cr: bool = True) -> DataFrame:
    """Every line with its fields and its reject reason (null when valid).

    Lines landed as a table may still end in the carriage return of a CR-LF
    file, which is removed first; lines read by `scan_ticker_files` have
    already lost it, so pass strip_cr=False for them.
    """
    text = strip_line_break(F.col("line")) if strip_cr else F.col("line")
    checked = checked_fields(text)
    return lines.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        checked["fields"].alias("fields"),
        checked["reason"].alias("reason"),
    )


def ticker_validate(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) for every line that cannot be loaded."""
    return (
        checked_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason")
    )


def parse_checked(checked: DataFrame) -> DataFrame:
    """Typed price rows of the valid lines of a checked_lines DataFrame."""
    typed = bind(F.col("fields"), lambda fields: F.struct(*typed_price_columns(fields)))
    return (
        checked.where(F.col("reason").isNull())
        .select("file_name", "line_no", "received_at", typed.alias("typed"))
        .select("file_name", "line_no", "received_at", "typed.*")
        .select("*", *date_part_columns(F.col("recorded_date")))
    )


def ticker_parse(lines: DataFrame) -> DataFrame:
    """Typed daily price rows of every valid line, with file and line for tracing."""
    return ticker_parse_rows(lines).drop("received_at")


def ticker_parse_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid line, keeping received_at for ordering loads."""
    return parse_checked(checked_lines(lines))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """(file_name, line_count): every line counts, blank and invalid ones included."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))


def file_audit(checked: DataFrame) -> DataFrame:
    """Per file: arrival, line count, invalid lines, whether it loads, first failure.

    The first failure is found with a plain min over one long per bad line,
    line_no * 4 + the reason's index among the four reasons, so the whole
    roll-up is a hash aggregate combined map-side (a min over a struct holding
    text would sort every line); the long decodes back to the line and reason.
    """
    reasons = F.array(*[F.lit(r) for r in REASONS])
    bad = F.col("reason").isNotNull()
    code = F.array_position(reasons, F.col("reason")) - 1
    first_bad = F.min(F.when(bad, F.col("line_no").cast("long") * len(REASONS) + code))
    audit = checked.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(bad).alias("bad_lines"),
        first_bad.alias("first_bad"),
    )
    return audit.select(
        "file_name",
        "received_at",
        "line_count",
        "bad_lines",
        (F.col("bad_lines") == 0).alias("accepted"),
        F.floor(F.col("first_bad") / len(REASONS)).cast("int").alias("first_bad_line_no"),
        F.when(
            F.col("first_bad").isNotNull(),
            F.element_at(reasons, (F.col("first_bad") % len(REASONS)).cast("int") + 1),
        ).alias("first_bad_reason"),
    )


def ticker_file_audit(lines: DataFrame) -> DataFrame:
    return file_audit(checked_lines(lines))


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Every line of every file holding at least one invalid line, with reasons.

    Rejected files are found by an aggregate per file, then their lines by a
    semi-join on file name: the set of rejected names is small next to the
    lines, and Spark broadcasts it when its measured size allows.
    """
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return checked.join(rejected, "file_name", "left_semi").select(
        "file_name", "line_no", "received_at", "line", "reason"
    )


def ticker_quarantine(lines: DataFrame) -> DataFrame:
    return quarantined_lines(checked_lines(lines))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Typed rows of the files with no invalid line."""
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return parse_checked(checked.join(rejected, "file_name", "left_anti"))


def last_deliveries(rows: DataFrame) -> DataFrame:
    """The row each key ends with after applying files in arrival order, and the file it came from.

    Files apply by (received_at, file_name); within one file the greatest
    (value, previous_value, value_change, percent_change, share_volume) wins.
    Both rules are one max over a struct led by the arrival, so the choice is
    a single two-phase aggregate on the key, which sorts rows by key but never
    gathers whole files.
    """
    order = F.struct("received_at", "file_name", *PRICE_MEASURES)
    return (
        rows.groupBy(*PRICE_KEY)
        .agg(F.max(order).alias("w"))
        .select(*PRICE_KEY, *[F.col(f"w.{m}").alias(m) for m in PRICE_MEASURES], F.col("w.file_name").alias("file_name"))
        .select("*", *date_part_columns(F.col("recorded_date")))
    )


def winning_rows(rows: DataFrame) -> DataFrame:
    """The price rows that last_deliveries leaves."""
    return last_deliveries(rows).select(*PRICE_COLUMNS)


def conflicting_keys(rows: DataFrame) -> DataFrame:
    """Keys one file delivers more than once with different parsed values."""
    return (
        rows.groupBy("file_name", "symbol", "recorded_date")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct(F.struct(*PRICE_MEASURES)).alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )


def ticker_conflicting_keys(lines: DataFrame) -> DataFrame:
    return conflicting_keys(parse_checked(checked_lines(lines)))


def corrections(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Change report of loaded rows against the store before the load.

    kind is 'insert' (no stored row), 'update' (any measure differs, null only
    equal to null) or 'same'.

    Only the months of the loaded rows, a set bounded by the calendar, can
    match.  They cut the store before the join: as partition filters where it
    is laid out by year and month, and as date bounds that reach the scan of a
    flat table.
    """
    months = sorted((r["year"], r["month"]) for r in loaded.select("year", "month").distinct().collect())
    if months:
        year, month = months[-1]
        stored = stored.where(
            (F.col("recorded_date") >= F.lit(dt.date(*months[0], 1)))
            & (F.col("recorded_date") <= F.last_day(F.lit(dt.date(year, month, 1))))
            & (F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months])
        )
    old = stored.select(
        *PRICE_KEY, *[F.col(m).alias(f"old_{m}") for m in PRICE_MEASURES], F.lit(True).alias("stored")
    )
    joined = loaded.join(old, PRICE_KEY, "left")
    differs = F.lit(False)
    for m in PRICE_MEASURES:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"old_{m}"))
    kind = (
        F.when(F.col("stored").isNull(), F.lit("insert"))
        .when(differs, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        *PRICE_KEY,
        kind.alias("kind"),
        F.col("old_value"),
        F.col("value").alias("new_value"),
        F.col("old_share_volume"),
        F.col("share_volume").alias("new_share_volume"),
    )


def ticker_corrections(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Change report of loading the fully valid files of `lines` into `stored`.

    The winning rows are saved under the checkpoint folder, so they are picked once.
    """
    spark = lines.sparkSession
    saved = new_work_dir(spark, "winners")
    winning_rows(accepted_rows(checked_lines(lines))).write.parquet(saved)
    return corrections(stored, spark.read.parquet(saved))


def export_ticker_lines(prices: DataFrame) -> DataFrame:
    """Stored rows as pipe-delimited ticker lines the loader accepts.

    Rows with a null measure cannot be written as a valid line and are left
    out.  Prices are written in Java's shortest round-trip notation, which the
    loader's price check accepts (plain or with an exponent), so parsing the
    lines gives back exactly the stored doubles.
    """
    complete = prices.where(F.greatest(*[F.col(m).isNull() for m in PRICE_MEASURES]) == F.lit(False))
    parts = [
        F.col("symbol"),
        F.date_format("recorded_date", "yyyy-MM-dd"),
        *[price_text(F.col(m)) for m in PRICE_MEASURES[:4]],
        F.col("share_volume").cast("string"),
    ]
    return complete.select("symbol", "recorded_date", F.concat_ws("|", *parts).alias("line"))

