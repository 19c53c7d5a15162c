"""Declared schemas of the stock-price data model.

Every table is read through one of these schemas so that a query never
depends on whatever types a file happens to carry (no schema inference).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_KEY = ["symbol", "recorded_date"]

# The five delivered measures of a price row, in stored order.  Ticker files
# carry them in this order after the symbol and the date.
PRICE_MEASURES = ["value", "previous_value", "value_change", "percent_change", "share_volume"]

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("recorded_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("value_change", T.DoubleType()),
        T.StructField("percent_change", T.DoubleType()),
        T.StructField("share_volume", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

TICKER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start", T.DateType()),
    ]
)
REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]

OVERVIEW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("thirty_day_low", T.DoubleType()),
        T.StructField("thirty_day_high", T.DoubleType()),
        T.StructField("thirty_day_average_volume", T.IntegerType()),
    ]
)
OVERVIEW_COLUMNS = [f.name for f in OVERVIEW_SCHEMA.fields]

# Camel-case keys of the overview as the service renders it in JSON, paired
# with the overview column each key holds.
OVERVIEW_JSON_KEYS = [
    ("symbol", "symbol"),
    ("companyName", "company_name"),
    ("thirtyDayLow", "thirty_day_low"),
    ("thirtyDayHigh", "thirty_day_high"),
    ("thirtyDayAverageVolume", "thirty_day_average_volume"),
]
