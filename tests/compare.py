"""Row-set comparison of a Spark result with a DuckDB result, for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ("daily_price_record", "company", "ticker_lines", "stock_query")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, *, json_text: bool = False, digits: int | None = None):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value if digits is None else float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if json_text and isinstance(value, str) and value.startswith("{"):
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def normalise(rows, *, json_columns=(), digits: int | None = None) -> Counter:
    out = Counter()
    for row in rows:
        values = list(row)
        out[tuple(_norm(v, json_text=(i in json_columns), digits=digits) for i, v in enumerate(values))] += 1
    return out


def diff(spark_df, tables_dir: str, sql: str, *, digits: int | None = None) -> str | None:
    """None when the Spark rows equal the DuckDB rows as multisets, else a short report.

    Doubles must be equal, or equal in so many significant `digits` if they are
    sums that each engine adds up in its own order.
    """
    columns, expected = duckdb_rows(tables_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != columns:
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    json_columns = {i for i, c in enumerate(columns) if c == "json"}
    a, e = (normalise(r, json_columns=json_columns, digits=digits) for r in (actual, expected))
    if a == e:
        return None
    missing, extra = e - a, a - e
    return (
        f"{len(actual)} spark rows vs {len(expected)} sql rows; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
