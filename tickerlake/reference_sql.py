"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states what the job of the same name (upper-cased) returns,
with the job's default parameters: as_of is the latest stored price date,
days is 30, the single-stock symbol is the one with the most stored rows
(ties to the smallest text) and the keyed lookup's year is as_of's year.
The tests run these statements over the tables registered as views under
their own names and compare the rows with the Spark jobs' results.

The statements favour the plainest formulation (correlated ranges,
self-joins, explicit calendars) over speed: they are checks, not plans.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared pieces

_PARAMS = """params AS (
  SELECT max(recorded_date) AS as_of,
         CAST(max(recorded_date) - 30 AS DATE) AS start
  FROM daily_price_record
), busiest AS (
  SELECT symbol FROM daily_price_record
  GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
), names AS (
  SELECT symbol, max(name) AS company_name FROM company GROUP BY symbol
)"""

_AVG = "CASE WHEN count({v}) > 0 THEN CAST(sum(CAST({v} AS BIGINT)) // count({v}) AS INTEGER) END"
_AVG_VOL = _AVG.format(v="share_volume")


def _java_double(x: str) -> str:
    """DuckDB text of a double in Java's notation: plain from 1e-3 to 1e7, else d.dddE±n."""
    a = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    # scientific text from DuckDB, e.g. 1e-05 or 1.5e+21
    sci_m = f"split_part({a}, 'e', 1)"
    sci = (
        f"(CASE WHEN contains({sci_m}, '.') THEN {sci_m} ELSE {sci_m} || '.0' END)"
        f" || 'E' || CAST(CAST(split_part({a}, 'e', 2) AS INTEGER) AS VARCHAR)"
    )
    # plain text below 1e-3, e.g. 0.00015
    frac = f"split_part({a}, '.', 2)"
    small_digits = f"ltrim({frac}, '0')"
    small = (
        f"substr({small_digits}, 1, 1) || '.' || coalesce(nullif(substr({small_digits}, 2), ''), '0')"
        f" || 'E-' || CAST(length({frac}) - length({small_digits}) + 1 AS VARCHAR)"
    )
    # plain text at or above 1e7, e.g. 12345678.9
    intpart = f"split_part({a}, '.', 1)"
    big_digits = f"rtrim({intpart} || {frac}, '0')"
    big = (
        f"substr({big_digits}, 1, 1) || '.' || coalesce(nullif(substr({big_digits}, 2), ''), '0')"
        f" || 'E' || CAST(length({intpart}) - 1 AS VARCHAR)"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL"
        f" WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR)"
        f" WHEN contains({a}, 'e') THEN {sign} || {sci}"
        f" WHEN abs({x}) < 0.001 THEN {sign} || {small}"
        f" ELSE {sign} || {big} END"
    )


def _ts(col: str) -> str:
    """A stored instant as a UTC wall-clock timestamp."""
    return f"timezone('UTC', {col})"


_UTC_DAY = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER) AS DATE)"

# ---------------------------------------------------------------- overviews

ALL_STOCKS_OVERVIEW = f"""
WITH {_PARAMS}
SELECT d.symbol, n.company_name,
       min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG_VOL} AS thirty_day_average_volume
FROM daily_price_record d JOIN names n ON d.symbol = n.symbol, params p
WHERE d.recorded_date < p.start
GROUP BY d.symbol, n.company_name
"""

ALL_STOCKS_OVERVIEW_TRAILING = f"""
WITH {_PARAMS}
SELECT d.symbol, n.company_name,
       min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG_VOL} AS thirty_day_average_volume
FROM daily_price_record d JOIN names n ON d.symbol = n.symbol, params p
WHERE d.recorded_date > p.start AND d.recorded_date <= p.as_of
GROUP BY d.symbol, n.company_name
"""

_SINGLE_SELECTION = """
  FROM daily_price_record d, params p, busiest b
  WHERE d.symbol = b.symbol
    AND d.recorded_date >= make_date(year(p.start), 1, 1)
    AND d.recorded_date < p.start
"""

SINGLE_STOCK_OVERVIEW = f"""
WITH {_PARAMS}
SELECT d.symbol, CAST(NULL AS VARCHAR) AS company_name,
       min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG_VOL} AS thirty_day_average_volume
{_SINGLE_SELECTION}
GROUP BY d.symbol
"""

SINGLE_STOCK_OVERVIEW_TRAILING = f"""
WITH {_PARAMS}
SELECT d.symbol, CAST(NULL AS VARCHAR) AS company_name,
       min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG_VOL} AS thirty_day_average_volume
FROM daily_price_record d, params p, busiest b
WHERE d.symbol = b.symbol AND d.recorded_date > p.start AND d.recorded_date <= p.as_of
GROUP BY d.symbol
"""

SINGLE_STOCK_OVERVIEW_NAMED = f"""
WITH {_PARAMS}, sel AS (
  SELECT d.symbol, min(d.value) AS lo, max(d.value) AS hi, {_AVG_VOL} AS av
  {_SINGLE_SELECTION}
  GROUP BY d.symbol
)
SELECT s.symbol, n.company_name, s.lo AS thirty_day_low, s.hi AS thirty_day_high,
       s.av AS thirty_day_average_volume
FROM sel s LEFT JOIN names n ON s.symbol = n.symbol
"""

SELECTION_SUMMARY = f"""
WITH {_PARAMS}
SELECT d.symbol, min(d.value) AS low, max(d.value) AS high,
       CAST(coalesce(sum(CAST(d.share_volume AS BIGINT)), 0) AS BIGINT) AS total_volume,
       count(d.share_volume) AS volume_rows, count(*) AS price_rows
{_SINGLE_SELECTION}
GROUP BY d.symbol
"""

OVERVIEW_JSON = f"""
WITH o AS ({ALL_STOCKS_OVERVIEW})
SELECT symbol, CAST(json_object('symbol', symbol, 'companyName', company_name,
       'thirtyDayLow', thirty_day_low, 'thirtyDayHigh', thirty_day_high,
       'thirtyDayAverageVolume', thirty_day_average_volume) AS VARCHAR) AS json
FROM o
"""

SINGLE_STOCK_JSON = f"""
WITH o AS ({SINGLE_STOCK_OVERVIEW})
SELECT symbol, CAST(json_object('symbol', symbol, 'companyName', company_name,
       'thirtyDayLow', thirty_day_low, 'thirtyDayHigh', thirty_day_high,
       'thirtyDayAverageVolume', thirty_day_average_volume) AS VARCHAR) AS json
FROM o
"""

OVERVIEW_TEXT = f"""
WITH o AS ({ALL_STOCKS_OVERVIEW})
SELECT symbol,
       coalesce(symbol, 'null') || ' (' || coalesce(company_name, 'null') || ') 30 day low: '
       || coalesce({_java_double('thirty_day_low')}, 'null') || ', high: '
       || coalesce({_java_double('thirty_day_high')}, 'null') || ' avg volume: '
       || coalesce(CAST(thirty_day_average_volume AS VARCHAR), 'null') AS line
FROM o
"""

# ---------------------------------------------------------------- scans and parts

PRICE_SCAN = """
SELECT symbol, recorded_date, value, previous_value, value_change, percent_change,
       share_volume, year, month, day
FROM daily_price_record
"""

COMPANY_SCAN = "SELECT symbol, name, address FROM company"

PRICE_SCAN_SYMBOL_YEAR = f"""
WITH {_PARAMS}
SELECT d.symbol, d.recorded_date, d.value, d.previous_value, d.value_change, d.percent_change,
       d.share_volume, d.year, d.month, d.day
FROM daily_price_record d, params p, busiest b
WHERE d.symbol = b.symbol AND d.year = year(p.as_of)
"""

PRICE_DATE_FILTER = f"""
WITH {_PARAMS}
SELECT d.symbol, d.recorded_date, d.value, d.previous_value, d.value_change, d.percent_change,
       d.share_volume, d.year, d.month, d.day
FROM daily_price_record d, params p
WHERE d.recorded_date < p.start
"""

PRICE_VALUES = f"""
WITH {_PARAMS}
SELECT d.recorded_date, d.value
{_SINGLE_SELECTION}
"""

PRICE_ENRICHED = f"""
WITH {_PARAMS}
SELECT d.symbol, d.recorded_date, n.company_name, d.value, d.share_volume
FROM daily_price_record d JOIN names n ON d.symbol = n.symbol, params p
WHERE d.recorded_date < p.start
"""

SYMBOL_HIGH = f"""
WITH e AS ({PRICE_ENRICHED}), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol
    ORDER BY value DESC, share_volume DESC NULLS LAST, recorded_date ASC) AS rn
  FROM e WHERE value IS NOT NULL
)
SELECT symbol, company_name, recorded_date, value, share_volume FROM ranked WHERE rn = 1
"""

SYMBOL_LOW = f"""
WITH e AS ({PRICE_ENRICHED}), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol
    ORDER BY value ASC, share_volume ASC NULLS FIRST, recorded_date ASC) AS rn
  FROM e WHERE value IS NOT NULL
)
SELECT symbol, company_name, recorded_date, value, share_volume FROM ranked WHERE rn = 1
"""

SYMBOL_VOLUME_TOTALS = f"""
WITH e AS ({PRICE_ENRICHED})
SELECT symbol, CAST(coalesce(sum(CAST(share_volume AS BIGINT)), 0) AS BIGINT) AS total_volume,
       count(share_volume) AS volume_rows, count(*) AS price_rows
FROM e GROUP BY symbol
"""

VOLUME_OVERFLOW_SYMBOLS = f"""
WITH e AS ({PRICE_ENRICHED}), t AS (
  SELECT symbol, CAST(sum(CAST(share_volume AS BIGINT)) AS BIGINT) AS total_volume,
         count(share_volume) AS volume_rows
  FROM e GROUP BY symbol
)
SELECT symbol, total_volume, volume_rows,
       CAST(CASE WHEN total_volume % 4294967296 >= 2147483648
                 THEN total_volume % 4294967296 - 4294967296
                 ELSE total_volume % 4294967296 END AS INTEGER) AS wrapped_total
FROM t WHERE total_volume > 2147483647
"""

DATE_PARTS = """
SELECT symbol, recorded_date, CAST(year(recorded_date) AS INTEGER) AS year,
       CAST(month(recorded_date) AS INTEGER) AS month, CAST(day(recorded_date) AS INTEGER) AS day
FROM daily_price_record
"""

PRICE_COMPANY_JOIN = f"""
WITH {_PARAMS}
SELECT d.symbol, d.recorded_date, n.company_name, d.value, d.share_volume
FROM daily_price_record d JOIN names n ON d.symbol = n.symbol
"""

HIGH_LOW_JOIN = f"""
WITH h AS ({SYMBOL_HIGH}), l AS ({SYMBOL_LOW})
SELECT h.symbol, h.company_name, h.value AS thirty_day_high, h.recorded_date AS high_date,
       l.value AS thirty_day_low, l.recorded_date AS low_date
FROM h JOIN l ON h.symbol = l.symbol
"""

RANGE_VOLUME_JOIN = f"""
WITH r AS ({HIGH_LOW_JOIN}), t AS ({SYMBOL_VOLUME_TOTALS}),
n AS (SELECT symbol, max(name) AS company_name FROM company GROUP BY symbol)
SELECT t.symbol, n.company_name, r.thirty_day_low, r.thirty_day_high, t.total_volume, t.volume_rows
FROM t JOIN n ON n.symbol = t.symbol LEFT JOIN r ON r.symbol = t.symbol
"""

OVERVIEW_PROJECTION = f"""
WITH j AS ({RANGE_VOLUME_JOIN})
SELECT symbol, company_name, thirty_day_low, thirty_day_high,
       CASE WHEN volume_rows > 0 THEN CAST(total_volume // volume_rows AS INTEGER) END AS thirty_day_average_volume
FROM j
"""

SELECTION_HIGH = f"""
WITH {_PARAMS}
SELECT d.symbol, max(d.value) AS high
{_SINGLE_SELECTION}
GROUP BY d.symbol
"""

SELECTION_LOW = f"""
WITH {_PARAMS}
SELECT d.symbol, min(d.value) AS low
{_SINGLE_SELECTION}
GROUP BY d.symbol
"""

SELECTION_VOLUME_TOTALS = f"""
WITH {_PARAMS}
SELECT d.symbol, CAST(coalesce(sum(CAST(d.share_volume AS BIGINT)), 0) AS BIGINT) AS total_volume,
       count(d.share_volume) AS volume_rows
{_SINGLE_SELECTION}
GROUP BY d.symbol
"""

AVERAGE_VOLUME = f"""
SELECT symbol, CAST(sum(CAST(share_volume AS BIGINT)) AS BIGINT) AS total_volume, count(share_volume) AS volume_rows,
       {_AVG_VOL} AS average_volume
FROM daily_price_record GROUP BY symbol
"""

LOOKBACK_START = """
WITH once AS (SELECT DISTINCT request_id, requested_at, start FROM stock_query),
local AS (
  SELECT request_id, requested_at, start,
         CAST(DATE '1970-01-01' + CAST(floor((epoch_us(requested_at) - 18000000000) / 86400000000) AS INTEGER) AS DATE)
           AS as_of
  FROM once
)
SELECT request_id, timezone('UTC', requested_at) AS requested_at, as_of, CAST(as_of - 30 AS DATE) AS start,
       start AS logged_start
FROM local
"""

# ---------------------------------------------------------------- history

YEARLY_OVERVIEW = f"""
SELECT symbol, CAST(year(recorded_date) AS INTEGER) AS year, min(value) AS low, max(value) AS high,
       {_AVG_VOL} AS average_volume, count(*) AS trading_days
FROM daily_price_record GROUP BY symbol, year(recorded_date)
"""

MONTHLY_OVERVIEW = f"""
SELECT symbol, CAST(year(recorded_date) AS INTEGER) AS year, CAST(month(recorded_date) AS INTEGER) AS month,
       min(value) AS low, max(value) AS high, {_AVG_VOL} AS average_volume, count(*) AS trading_days
FROM daily_price_record GROUP BY symbol, year(recorded_date), month(recorded_date)
"""

ROLLING_OVERVIEW = f"""
SELECT a.symbol, a.recorded_date, min(b.value) AS low, max(b.value) AS high,
       {_AVG.format(v="b.share_volume")} AS average_volume, count(*) AS window_rows
FROM daily_price_record a JOIN daily_price_record b
  ON a.symbol = b.symbol AND b.recorded_date > a.recorded_date - 30 AND b.recorded_date <= a.recorded_date
GROUP BY a.symbol, a.recorded_date
"""

MARKET_DAILY_SUMMARY = """
SELECT recorded_date, count(*) AS symbols,
       CAST(coalesce(sum(CAST(share_volume AS BIGINT)), 0) AS BIGINT) AS total_volume,
       count(*) FILTER (WHERE value_change > 0) AS advancers,
       count(*) FILTER (WHERE value_change < 0) AS decliners,
       count(*) FILTER (WHERE value_change = 0) AS unchanged
FROM daily_price_record GROUP BY recorded_date
"""

LATEST_PRICE_AS_OF = f"""
WITH {_PARAMS}, eligible AS (
  SELECT d.* FROM daily_price_record d, params p
  WHERE d.recorded_date <= p.as_of AND d.value IS NOT NULL
)
SELECT e.symbol, e.recorded_date, e.value, e.previous_value, e.share_volume
FROM eligible e
WHERE e.recorded_date = (SELECT max(x.recorded_date) FROM eligible x WHERE x.symbol = e.symbol)
"""

SYMBOL_COVERAGE = """
WITH spans AS (
  SELECT symbol, min(recorded_date) AS first_date, max(recorded_date) AS last_date, count(*) AS rows
  FROM daily_price_record GROUP BY symbol
), calendar AS (
  SELECT s.symbol, CAST(g.d AS DATE) AS d
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_date, s.last_date, INTERVAL 1 DAY)) AS d) g
), missing AS (
  SELECT c.symbol, count(*) AS n
  FROM calendar c
  WHERE isodow(c.d) <= 5
    AND NOT EXISTS (SELECT 1 FROM daily_price_record p WHERE p.symbol = c.symbol AND p.recorded_date = c.d)
  GROUP BY c.symbol
)
SELECT s.symbol, s.first_date, s.last_date, s.rows, coalesce(m.n, 0) AS missing_weekdays
FROM spans s LEFT JOIN missing m ON s.symbol = m.symbol
"""

PRICE_CONSISTENCY_CHECK = """
WITH t AS (
  SELECT *, lag(value) OVER (PARTITION BY symbol ORDER BY recorded_date) AS preceding,
         value IS NULL OR previous_value IS NULL OR value_change IS NULL OR percent_change IS NULL AS missing
  FROM daily_price_record
)
SELECT symbol, recorded_date, 'missing' AS problem FROM t WHERE missing
UNION ALL
SELECT symbol, recorded_date, 'change' FROM t
WHERE NOT missing AND abs(value_change - (value - previous_value)) > 0.0001
UNION ALL
SELECT symbol, recorded_date, 'percent' FROM t
WHERE NOT missing AND previous_value <> 0
  AND abs(percent_change - value_change / previous_value * 100) > 0.01
UNION ALL
SELECT symbol, recorded_date, 'previous' FROM t
WHERE NOT missing AND preceding IS NOT NULL AND preceding <> previous_value
"""

APPROX_VOLUME_QUANTILES = """
WITH v AS (
  SELECT symbol, list_sort(list(share_volume)) AS vols, count(*) AS n
  FROM daily_price_record WHERE share_volume IS NOT NULL GROUP BY symbol
)
SELECT symbol, n AS volume_rows,
       vols[CAST(ceil(0.5 * n) AS BIGINT)] AS median_volume,
       vols[CAST(ceil(0.9 * n) AS BIGINT)] AS p90_volume
FROM v
"""

# ---------------------------------------------------------------- dimension

PRICES_WITHOUT_COMPANY = """
SELECT symbol, count(*) AS price_rows, min(recorded_date) AS first_date, max(recorded_date) AS last_date
FROM daily_price_record
WHERE symbol NOT IN (SELECT symbol FROM company)
GROUP BY symbol
"""

COMPANIES_WITHOUT_PRICES = """
SELECT symbol, name, address FROM company c
WHERE NOT EXISTS (SELECT 1 FROM daily_price_record p WHERE p.symbol = c.symbol)
"""

COMPANY_DEDUP = """
WITH n AS (SELECT symbol, max(name) AS name, count(*) AS rows FROM company GROUP BY symbol)
SELECT n.symbol, n.name,
       (SELECT max(c.address) FROM company c
        WHERE c.symbol = n.symbol AND (c.name = n.name OR n.name IS NULL)) AS address,
       n.rows
FROM n
"""

COMPANY_DUPLICATES = """
SELECT symbol, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM company GROUP BY symbol HAVING count(*) >= 2
"""

COMPANY_SYMBOL_NEAR_MATCHES = r"""
WITH ps AS (SELECT DISTINCT symbol FROM daily_price_record),
cs AS (SELECT DISTINCT symbol FROM company WHERE symbol NOT IN (SELECT symbol FROM ps))
SELECT cs.symbol AS company_symbol, ps.symbol AS price_symbol
FROM cs JOIN ps ON upper(regexp_replace(cs.symbol, '^\s+|\s+$', '', 'g')) = ps.symbol
"""

_RETURNS = """usable AS (
  SELECT symbol, recorded_date, value, value / lag(value) OVER w - 1 AS r, 1 - value / max(value) OVER w AS fall
  FROM daily_price_record WHERE value > 0 AND isfinite(value)
  WINDOW w AS (PARTITION BY symbol ORDER BY recorded_date)
), market AS (
  SELECT recorded_date, avg(r) AS m FROM usable WHERE r IS NOT NULL GROUP BY recorded_date
)"""

SYMBOL_RISK_REPORT = f"""
WITH {_RETURNS}
SELECT symbol, count(r) AS returns, stddev_samp(r) AS volatility,
       CASE WHEN count(r) >= 2 AND var_pop(m) FILTER (WHERE r IS NOT NULL) > 0
            THEN covar_pop(r, m) / var_pop(m) FILTER (WHERE r IS NOT NULL) END AS beta,
       max(fall) AS max_drawdown
FROM usable LEFT JOIN market USING (recorded_date) GROUP BY symbol
"""

SYMBOL_PEERS = """
WITH own AS (
  SELECT symbol, recorded_date, ln(value / lag(value) OVER (PARTITION BY symbol ORDER BY recorded_date)) AS r
  FROM daily_price_record WHERE value > 0 AND value < 'Infinity'
), pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 6) AS correlation, count(*) AS days
  FROM own a JOIN own b ON a.recorded_date = b.recorded_date AND a.symbol <> b.symbol
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL
  GROUP BY a.symbol, b.symbol HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank FROM pairs
)
SELECT symbol, rank, peer, correlation, days FROM ranked WHERE rank <= 5
"""

MOMENTUM_BACKTEST = """
WITH closes AS (
  SELECT symbol, date_trunc('month', recorded_date)::DATE AS m, max_by(value, recorded_date) AS v
  FROM daily_price_record WHERE value > 0 AND isfinite(value) GROUP BY ALL
), rises AS (
  SELECT c.m, n.v / c.v - 1 AS next,
         row_number() OVER (PARTITION BY c.m ORDER BY c.v / p.v, c.symbol) AS i, count(*) OVER (PARTITION BY c.m) AS n
  FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.m = c.m - INTERVAL 12 MONTH
  LEFT JOIN closes n ON n.symbol = c.symbol AND n.m = c.m + INTERVAL 1 MONTH
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST((10 * i + n - 1) // n AS INTEGER) AS tenth,
       count(*) AS stocks, count(next) AS stocks_next, avg(next) AS next_return
FROM rises GROUP BY ALL
"""

PRICE_GAPS_REPORT = """
WITH spans AS (
  SELECT symbol, unnest(generate_series(min(recorded_date), max(recorded_date), INTERVAL 1 DAY))::DATE AS day
  FROM daily_price_record GROUP BY symbol
), known AS (SELECT symbol, recorded_date, value FROM daily_price_record WHERE value IS NOT NULL),
missing AS (SELECT * FROM spans s ANTI JOIN known k ON s.symbol = k.symbol AND day = recorded_date WHERE isodow(day) < 6),
dated AS (
  SELECT m.symbol, day, b.value AS before, a.value AS after
  FROM missing m ASOF LEFT JOIN known b ON m.symbol = b.symbol AND m.day > b.recorded_date
  ASOF LEFT JOIN known a ON m.symbol = a.symbol AND m.day < a.recorded_date
)
SELECT symbol, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       list(day ORDER BY day) AS missing_days, list(before ORDER BY day) AS prices_before,
       list(after ORDER BY day) AS prices_after
FROM dated GROUP BY ALL
"""

PRICE_CHANGE_REPAIR = """
WITH known AS (
  SELECT *, coalesce(last_value(value IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY recorded_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), previous_value) AS before
  FROM daily_price_record
)
SELECT symbol, recorded_date, value, before AS previous_value, value - before AS value_change,
       CASE WHEN before <> 0 THEN (value - before) / before * 100 END AS percent_change, share_volume, year, month, day
FROM known
"""

# ---------------------------------------------------------------- requests

_REQUESTS_ONCE = "req AS (SELECT DISTINCT request_id, requested_at, logged_at, symbol, start FROM stock_query)"

REQUEST_DEDUP = f"""
WITH {_REQUESTS_ONCE}
SELECT request_id, {_ts('requested_at')} AS requested_at, {_ts('logged_at')} AS logged_at, symbol, start
FROM req
"""

REQUEST_SYMBOL_COUNTS = f"""
SELECT {_UTC_DAY.format(c='requested_at')} AS request_day, symbol, count(DISTINCT request_id) AS requests
FROM stock_query GROUP BY 1, 2
"""

REQUEST_LATENCY_SUMMARY = f"""
WITH {_REQUESTS_ONCE}, delays AS (
  SELECT {_UTC_DAY.format(c='requested_at')} AS request_day, epoch_us(logged_at) - epoch_us(requested_at) AS us FROM req
)
SELECT request_day, count(*) AS requests, count(*) FILTER (us <= 60000000) AS on_time,
       count(*) FILTER (us > 60000000 AND us <= 3600000000) AS minutes_late,
       count(*) FILTER (us > 3600000000 AND us <= 86400000000) AS hours_late,
       count(*) FILTER (us > 86400000000) AS days_late, max(us) AS longest_delay_us
FROM delays GROUP BY request_day
"""

REQUEST_UNKNOWN_SYMBOLS = f"""
SELECT symbol, count(DISTINCT request_id) AS requests, {_ts('min(requested_at)')} AS first_requested_at
FROM stock_query
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM daily_price_record)
GROUP BY symbol
"""

# Full-width ASCII variants (U+FF01..U+FF5E) and the ideographic space fold to
# ASCII under NFKC; the rule below covers that part of NFKC for the check.
_FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94)) + "　"
_ASCII = "".join(chr(0x21 + i) for i in range(94)) + " "

REQUEST_SYMBOL_NEAR_MATCHES = f"""
WITH ps AS (SELECT DISTINCT symbol FROM daily_price_record),
rs AS (
  SELECT symbol, count(DISTINCT request_id) AS requests FROM stock_query
  WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM ps)
  GROUP BY symbol
)
SELECT rs.symbol, ps.symbol AS price_symbol, rs.requests
FROM rs JOIN ps
  ON upper(regexp_replace(translate(rs.symbol, '{_FULL_WIDTH}', '{_ASCII.replace("'", "''")}'), '^\\s+|\\s+$', '', 'g')) = ps.symbol
"""

REQUEST_OVERVIEWS = f"""
WITH {_REQUESTS_ONCE}
SELECT r.request_id, r.symbol, min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG.format(v="d.share_volume")} AS thirty_day_average_volume
FROM (SELECT DISTINCT request_id, symbol, start FROM req WHERE symbol IS NOT NULL) r
LEFT JOIN daily_price_record d
  ON d.symbol = r.symbol AND d.recorded_date >= make_date(year(r.start), 1, 1) AND d.recorded_date < r.start
GROUP BY r.request_id, r.symbol
"""

REQUEST_OVERVIEWS_TRAILING = f"""
WITH {_REQUESTS_ONCE}
SELECT r.request_id, r.symbol, min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG.format(v="d.share_volume")} AS thirty_day_average_volume
FROM (SELECT DISTINCT request_id, symbol, start FROM req WHERE symbol IS NOT NULL) r
LEFT JOIN daily_price_record d
  ON d.symbol = r.symbol AND d.recorded_date > r.start AND d.recorded_date <= r.start + 30
GROUP BY r.request_id, r.symbol
"""

REQUEST_ALL_STOCKS_OVERVIEWS = f"""
WITH names AS (SELECT symbol, max(name) AS company_name FROM company GROUP BY symbol),
starts AS (SELECT DISTINCT start FROM stock_query WHERE symbol IS NULL)
SELECT s.start, d.symbol, n.company_name, min(d.value) AS thirty_day_low, max(d.value) AS thirty_day_high,
       {_AVG.format(v="d.share_volume")} AS thirty_day_average_volume
FROM starts s JOIN daily_price_record d ON d.recorded_date < s.start
JOIN names n ON n.symbol = d.symbol
GROUP BY s.start, d.symbol, n.company_name
"""

APPROX_DISTINCT_SYMBOLS_DAILY = f"""
WITH once AS (SELECT DISTINCT request_id, {_UTC_DAY.format(c='requested_at')} AS request_day, symbol FROM stock_query)
SELECT request_day, count(*) AS requests, count(DISTINCT symbol) AS distinct_symbols
FROM once GROUP BY request_day
"""

APPROX_TOP_REQUESTED_SYMBOLS = """
WITH single AS (SELECT DISTINCT request_id, symbol FROM stock_query WHERE symbol IS NOT NULL),
counts AS (SELECT symbol, count(*) AS requests FROM single GROUP BY symbol)
SELECT symbol, requests FROM counts
WHERE requests >= 0.01 * (SELECT count(*) FROM single)
"""

REQUEST_COUNTS_HOURLY = f"""
WITH req AS (
  SELECT DISTINCT request_id, requested_at, symbol FROM stock_query
  WHERE epoch_us(logged_at) - epoch_us(requested_at) <= 3600000000
)
SELECT make_timestamp(CAST(floor(epoch_us(requested_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       CASE WHEN symbol IS NULL THEN 'all' ELSE 'single' END AS kind,
       count(DISTINCT request_id) AS requests
FROM req GROUP BY 1, 2
"""

# ---------------------------------------------------------------- ticker lines

_PRICE_TEXT = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[ \t]*"

_CHECKED = rf"""
stripped AS (
  SELECT file_name, line_no, received_at, line, regexp_replace(line, '\r$', '') AS body
  FROM ticker_lines
), split AS (
  SELECT *, CASE WHEN body = '' THEN ['']
                 WHEN regexp_replace(body, '\|+$', '') = '' THEN CAST([] AS VARCHAR[])
                 ELSE string_split(regexp_replace(body, '\|+$', ''), '|') END AS fields
  FROM stripped
), checked AS (
  SELECT *, CASE
    WHEN len(fields) <> 7 THEN 'field_count'
    WHEN NOT regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR try_strptime(fields[2], '%Y-%m-%d') IS NULL THEN 'date'
    WHEN NOT (regexp_full_match(fields[3], '{_PRICE_TEXT}') AND regexp_full_match(fields[4], '{_PRICE_TEXT}')
              AND regexp_full_match(fields[5], '{_PRICE_TEXT}') AND regexp_full_match(fields[6], '{_PRICE_TEXT}'))
         THEN 'price'
    WHEN NOT regexp_full_match(fields[7], '[+-]?[0-9]+') OR TRY_CAST(fields[7] AS INTEGER) IS NULL THEN 'volume'
  END AS reason
  FROM split
)"""


def _num(i: int) -> str:
    return (
        f"CAST(regexp_replace(trim(fields[{i}], ' ' || chr(9)), '[dDfF]$', '') AS DOUBLE)"
    )


_PARSED = f"""{_CHECKED}, parsed AS (
  SELECT file_name, line_no, received_at, fields[1] AS symbol,
         CAST(strptime(fields[2], '%Y-%m-%d') AS DATE) AS recorded_date,
         {_num(3)} AS value, {_num(4)} AS previous_value, {_num(5)} AS value_change,
         {_num(6)} AS percent_change, CAST(fields[7] AS INTEGER) AS share_volume
  FROM checked WHERE reason IS NULL
)"""

_LOADED = f"""{_PARSED}, rejected AS (
  SELECT DISTINCT file_name FROM checked WHERE reason IS NOT NULL
), ranked AS (
  SELECT p.*, row_number() OVER (
    PARTITION BY symbol, recorded_date
    ORDER BY received_at DESC, file_name DESC, value DESC, previous_value DESC,
             value_change DESC, percent_change DESC, share_volume DESC) AS rn
  FROM parsed p WHERE file_name NOT IN (SELECT file_name FROM rejected)
), loaded AS (
  SELECT symbol, recorded_date, value, previous_value, value_change, percent_change, share_volume
  FROM ranked WHERE rn = 1
)"""

TICKER_SPLIT = f"WITH {_CHECKED} SELECT file_name, line_no, fields FROM split"

PARSE_DATE = f"""WITH {_CHECKED}
SELECT file_name, line_no, fields[2] AS date_text,
       CASE WHEN regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(fields[2], '%Y-%m-%d') AS DATE) END AS recorded_date
FROM split
"""


def _price_or_null(i: int) -> str:
    return f"CASE WHEN regexp_full_match(fields[{i}], '{_PRICE_TEXT}') THEN {_num(i)} END"


PARSE_PRICES = f"""WITH {_CHECKED}
SELECT file_name, line_no, {_price_or_null(3)} AS value, {_price_or_null(4)} AS previous_value,
       {_price_or_null(5)} AS value_change, {_price_or_null(6)} AS percent_change
FROM split
"""

PARSE_VOLUME = f"""WITH {_CHECKED}
SELECT file_name, line_no, fields[7] AS volume_text,
       CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+') THEN TRY_CAST(fields[7] AS INTEGER) END AS share_volume
FROM split
"""

TICKER_VALIDATE = f"WITH {_CHECKED} SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"

TICKER_PARSE = f"""WITH {_PARSED}
SELECT file_name, line_no, symbol, recorded_date, value, previous_value, value_change, percent_change,
       share_volume, CAST(year(recorded_date) AS INTEGER) AS year, CAST(month(recorded_date) AS INTEGER) AS month,
       CAST(day(recorded_date) AS INTEGER) AS day
FROM parsed
"""

INGEST_ROW_COUNT = "SELECT file_name, count(*) AS line_count FROM ticker_lines GROUP BY file_name"

TICKER_FILE_AUDIT = f"""WITH {_CHECKED}, per_file AS (
  SELECT file_name, min(received_at) AS received_at, count(*) AS line_count,
         count(reason) AS bad_lines, min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_no
  FROM checked GROUP BY file_name
)
SELECT f.file_name, {_ts('f.received_at')} AS received_at, f.line_count, f.bad_lines, f.bad_lines = 0 AS accepted,
       f.first_bad_line_no, c.reason AS first_bad_reason
FROM per_file f LEFT JOIN checked c ON c.file_name = f.file_name AND c.line_no = f.first_bad_line_no
"""

TICKER_QUARANTINE = f"""WITH {_CHECKED}
SELECT file_name, line_no, {_ts('received_at')} AS received_at, line, reason FROM checked
WHERE file_name IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
"""

TICKER_CONFLICTING_KEYS = f"""WITH {_PARSED}
SELECT file_name, symbol, recorded_date, count(*) AS line_count,
       count(DISTINCT (value, previous_value, value_change, percent_change, share_volume)) AS versions
FROM parsed GROUP BY file_name, symbol, recorded_date
HAVING count(DISTINCT (value, previous_value, value_change, percent_change, share_volume)) >= 2
"""

TICKER_CORRECTIONS = f"""WITH {_LOADED}
SELECT l.symbol, l.recorded_date,
       CASE WHEN d.symbol IS NULL THEN 'insert'
            WHEN l.value IS NOT DISTINCT FROM d.value AND l.previous_value IS NOT DISTINCT FROM d.previous_value
             AND l.value_change IS NOT DISTINCT FROM d.value_change
             AND l.percent_change IS NOT DISTINCT FROM d.percent_change
             AND l.share_volume IS NOT DISTINCT FROM d.share_volume THEN 'same'
            ELSE 'update' END AS kind,
       d.value AS old_value, l.value AS new_value, d.share_volume AS old_share_volume,
       l.share_volume AS new_share_volume
FROM loaded l LEFT JOIN daily_price_record d ON d.symbol = l.symbol AND d.recorded_date = l.recorded_date
"""

PRICE_HISTORY_VERSIONS = f"""WITH {_PARSED}, moments AS (
  SELECT symbol, recorded_date, NULL AS known_from, NULL AS file_name,
         (value, previous_value, value_change, percent_change, share_volume) AS m
  FROM daily_price_record
  UNION ALL
  SELECT symbol, recorded_date, received_at, file_name,
         max((value, previous_value, value_change, percent_change, share_volume))
  FROM parsed WHERE file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
  GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR m IS DISTINCT FROM lag(m) OVER w AS starts
  FROM moments WINDOW w AS (PARTITION BY symbol, recorded_date ORDER BY known_from NULLS FIRST, file_name)
)
SELECT symbol, recorded_date, CAST(row_number() OVER w AS INTEGER) AS version, {_ts('known_from')} AS known_from,
       {_ts('lead(known_from) OVER w')} AS known_until, file_name,
       m[1] AS value, m[2] AS previous_value, m[3] AS value_change, m[4] AS percent_change, m[5] AS share_volume
FROM marked WHERE starts
WINDOW w AS (PARTITION BY symbol, recorded_date ORDER BY known_from NULLS FIRST, file_name)
"""

TICKER_INGEST = f"""WITH {_LOADED}, merged AS (
  SELECT * FROM loaded
  UNION ALL
  SELECT symbol, recorded_date, value, previous_value, value_change, percent_change, share_volume
  FROM daily_price_record d
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.symbol = d.symbol AND l.recorded_date = d.recorded_date)
)
SELECT *, CAST(year(recorded_date) AS INTEGER) AS year, CAST(month(recorded_date) AS INTEGER) AS month,
       CAST(day(recorded_date) AS INTEGER) AS day
FROM merged
"""

# The look-back still ends with the latest date stored before the load.
LOAD_AND_ANSWER = f"""
WITH after_load AS ({TICKER_INGEST}), {_PARAMS}
SELECT symbol, company_name, min(value) AS thirty_day_low, max(value) AS thirty_day_high,
       {_AVG_VOL} AS thirty_day_average_volume
FROM after_load JOIN names USING (symbol), params
WHERE recorded_date < start GROUP BY symbol, company_name
"""

RESTATED_REQUEST_ANSWERS = f"""
WITH {_REQUESTS_ONCE}, after_load AS ({TICKER_INGEST}), old AS ({REQUEST_OVERVIEWS}),
new AS ({REQUEST_OVERVIEWS.replace('daily_price_record', 'after_load')})
SELECT request_id, req.symbol, req.start, old.thirty_day_low AS old_low, old.thirty_day_high AS old_high,
       old.thirty_day_average_volume AS old_average_volume, new.thirty_day_low AS new_low,
       new.thirty_day_high AS new_high, new.thirty_day_average_volume AS new_average_volume
FROM req JOIN old USING (request_id) JOIN new USING (request_id)
WHERE old_low IS DISTINCT FROM new_low OR old_high IS DISTINCT FROM new_high
   OR old_average_volume IS DISTINCT FROM new_average_volume
"""

PRICE_UPSERT = TICKER_INGEST.replace(
    "FROM parsed p WHERE file_name NOT IN (SELECT file_name FROM rejected)", "FROM parsed p"
)

PRICE_BY_DATE = f"""
WITH after_load AS ({TICKER_INGEST}), changed AS (
  SELECT DISTINCT recorded_date FROM (SELECT * FROM after_load EXCEPT SELECT * FROM daily_price_record)
)
SELECT recorded_date, count(*) AS price_rows, CAST(coalesce(sum(share_volume), 0) AS BIGINT) AS total_volume,
       recorded_date IN (SELECT recorded_date FROM changed) AS rewritten
FROM after_load GROUP BY recorded_date
"""

TICKER_QUARANTINE_RELEASE = f"""
WITH {_PARSED}, strict AS ({TICKER_INGEST}), last AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, recorded_date
    ORDER BY received_at DESC, file_name DESC, value DESC, previous_value DESC,
             value_change DESC, percent_change DESC, share_volume DESC) AS rn
  FROM parsed
)
SELECT l.symbol, l.recorded_date, l.file_name,
       CASE WHEN s.symbol IS NULL THEN 'insert'
            WHEN (l.value, l.previous_value, l.value_change, l.percent_change, l.share_volume) IS NOT DISTINCT FROM
                 (s.value, s.previous_value, s.value_change, s.percent_change, s.share_volume) THEN 'same'
            ELSE 'update' END AS kind,
       l.value, l.previous_value, l.value_change, l.percent_change, l.share_volume
FROM last l LEFT JOIN strict s ON s.symbol = l.symbol AND s.recorded_date = l.recorded_date
WHERE rn = 1 AND l.file_name IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
"""

_CLEAN_SYMBOL = "upper(regexp_replace(symbol, '^[\\s\"]+|[\\s\"]+$', '', 'g'))"

# The load is stated a second time over lines and stored rows that carry the right symbols.
SYMBOL_REPAIR = f"""
WITH before AS ({TICKER_INGEST}), wrong AS (
  SELECT symbol AS misspelled, {_CLEAN_SYMBOL} AS fixed FROM (SELECT symbol FROM before UNION SELECT symbol FROM company)
  WHERE symbol <> fixed AND fixed IN (SELECT symbol FROM before)
), right_record AS (
  SELECT coalesce(fixed, symbol) AS symbol, d.* EXCLUDE (symbol) FROM daily_price_record d LEFT JOIN wrong ON misspelled = symbol
  QUALIFY row_number() OVER (
    PARTITION BY coalesce(fixed, symbol), recorded_date
    ORDER BY fixed IS NOT NULL, value DESC NULLS LAST, previous_value DESC NULLS LAST, value_change DESC NULLS LAST,
             percent_change DESC NULLS LAST, share_volume DESC NULLS LAST) = 1
), after AS ({
    TICKER_INGEST.replace("daily_price_record", "right_record").replace(
        "fields[1] AS symbol", "coalesce((SELECT fixed FROM wrong WHERE misspelled = fields[1]), fields[1]) AS symbol"
    )
})
SELECT misspelled, b.recorded_date, fixed AS symbol, o.value AS old_value, n.value AS new_value
FROM before b JOIN wrong ON misspelled = b.symbol
LEFT JOIN before o ON o.symbol = fixed AND o.recorded_date = b.recorded_date
LEFT JOIN after n ON n.symbol = fixed AND n.recorded_date = b.recorded_date
"""

PRICE_TABLE_LOAD = DATE_PARTS.replace(
    "SELECT symbol, recorded_date,",
    "SELECT symbol, recorded_date, value, previous_value, value_change, percent_change, share_volume,",
)

PRICE_TICKER_EXPORT = f"""
SELECT symbol, recorded_date,
       symbol || '|' || strftime(recorded_date, '%Y-%m-%d') || '|' || {_java_double('value')} || '|'
       || {_java_double('previous_value')} || '|' || {_java_double('value_change')} || '|'
       || {_java_double('percent_change')} || '|' || CAST(share_volume AS VARCHAR) AS line
FROM daily_price_record
WHERE value IS NOT NULL AND previous_value IS NOT NULL AND value_change IS NOT NULL
  AND percent_change IS NOT NULL AND share_volume IS NOT NULL
"""

# ---------------------------------------------------------------- streams (final results)

REQUEST_COUNTS_STREAM = REQUEST_COUNTS_HOURLY
REQUEST_COUNTS_ANY_ORDER_STREAM = REQUEST_COUNTS_HOURLY
REQUEST_DEDUP_STREAM = REQUEST_DEDUP
REQUEST_OVERVIEWS_STREAM = REQUEST_OVERVIEWS
ALL_STOCKS_OVERVIEW_STREAM = ALL_STOCKS_OVERVIEW
TICKER_INGEST_STREAM = TICKER_INGEST
TICKER_SCAN = "SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM ticker_lines"


def statement(name: str) -> str:
    """The reference statement of a job by its name."""
    return globals()[name.upper()]
