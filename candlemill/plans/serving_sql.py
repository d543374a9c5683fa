"""Reference SQL for the queries in `serving`."""

from candlemill.plans.shared_sql import (
    OHLCV_AGGREGATES,
    QUOTE_COLUMNS,
    READ_CLOCK,
    IS_WATCHED,
    bucket,
    latest_per_key_sql,
)

_INDICATOR_COLUMNS = "ts AS timestamp, indicator_type, value::DOUBLE AS value, period"
_LATEST_BARS = latest_per_key_sql("prices", "symbol", "ts DESC")
_LATEST_VALUES = latest_per_key_sql(
    "indicators", "symbol, indicator_type, period", "ts DESC"
)
_PAST_WEEK = f"ts BETWEEN {READ_CLOCK} - INTERVAL 168 HOUR AND {READ_CLOCK}"

_NORMALIZED_REQUESTS = """(
    SELECT request_id, endpoint, symbols, coalesce(upper(symbol), '') AS wanted_symbol,
           coalesce(lower(indicator_type), '') AS wanted_type, coalesce(period, 0) AS wanted_period,
           coalesce(row_limit, 100) AS row_limit, coalesce(hours, 24) AS hours, requested_at
    FROM read_requests
)"""
_IS_RECENT = """
    row_limit BETWEEN 1 AND 1000 AND hours BETWEEN 1 AND 168
    AND epoch_us(ts) >= epoch_us(requested_at) - hours * 3600000000
"""

SERVE_QUOTES = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, symbol)::INT AS position,
           symbol, {QUOTE_COLUMNS}
    FROM {_NORMALIZED_REQUESTS} JOIN prices ON wanted_symbol IN ('', symbol)
    WHERE endpoint = 'quotes' AND {_IS_RECENT}
    QUALIFY position <= row_limit
"""

SERVE_INDICATORS = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY ts DESC, symbol, indicator_type, period)::INT AS position,
           symbol, {_INDICATOR_COLUMNS}
    FROM {_NORMALIZED_REQUESTS} JOIN indicators
      ON wanted_symbol IN ('', symbol) AND wanted_type IN ('', indicator_type) AND wanted_period IN (0, period)
    WHERE endpoint = 'indicators' AND {_IS_RECENT}
    QUALIFY position <= row_limit
"""

SERVE_LATEST_QUOTES = rf"""
    WITH entries AS (
        SELECT request_id, generate_subscripts(string_split(symbols, ','), 1) AS position,
               upper(regexp_replace(unnest(string_split(symbols, ',')), '^[\s\pZ\x85]+|[\s\pZ\x85]+$', '', 'g'))
                   AS entry
        FROM read_requests WHERE endpoint = 'quotes/latest' AND symbols != ''
        UNION ALL
        SELECT request_id, 0, NULL FROM read_requests WHERE endpoint = 'quotes/latest' AND coalesce(symbols, '') = ''
    )
    SELECT request_id, position::INT AS position, symbol, {QUOTE_COLUMNS}
    FROM entries JOIN {_LATEST_BARS} ON entry IS NULL OR entry = symbol
"""

SERVE_LATEST_INDICATORS = f"""
    SELECT request_id, symbol, {_INDICATOR_COLUMNS}
    FROM {_NORMALIZED_REQUESTS} JOIN {_LATEST_VALUES} ON wanted_symbol IN ('', symbol) AND wanted_type IN ('', indicator_type)
    WHERE endpoint = 'indicators/latest'
"""

REJECTED_REQUESTS = " UNION ALL ".join(f"""
    SELECT request_id, requested_at, endpoint, '{name}' AS argument, {name} AS given, '1 to {max_value}' AS allowed
    FROM read_requests WHERE endpoint IN ('quotes', 'indicators') AND ({name} < 1 OR {name} > {max_value})
    """ for name, max_value in (("row_limit", 1000), ("hours", 168)))

RECENT_QUOTES = f"""
    SELECT symbol, {QUOTE_COLUMNS} FROM prices WHERE ts >= {READ_CLOCK} - INTERVAL 24 HOUR ORDER BY ts DESC, symbol LIMIT 100
"""

RECENT_INDICATORS = f"""
    SELECT symbol, {_INDICATOR_COLUMNS} FROM indicators WHERE ts >= {READ_CLOCK} - INTERVAL 24 HOUR
    ORDER BY ts DESC, symbol, indicator_type, period LIMIT 100
"""

LATEST_QUOTES = f"SELECT symbol, {QUOTE_COLUMNS} FROM {_LATEST_BARS}"

LATEST_INDICATOR_VALUES = f"SELECT symbol, {_INDICATOR_COLUMNS} FROM {_LATEST_VALUES}"

AVAILABLE_INDICATORS = """
    SELECT indicator_type, string_agg(period, ',' ORDER BY period) AS periods, count(*) OVER () AS total_types
    FROM (SELECT DISTINCT indicator_type, period FROM indicators) GROUP BY indicator_type
"""

DISTINCT_SYMBOLS = "SELECT DISTINCT symbol FROM prices"

LATEST_PRICES = f"SELECT * FROM {_LATEST_BARS}"

LATEST_INDICATORS = f"SELECT * FROM {_LATEST_VALUES}"

MARKET_SUMMARY = f"""
    SELECT symbol, c AS latest_price, v AS latest_volume, c - coalesce(base, c) AS price_change,
           if(base > 0, 100 * (c - base)::DOUBLE / base::DOUBLE, 0) AS price_change_percent, ts AS last_updated
    FROM {_LATEST_BARS}
    LEFT JOIN (SELECT symbol, arg_max(c, ts) FILTER (age > 60000000) AS base
               FROM (SELECT *, epoch_us(max(ts) OVER ()) - epoch_us(ts) AS age FROM prices)
               GROUP BY symbol) USING (symbol)
"""

SQL_MARKET_SCREENER = f"""
    SELECT symbol, ts, c, ema_21, ema_ts, rsi_14, rsi_ts, ['below', 'equal', 'above'][sign(c - ema_21) + 2] AS trend,
           ['oversold', 'neutral', 'overbought'][1 + (rsi_14 >= 30)::INT + (rsi_14 > 70)::INT] AS zone
    FROM {_LATEST_BARS}
    LEFT JOIN (SELECT symbol, arg_max(value, ts) AS ema_21, max(ts) AS ema_ts
               FROM indicators WHERE indicator_type = 'ema' AND period = 21 GROUP BY symbol) USING (symbol)
    LEFT JOIN (SELECT symbol, arg_max(value, ts) AS rsi_14, max(ts) AS rsi_ts
               FROM indicators WHERE indicator_type = 'rsi' AND period = 14 GROUP BY symbol) USING (symbol)
"""

DASHBOARD_PANELS = f"""
    SELECT panel, ts AS time, symbol AS metric, value FROM (
        SELECT 'close' AS panel, ts, symbol, c::DOUBLE AS value FROM prices
        UNION ALL SELECT 'volume', ts, symbol, v FROM prices
        UNION ALL SELECT 'ema_21', ts, symbol, value FROM indicators WHERE indicator_type = 'ema' AND period = 21
        UNION ALL SELECT 'rsi_14', ts, symbol, value FROM indicators WHERE indicator_type = 'rsi' AND period = 14
    ) WHERE {_PAST_WEEK}
"""

CLOSE_SERIES = f"SELECT time, metric, value FROM ({DASHBOARD_PANELS}) WHERE panel = 'close' ORDER BY ALL"
VOLUME_SERIES = f"SELECT time, metric, value FROM ({DASHBOARD_PANELS}) WHERE panel = 'volume' ORDER BY ALL"
EMA_SERIES = f"SELECT time, metric, value FROM ({DASHBOARD_PANELS}) WHERE panel = 'ema_21' ORDER BY ALL"
RSI_SERIES = f"SELECT time, metric, value FROM ({DASHBOARD_PANELS}) WHERE panel = 'rsi_14' ORDER BY ALL"

CANDLESTICK_CHART = f"""
    SELECT symbol, start AS ts, o, h, l, c, v, ema_21, rsi_14
    FROM (SELECT symbol, {bucket(300)} AS start, {OHLCV_AGGREGATES} FROM prices GROUP BY ALL)
    LEFT JOIN (SELECT symbol, {bucket(300)} AS start,
                      arg_max(value, ts) FILTER (indicator_type = 'ema' AND period = 21) AS ema_21,
                      arg_max(value, ts) FILTER (indicator_type = 'rsi' AND period = 14) AS rsi_14
               FROM indicators GROUP BY ALL) USING (symbol, start)
"""

CHART_DOWNSAMPLE = f"""
    SELECT ts AS time, symbol AS metric, c AS value FROM (SELECT *, {bucket(3600)} AS hour FROM prices)
    QUALIFY 1 IN (row_number() OVER (PARTITION BY symbol, hour ORDER BY ts),
                  row_number() OVER (PARTITION BY symbol, hour ORDER BY ts DESC),
                  row_number() OVER (PARTITION BY symbol, hour ORDER BY c, ts),
                  row_number() OVER (PARTITION BY symbol, hour ORDER BY c DESC, ts))
"""

EXPORT_QUOTE_RECORDS = f"SELECT symbol, {QUOTE_COLUMNS} FROM prices WHERE {IS_WATCHED} AND ts >= {READ_CLOCK} - INTERVAL 168 HOUR"

SERVE_AVAILABLE_INDICATORS = f"""
    SELECT request_id, catalogue.* FROM read_requests, ({AVAILABLE_INDICATORS}) catalogue
    WHERE endpoint = 'indicators/available'
"""
