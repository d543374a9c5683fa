"""Reference SQL for the queries in `upkeep`."""

from candlemill.plans.loading_sql import FETCHED_BARS
from candlemill.plans.shared_sql import (
    DATED_BARS,
    LOAD_CLOCK,
    DEDUPLICATED_BARS,
    UTC_DATE,
    VALID_BARS,
    standard_indicators_sql,
    latest_per_key_sql,
    upsert_indicators_sql,
    upsert_prices_sql,
)

_DAILY_SUMMARY_COLUMNS = f"""
    symbol, {UTC_DATE} AS date, min(l) AS day_low, max(h) AS day_high, arg_min(o, ts) AS day_open,
    arg_max(c, ts) AS day_close, sum(v)::BIGINT AS day_volume, count(*) AS data_points
"""

BOOTSTRAP_STORE = f"""
    SELECT * FROM prices
    UNION ALL
    SELECT symbol, ts, o, h, l, c, v, {LOAD_CLOCK}, {LOAD_CLOCK}
    FROM {latest_per_key_sql(VALID_BARS, "symbol, ts", "row_id")} ANTI JOIN prices USING (symbol, ts)
"""

RETENTION_CLEANUP = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) FILTER (is_expired) AS rows_deleted,
           count(*) FILTER (NOT is_expired) AS rows_kept, min(ts) FILTER (NOT is_expired) AS oldest_kept
    FROM (SELECT ts, ts < TIMESTAMPTZ '2024-02-13 02:00:00+00' AS is_expired FROM {table})
    """ for table in ("prices", "indicators"))

_LAST_FETCHED_BARS = latest_per_key_sql(FETCHED_BARS, "symbol, ts", "fetch_id DESC")
_LATEST_FETCHED_INDICATORS = latest_per_key_sql(
    standard_indicators_sql(FETCHED_BARS, "fetch_id, symbol"),
    "symbol, ts, indicator_type, period",
    "fetch_id DESC",
)

SCHEDULED_UPKEEP = f"""
    SELECT symbol, {UTC_DATE} AS date, count(c) AS price_rows, coalesce(sum(c), 0)::DECIMAL(20,2) AS close_sum,
           count(value) AS indicator_rows, coalesce(sum(value), 0)::DOUBLE AS indicator_sum
    FROM (FROM {upsert_prices_sql(_LAST_FETCHED_BARS)} UNION ALL BY NAME FROM {upsert_indicators_sql(_LATEST_FETCHED_INDICATORS)})
    WHERE ts >= TIMESTAMPTZ '2024-02-15 02:00:00+00' GROUP BY ALL
"""

REFRESH_DAILY_AGGREGATES = f"""
    SELECT symbol, date, o AS day_low, h AS day_high, arg_min(o, ts) OVER day AS day_open,
           arg_max(c, ts) OVER day AS day_close, v AS day_volume, 1::BIGINT AS data_points
    FROM {DATED_BARS} WINDOW day AS (PARTITION BY symbol, date)
"""

REFRESH_DAILY_OHLCV = f"SELECT {_DAILY_SUMMARY_COLUMNS} FROM prices GROUP BY ALL"

INCREMENTAL_DAILY_OHLCV = f"""
    SELECT {_DAILY_SUMMARY_COLUMNS}, count(row_id) > 0 AS refreshed
    FROM {upsert_prices_sql(DEDUPLICATED_BARS)} LEFT JOIN (SELECT symbol, ts, row_id FROM {DEDUPLICATED_BARS}) USING (symbol, ts)
    GROUP BY ALL
"""

_MOVING_AVERAGES = f"""(
    SELECT symbol, ts, 'sma' AS indicator_type, try_cast(sum(c) OVER recent * 0.05 AS DECIMAL(10,4)) AS value,
           20 AS period
    FROM {DATED_BARS} WINDOW recent AS (PARTITION BY symbol, date ORDER BY ts ROWS 19 PRECEDING)
    QUALIFY count(*) OVER recent = 20 AND value IS NOT NULL
)"""

BACKFILL_SMA = f"""
    SELECT symbol, ts, value, created_at, updated_at FROM {upsert_indicators_sql(_MOVING_AVERAGES)}
    WHERE indicator_type = 'sma' AND period = 20
"""
