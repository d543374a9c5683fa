"""Reference SQL for the results of the queries in `streams` after all input is processed."""

from candlemill.plans.alerts_sql import PRICE_TRANSITIONS
from candlemill.plans.bars_sql import TICKS_TO_BARS
from candlemill.plans.loading_sql import SESSION_DATE, WATCHED_BARS
from candlemill.plans.serving_sql import MARKET_SUMMARY
from candlemill.plans.shared_sql import (
    OHLCV_AGGREGATES,
    DEDUPLICATED_BARS,
    IS_STANDARD_SERIES,
    UTC_DATE,
    VALID_UPDATES,
    bucket,
    standard_indicators_sql,
    upsert_prices_sql,
)

INGEST_STREAM = f"""
    WITH final_bars AS MATERIALIZED {upsert_prices_sql(WATCHED_BARS)},
    touched AS MATERIALIZED (SELECT DISTINCT symbol AS day_symbol, {UTC_DATE} AS day FROM {WATCHED_BARS}),
    touched_bars AS (SELECT * FROM final_bars SEMI JOIN touched ON symbol = day_symbol AND {UTC_DATE} = day)
    SELECT symbol, ts, indicator_type, period, value, c
    FROM (FROM {standard_indicators_sql("touched_bars")}
          UNION ALL BY NAME
          FROM indicators ANTI JOIN touched ON symbol = day_symbol AND {UTC_DATE} = day AND {IS_STANDARD_SERIES})
    LEFT JOIN final_bars USING (symbol, ts)
"""

STREAM_EXCHANGE_DAY_INDICATORS = f"""
    WITH final_bars AS MATERIALIZED {upsert_prices_sql(WATCHED_BARS)},
    touched AS MATERIALIZED (SELECT DISTINCT symbol AS day_symbol, {SESSION_DATE} AS day FROM {WATCHED_BARS}),
    touched_bars AS (SELECT * FROM final_bars SEMI JOIN touched ON symbol = day_symbol AND {SESSION_DATE} = day)
    SELECT symbol, ts, indicator_type, period, value, {SESSION_DATE} AS session_date
    FROM {standard_indicators_sql("touched_bars", date=SESSION_DATE)}
"""

STREAM_TICKS_TO_BARS = f"SELECT * EXCLUDE (trades) FROM ({TICKS_TO_BARS})"

STREAM_REVISED_CANDLES = f"""
    SELECT symbol, {bucket(300)} AS ts, {OHLCV_AGGREGATES}, count(*) AS bars FROM {DEDUPLICATED_BARS} GROUP BY 1, 2
"""

STREAM_MARKET_SUMMARY = MARKET_SUMMARY

STREAM_LATEST_INDICATORS = f"""
    SELECT symbol, indicator_type, period, ts, value FROM (FROM indicators UNION ALL BY NAME FROM {VALID_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY symbol, indicator_type, period
                               ORDER BY ts DESC, update_id DESC NULLS LAST) = 1
"""

STREAM_ALERT_WINDOWS = f"""
    SELECT symbol, evaluated_at, count(*) AS bars, arg_max(c, ts) AS last_close,
           if(arg_max(c, ts) > 260, 'firing', 'normal') AS state
    FROM (SELECT *, {bucket(60)} + to_minutes(unnest(range(12))) AS evaluated_at FROM prices)
    WHERE epoch_us(evaluated_at) - epoch_us(ts) BETWEEN 0 AND 600000000 GROUP BY ALL
"""

STREAM_ALERT_TRANSITIONS = (
    f"SELECT rule_id, evaluated_at, status, value FROM {PRICE_TRANSITIONS}"
)

STREAM_FEED_OUTAGES = """
    SELECT symbol, ts AS last_bar_ts, resumed_ts, silence // 1000000 AS silent_seconds
    FROM (SELECT *, epoch_us(coalesce(resumed_ts, max(ts) OVER ())) - epoch_us(ts) AS silence
          FROM (SELECT symbol, ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS resumed_ts FROM prices))
    WHERE silence > 600000000
"""

STREAM_BARS_WITH_INDICATORS = """
    SELECT symbol, ts, c, v, indicator_type, period, value FROM prices LEFT JOIN indicators USING (symbol, ts)
"""
