"""Reference SQL for the queries in `bars`."""

from candlemill.plans.shared_sql import (
    OHLCV_AGGREGATES,
    DATED_BARS,
    READ_CLOCK,
    IS_STANDARD_SERIES,
    UTC_DATE,
    bucket,
    standard_indicators_sql,
)

_MINUTE_GRID = f"""(
    WITH minutes AS (
        SELECT symbol, date, {bucket(60)} AS minute, arg_max(c, ts) AS c, sum(v)::BIGINT AS v
        FROM {DATED_BARS} GROUP BY ALL
    )
    SELECT * FROM (SELECT symbol, date, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
                   FROM minutes GROUP BY symbol, date)
    LEFT JOIN minutes USING (symbol, date, minute)
)"""

RESAMPLE_BARS = " UNION ALL ".join(f"""
    SELECT '{name}' AS bar_interval, symbol, {bucket(seconds)} AS ts, {OHLCV_AGGREGATES}, count(*) AS bars
    FROM prices GROUP BY 2, 3
    """ for name, seconds in (("5m", 300), ("15m", 900), ("1h", 3600), ("1d", 86400)))

EXCHANGE_HOUR_BARS = f"""
    SELECT symbol,
           (date_trunc('hour', wall_clock - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE)
               AT TIME ZONE 'America/New_York' AS ts,
           wall_clock::DATE AS local_date, {OHLCV_AGGREGATES}, count(*) AS bars
    FROM (SELECT *, ts AT TIME ZONE 'America/New_York' AS wall_clock FROM prices)
    WHERE wall_clock::TIME >= TIME '09:30:00' AND wall_clock::TIME < TIME '16:00:00' GROUP BY 1, 2, 3
"""

TICKS_TO_BARS = f"""
    SELECT upper(symbol) AS symbol, {bucket(60)} AS ts, first(price ORDER BY trade.ts, tick_id) AS o, max(price) AS h,
           min(price) AS l, last(price ORDER BY trade.ts, tick_id) AS c, sum(quantity)::BIGINT AS v, count(*) AS trades
    FROM (SELECT DISTINCT * FROM ticks WHERE COLUMNS(*) IS NOT NULL) trade GROUP BY 1, 2
"""

FILL_MINUTE_GRID = f"""
    SELECT symbol, minute AS ts, last_value(c IGNORE NULLS) OVER (PARTITION BY symbol, date ORDER BY minute) AS c,
           coalesce(v, 0) AS v, v IS NULL AS is_filled
    FROM {_MINUTE_GRID}
"""

BAR_GAPS = f"""
    SELECT symbol, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS missing_minutes
    FROM (SELECT *, count(v) OVER (PARTITION BY symbol ORDER BY minute) AS covered FROM {_MINUTE_GRID})
    WHERE v IS NULL GROUP BY symbol, covered
"""

BAR_QUALITY_REPORT = f"""
    SELECT symbol, date, count(*) AS bars, count(*) FILTER (outside) AS bad_range,
           count(*) FILTER (unpriced) AS bad_price,
           count(*) FILTER (v < 0) AS bad_volume, count(*) FILTER (uneven) AS off_minute,
           count(*) FILTER (outside OR unpriced OR v < 0 OR uneven) AS flawed
    FROM (SELECT *, NOT (o BETWEEN l AND h AND c BETWEEN l AND h) AS outside,
                 o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 AS unpriced, epoch_us(ts) % 60000000 != 0 AS uneven
          FROM {DATED_BARS})
    GROUP BY ALL
"""

TICKS_WITH_PRIOR_BAR = """
    SELECT tick_id, trade.symbol, trade.ts, price, bar.ts AS bar_ts, c AS bar_close, price - c AS difference
    FROM (SELECT DISTINCT tick_id, upper(symbol) AS symbol, ts, price FROM ticks) trade
    ASOF LEFT JOIN prices bar ON trade.symbol = bar.symbol AND trade.ts - INTERVAL 1 MINUTE >= bar.ts
"""

INDICATOR_RECONCILIATION = f"""
    SELECT symbol, {UTC_DATE} AS date, indicator_type, period,
           count(expected.value + stored.value) AS matched, count(*) FILTER (stored.value IS NULL) AS missing,
           count(*) FILTER (expected.value IS NULL) AS surplus, count(*) FILTER (c IS NULL) AS orphans,
           max(abs(expected.value - stored.value)) AS max_difference
    FROM {standard_indicators_sql("prices")} expected
    FULL JOIN (FROM indicators WHERE {IS_STANDARD_SERIES}) stored USING (symbol, ts, indicator_type, period)
    LEFT JOIN prices USING (symbol, ts)
    GROUP BY ALL
"""

WATCHLIST_FRESHNESS = f"""
    SELECT *, CASE WHEN lists = 0 THEN 'unwatched' WHEN bars = 0 THEN 'missing'
                   WHEN last_ts >= {READ_CLOCK} - INTERVAL 10 MINUTE THEN 'fresh' ELSE 'stale' END AS status
    FROM (SELECT symbol, count(DISTINCT list_id) AS lists, count(ts) AS bars, max(ts) AS last_ts
          FROM (SELECT upper(symbol) AS symbol, list_id FROM watchlist UNION ALL BY NAME SELECT symbol, ts FROM prices)
          WHERE symbol IS NOT NULL GROUP BY symbol)
"""
