"""Reference SQL for the queries in `indicators`."""

from candlemill.plans.shared_sql import (
    DATED_BARS,
    DATED_INDICATORS,
    standard_indicators_sql,
    weighted_mean_sql,
)

_DAY_WINDOW = "day AS (PARTITION BY symbol, date ORDER BY ts)"
_RSI_ZONES = f"""(
    SELECT symbol, date, ts, value,
           CASE WHEN value > 70 THEN 'overbought' WHEN value < 30 THEN 'oversold' ELSE 'neutral' END AS zone
    FROM {DATED_INDICATORS} WHERE indicator_type = 'rsi' AND period = 14
)"""

CALCULATE_INDICATORS = f"SELECT * FROM {standard_indicators_sql('prices')}"

FULL_HISTORY_INDICATORS = f"""
    WITH steps AS (
        SELECT symbol, ts, count(*) OVER (PARTITION BY symbol) AS bars, list(c::DOUBLE) OVER history AS closes,
               coalesce(c - lag(c) OVER history, 0) AS delta
        FROM prices WINDOW history AS (PARTITION BY symbol ORDER BY ts)
    ), averaged AS (
        SELECT symbol, ts, delta, {weighted_mean_sql("closes", 9)} AS ema_9,
               if(bars >= 21, {weighted_mean_sql("closes", 21)}, NULL) AS ema_21,
               if(bars >= 50, {weighted_mean_sql("closes", 50)}, NULL) AS ema_50
        FROM steps WHERE bars >= 20
    )
    SELECT symbol, ts, ema_9, ema_21, ema_50,
           if(count(*) OVER recent = 14,
              100 * sum(greatest(delta, 0)) OVER recent / nullif(sum(abs(delta)) OVER recent, 0), NULL) AS rsi_14
    FROM averaged WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
"""

BAR_CHANGES = f"""
    SELECT symbol, ts, delta, if(delta > 0, delta, 0)::DECIMAL(11,2) AS gain,
           if(delta < 0, -delta, 0)::DECIMAL(11,2) AS loss,
           if(day_open > 0, 100 * (c - day_open)::DOUBLE / day_open::DOUBLE, 0) AS percent_from_open
    FROM (SELECT *, c - lag(c) OVER day AS delta, first_value(o) OVER day AS day_open FROM {DATED_BARS} WINDOW {_DAY_WINDOW})
"""

MACD = f"""
    WITH closes AS (
        SELECT symbol, date, ts, list((c - first_close)::DOUBLE) OVER day AS so_far
        FROM (SELECT *, first_value(c) OVER day AS first_close FROM {DATED_BARS} WINDOW {_DAY_WINDOW})
        WINDOW {_DAY_WINDOW} QUALIFY count(*) OVER (PARTITION BY symbol, date) >= 26
    ), spreads AS (
        SELECT symbol, date, ts, {weighted_mean_sql("so_far", 12)} - {weighted_mean_sql("so_far", 26)} AS macd FROM closes
    )
    SELECT symbol, ts, macd, {weighted_mean_sql("so_far", 9)} AS signal_line, macd - signal_line AS histogram
    FROM (SELECT *, list(macd) OVER day AS so_far FROM spreads WINDOW {_DAY_WINDOW})
"""

BOLLINGER_BANDS = f"""
    SELECT symbol, ts, mean AS middle_band, mean + 2 * deviation AS upper_band, mean - 2 * deviation AS lower_band
    FROM (SELECT symbol, ts, avg(c) OVER recent AS mean, stddev_pop(c) OVER recent AS deviation FROM {DATED_BARS}
          WINDOW recent AS (PARTITION BY symbol, date ORDER BY ts ROWS 19 PRECEDING) QUALIFY count(*) OVER recent = 20)
"""

SESSION_VWAP = f"""
    SELECT symbol, ts, coalesce(sum(v) FILTER (v > 0) OVER day, 0)::BIGINT AS running_volume,
           sum((h + l + c)::DOUBLE / 3 * v) FILTER (v > 0) OVER day / sum(v) FILTER (v > 0) OVER day AS vwap
    FROM {DATED_BARS} WINDOW {_DAY_WINDOW}
"""

VOLUME_SPIKES = f"""
    SELECT symbol, ts, v, total / 20 AS baseline, v / (total / 20) AS ratio
    FROM (SELECT symbol, ts, v, sum(v) OVER earlier AS total FROM {DATED_BARS} WHERE v >= 0
          WINDOW earlier AS (PARTITION BY symbol, date ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
          QUALIFY count(*) OVER earlier = 20)
    WHERE total > 0 AND 4 * v::HUGEINT >= total
"""

EMA_CROSSOVERS = f"""
    WITH pairs AS (
        SELECT symbol, fast.date, ts, if(fast.value > slow.value, 'up', 'down') AS direction,
               fast.value AS ema_9, slow.value AS ema_21
        FROM {DATED_INDICATORS} fast JOIN indicators slow USING (symbol, ts, indicator_type)
        WHERE indicator_type = 'ema' AND fast.period = 9 AND slow.period = 21 AND fast.value != slow.value
    )
    SELECT symbol, ts, direction, ema_9, ema_21, c
    FROM (SELECT * FROM pairs WINDOW {_DAY_WINDOW} QUALIFY direction != lag(direction) OVER day)
    LEFT JOIN prices USING (symbol, ts)
"""

RSI_ZONE_EPISODES = f"""
    SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, zone, count(*) AS points,
           if(zone = 'overbought', max(value), min(value)) AS extreme_value
    FROM (SELECT *, row_number() OVER day - row_number() OVER (PARTITION BY symbol, date, zone ORDER BY ts) AS island
          FROM {_RSI_ZONES} WINDOW {_DAY_WINDOW})
    WHERE zone != 'neutral' GROUP BY symbol, date, zone, island
"""

SIGNAL_FORWARD_RETURNS = f"""
    WITH signals AS (
        SELECT * FROM {_RSI_ZONES} WINDOW {_DAY_WINDOW} QUALIFY zone != 'neutral' AND zone != lag(zone) OVER day
    ), priced AS (
        SELECT symbol, zone,
               (SELECT c FROM prices bar WHERE bar.symbol = signal.symbol AND bar.ts = signal.ts) AS entry,
               (SELECT arg_max(c, bar.ts) FROM prices bar
                WHERE bar.symbol = signal.symbol
                  AND bar.ts > signal.ts AND bar.ts <= signal.ts + INTERVAL 30 MINUTE) AS exit
        FROM signals signal
    )
    SELECT symbol, zone, count(*) AS signals, count(*) FILTER (entry > 0 AND exit > 0) AS measured,
           count(*) FILTER (entry > 0 AND exit > entry) AS rises,
           avg(100 * (exit - entry)::DOUBLE / entry::DOUBLE) FILTER (entry > 0 AND exit > 0) AS mean_return_percent
    FROM priced GROUP BY ALL
"""
