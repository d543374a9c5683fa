"""Reference SQL for the queries in `market`."""

from candlemill.plans.shared_sql import DAILY_RETURNS, DATED_BARS, bucket

_WATCHLIST_MEMBERS = "(SELECT DISTINCT list_id, upper(symbol) AS symbol FROM watchlist)"

MARKET_SUMMARY_HISTORY = """
    WITH hours AS (
        SELECT to_timestamp((epoch_us(ts) + 3599999999) // 3600000000 * 3600) AS as_of,
               max(ts) - INTERVAL 1 MINUTE AS cutoff
        FROM prices GROUP BY 1
    )
    SELECT as_of, symbol, latest_price, latest_price - coalesce(base, latest_price) AS price_change,
           if(base > 0, 100 * (latest_price - base)::DOUBLE / base::DOUBLE, 0) AS price_change_percent, last_updated
    FROM (SELECT as_of, symbol, arg_max(c, ts) AS latest_price, max(ts) AS last_updated,
                 arg_max(c, ts) FILTER (ts < cutoff) AS base
          FROM hours JOIN prices ON ts <= as_of GROUP BY ALL)
"""

MARKET_BREADTH = f"""
    SELECT minute AS ts, count(*) FILTER (move > 0) AS advancing, count(*) FILTER (move < 0) AS declining,
           count(*) FILTER (move = 0) AS unchanged
    FROM (SELECT minute, symbol, arg_max(c, ts) - arg_min(o, ts) AS move
          FROM (SELECT DISTINCT date, {bucket(60)} AS minute FROM {DATED_BARS}) JOIN {DATED_BARS} USING (date)
          WHERE epoch_us(ts) < epoch_us(minute) + 60000000 GROUP BY ALL)
    GROUP BY minute
"""

DAILY_TOP_MOVERS = f"""
    SELECT date, if(day_return > 0, 'gainer', 'loser') AS side,
           row_number() OVER (PARTITION BY date, day_return > 0 ORDER BY abs(day_return) DESC, symbol)::INT AS position,
           symbol, day_close, previous_close, 100 * day_return AS change_percent
    FROM {DAILY_RETURNS} WHERE day_return != 0 QUALIFY position <= 10
"""

SYMBOL_RISK_SUMMARY = f"""
    WITH moves AS (
        SELECT symbol, date, ts, ln(cents / lag(cents) OVER (PARTITION BY symbol, date ORDER BY ts)) AS log_return,
               (max(cents) OVER history - cents) / max(cents) OVER history AS drawdown
        FROM (SELECT *, (c * 100)::BIGINT AS cents FROM {DATED_BARS} WHERE c > 0)
        WINDOW history AS (PARTITION BY symbol ORDER BY ts)
    )
    SELECT symbol, count(DISTINCT date) AS days,
           sqrt(coalesce(sum(log_return * log_return), 0) / count(DISTINCT date)) AS daily_volatility,
           max(drawdown) AS max_drawdown, first(ts ORDER BY drawdown DESC, ts) AS trough_ts
    FROM moves GROUP BY symbol
"""

WATCHLIST_DAILY_RETURNS = f"""
    SELECT *, product(1 + mean_return) OVER (PARTITION BY list_id ORDER BY date) AS growth
    FROM (SELECT list_id, date, count(*) AS members, avg(day_return) AS mean_return
          FROM {_WATCHLIST_MEMBERS} JOIN {DAILY_RETURNS} USING (symbol) GROUP BY ALL)
"""

WATCHLIST_CORRELATIONS = f"""
    SELECT symbol_a, symbol_b, lists, count(*) AS days,
           if(count(DISTINCT a.day_return) > 1 AND count(DISTINCT b.day_return) > 1,
              corr(a.day_return, b.day_return), NULL) AS correlation
    FROM (SELECT one.symbol AS symbol_a, other.symbol AS symbol_b, count(*) AS lists
          FROM {_WATCHLIST_MEMBERS} one JOIN {_WATCHLIST_MEMBERS} other USING (list_id) WHERE one.symbol < other.symbol GROUP BY ALL)
    JOIN {DAILY_RETURNS} a ON a.symbol = symbol_a
    JOIN {DAILY_RETURNS} b ON b.symbol = symbol_b AND b.date = a.date
    GROUP BY ALL HAVING count(*) >= 10
"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
        FROM ({WATCHLIST_CORRELATIONS}) WHERE correlation >= 0.7
    ), reached AS (
        SELECT DISTINCT symbol, symbol AS here FROM prices
        UNION
        SELECT symbol, there FROM reached JOIN links USING (here)
    )
    SELECT symbol, min(here) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""
