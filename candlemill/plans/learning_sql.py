"""Reference SQL for the queries in `learning` that have a closed-form solution."""

from candlemill.plans.shared_sql import DAILY_RETURNS, DATED_BARS, weighted_mean_sql

FIT_MARKET_BETA = f"""
    WITH returns AS (
        SELECT symbol, own, avg(own) OVER (PARTITION BY date) AS market
        FROM (SELECT symbol, date, greatest(least(day_return, 0.1), -0.1) AS own FROM {DAILY_RETURNS})
    )
    SELECT symbol, count(*) AS days,
           if(var_pop(market) > 0, regr_intercept(own, market), NULL) AS alpha,
           if(var_pop(market) > 0, regr_slope(own, market), NULL) AS beta,
           if(var_pop(market) > 0 AND count(DISTINCT own) > 1, pow(corr(own, market), 2), NULL) AS r_squared
    FROM returns GROUP BY symbol HAVING count(*) >= 10
"""

TUNE_EMA_SPAN = f"""
    WITH moves AS (
        SELECT symbol, date, ts, (c - first_value(c) OVER (PARTITION BY symbol, date ORDER BY ts))::DOUBLE AS move
        FROM {DATED_BARS}
    ), histories AS (
        SELECT *, list(move) OVER (PARTITION BY symbol, date ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM moves
    ), misses AS (
        SELECT symbol, period, ts < TIMESTAMPTZ '2024-03-06 00:00:00+00' AS is_training,
               abs({weighted_mean_sql("earlier", "period")} - move) AS miss
        FROM (SELECT *, unnest([2, 3, 5, 9, 21, 50]) AS period FROM histories WHERE len(earlier) > 0)
    ), errors AS (
        SELECT symbol, period, avg(miss) FILTER (is_training) AS train_error,
               avg(miss) FILTER (NOT is_training) AS test_error
        FROM misses GROUP BY ALL HAVING count(*) FILTER (is_training) >= 20
    )
    SELECT symbol, period, train_error, test_error,
           period = min(period) FILTER (train_error <= least_error + 1e-9) OVER (PARTITION BY symbol) AS chosen
    FROM (SELECT *, min(train_error) OVER (PARTITION BY symbol) AS least_error FROM errors)
"""
