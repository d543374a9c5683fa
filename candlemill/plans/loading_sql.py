"""Reference SQL for the queries in `loading`."""

from candlemill.plans.shared_sql import (
    VALIDATED_VENDOR_ROWS,
    LOAD_CLOCK,
    DEDUPLICATED_BARS,
    READ_CLOCK,
    UTC_DATE,
    VALID_BARS,
    VALID_UPDATES,
    IS_WATCHED,
    standard_indicators_sql,
    latest_per_key_sql,
    upsert_indicators_sql,
    upsert_prices_sql,
)

WATCHED_BARS = f"(SELECT * FROM {DEDUPLICATED_BARS} WHERE {IS_WATCHED})"
FETCHED_BARS = latest_per_key_sql(VALID_BARS, "fetch_id, symbol, ts", "row_id DESC")

NORMALIZE_BARS = f"SELECT row_id, symbol, ts, o, h, l, c, v FROM {VALID_BARS}"

QUARANTINE_BARS = f"""
    SELECT row_id, fetch_id, symbol, bar_time, reason FROM {VALIDATED_VENDOR_ROWS} WHERE reason IS NOT NULL
"""

UPSERT_PRICES = f"""
    SELECT merged.*,
           CASE WHEN batch.row_id IS NULL THEN 'untouched'
                WHEN old.c IS NULL THEN 'inserted'
                WHEN (old.o, old.h, old.l, old.c, old.v) = (batch.o, batch.h, batch.l, batch.c, batch.v)
                     THEN 'rewritten'
                ELSE 'revised' END AS action
    FROM {upsert_prices_sql(DEDUPLICATED_BARS)} merged
    LEFT JOIN {DEDUPLICATED_BARS} batch USING (symbol, ts)
    LEFT JOIN prices old USING (symbol, ts)
"""

UPSERT_INDICATORS = f"""
    SELECT symbol, ts, indicator_type, value, period, created_at, updated_at
    FROM {upsert_indicators_sql(latest_per_key_sql(VALID_UPDATES, "symbol, ts, indicator_type, period", "update_id DESC"))}
"""

INGEST_BATCH = f"""
    SELECT * FROM {upsert_prices_sql(WATCHED_BARS)}
    LEFT JOIN (SELECT symbol, ts,
                      max(value) FILTER (indicator_type = 'ema' AND period = 9) AS ema_9,
                      max(value) FILTER (indicator_type = 'ema' AND period = 21) AS ema_21,
                      max(value) FILTER (indicator_type = 'ema' AND period = 50) AS ema_50,
                      max(value) FILTER (indicator_type = 'rsi' AND period = 14) AS rsi_14
               FROM {upsert_indicators_sql(standard_indicators_sql(WATCHED_BARS))} GROUP BY ALL) USING (symbol, ts)
"""

INGEST_RUN_REPORT = f"""
    WITH outcomes AS MATERIALIZED (
        SELECT run_at, upper(symbol) AS symbol, error IS NOT NULL OR (sent IS NOT NULL AND valid IS NULL) AS has_failed,
               valid, yielded
        FROM fetches
        LEFT JOIN (SELECT fetch_id, count(*) AS sent FROM raw_bars GROUP BY ALL) USING (fetch_id)
        LEFT JOIN (SELECT fetch_id, count(*) AS valid FROM {VALID_BARS} GROUP BY ALL) USING (fetch_id)
        LEFT JOIN (SELECT fetch_id, count(*) AS yielded
                   FROM {standard_indicators_sql(FETCHED_BARS, "fetch_id, symbol")} GROUP BY ALL) USING (fetch_id)
    )
    SELECT run_at, is_total, if(is_total, '*', symbol) AS symbol, count(*) AS total_symbols,
           count(*) FILTER (NOT has_failed) AS successful, count(*) FILTER (has_failed) AS failed,
           coalesce(sum(valid) FILTER (NOT has_failed), 0)::BIGINT AS total_prices,
           coalesce(sum(yielded) FILTER (NOT has_failed), 0)::BIGINT AS total_indicators
    FROM (SELECT *, unnest([false, true]) AS is_total FROM outcomes) GROUP BY 1, 2, 3
"""

FETCH_FAILURE_STREAKS = """
    WITH calls AS (
        SELECT upper(symbol) AS symbol, fetch_id, fetched_at, error, row_number() OVER log AS place,
               count(*) FILTER (error IS NULL) OVER log AS successes, lead(fetched_at) OVER log AS next_at
        FROM fetches WINDOW log AS (PARTITION BY upper(symbol) ORDER BY fetched_at, fetch_id)
    )
    SELECT arg_min(fetch_id, place) AS first_fetch_id, symbol, min(fetched_at) AS first_failed_at,
           max(fetched_at) AS last_failed_at, count(*) AS failures, arg_max(error, place) AS last_error,
           arg_max_null(next_at, place) AS recovered_at
    FROM calls WHERE error IS NOT NULL GROUP BY symbol, successes
"""

BAR_REVISION_HISTORY = f"""
    WITH marked AS (
        SELECT *, (o, h, l, c, v) IS DISTINCT FROM lag((o, h, l, c, v)) OVER (PARTITION BY symbol, ts ORDER BY row_id)
                  AS is_new
        FROM {VALID_BARS}
    ), numbered AS (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY symbol, ts ORDER BY row_id)::INT AS version FROM marked
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY symbol, ts ORDER BY version) AS valid_to
    FROM (SELECT symbol, ts, version, o, h, l, c, v, count(*) AS deliveries, arg_min(fetched_at, row_id) AS valid_from
          FROM numbered GROUP BY ALL)
"""

LOAD_LEDGER = f"""
    WITH winners AS MATERIALIZED (
        SELECT *, {UTC_DATE} AS day, lag(held) OVER bar AS before, lead(batch_no) OVER bar AS next_batch
        FROM (SELECT *, [o, h, l, c, v]::VARCHAR AS held, count(*) OVER (PARTITION BY batch_no, symbol, ts) AS sent
              FROM bar_feed QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY batch_no, symbol, ts))
        WINDOW bar AS (PARTITION BY symbol, ts ORDER BY batch_no)
    ), days_after_load AS (
        SELECT load.batch_no, symbol, ts, c
        FROM (SELECT DISTINCT batch_no, symbol, day FROM winners) load JOIN winners USING (symbol, day)
        WHERE winners.batch_no <= load.batch_no AND coalesce(next_batch > load.batch_no, true)
    ), upserts AS (
        SELECT batch_no, symbol, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
        FROM (SELECT *, batch_no = min(batch_no) OVER (PARTITION BY symbol, ts, indicator_type, period) AS is_new
              FROM {standard_indicators_sql("days_after_load", "batch_no, symbol")})
        GROUP BY ALL
    )
    SELECT batch_no, symbol, sum(sent)::BIGINT AS deliveries, count(*) FILTER (before IS NULL) AS prices_inserted,
           count(*) FILTER (before != held) AS prices_revised, count(*) FILTER (before = held) AS prices_rewritten,
           coalesce(max(inserted), 0) AS indicators_inserted, coalesce(max(updated), 0) AS indicators_updated
    FROM winners LEFT JOIN upserts USING (batch_no, symbol) GROUP BY ALL
"""

SESSION_DATE = "CAST(timezone(if(ends_with(symbol, '.QE'), 'Australia/Sydney', 'America/New_York'), ts) AS DATE)"

EXCHANGE_DAY_INDICATORS = f"""
    WITH loaded AS MATERIALIZED {upsert_prices_sql(DEDUPLICATED_BARS)},
    touched AS (SELECT DISTINCT symbol, {SESSION_DATE} AS session_date, {LOAD_CLOCK} AS loaded_at FROM {DEDUPLICATED_BARS}),
    earlier AS (SELECT * EXCLUDE (value), {READ_CLOCK} AS filled_at FROM {standard_indicators_sql("prices", date=SESSION_DATE)})
    SELECT symbol, ts, indicator_type, period, value, session_date,
           coalesce(filled_at, {LOAD_CLOCK}) AS created_at, coalesce(loaded_at, {READ_CLOCK}) AS updated_at
    FROM (SELECT *, {SESSION_DATE} AS session_date FROM {standard_indicators_sql("loaded", date=SESSION_DATE)})
    LEFT JOIN earlier USING (symbol, ts, indicator_type, period) LEFT JOIN touched USING (symbol, session_date)
"""
