"""Reference SQL for the queries in `life_cycle`, recomputing each stage from the full tables."""

from candlemill.plans.alerts_sql import PRICE_TRANSITIONS
from candlemill.plans.loading_sql import WATCHED_BARS
from candlemill.plans.serving_sql import MARKET_SUMMARY
from candlemill.plans.shared_sql import (
    VALIDATED_VENDOR_ROWS,
    DEDUPLICATED_BARS,
    UTC_DATE,
    VALID_UPDATES,
    standard_indicators_sql,
    latest_per_key_sql,
    upsert_sql,
    upsert_indicators_sql,
    upsert_prices_sql,
)

_INDICATOR_KEY = "symbol, ts, indicator_type, period"
_WITHIN_RETENTION = "ts >= TIMESTAMPTZ '2024-02-15 02:00:00+00'"
_LATEST_UPDATES = latest_per_key_sql(VALID_UPDATES, _INDICATOR_KEY, "update_id DESC")
_LOADED_CTES = f"""
    loaded_prices AS MATERIALIZED {upsert_prices_sql(WATCHED_BARS)},
    loaded_indicators AS MATERIALIZED {upsert_indicators_sql(standard_indicators_sql(WATCHED_BARS))}
"""
_REVISION_CLOCK = "TIMESTAMPTZ '2024-03-16 01:00:00+00'"
_REVISED_INDICATORS = upsert_sql(
    "loaded_indicators", _LATEST_UPDATES, _INDICATOR_KEY, "value", _REVISION_CLOCK
)

MAINTAIN_LATEST_VALUES = f"""
    WITH {_LOADED_CTES}, revised AS MATERIALIZED {_REVISED_INDICATORS}, staged AS (
        SELECT unnest(['loaded', 'revised', 'cleaned']) AS stage, 'prices' AS table_name, symbol, ts,
               'close' AS indicator_type, 0 AS period, c::DECIMAL(12,4) AS value, created_at, updated_at
        FROM loaded_prices
        UNION ALL SELECT 'loaded', 'indicators', * FROM loaded_indicators
        UNION ALL SELECT unnest(['revised', 'cleaned']), 'indicators', * FROM revised
    )
    SELECT stage, table_name, symbol, indicator_type, period, ts, value, created_at, updated_at
    FROM staged WHERE stage != 'cleaned' OR {_WITHIN_RETENTION}
    QUALIFY ts = max(ts) OVER (PARTITION BY stage, table_name, symbol, indicator_type, period)
"""


def _overview_sql(stage: str, bars: str, indicators: str, daily_aggregates: str) -> str:
    return f"""(
        SELECT '{stage}' AS stage, symbol, price_rows, coalesce(indicator_rows, 0) AS indicator_rows,
               coalesce(series, 0) AS series, coalesce(daily_rows, 0) AS daily_rows, last_updated AS ts,
               latest_price AS c, indicator_ts, price_change, price_change_percent
        FROM (WITH prices AS (FROM {bars}) {MARKET_SUMMARY})
        JOIN (SELECT symbol, count(*) AS price_rows FROM {bars} GROUP BY ALL) USING (symbol)
        LEFT JOIN (SELECT symbol, count(*) AS daily_rows FROM {daily_aggregates} GROUP BY ALL) USING (symbol)
        LEFT JOIN (SELECT symbol, count(*) AS indicator_rows, count(DISTINCT (indicator_type, period)) AS series,
                          max(ts) AS indicator_ts FROM {indicators} GROUP BY ALL) USING (symbol)
    )"""


LIVE_SQL_VIEWS = f"""
    WITH {_LOADED_CTES}, given AS (FROM prices), kept AS (FROM loaded_prices WHERE {_WITHIN_RETENTION})
    {_overview_sql("initial", "given", "indicators", "given")}
    UNION ALL {_overview_sql("loaded", "loaded_prices", "loaded_indicators", "given")}
    UNION ALL {_overview_sql("cleaned", "kept", f"(FROM loaded_indicators WHERE {_WITHIN_RETENTION})", "kept")}
"""


def _summary_with_series_sql(stage: str, bars: str, indicators: str) -> str:
    return f"""(
        SELECT '{stage}' AS stage, summary.*, coalesce(series, 0) AS series
        FROM (WITH prices AS (FROM {bars}) {MARKET_SUMMARY}) summary
        LEFT JOIN (SELECT symbol, count(DISTINCT (indicator_type, period)) AS series FROM {indicators} GROUP BY ALL)
            USING (symbol)
    )"""


SHARED_SQL_CATALOG = f"""
    WITH given AS (FROM prices),
    fed AS MATERIALIZED {upsert_prices_sql(latest_per_key_sql("bar_feed", "symbol, ts", "batch_no DESC, delivery_id DESC"))},
    loaded AS MATERIALIZED {upsert_sql("fed", DEDUPLICATED_BARS, "symbol, ts", "o, h, l, c, v")},
    updated AS MATERIALIZED {upsert_indicators_sql(_LATEST_UPDATES)}
    {_summary_with_series_sql("initial", "given", "indicators")}
    UNION ALL {_summary_with_series_sql("revised", "fed", "indicators")}
    UNION ALL {_summary_with_series_sql("loaded", "loaded", "updated")}
    UNION ALL {_summary_with_series_sql("cleaned", f"(FROM loaded WHERE {_WITHIN_RETENTION})", f"(FROM updated WHERE {_WITHIN_RETENTION})")}
"""

# Covers every `compact_store` column except the file counts, which depend on the physical layout.
COMPACTED_DAY_TOTALS = f"""
    SELECT table_name, {UTC_DATE} AS date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
           sum(value)::DECIMAL(28,4) AS value_sum, max(updated_at) AS last_updated
    FROM (SELECT 'prices' AS table_name, symbol, ts, c AS value, updated_at FROM {upsert_prices_sql(DEDUPLICATED_BARS)}
          UNION ALL SELECT 'indicators', symbol, ts, value, updated_at FROM indicators)
    WHERE {_WITHIN_RETENTION} GROUP BY ALL
"""


def _differences_sql(table: str, live_sql: str, key_cols: str, value_cols: str) -> str:
    projection = f"{key_cols}, [{value_cols}]::VARCHAR AS held, [created_at, updated_at]::VARCHAR AS stamps"
    return f"""
        SELECT '{table}' AS table_name, symbol, {UTC_DATE} AS date,
               count(*) FILTER (live.held IS NULL) AS only_backup, count(*) FILTER (saved.held IS NULL) AS only_live,
               count(*) FILTER (saved.held != live.held) AS changed,
               count(*) FILTER (saved.held = live.held AND saved.stamps != live.stamps) AS restamped,
               count(*) FILTER (saved.held = live.held AND saved.stamps = live.stamps) AS identical
        FROM (SELECT {projection} FROM {table}) saved FULL JOIN (SELECT {projection} FROM {live_sql} WHERE {_WITHIN_RETENTION}) live USING ({key_cols})
        GROUP BY ALL
    """


BACKUP_AND_RESTORE = f"""
    {_differences_sql("prices", upsert_prices_sql(DEDUPLICATED_BARS), "symbol, ts", "o, h, l, c, v")}
    UNION ALL {_differences_sql("indicators", upsert_indicators_sql(_LATEST_UPDATES), _INDICATOR_KEY, "value")}
"""

TRIM_SIDE_TABLES = f"""
    SELECT table_name, item, count(*) FILTER (dated < first_day) AS rows_deleted,
           count(*) FILTER (dated >= first_day) AS rows_kept, min(dated) FILTER (dated >= first_day) AS oldest_kept,
           arg_max(status, dated) AS status
    FROM (SELECT 'quarantine' AS table_name, reason AS item, fetched_at AS dated, NULL::VARCHAR AS status,
                 TIMESTAMPTZ '2024-03-15 00:00:00+00' AS first_day
          FROM {VALIDATED_VENDOR_ROWS} WHERE reason IS NOT NULL
          UNION ALL
          SELECT unnest(['notifications', 'transitions']), rule_id, evaluated_at, status,
                 TIMESTAMPTZ '2024-02-15 00:00:00+00'
          FROM {PRICE_TRANSITIONS})
    GROUP BY table_name, item
"""
