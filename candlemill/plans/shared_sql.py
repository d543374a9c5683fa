"""Shared DuckDB SQL fragments for the reference queries."""

UTC_DATE = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"
LOAD_CLOCK = "TIMESTAMPTZ '2024-03-16 00:00:00+00'"
READ_CLOCK = "TIMESTAMPTZ '2024-03-13 14:30:00+00'"

OHLCV_AGGREGATES = "arg_min(o, ts) AS o, max(h) AS h, min(l) AS l, arg_max(c, ts) AS c, CAST(sum(v) AS BIGINT) AS v"
QUOTE_COLUMNS = "ts AS timestamp, o::DOUBLE AS open, h::DOUBLE AS high, l::DOUBLE AS low, c::DOUBLE AS close, v AS volume"

DATED_BARS = f"(SELECT *, {UTC_DATE} AS date FROM prices)"
DATED_INDICATORS = f"(SELECT *, {UTC_DATE} AS date FROM indicators)"
IS_WATCHED = "symbol IN (SELECT upper(symbol) FROM watchlist)"
IS_STANDARD_SERIES = "(indicator_type = 'ema' AND period IN (9, 21, 50) OR indicator_type = 'rsi' AND period = 14)"


def bucket(seconds: int | str, ts: str = "ts") -> str:
    """Build SQL that floors `ts` to the start of its time bucket of width `seconds`."""
    return f"to_timestamp(floor(epoch_us({ts}) / 1000000 / {seconds}) * {seconds})"


def latest_per_key_sql(relation: str, key: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


VALIDATED_VENDOR_ROWS = r"""(
    SELECT *,
           CASE WHEN symbol IS NULL THEN 'missing_symbol'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN len([x FOR x IN quoted IF x IS NULL OR isnan(x)]) > 0 THEN 'missing_price'
                WHEN len([x FOR x IN quoted IF abs(x * 100) >= 9999999999.5]) > 0 THEN 'price_overflow'
                WHEN volume IS NULL THEN 'missing_volume' END AS reason
    FROM (SELECT *, [open, high, low, close] AS quoted,
                 CASE WHEN regexp_full_match(bar_time,
                                             '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]\d\d:[0-5]\d)?')
                      THEN try_cast(left(bar_time || '+00:00', 25) AS TIMESTAMPTZ) END AS ts
          FROM raw_bars)
)"""

VALID_BARS = f"""(
    SELECT row_id, fetch_id, fetched_at, upper(symbol) AS symbol, ts,
           rounded[1] AS o, rounded[2] AS h, rounded[3] AS l, rounded[4] AS c, volume AS v
    FROM (SELECT *, [CAST(round_even(x * 100, 0)::BIGINT * 0.01 AS DECIMAL(10,2)) FOR x IN quoted] AS rounded
          FROM {VALIDATED_VENDOR_ROWS} WHERE reason IS NULL)
)"""

DEDUPLICATED_BARS = latest_per_key_sql(VALID_BARS, "symbol, ts", "row_id DESC")

VALID_UPDATES = """(
    SELECT * FROM (SELECT * REPLACE (try_cast(value::VARCHAR AS DECIMAL(10,4)) AS value) FROM indicator_updates)
    WHERE COLUMNS(*) IS NOT NULL
)"""


def upsert_sql(
    target: str, batch: str, key: str, value_columns: str, write_ts: str = LOAD_CLOCK
) -> str:
    """Build SQL for `target` after upserting `batch` at `write_ts`. The batch must have one row per key."""
    batch_columns = ", ".join(f"batch.{name}" for name in value_columns.split(", "))
    return f"""(
        WITH batch AS MATERIALIZED {batch}
        SELECT {key}, {value_columns}, created_at, updated_at FROM {target} ANTI JOIN batch USING ({key})
        UNION ALL
        SELECT {key}, {batch_columns}, created_at, {write_ts} FROM batch JOIN {target} USING ({key})
        UNION ALL
        SELECT {key}, {value_columns}, {write_ts}, {write_ts} FROM batch ANTI JOIN {target} USING ({key})
    )"""


def upsert_prices_sql(batch: str) -> str:
    return upsert_sql("prices", batch, "symbol, ts", "o, h, l, c, v")


def upsert_indicators_sql(batch: str) -> str:
    return upsert_sql(
        "indicators", batch, "symbol, ts, indicator_type, period", "value"
    )


def weighted_mean_sql(values: str, period: int | str) -> str:
    """Build SQL for a list's weighted mean, with weight ((period-1)/(period+1))^k at offset k from the end."""
    weights = f"[pow(({period} - 1) / ({period} + 1), len({values}) - k) FOR k IN generate_series(1, len({values}))]"
    return f"(list_dot_product({values}, {weights}) / list_sum({weights}))"


def standard_indicators_sql(
    bars: str, group_by: str = "symbol", date: str = UTC_DATE
) -> str:
    """Build SQL for EMA 9, 21, 50 and RSI 14 in storage format, partitioning `bars` by `group_by` and `date`."""
    return f"""(
        WITH steps AS MATERIALIZED (
            SELECT {group_by}, date, ts, row_number() OVER day AS place,
                   count(*) OVER (PARTITION BY {group_by}, date) AS bars,
                   list(c::DOUBLE) OVER day AS closes, coalesce((c - lag(c) OVER day) * 100, 0)::HUGEINT AS delta
            FROM (SELECT *, {date} AS date FROM {bars})
            WINDOW day AS (PARTITION BY {group_by}, date ORDER BY ts)
        ), sums AS (
            SELECT {group_by}, ts, place, sum(greatest(delta, 0)) OVER recent AS gains,
                   sum(abs(delta)) OVER recent AS moves
            FROM steps WHERE bars >= 20
            WINDOW recent AS (PARTITION BY {group_by}, date ORDER BY ts ROWS 13 PRECEDING)
        )
        SELECT * FROM (
            SELECT {group_by}, ts, 'ema' AS indicator_type,
                   try_cast({weighted_mean_sql("closes", "period")} AS DECIMAL(10,4)) AS value, period
            FROM (SELECT *, unnest([9, 21, 50]) AS period FROM steps) WHERE bars >= greatest(period, 20)
            UNION ALL
            SELECT {group_by}, ts, 'rsi',
                   CAST(((2000000 * gains + moves) // (2 * moves))::INT * 0.0001 AS DECIMAL(10,4)), 14
            FROM sums WHERE place >= 14 AND moves > 0
        ) WHERE value IS NOT NULL
    )"""


DAILY_RETURNS = f"""(
    SELECT *, ((day_close - previous_close) * 100)::BIGINT / (previous_close * 100)::BIGINT AS day_return
    FROM (SELECT symbol, date, arg_max(c, ts) AS day_close,
                 lag(arg_max(c, ts)) OVER (PARTITION BY symbol ORDER BY date) AS previous_close
          FROM {DATED_BARS} WHERE c > 0 GROUP BY symbol, date)
    WHERE previous_close IS NOT NULL
)"""
