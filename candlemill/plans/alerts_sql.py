"""Reference SQL for the queries in `alerts`. Every rule is evaluated at every minute."""

from candlemill.plans.loading_sql import FETCHED_BARS
from candlemill.plans.shared_sql import READ_CLOCK, standard_indicators_sql

_CONDITION_HOLDS = """coalesce(
    NOT isnan(threshold) AND (op = 'gt' AND value::DOUBLE > threshold OR op = 'lt' AND value::DOUBLE < threshold), false
)"""
_STATE_EXPR = f"CASE WHEN value IS NULL THEN 'no_data' WHEN {_CONDITION_HOLDS} THEN 'firing' ELSE 'normal' END AS state"

_RULE_CLOSES = """(
    SELECT rule_id, lookback_s, ts, c AS value FROM alert_rules JOIN prices USING (symbol) WHERE indicator_type IS NULL
)"""
_RULE_VALUES = """(
    SELECT rule_id, lookback_s, ts, value FROM alert_rules JOIN indicators USING (symbol, indicator_type, period)
)"""


def _evaluations_sql(points_sql: str) -> str:
    """Build a subquery that evaluates each rule at every minute for which it has data."""
    return f"""(
        SELECT *, to_timestamp(minute * 60) AS evaluated_at, {_CONDITION_HOLDS} AS holds
        FROM (SELECT rule_id, minute, arg_max(value, ts) AS value
              FROM (SELECT *, (epoch_us(ts) + 59999999) // 60000000 AS first_minute,
                           (epoch_us(ts) + lookback_s::BIGINT * 1000000) // 60000000 AS last_minute,
                           unnest(generate_series(first_minute, last_minute)) AS minute
                    FROM {points_sql})
              GROUP BY ALL)
        JOIN alert_rules USING (rule_id)
    )"""


def _transitions_sql(points_sql: str, evaluation_filter: str = "true") -> str:
    return f"""(
        SELECT *, if(holds, 'firing', 'resolved') AS status FROM {_evaluations_sql(points_sql)}
        WHERE NOT is_paused AND {evaluation_filter}
        QUALIFY holds != lag(holds, 1, false) OVER (PARTITION BY rule_id ORDER BY minute)
    )"""


def timeline_sql(start: str, end: str) -> str:
    """Build SQL for each active price rule's per-minute state from `start` (must be minute-aligned) to `end`."""
    return f"""
        SELECT rule_id, evaluated_at, {_STATE_EXPR}, value
        FROM (SELECT *, unnest(generate_series({start}, {end}, INTERVAL 1 MINUTE)) AS evaluated_at
              FROM alert_rules WHERE NOT is_paused AND indicator_type IS NULL)
        LEFT JOIN (SELECT rule_id, evaluated_at, value FROM {_evaluations_sql(_RULE_CLOSES)}) USING (rule_id, evaluated_at)
    """


PRICE_TRANSITIONS = _transitions_sql(_RULE_CLOSES)
_CHECKED_TRANSITIONS = _transitions_sql(
    f"(FROM {_RULE_CLOSES} UNION ALL FROM {_RULE_VALUES})",
    f"evaluated_at BETWEEN {READ_CLOCK} - INTERVAL 1 MINUTE AND {READ_CLOCK}",
)
_MESSAGE_COLUMNS = """
    printf('%s (%s)', title, status) AS subject,
    printf('[%s] %s — state: %s', symbol, if(summary != '', summary, title), status) AS message
"""

THRESHOLD_ALERTS = f"""
    SELECT rule_id, symbol, {_STATE_EXPR}, value, value_ts
    FROM alert_rules
    LEFT JOIN (SELECT rule_id, arg_max(value, ts)::DOUBLE AS value, max(ts) AS value_ts
               FROM (FROM {_RULE_CLOSES} UNION ALL FROM {_RULE_VALUES})
               WHERE ts BETWEEN {READ_CLOCK} - to_seconds(lookback_s) AND {READ_CLOCK} GROUP BY rule_id) USING (rule_id)
    WHERE NOT is_paused
"""

ALERT_TIMELINE = timeline_sql(f"{READ_CLOCK} - INTERVAL 24 HOUR", READ_CLOCK)

ALERT_NOTIFICATIONS = f"SELECT rule_id, evaluated_at, symbol, status, value, {_MESSAGE_COLUMNS} FROM {PRICE_TRANSITIONS}"

CHECK_RULES = f"""
    SELECT rule_id, evaluated_at, symbol, status, value::DOUBLE AS value, {_MESSAGE_COLUMNS} FROM {_CHECKED_TRANSITIONS}
"""

INDICATOR_ALERTS = f"""
    SELECT rule_id, evaluated_at, symbol, indicator_type, period, status, value FROM {_transitions_sql(_RULE_VALUES)}
"""

SUSTAINED_ALERTS = f"""
    SELECT rule_id, min(evaluated_at) AS pending_from, min(evaluated_at) + INTERVAL 5 MINUTE AS fired_at,
           max(evaluated_at) AS held_until, if(op = 'gt', max(value), min(value)) AS extreme_close
    FROM (SELECT *, minute - row_number() OVER (PARTITION BY rule_id ORDER BY minute) AS island
          FROM {_evaluations_sql(_RULE_CLOSES)} WHERE holds AND NOT is_paused)
    GROUP BY rule_id, op, island HAVING count(*) >= 6
"""

ALERT_RULE_STATISTICS = f"""
    WITH history AS (
        SELECT unnest(generate_series((epoch_us(min(ts)) + 59999999) // 60000000, epoch_us(max(ts)) // 60000000))
               AS minute
        FROM prices
    ), seen AS (
        SELECT rule_id, holds, lag(holds, 1, false) OVER (PARTITION BY rule_id ORDER BY minute) AS held
        FROM {_evaluations_sql(_RULE_CLOSES)} JOIN history USING (minute)
    )
    SELECT rule_id, count(*) FILTER (holds) AS firing_minutes, count(*) FILTER (NOT holds) AS normal_minutes,
           (SELECT count(*) FROM history) - count(holds) AS no_data_minutes,
           count(*) FILTER (holds AND NOT held) AS times_fired
    FROM alert_rules LEFT JOIN seen USING (rule_id) WHERE indicator_type IS NULL GROUP BY rule_id
"""

CHECK_RULES_WITH_CHANGES = f"""
    WITH versions AS (
        SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY rule_id ORDER BY changed_at, change_id) AS ended_at
        FROM (SELECT *, TIMESTAMPTZ '-infinity' AS changed_at FROM alert_rules UNION ALL BY NAME FROM rule_changes)
    ), points AS (
        SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY symbol, kind, span ORDER BY ts) AS next_ts
        FROM (SELECT symbol, NULL AS kind, NULL AS span, ts, c::DOUBLE AS value FROM prices
              UNION ALL SELECT symbol, indicator_type, period, ts, value::DOUBLE FROM indicators)
    ), minutes AS (
        SELECT *, to_timestamp(60 * unnest(generate_series(
            (epoch_us(greatest(ts, changed_at)) + 59999999) // 60000000,
            epoch_us(least(ts + to_seconds(lookback_s), next_ts, ended_at)) // 60000000))) AS evaluated_at
        FROM versions JOIN points USING (symbol)
        WHERE NOT is_paused AND kind IS NOT DISTINCT FROM indicator_type AND (kind IS NULL OR span = period)
    )
    SELECT rule_id, evaluated_at, change_id, symbol, if({_CONDITION_HOLDS}, 'firing', 'resolved') AS status, value, {_MESSAGE_COLUMNS}
    FROM minutes WHERE evaluated_at < least(next_ts, ended_at)
    QUALIFY status != lag(status, 1, 'resolved') OVER (PARTITION BY rule_id ORDER BY evaluated_at)
"""

LOAD_AND_ALERT = f"""
    WITH fetched AS (
        SELECT fetch_id, symbol, ts, c AS value FROM {FETCHED_BARS}
        UNION ALL BY NAME FROM {standard_indicators_sql(FETCHED_BARS, "fetch_id, symbol")}
    ), versions AS (
        SELECT symbol, indicator_type AS kind, period AS span, ts, value::DOUBLE AS value, fetch_id, known_at
        FROM (FROM fetched JOIN (SELECT fetch_id, max(fetched_at) AS known_at FROM raw_bars GROUP BY 1) USING (fetch_id)
              UNION ALL BY NAME SELECT symbol, ts, c AS value FROM prices UNION ALL BY NAME FROM indicators)
    ), evaluations AS (
        FROM (SELECT *, to_timestamp(60 * unnest(generate_series(
                  (epoch_us(greatest(ts, known_at, {READ_CLOCK})) + 59999999) // 60000000,
                  epoch_us(ts + to_seconds(lookback_s)) // 60000000))) AS evaluated_at
              FROM alert_rules JOIN versions USING (symbol)
              WHERE NOT is_paused AND kind IS NOT DISTINCT FROM indicator_type AND (kind IS NULL OR span = period))
        QUALIFY row_number() OVER (PARTITION BY rule_id, evaluated_at
                                   ORDER BY ts DESC, known_at DESC NULLS LAST, fetch_id DESC) = 1
    )
    SELECT rule_id, evaluated_at, symbol, if({_CONDITION_HOLDS}, 'firing', 'resolved') AS status, value, ts AS value_ts,
           fetch_id, {_MESSAGE_COLUMNS}
    FROM evaluations QUALIFY status != lag(status, 1, 'resolved') OVER (PARTITION BY rule_id ORDER BY evaluated_at)
"""
