"""Threshold alerts over any time series with `ts` and `value` columns.

A rule is evaluated at every UTC minute boundary against its series' latest point that is at most
`lookback_s` seconds old. Its condition holds if that value is strictly above ('gt') or below ('lt')
its threshold. Without such a point the minute has no data.

To avoid evaluating every rule against every bar, each series is reduced once to the points that
evaluations use, and rules are joined only where the series crosses their threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from candlemill.functions.numbers import double
from candlemill.functions.sql import CUMULATIVE_FRAME, exprs, over
from candlemill.functions.times import (
    MINUTE,
    bucket_number,
    timestamp_literal,
    next_boundary_number,
    shift,
)
from candlemill.operators.filters import filter_since_earliest, filter_time_range
from candlemill.operators.history import (
    build_validity_intervals,
    with_date,
    with_lag_lead,
)
from candlemill.operators.joins import join_totals, lookup_join, range_join, salted_join
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import SERIES_KEY
from candlemill.session import spread

PRICE_SERIES_KEY = ("symbol",)
CONDITION_COLUMNS = ("op", "threshold")

# The standard rule: the last close of the past ten minutes is above 260.
STANDARD_LOOKBACK_S = 600
STANDARD_THRESHOLD = 260.0

_TIMELINE_SLOT_S = 15 * MINUTE


def condition_holds(value: str) -> str:
    """Return a SQL predicate testing the row's rule on `value`. False for null, an unknown `op` or a NaN threshold."""
    as_double = f"CAST({value} AS DOUBLE)"
    comparison = f"CASE op WHEN 'gt' THEN {as_double} > threshold WHEN 'lt' THEN {as_double} < threshold END"
    return f"coalesce(NOT isnan(threshold) AND {comparison}, false)"


def lookback_start(evaluated_at: str, seconds: str = "lookback_s") -> str:
    """Return SQL for the inclusive start of the rule's lookback window."""
    return shift(evaluated_at, f"-CAST({seconds} AS BIGINT)")


STATUS_EXPR = f"IF({condition_holds('value')}, 'firing', 'resolved') AS status"
_STATE_EXPR = f"CASE WHEN value IS NULL THEN 'no_data' WHEN {condition_holds('value')} THEN 'firing' ELSE 'normal' END AS state"


def filter_active_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that are not paused."""
    return rules.filter("NOT is_paused")


def filter_price_rules(rules: DataFrame) -> DataFrame:
    """Return the rules on close prices. All other rules apply to the indicator series they name."""
    return rules.filter("indicator_type IS NULL")


def closes(bars: DataFrame) -> DataFrame:
    """Convert bars to the close price series used by price rules."""
    return bars.selectExpr("symbol", "ts", "c AS value")


def evaluate_current_states(
    rules: DataFrame, points: DataFrame, keys: Sequence[str], clock: datetime
) -> DataFrame:
    """Return each rule's `state` as of `clock`, with the point it was evaluated on."""
    cutoff = lookback_start(timestamp_literal(clock))
    recent_points = filter_since_earliest(
        filter_time_range(points, end=clock), rules, cutoff
    )
    latest_points = latest_per_key(
        recent_points.select(*keys, "ts", "value"), keys, "ts"
    )
    rule_values = join_totals(rules, latest_points, keys, "left").selectExpr(
        *rules.columns,
        f"IF(ts >= {cutoff}, CAST(value AS DOUBLE), NULL) AS value",
        f"IF(ts >= {cutoff}, ts, NULL) AS value_ts",
    )
    return rule_values.selectExpr("rule_id", "symbol", _STATE_EXPR, "value", "value_ts")


def threshold_alerts(
    rules: DataFrame, bars: DataFrame, indicators: DataFrame, clock: datetime
) -> DataFrame:
    """Return the state of every active price or indicator rule as of `clock`."""
    price_states = evaluate_current_states(
        filter_price_rules(filter_active_rules(rules)),
        bars.withColumnRenamed("c", "value"),
        PRICE_SERIES_KEY,
        clock,
    )
    indicator_states = evaluate_current_states(
        filter_active_rules(rules).filter("indicator_type IS NOT NULL"),
        indicators,
        SERIES_KEY,
        clock,
    )
    return price_states.unionByName(indicator_states)


def build_alert_timeline(
    rules: DataFrame, bars: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the state of every active price rule at every minute boundary from `start` to `end`.

    Validity intervals of closes are computed once per symbol and joined to rules by time slot, with
    salting for symbols that have many rules. They are exploded into minutes only after the last shuffle.
    """
    rules = filter_price_rules(filter_active_rules(rules))
    first_slot, last_slot = (
        bucket_number(timestamp_literal(ts), _TIMELINE_SLOT_S) for ts in (start, end)
    )
    slot_starts = f"transform(sequence({first_slot}, {last_slot}), number -> timestamp_seconds(number * {_TIMELINE_SLOT_S}))"
    slots = spread(rules.select("symbol").distinct(), PRICE_SERIES_KEY).selectExpr(
        "symbol", f"explode({slot_starts}) AS slot"
    )
    recent_bars = filter_since_earliest(
        filter_time_range(bars, end=end),
        rules,
        lookback_start(timestamp_literal(start)),
    )
    intervals = build_validity_intervals(
        slots, closes(recent_bars), PRICE_SERIES_KEY, _TIMELINE_SLOT_S
    ).selectExpr(
        "*",
        f"{next_boundary_number(f'greatest(since, {timestamp_literal(start)})', MINUTE)} AS first_minute",
        f"least({next_boundary_number('until', MINUTE)} - 1, {bucket_number(timestamp_literal(end), MINUTE)}) AS last_minute",
    )
    rule_intervals = salted_join(
        rules.selectExpr("*", f"explode({slot_starts}) AS slot"),
        intervals.filter("first_minute <= last_minute"),
        ["symbol", "slot"],
        "rule_id",
    )
    evaluations = rule_intervals.selectExpr(
        "*", "explode(sequence(first_minute, last_minute)) AS minute"
    ).selectExpr(
        "*",
        f"timestamp_seconds(minute * {MINUTE}) AS evaluated_at",
        f"IF(point_ts >= {lookback_start('evaluated_at')}, point_value, NULL) AS value",
    )
    return evaluations.selectExpr("rule_id", "evaluated_at", _STATE_EXPR, "value")


def evaluate_intervals(intervals: DataFrame) -> DataFrame:
    """Evaluate rules already joined to the point (`ts`, `value`) in effect from `first_minute` to `last_minute`.

    Each row yields up to two intervals, `first_at` to `last_at`: one within the lookback, and one after it with no data.
    """
    last_seen_expr = f"coalesce({bucket_number(shift('ts', 'lookback_s'), MINUTE)}, first_minute - 1) AS last_seen"
    data_range = "first_minute, least(last_seen, last_minute)"
    no_data_range = "greatest(last_seen + 1, first_minute), last_minute"
    split_intervals = intervals.selectExpr("*", last_seen_expr).selectExpr(
        "rule_id",
        *CONDITION_COLUMNS,
        f"stack(2, {data_range}, value, {no_data_range}, NULL) AS (first, last, value)",
    )
    bound_exprs = (
        f"timestamp_seconds({bound} * {MINUTE}) AS {bound}_at"
        for bound in ("first", "last")
    )
    return split_intervals.filter("first <= last").selectExpr(
        "rule_id", *bound_exprs, _STATE_EXPR, "value"
    )


def merge_state_intervals(intervals: DataFrame, partition_column: str) -> DataFrame:
    """Merge contiguous `evaluate_intervals` output into runs of the same state, per rule and `partition_column`."""
    keys = ["rule_id", partition_column]
    minutes = f"((unix_seconds(last_at) - unix_seconds(first_at)) div {MINUTE} + 1)"
    run_start_expr = (
        f"IF(state <=> lag(state) {over(keys, 'first_at')}, NULL, first_at) AS opens"
    )
    runs = intervals.selectExpr("*", run_start_expr).selectExpr(
        "*", f"max(opens) {over(keys, 'first_at', CUMULATIVE_FRAME)} AS run"
    )
    totals = runs.groupBy(*keys, "run", "state").agg(
        *exprs(
            "max(last_at) AS last_at",
            f"sum({minutes}) AS minutes",
            f"CAST(sum(value * {minutes}) AS DECIMAL(20,2)) AS value_sum",
            "max_by(value, last_at) AS last_value",
        )
    )
    return totals.selectExpr(
        "rule_id",
        "run AS first_at",
        "last_at",
        "state",
        partition_column,
        *totals.columns[-3:],
    )


def distinct_conditions(rules: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Deduplicate conditions per series, so that a threshold shared by many rules is evaluated once."""
    return rules.select(*series_keys, *CONDITION_COLUMNS).distinct()


def join_results_to_rules(
    rules: DataFrame, results: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Join the `results` for each of the `distinct_conditions` back to all rules that share it."""
    # Use a string join key, because joining on a double costs an extra shuffle. Adding 0 normalizes -0 to 0.
    join_key = "concat(op, ' ', threshold + 0D) AS condition"
    keyed_results = results.selectExpr(
        f"* EXCEPT ({', '.join(CONDITION_COLUMNS)})", join_key
    )
    return salted_join(
        rules.selectExpr("*", join_key),
        keyed_results,
        [*series_keys, "condition"],
        "rule_id",
    ).drop("condition")


def with_capped_lookback(rules: DataFrame) -> DataFrame:
    """Add `reach`, the lookback capped at one minute.

    A longer lookback only re-evaluates the same points, so rules with equal `reach` share their points.
    """
    return rules.withColumn("reach", expr(f"least(lookback_s, {MINUTE})"))


def points_in_lookback(
    rules: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the points within the lookback of their next evaluation, for each series and `reach` in use.

    `evaluated_at` is the first minute boundary at or after a point, and `date` is that boundary's date.
    """
    lookbacks = with_capped_lookback(rules).select(*keys, "reach").distinct()
    evaluated_at_expr = f"timestamp_seconds({next_boundary_number('ts', MINUTE)} * {MINUTE}) AS evaluated_at"
    matched_points = lookup_join(points, lookbacks, keys).selectExpr(
        "*", evaluated_at_expr
    )
    return with_date(
        matched_points.filter(f"ts >= {lookback_start('evaluated_at', 'reach')}"),
        "evaluated_at",
    )


def build_evaluation_steps(
    eligible_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the latest of `points_in_lookback` per evaluation, adding the previous point and next evaluation time."""
    return with_lag_lead(
        eligible_points,
        [*keys, "reach"],
        ["ts", "value"],
        ["evaluated_at"],
        last_per="evaluated_at",
    )


def find_threshold_crossings(
    rules: DataFrame, steps: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Join each step to the conditions that hold for exactly one of its `previous_value` and `value`."""
    changed_steps = steps.filter("NOT previous_value <=> value")
    candidates = range_join(
        changed_steps,
        distinct_conditions(rules, series_keys),
        series_keys,
        ("previous_value", "value"),
        "threshold",
    )
    return candidates.filter(
        f"{condition_holds('previous_value')} != {condition_holds('value')}"
    )


def find_status_changes(
    rules: DataFrame, eligible_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per rule and `status` change over `points_in_lookback`, with all of the rule's columns."""
    return status_changes_from_steps(
        rules, build_evaluation_steps(eligible_points, keys), keys
    )


def status_changes_from_steps(
    rules: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `find_status_changes`, for steps that already have the `previous_value` of their series and `reach`."""
    rules = with_capped_lookback(rules)
    series_keys = [*keys, "reach"]
    changes = find_threshold_crossings(rules, steps, series_keys).selectExpr(
        *series_keys, *CONDITION_COLUMNS, "evaluated_at", STATUS_EXPR, "value"
    )
    return join_results_to_rules(rules, changes, series_keys)


def transitions(
    rules: DataFrame, points: DataFrame, keys: Sequence[str] = PRICE_SERIES_KEY
) -> DataFrame:
    """Find every minute at which a rule's condition becomes true ('firing') or false ('resolved').

    Conditions are initially false, and a minute without data leaves the status unchanged.
    """
    return find_status_changes(
        rules, points_in_lookback(rules, points, keys), keys
    ).drop("reach")


def find_price_transitions(rules: DataFrame, bars: DataFrame) -> DataFrame:
    """Find all firing and resolved transitions of active price rules."""
    return transitions(filter_price_rules(filter_active_rules(rules)), closes(bars))


def indicator_transitions(rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find all firing and resolved transitions of active rules on stored indicators."""
    return transitions(
        filter_active_rules(rules),
        indicators.select(*SERIES_KEY, "ts", "value"),
        SERIES_KEY,
    )


def format_alert_messages(
    changes: DataFrame, receiver: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a subject and message for each transition, falling back to the title if the summary is missing."""
    return changes.selectExpr(
        "rule_id",
        "evaluated_at",
        "symbol",
        "status",
        "value",
        "concat(title, ' (', status, ')') AS subject",
        "concat('[', symbol, '] ', coalesce(nullif(summary, ''), title), ' — state: ', status) AS message",
        *extra_columns,
    ).withColumn("receiver", lit(receiver))


def evaluate_sliding_windows(
    bars: DataFrame,
    threshold: float = STANDARD_THRESHOLD,
    lookback_s: int = STANDARD_LOOKBACK_S,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply one greater-than rule to every symbol, at each minute boundary whose lookback contains a bar.

    `extra_keys` lists columns to group by in addition to the symbol.
    """
    first_minute = next_boundary_number("ts", MINUTE)
    last_minute = bucket_number(shift("ts", lookback_s), MINUTE)
    exploded_bars = bars.filter(f"{first_minute} <= {last_minute}").selectExpr(
        *extra_keys,
        "symbol",
        "ts",
        "c",
        f"explode(sequence({first_minute}, {last_minute})) AS minute",
    )
    windows = exploded_bars.groupBy(*extra_keys, "symbol", "minute").agg(
        *exprs("count(*) AS bars", "max_by(c, ts) AS last_close")
    )
    return windows.selectExpr(
        *extra_keys,
        "symbol",
        f"timestamp_seconds(minute * {MINUTE}) AS evaluated_at",
        "bars",
        "last_close",
        window_state_expr(threshold),
    )


def window_state_expr(threshold: float) -> str:
    """Return SQL for the `state` of a greater-than rule applied to a window's `last_close`."""
    return f"IF(CAST(last_close AS DOUBLE) > {double(threshold)}, 'firing', 'normal') AS state"
