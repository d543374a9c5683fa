"""Price rule history: breaches that outlast a pending period, and per-rule statistics.

Both use validity intervals, the ranges of minutes in which a rule evaluates the same close, so their
cost does not grow with the lookback length. Minutes are numbered from the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, over
from candlemill.functions.times import (
    MINUTE,
    bucket_number,
    next_boundary_number,
    shift,
)
from candlemill.operators import alerts
from candlemill.operators.alerts import (
    CONDITION_COLUMNS,
    PRICE_SERIES_KEY,
    filter_active_rules,
    find_threshold_crossings,
    join_results_to_rules,
    condition_holds,
    filter_price_rules,
)
from candlemill.operators.history import with_running_aggregate
from candlemill.operators.joins import fan_out_join, lookup_join
from candlemill.session import checkpoint

_SERIES_KEY = (*PRICE_SERIES_KEY, "lookback_s")
_SHARED_SERIES_KEY = (*PRICE_SERIES_KEY, "reach")


def _first_minute(ts: str) -> str:
    return next_boundary_number(ts, MINUTE)


def _expiry_minute(ts: str) -> str:
    """Return SQL for the first minute at which a point falls outside the lookback window."""
    return f"({bucket_number(shift(ts, 'lookback_s'), MINUTE)} + 1)"


def _minute_to_timestamp(minute: str) -> str:
    return f"timestamp_seconds(({minute}) * {MINUTE})"


def _build_price_steps(rules: DataFrame, bars: DataFrame) -> DataFrame:
    eligible_points = alerts.points_in_lookback(
        rules, alerts.closes(bars), PRICE_SERIES_KEY
    )
    return alerts.build_evaluation_steps(eligible_points, PRICE_SERIES_KEY).selectExpr(
        *_SHARED_SERIES_KEY,
        "ts",
        "value",
        "previous_ts",
        "previous_value",
        f"{bucket_number('evaluated_at', MINUTE)} AS minute",
        f"{bucket_number('next_evaluated_at', MINUTE)} AS next_minute",
    )


def _build_validity_intervals(rules: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the validity interval [`minute`, `until`) of each step's close, for each lookback in use."""
    lookbacks = (
        alerts.with_capped_lookback(rules)
        .select(*_SHARED_SERIES_KEY, "lookback_s")
        .distinct()
    )
    intervals = lookup_join(steps, lookbacks, _SHARED_SERIES_KEY)
    return intervals.selectExpr(
        "*", f"least({_expiry_minute('ts')}, next_minute) AS until"
    )


def _breach_intervals(rules: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the intervals [`start`, `stop`) of consecutive minutes in which a condition holds.

    A data gap is modelled as a step to null, followed by a step from null when data resumes.
    `last_point` is the minute at which the breach's last close took effect.
    """
    is_contiguous = f"{_expiry_minute('previous_ts')} >= minute"
    steps = intervals.selectExpr(
        *_SERIES_KEY,
        "reach",
        f"""stack(2,
            minute, {_first_minute("previous_ts")}, IF({is_contiguous}, previous_value, NULL), value,
            until, minute, IF(until = next_minute, NULL, value), NULL
        ) AS (start, point_before, previous_value, value)""",
    )
    # A condition changes at most once per minute, which bounds the window partition even for busy symbols.
    window = over([*_SERIES_KEY, *CONDITION_COLUMNS], "start")
    changes = find_threshold_crossings(rules, steps, _SERIES_KEY).selectExpr(
        *_SERIES_KEY,
        *CONDITION_COLUMNS,
        "reach",
        "start",
        f"{condition_holds('value')} AS begins",
        f"lead(start) {window} AS stop",
        f"lead(point_before) {window} AS last_point",
    )
    return changes.filter("begins")


def sustained_breaches(
    rules: DataFrame, bars: DataFrame, pending_minutes: int = 5
) -> DataFrame:
    """Return the breaches of active price rules that still held `pending_minutes` after they began.

    A minute without data ends a breach. `extreme_close` is the close furthest beyond the threshold.
    """
    rules = filter_price_rules(filter_active_rules(rules))
    steps = checkpoint(_build_price_steps(rules, bars))
    breaches = _breach_intervals(rules, _build_validity_intervals(rules, steps)).filter(
        f"stop - start > {pending_minutes}"
    )

    # An hourly bucket holds at most 60 points, and only a breach's first and last buckets need to be scanned.
    hourly_buckets = steps.groupBy(
        *_SHARED_SERIES_KEY, *exprs("minute div 60 AS hour")
    ).agg(
        *exprs(
            "collect_list(struct(minute, value)) AS points",
            "array(min(value), max(value)) AS extremes",
        )
    )
    breach_hours = breaches.selectExpr(
        "*", "explode(sequence(start div 60, last_point div 60)) AS hour"
    )
    breach_closes = fan_out_join(
        breach_hours, hourly_buckets, [*_SHARED_SERIES_KEY, "hour"]
    ).selectExpr(
        "*",
        """IF(hour > start div 60 AND hour < last_point div 60, extremes,
              filter(points, point -> point.minute BETWEEN start AND last_point).value) AS closes""",
    )
    extremes = breach_closes.groupBy(
        *_SERIES_KEY, *CONDITION_COLUMNS, "start", "stop"
    ).agg(
        *exprs("max(array_max(closes)) AS highest", "min(array_min(closes)) AS lowest")
    )
    return join_results_to_rules(rules, extremes, _SERIES_KEY).selectExpr(
        "rule_id",
        f"{_minute_to_timestamp('start')} AS pending_from",
        f"{_minute_to_timestamp(f'start + {pending_minutes}')} AS fired_at",
        f"{_minute_to_timestamp('stop - 1')} AS held_until",
        "IF(op = 'gt', highest, lowest) AS extreme_close",
    )


def _price_level_stats(intervals: DataFrame) -> DataFrame:
    """Aggregate the minutes spent at each price `level` of a series, and its entries minus exits per direction.

    Summed over all levels above a threshold, `rises` cancel out except for those that crossed it;
    the same applies to `falls` below it. The first point counts as both a rise and a fall.
    """
    is_rise, is_fall = (
        f"CAST(coalesce(value {op} previous_value, true) AS INT)" for op in "><"
    )
    deltas = intervals.selectExpr(
        *_SERIES_KEY,
        f"""stack(2,
            value, least(until, history_end) - minute, {is_rise}, {is_fall},
            previous_value, 0L, -{is_rise}, -{is_fall}
        ) AS (price, minutes, rises, falls)""",
    )
    levels = deltas.filter("price IS NOT NULL").groupBy(
        *_SERIES_KEY, *exprs("CAST(price AS DOUBLE) AS level")
    )
    return levels.agg(
        *exprs("sum(minutes) AS minutes", "sum(rises) AS rises", "sum(falls) AS falls")
    )


def rule_statistics(rules: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each price rule's minutes per state and times fired over the full history, including paused rules.

    Thresholds are sorted together with their series' price levels and take their counts from running
    totals, so the cost scales with bars + rules rather than bars * rules.
    """
    start = bars.selectExpr(_first_minute("min(ts)")).scalar()
    end = bars.selectExpr(f"{bucket_number('max(ts)', MINUTE)} + 1").scalar()
    rules = filter_price_rules(rules)
    intervals = _build_validity_intervals(rules, _build_price_steps(rules, bars))
    levels = checkpoint(
        _price_level_stats(
            intervals.withColumn("history_end", end).filter("minute < history_end")
        )
    )

    # A level equal to a threshold must count as below it for 'gt', and as not below it for 'lt'.
    thresholds = alerts.distinct_conditions(rules, _SERIES_KEY).selectExpr(
        "*", "threshold AS level"
    )
    all_levels = levels.unionByName(thresholds, allowMissingColumns=True).selectExpr(
        "*",
        "CASE op WHEN 'lt' THEN -1 WHEN 'gt' THEN 1 ELSE 0 END AS tie",
        "floor(sign(level) * log1p(abs(level)) * 256) AS band",
    )
    sum_columns = {
        "minutes_below": "minutes",
        "rises_below": "rises",
        "falls_below": "falls",
    }
    running_totals = with_running_aggregate(
        all_levels, _SERIES_KEY, "sum", sum_columns, order=("level", "tie"), part="band"
    )

    def sum_beyond_threshold(gt_column: str, lt_column: str) -> str:
        case_expr = f"CASE op WHEN 'gt' THEN whole_{gt_column} - {gt_column} WHEN 'lt' THEN {lt_column} END"
        return f"IF(isnan(level), 0, coalesce({case_expr}, 0))"

    condition_stats = running_totals.filter("op IS NOT NULL").selectExpr(
        *_SERIES_KEY,
        *CONDITION_COLUMNS,
        "coalesce(whole_minutes_below, 0) AS data_minutes",
        f"{sum_beyond_threshold('minutes_below', 'minutes_below')} AS firing_minutes",
        f"{sum_beyond_threshold('rises_below', 'falls_below')} AS times_fired",
    )
    return (
        join_results_to_rules(rules, condition_stats, _SERIES_KEY)
        .withColumn("all_minutes", end - start)
        .selectExpr(
            "rule_id",
            "firing_minutes",
            "data_minutes - firing_minutes AS normal_minutes",
            "greatest(all_minutes, 0) - data_minutes AS no_data_minutes",
            "times_fired",
        )
    )
