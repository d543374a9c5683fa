"""Evaluate alert rules that are added, edited and paused over time, preserving status across versions.

A rule version can change the status only at its first minute, at the first data point after that,
and where its series crosses its threshold. It is evaluated only at those times instead of every minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.sql import over
from candlemill.functions.times import MINUTE, next_boundary_number, utc_date
from candlemill.operators import alerts
from candlemill.operators.filters import filter_since_earliest
from candlemill.operators.history import asof_join
from candlemill.operators.joins import salted_join
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import ALERT_RULES
from candlemill.session import checkpoint

# Precedes any vendor timestamp by more than the maximum lookback.
MIN_EPOCH_MINUTE = -(2**31)

RULE_SERIES_KEY = ("symbol", "series")

_STEP_KEY = (*RULE_SERIES_KEY, "reach")
_INDICATOR_SERIES_NAME = "concat(period, ':', indicator_type)"
_EVALUATION_COLUMNS = (*ALERT_RULES.columns, "change_id", "evaluated_at", "value")


def with_series(rules: DataFrame) -> DataFrame:
    """Add the name of the `series` that each rule monitors. Indicator rules without a period are dropped."""
    rules_with_series = rules.selectExpr(
        "*", f"IF(indicator_type IS NULL, 'close', {_INDICATOR_SERIES_NAME}) AS series"
    )
    return rules_with_series.filter("series IS NOT NULL")


def series_points(
    bars: DataFrame, indicators: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union closes and indicator values as `symbol`, `series`, `ts` and `value`, plus the columns in `keep`."""
    closes = bars.selectExpr(
        "symbol", "'close' AS series", "ts", "CAST(c AS DOUBLE) AS value", *keep
    )
    return closes.union(
        indicators.selectExpr(
            "symbol", _INDICATOR_SERIES_NAME, "ts", "CAST(value AS DOUBLE)", *keep
        )
    )


def effective_rule_versions(
    rules: DataFrame, changes: DataFrame, first_minute: int, last_minute: int
) -> DataFrame:
    """Return each active rule version with its inclusive validity interval, `since` to `until`, in the given range.

    The range is in epoch minutes. Initial rules have no `change_id`. If several changes take effect in
    the same minute, the latest by `changed_at` is used, with ties broken by the highest `change_id`.
    """
    effective_minute = f"greatest({next_boundary_number('changed_at', MINUTE)}, {first_minute}L) AS minute"
    change_log = rules.unionByName(changes, allowMissingColumns=True).selectExpr(
        "*", effective_minute
    )
    versions = latest_per_key(
        change_log.filter(f"minute <= {last_minute}L"),
        ["rule_id", "minute"],
        "struct(changed_at, change_id)",
    )
    end_minute = (
        f"coalesce(lead(minute) {over(['rule_id'], 'minute')} - 1, {last_minute}L)"
    )
    version_intervals = versions.selectExpr(
        *ALERT_RULES.columns,
        "change_id",
        f"timestamp_seconds(minute * {MINUTE}) AS since",
        f"timestamp_seconds({end_minute} * {MINUTE}) AS until",
    )
    return alerts.filter_active_rules(version_intervals)


def candidate_evaluations(
    versions: DataFrame, bars: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the evaluations of `versions` that can change a status, each with its `value` and resulting `status`."""
    versions = checkpoint(alerts.with_capped_lookback(with_series(versions)))
    lookback_start = alerts.lookback_start("since")
    recent_points = series_points(
        *(
            filter_since_earliest(points, versions, lookback_start)
            for points in (bars, indicators)
        )
    )
    steps = checkpoint(
        alerts.build_evaluation_steps(
            alerts.points_in_lookback(versions, recent_points, RULE_SERIES_KEY),
            RULE_SERIES_KEY,
        )
    )

    evaluations = (
        _evaluate_at_start(versions, steps)
        .union(_evaluate_at_first_point(versions, steps))
        .union(_evaluate_at_crossings(versions, steps))
    )
    return evaluations.selectExpr("*", alerts.STATUS_EXPR)


def filter_status_changes(evaluations: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the evaluations that change their rule's status, using the stored `statuses` as the initial state."""
    known_statuses = statuses.selectExpr(
        "rule_id", "status AS known_status", "evaluated_at AS known_since"
    )
    new_evaluations = evaluations.join(known_statuses, "rule_id", "left").filter(
        "coalesce(evaluated_at > known_since, true)"
    )
    previous_status = f"coalesce(lag(status) {over(['rule_id'], 'evaluated_at')}, known_status, 'resolved')"
    return (
        new_evaluations.selectExpr(
            *evaluations.columns, f"status != {previous_status} AS is_news"
        )
        .filter("is_news")
        .drop("is_news")
    )


def _evaluate_at_start(versions: DataFrame, steps: DataFrame) -> DataFrame:
    joined = asof_join(
        versions, steps.select(*_STEP_KEY, "ts", "value"), _STEP_KEY, "since"
    )
    within_lookback = joined.filter(f"point_ts >= {alerts.lookback_start('since')}")
    return within_lookback.selectExpr(
        *_EVALUATION_COLUMNS[:-2], "since AS evaluated_at", "point_value AS value"
    )


def _evaluate_at_first_point(versions: DataFrame, steps: DataFrame) -> DataFrame:
    """Evaluate each version at its first data point, negating timestamps to get a forward as-of join."""
    negate_timestamp = "timestamp_micros(-unix_micros({}))".format
    reversed_steps = steps.selectExpr(
        *_STEP_KEY, f"{negate_timestamp('evaluated_at')} AS ts", "evaluated_at", "value"
    )
    joined = asof_join(
        versions, reversed_steps, _STEP_KEY, negate_timestamp("since")
    ).filter("point_evaluated_at <= until")
    return joined.selectExpr(
        *_EVALUATION_COLUMNS[:-2],
        "point_evaluated_at AS evaluated_at",
        "point_value AS value",
    )


def _evaluate_at_crossings(versions: DataFrame, steps: DataFrame) -> DataFrame:
    """Evaluate versions at threshold crossings. Joining by date limits the fan-out for rules with many versions."""
    join_keys = [*_STEP_KEY, "date"]
    daily_versions = salted_join(
        versions, steps.select(*join_keys).distinct(), _STEP_KEY, "rule_id, since"
    )
    daily_versions = checkpoint(
        daily_versions.filter(
            f"date BETWEEN {utc_date('since')} AND {utc_date('until')}"
        )
    )
    crossings = alerts.find_threshold_crossings(
        daily_versions, steps, join_keys
    ).select(*join_keys, *alerts.CONDITION_COLUMNS, "evaluated_at", "value")
    return (
        alerts.join_results_to_rules(daily_versions, crossings, join_keys)
        .filter("evaluated_at BETWEEN since AND until")
        .select(*_EVALUATION_COLUMNS)
    )
