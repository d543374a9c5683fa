"""Point-in-time evaluation of alert rules over late-arriving and revised data points.

At any minute, the latest known point of a series is the maximum of the points received so far, ordered by
event time and then arrival time. This is a running maximum, so no per-minute replay is needed. A point only
gets older while it remains the latest, so a rule's status can change only when another point supersedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlemill.functions.times import MINUTE, next_boundary_number
from candlemill.operators import alerts
from candlemill.operators.history import (
    with_date,
    with_lag_lead,
    with_running_aggregate,
)
from candlemill.operators.joins import lookup_join
from candlemill.operators.rule_versions import RULE_SERIES_KEY, with_series
from candlemill.session import checkpoint

# The first epoch minute at which a point is visible to an evaluation.
FIRST_VISIBLE_MINUTE = next_boundary_number("greatest(ts, known_at)", MINUTE)

_SERIES_LOOKBACK_KEY = (*RULE_SERIES_KEY, "lookback_s")


def evaluations_as_known(
    rules: DataFrame, points: DataFrame, minutes: range
) -> DataFrame:
    """Return the evaluations in the epoch `minutes` that can change a status, using only data known at the time.

    `points` are `series_points` plus their source `fetch_id` and arrival time `known_at`, which is null for
    points that were always known. Each evaluation has its rule's columns, the resulting `status`, and the
    `value`, `value_ts` and `fetch_id` of the evaluated point.
    """
    rules = checkpoint(with_series(alerts.filter_active_rules(rules)))
    minute_expr = f"greatest({FIRST_VISIBLE_MINUTE}, {minutes.start}L) AS minute"
    arrivals = (
        lookup_join(
            points,
            rules.select(*RULE_SERIES_KEY).distinct(),
            RULE_SERIES_KEY,
            "left_semi",
        )
        .selectExpr(
            *RULE_SERIES_KEY,
            "struct(ts AS value_ts, known_at, fetch_id, value) AS point",
            minute_expr,
        )
        .filter(f"minute < {minutes.stop}L")
        .groupBy(*RULE_SERIES_KEY, expr(f"timestamp_seconds(minute * {MINUTE}) AS ts"))
        .agg(F.max("point").alias("point"))
    )
    running_max = with_running_aggregate(
        with_date(checkpoint(arrivals)), RULE_SERIES_KEY, "max", {"newest": "point"}
    )
    latest_points = running_max.filter("point = newest").select(
        *RULE_SERIES_KEY, "date", "ts", "point.*"
    )
    with_lookback = lookup_join(
        latest_points, rules.select(*_SERIES_LOOKBACK_KEY).distinct(), RULE_SERIES_KEY
    )
    lagged = checkpoint(
        with_lag_lead(
            with_lookback.filter(f"value_ts >= {alerts.lookback_start('ts')}"),
            _SERIES_LOOKBACK_KEY,
            ["value"],
        )
    )

    initial = lagged.filter("previous_value IS NULL").join(
        alerts.distinct_conditions(rules, _SERIES_LOOKBACK_KEY),
        list(_SERIES_LOOKBACK_KEY),
    )
    candidates = initial.unionByName(
        alerts.find_threshold_crossings(
            rules, lagged.filter("previous_value IS NOT NULL"), _SERIES_LOOKBACK_KEY
        )
    )
    evaluations = candidates.selectExpr(
        *_SERIES_LOOKBACK_KEY,
        *alerts.CONDITION_COLUMNS,
        "ts AS evaluated_at",
        "value",
        "value_ts",
        "fetch_id",
    )
    return alerts.join_results_to_rules(
        rules, evaluations.selectExpr("*", alerts.STATUS_EXPR), _SERIES_LOOKBACK_KEY
    )
