"""Tests for the monitoring job's writes and alert evaluation when fetches contain overlapping bars."""

from candlemill.jobs import monitoring
from candlemill.operators.indicators import calculate_indicators
from candlemill.operators.rule_versions import series_points
from candlemill.schemas import (
    INDICATORS,
    MONITOR_OUTBOX,
    POINT_FETCHES,
    PRICES,
    REJECTED_VALUES,
)
from tests.frames import (
    NOON,
    at,
    make_fetch_rows,
    prices,
    rows,
    rules,
    series,
    vendor_rows,
)

# (fetch ID, fetch minute, closes) in load order. The later fetches leave some indicator values undefined.
LOADS = [
    (7, 70, list(range(1, 61))),
    (2, 80, list(range(90, 60, -1))),
    (3, 80, [2e6] + [5] * 19),
]


def test_evaluates_latest_points_per_fetch_and_stores_latest_version_per_point(
    spark, store, monkeypatch
):
    original_evaluate = monitoring.evaluations_as_known
    evaluated_points = []

    def record_points(active_rules, points, minutes):
        evaluated_points.extend(rows(points, "fetch_id", "series", "ts", "value"))
        return original_evaluate(active_rules, points, minutes)

    monkeypatch.setattr(monitoring, "evaluations_as_known", record_points)
    fetches = (
        [row | {"fetched_at": at(minute)} for row in make_fetch_rows(n, series(closes))]
        for n, minute, closes in LOADS
    )
    rsi_rules = rules(
        spark,
        {"indicator_type": "rsi", "period": 14, "threshold": 70.0, "lookback_s": 7200},
    )
    monitoring.load_and_alert(
        store, vendor_rows(spark, *fetches), rsi_rules, at(90), start=NOON
    )

    latest_by_point, latest_by_fetch = {}, {}
    for fetch_id, _, closes in LOADS:
        bars = prices(spark, series(closes))
        for name, ts, value in sorted(
            rows(
                series_points(bars, calculate_indicators(bars)), "series", "ts", "value"
            )
        ):
            latest_by_point[name, ts], latest_by_fetch[fetch_id, name] = (
                value,
                fetch_id,
            ), (ts, value)
    assert sorted(evaluated_points) == sorted(
        key + point for key, point in latest_by_fetch.items()
    )
    points_df = series_points(store.read(PRICES), store.read(INDICATORS))
    lineage_df = points_df.join(
        store.read(POINT_FETCHES), list(POINT_FETCHES.key), "full"
    )
    assert sorted(rows(lineage_df, "series", "ts", "value", "fetch_id")) == sorted(
        k + v for k, v in latest_by_point.items()
    )
    assert rows(store.read(REJECTED_VALUES), "ts", "period") == [(NOON, 9)]
    assert rows(store.read(MONITOR_OUTBOX), "evaluated_at", "value_ts", "fetch_id") == [
        (at(70), at(59), 7)
    ]
