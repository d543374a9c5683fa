"""Edge case tests for alert evaluation: thresholds, lookback windows and missing data."""

import math

import pytest

from candlemill.operators import alert_history, alerts
from tests.frames import NOON, at, bar, indicators, prices, rows, rules, series


@pytest.mark.parametrize(
    ("closes_by_age", "state"),
    [
        ({0: 260}, "normal"),
        ({0: 260.01}, "firing"),
        ({60: 270, 0: 250}, "normal"),
        ({600: 270}, "firing"),
        ({601: 270}, "no_data"),
        ({-1: 270}, "no_data"),
    ],
)
def test_latest_close_in_lookback_determines_state(spark, closes_by_age, state):
    bars = prices(
        spark,
        [bar("AAA", at(seconds=-age), close) for age, close in closes_by_age.items()],
    )
    assert rows(
        alerts.threshold_alerts(rules(spark, {}), bars, indicators(spark), NOON),
        "state",
    ) == [(state,)]


def test_rule_fires_once_and_resolves_once(spark):
    transitions = alerts.find_price_transitions(
        rules(spark, {}), prices(spark, series([259, 261, 262, 258]))
    )
    expected = [(at(1), "firing", 261), (at(3), "resolved", 258)]
    assert sorted(rows(transitions, "evaluated_at", "status", "value")) == expected


def test_rule_keeps_firing_across_days_without_data(spark):
    bars = prices(
        spark,
        [
            bar("AAA", at(days=day), close)
            for day, close in ((0, 270), (3, 271), (40, 200))
        ],
    )
    transitions = alerts.find_price_transitions(rules(spark, {}), bars)
    assert sorted(rows(transitions, "evaluated_at", "status")) == [
        (NOON, "firing"),
        (at(days=40), "resolved"),
    ]


def test_spike_between_minute_evaluations_does_not_fire(spark):
    bars = prices(spark, series([250, 270, 250], step_s=20))
    assert rows(alerts.find_price_transitions(rules(spark, {}), bars)) == []


def test_invalid_and_paused_rules_never_fire(spark):
    rules_df = rules(
        spark,
        {"op": "ge"},
        {"op": "lt", "threshold": math.nan},
        {"lookback_s": -1},
        {"is_paused": True},
    )
    assert (
        rows(alerts.find_price_transitions(rules_df, prices(spark, series([250, 270]))))
        == []
    )


def test_message_falls_back_to_title_when_summary_is_empty(spark):
    rules_df = rules(
        spark, {"summary": "over the top"}, {"summary": ""}, {"summary": " "}
    )
    messages = alerts.format_alert_messages(
        alerts.find_price_transitions(rules_df, prices(spark, series([270]))), "desk"
    )
    assert rows(messages.orderBy("rule_id"), "subject", "message", "receiver") == [
        ("high (firing)", f"[AAA] {text} — state: firing", "desk")
        for text in ("over the top", "high", " ")
    ]


def test_timeline_includes_every_minute_even_for_unknown_symbol(spark):
    rules_df = rules(spark, {"lookback_s": 120}, {"symbol": "NOPE"})
    bars = prices(spark, [bar("AAA", at(-1), 270)])
    timeline = alerts.build_alert_timeline(rules_df, bars, at(seconds=-30), at(2.5))
    states = [
        state for (state,) in rows(timeline.orderBy("rule_id", "evaluated_at"), "state")
    ]
    assert states == ["firing", "firing", "no_data"] + ["no_data"] * 3
    assert (
        rows(
            alerts.build_alert_timeline(rules_df, bars, at(seconds=10), at(seconds=20))
        )
        == []
    )


def test_sustained_breach_requires_six_minutes_and_ends_on_missing_data(spark):
    closes = [261, 299, 261, 261, 261, 250, 262, 263, 262, 262, 262]
    bars = prices(spark, series(closes) + series([280] * 4, start=at(13)))
    breaches = alert_history.sustained_breaches(rules(spark, {"lookback_s": 60}), bars)
    assert rows(breaches) == [("r0", at(6), at(11), at(11), 263)]


def test_max_lookback_is_evaluated_efficiently(spark):
    max_lookback_s = 2**31 - 1
    rules_df = rules(spark, {"lookback_s": max_lookback_s})
    bars = prices(spark, series([270, 280, 265], step_s=86_400))
    breach_end = at(max_lookback_s // 60, days=2)
    assert rows(alert_history.sustained_breaches(rules_df, bars)) == [
        ("r0", NOON, at(5), breach_end, 280)
    ]
    assert rows(alert_history.rule_statistics(rules_df, bars)) == [
        ("r0", 2881, 0, 0, 1)
    ]


def test_statistics_are_zero_without_a_whole_minute_of_history(spark):
    for bars in ([], [bar("AAA", at(seconds=30), 270)]):
        assert rows(
            alert_history.rule_statistics(rules(spark, {}), prices(spark, bars))
        ) == [("r0", 0, 0, 0, 0)]
