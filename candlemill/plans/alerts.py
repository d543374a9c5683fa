"""Queries that evaluate the alert rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import alerting, monitoring
from candlemill.operators import alert_history, alerts
from candlemill.plans.clocks import END_OF_TIME, READ_CLOCK
from candlemill.plans.stores import new_store, store_with_copies
from candlemill.schemas import (
    ALERT_OUTBOX,
    ALERT_RULES,
    STATUS_CHANGE_KEY,
    CHECK_OUTBOX,
    INDICATORS,
    MONITOR_OUTBOX,
    PRICES,
    RAW_BARS,
    RULE_CHANGES,
    SERIES_KEY,
)
from candlemill.sources.dataset import read_table


def _read_rules_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ALERT_RULES), read_table(spark, data_dir, PRICES)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every active rule: firing, normal or no data."""
    rules, bars = _read_rules_and_bars(spark, data_dir)
    return alerts.threshold_alerts(
        rules, bars, read_table(spark, data_dir, INDICATORS), READ_CLOCK
    )


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute state of every active price rule over the past 24 hours."""
    return alerts.build_alert_timeline(
        *_read_rules_and_bars(spark, data_dir),
        READ_CLOCK - timedelta(hours=24),
        READ_CLOCK,
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a message to the outbox whenever a price rule fires or resolves, and return the outbox."""
    store = new_store(spark)
    alerting.notify(store, *_read_rules_and_bars(spark, data_dir))
    return store.read(ALERT_OUTBOX).drop("receiver")


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all price and indicator rules at the previous and current minute, and return the outbox."""
    store, (rules, bars) = new_store(spark), _read_rules_and_bars(spark, data_dir)
    for run_time in (READ_CLOCK - timedelta(minutes=1), READ_CLOCK):
        alerting.check_rules(
            store, rules, bars, read_table(spark, data_dir, INDICATORS), run_time
        )
    return store.read(CHECK_OUTBOX).drop("receiver", "change_id")


def check_rules_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every minute in two runs, using point-in-time rules from the change log, and return the outbox."""
    store, (rules, bars) = new_store(spark), _read_rules_and_bars(spark, data_dir)
    changes = read_table(spark, data_dir, RULE_CHANGES)
    indicators = read_table(spark, data_dir, INDICATORS)
    for run_time in (READ_CLOCK - timedelta(days=7), END_OF_TIME):
        alerting.catch_up_rules(store, rules, changes, bars, indicators, run_time)
    return store.read(CHECK_OUTBOX).select(
        *STATUS_CHANGE_KEY,
        "change_id",
        "symbol",
        "status",
        "value",
        "subject",
        "message",
    )


def load_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw bars in two runs, evaluate each minute against the data fetched by then, and return the outbox."""
    store = store_with_copies(spark, data_dir, PRICES, INDICATORS)
    raw_bars = read_table(spark, data_dir, RAW_BARS)
    rules = read_table(spark, data_dir, ALERT_RULES)
    for run_time in (READ_CLOCK + timedelta(hours=2), END_OF_TIME):
        monitoring.load_and_alert(store, raw_bars, rules, run_time, start=READ_CLOCK)
    return store.read(MONITOR_OUTBOX).drop("receiver")


def indicator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firing and resolved transitions of rules on the stored indicators."""
    rules = read_table(spark, data_dir, ALERT_RULES)
    indicators = read_table(spark, data_dir, INDICATORS)
    transitions = alerts.indicator_transitions(rules, indicators)
    return transitions.select("rule_id", "evaluated_at", *SERIES_KEY, "status", "value")


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price threshold breaches that persist through a five-minute pending period."""
    return alert_history.sustained_breaches(*_read_rules_and_bars(spark, data_dir))


def alert_rule_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each price rule over the full history, counting firings and firing, normal and no-data minutes."""
    return alert_history.rule_statistics(*_read_rules_and_bars(spark, data_dir))
