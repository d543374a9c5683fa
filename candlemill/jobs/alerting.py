"""Evaluate alert rules and write messages to outbox tables. Delivery is handled by a separate consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.times import MINUTE, as_utc, timestamp_literal
from candlemill.jobs.writes import insert_absent, upsert_latest
from candlemill.operators.alerts import (
    format_alert_messages,
    find_price_transitions,
    threshold_alerts,
)
from candlemill.operators.filters import filter_time_range
from candlemill.operators.merge import latest_per_key
from candlemill.operators.rule_versions import (
    MIN_EPOCH_MINUTE,
    candidate_evaluations,
    filter_status_changes,
    effective_rule_versions,
)
from candlemill.schemas import (
    ALERT_OUTBOX,
    CHECK_OUTBOX,
    CHECK_PROGRESS,
    RULE_STATUSES,
    TRIMMED_STATUSES,
    TableSpec,
)
from candlemill.session import cached
from candlemill.sources.store import Store

DEFAULT_RECEIVER = "price-alerts"


def _read_trimmed_statuses(store: Store, outbox: TableSpec) -> DataFrame:
    return (
        store.read(TRIMMED_STATUSES).filter(f"outbox = '{outbox.name}'").drop("outbox")
    )


def filter_after_trim_watermark(
    store: Store, outbox: TableSpec, messages: DataFrame
) -> DataFrame:
    """Return the `messages` newer than the last message trimmed from the outbox for their rule, if any."""
    watermarks = _read_trimmed_statuses(store, outbox).selectExpr(
        "rule_id", "evaluated_at AS trimmed_until"
    )
    newer = messages.join(watermarks, "rule_id", "left").filter(
        "coalesce(evaluated_at > trimmed_until, true)"
    )
    return newer.drop("trimmed_until")


def get_latest_statuses(store: Store, outbox: TableSpec) -> DataFrame:
    """Return the `status` and time of each rule's latest outbox message, even if that message was trimmed."""
    all_statuses = (
        store.read(outbox)
        .select(*RULE_STATUSES.columns)
        .unionByName(_read_trimmed_statuses(store, outbox))
    )
    return latest_per_key(all_statuses, RULE_STATUSES.key, "evaluated_at")


def notify(
    store: Store, rules: DataFrame, bars: DataFrame, receiver: str = DEFAULT_RECEIVER
) -> None:
    """Write a message to `alert_outbox` for every price rule transition (fired or resolved) in `bars`.

    Messages that are already in the outbox, or were trimmed from it, are skipped.
    """
    messages = format_alert_messages(find_price_transitions(rules, bars), receiver)
    insert_absent(
        store.table(ALERT_OUTBOX),
        filter_after_trim_watermark(store, ALERT_OUTBOX, messages),
    )


def publish_status_changes(
    store: Store,
    evaluations: DataFrame,
    receiver: str,
    outbox: TableSpec = CHECK_OUTBOX,
    statuses: TableSpec = RULE_STATUSES,
) -> None:
    """Write a message for each evaluation that changes its rule's stored status.

    Messages are written before statuses so that a rerun neither loses nor duplicates a message.
    """
    extra_columns = [
        name for name in outbox.columns if name not in ALERT_OUTBOX.columns
    ]
    with cached(filter_status_changes(evaluations, store.read(statuses))) as changes:
        if not changes.isEmpty():
            insert_absent(
                store.table(outbox),
                format_alert_messages(changes, receiver, extra_columns),
            )
            upsert_latest(store.table(statuses), changes, "evaluated_at")


def check_rules(
    store: Store,
    rules: DataFrame,
    bars: DataFrame,
    indicators: DataFrame,
    clock: datetime,
    receiver: str = DEFAULT_RECEIVER,
) -> None:
    """Evaluate all active rules once, and write a message to `check_outbox` for each status change.

    Intended to run every minute. It reads only the rules' lookback windows and persists state in
    `rule_statuses`, so rules may be added or edited between runs.
    """
    states = threshold_alerts(rules, bars, indicators, clock)
    evaluations = states.filter("state != 'no_data'").selectExpr(
        "rule_id",
        "value",
        f"{timestamp_literal(clock)} AS evaluated_at",
        "IF(state = 'firing', 'firing', 'resolved') AS status",
        "CAST(NULL AS BIGINT) AS change_id",
    )
    publish_status_changes(store, evaluations.join(rules, "rule_id"), receiver)


def catch_up_rules(
    store: Store,
    rules: DataFrame,
    changes: DataFrame,
    bars: DataFrame,
    indicators: DataFrame,
    clock: datetime,
    receiver: str = DEFAULT_RECEIVER,
) -> None:
    """Evaluate rules like `check_rules` at every whole minute since the last run, using the versions in effect then.

    `rules` are the initial rules and `changes` is their change log. Results do not depend on how the
    minutes are split across runs, so a missed run loses no alerts. The first run covers the full history.
    """
    progress = store.table(CHECK_PROGRESS)
    (last_checked_minute,) = progress.read().first() or (MIN_EPOCH_MINUTE,)
    current_minute = int(as_utc(clock).timestamp() // MINUTE)
    if current_minute > last_checked_minute:
        versions = effective_rule_versions(
            rules, changes, last_checked_minute + 1, current_minute
        )
        as_of_inputs = (filter_time_range(df, end=clock) for df in (bars, indicators))
        publish_status_changes(
            store, candidate_evaluations(versions, *as_of_inputs), receiver
        )
        progress.replace(store.spark.sql(f"SELECT {current_minute}L AS last_minute"))
