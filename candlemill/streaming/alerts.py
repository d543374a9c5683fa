"""Streaming alerts on bars. Evaluation uses event time, so a late bar can add, move or retract a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import HOUR, bucket_number, shift
from candlemill.jobs.alerting import filter_after_trim_watermark
from candlemill.jobs.writes import upsert_latest
from candlemill.operators import alerts
from candlemill.operators.alerts import (
    PRICE_SERIES_KEY,
    STANDARD_LOOKBACK_S,
    STANDARD_THRESHOLD,
)
from candlemill.operators.quality import (
    OUTAGE_SECONDS,
    find_closed_outages,
    find_open_outages,
    outage_boundary_candidates,
)
from candlemill.schemas import (
    ALERT_WINDOWS,
    DAY_ENDS,
    FEED_BARS,
    FEED_OUTAGES,
    RULE_POINTS,
    TRANSITION_OUTBOX,
    WINDOW_BARS,
)
from candlemill.sources.partitions import Partition, expand_hourly_partitions
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_stream
from candlemill.streaming.sequences import upsert_points


def start_alert_windows(
    store: Store,
    bars: DataFrame,
    threshold: float = STANDARD_THRESHOLD,
    lookback_s: int = STANDARD_LOOKBACK_S,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `alert_windows` with one evaluation of the standard rule per symbol and minute with data."""
    if lookback_s < 0:
        raise ValueError(f"lookback_s must not be negative, but is {lookback_s}")
    hours_expr = f"explode(sequence({bucket_number('ts', HOUR)}, {bucket_number(shift('ts', lookback_s), HOUR)})) AS hour"

    def process_batch(batch: DataFrame) -> None:
        bars_table = store.table(WINDOW_BARS)
        windows = store.table(ALERT_WINDOWS)
        upsert_latest(bars_table, batch, "struct(updated_at, c)")
        affected = windows.partitions_of(
            batch.selectExpr(hours_expr), dated_by=f"timestamp_seconds(hour * {HOUR})"
        )
        lookback_bars = bars_table.read(
            expand_hourly_partitions(affected, before=-(-lookback_s // HOUR))
        )
        windows.replace(
            windows.within(
                alerts.evaluate_sliding_windows(lookback_bars, threshold, lookback_s),
                affected,
            ),
            affected,
        )

    return start_stream(store, ALERT_WINDOWS.name, bars, process_batch, every)


def start_alert_transitions(
    store: Store, bars: DataFrame, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `transition_outbox` with every firing and resolved transition of the active price rules.

    A rule's state is whether its condition holds for the previous point in its series, so the stored points
    preserve all rule state across restarts. The rules must not change during the lifetime of the stream.
    """
    rules = alerts.filter_price_rules(alerts.filter_active_rules(rules))

    def process_batch(batch: DataFrame) -> None:
        closes = batch.selectExpr("symbol", "ts", "c AS value", "updated_at")
        points = alerts.points_in_lookback(rules, closes, PRICE_SERIES_KEY)
        restated = upsert_points(
            store, RULE_POINTS, points, "struct(ts, updated_at, value)"
        )
        transitions = filter_after_trim_watermark(
            store,
            TRANSITION_OUTBOX,
            alerts.find_status_changes(rules, restated.points, PRICE_SERIES_KEY),
        )
        outbox = store.table(TRANSITION_OUTBOX)
        outbox.replace(restated.applied(outbox, transitions), restated.partitions)

    return start_stream(store, TRANSITION_OUTBOX.name, bars, process_batch, every)


def start_feed_outages(
    store: Store,
    bars: DataFrame,
    seconds: int = OUTAGE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `feed_outages` with every gap longer than `seconds` in a symbol's feed.

    Outages are partitioned by the hour in which they ended. Open outages have no end hour and are extended
    by every newer bar of any symbol, so they are all overwritten in each batch.
    """
    if seconds < 1:
        raise ValueError(f"seconds must be at least 1, not {seconds}")

    def process_batch(batch: DataFrame) -> None:
        restated = upsert_points(
            store, FEED_BARS, outage_boundary_candidates(batch, seconds), "ts"
        )
        outages = store.table(FEED_OUTAGES)
        closed_outages = restated.applied(
            outages, find_closed_outages(restated.points, seconds)
        )
        open_outages = find_open_outages(store.read(DAY_ENDS[FEED_BARS]), seconds)
        outages.replace(
            closed_outages.unionByName(open_outages),
            {*restated.partitions, Partition()},
        )

    return start_stream(store, FEED_OUTAGES.name, bars, process_batch, every)
