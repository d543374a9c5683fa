"""Combined load and alerting job with point-in-time evaluation: each minute uses only the data fetched by then.

A run evaluates its minutes against stored rows and pending fetches before loading those fetches. This
prevents look-ahead: after an interruption, no unevaluated minute can see a bar that was fetched later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.functions.numbers import fits_indicator_type
from candlemill.functions.sql import exprs
from candlemill.functions.times import MINUTE, as_utc, timestamp_literal
from candlemill.jobs.alerting import DEFAULT_RECEIVER, publish_status_changes
from candlemill.jobs.loading import quarantine_values, quarantine_vendor_rows
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.alerts import lookback_start
from candlemill.operators.arrivals import FIRST_VISIBLE_MINUTE, evaluations_as_known
from candlemill.operators.filters import filter_since_earliest, filter_time_range
from candlemill.operators.indicators import (
    STANDARD_INDICATORS,
    compute_session_indicators,
    stack_indicators,
)
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.merge import absent_rows, latest_per_key
from candlemill.operators.normalize import (
    has_rejected_value,
    deduplicate_bars,
    normalize_indicator_values,
)
from candlemill.operators.rule_versions import series_points
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    INDICATORS,
    LOADED_FETCHES,
    MONITOR_OUTBOX,
    MONITOR_PROGRESS,
    MONITOR_STATUSES,
    POINT_FETCHES,
    PRICES,
)
from candlemill.session import checkpoint, run_concurrently, staged
from candlemill.sources.store import Store

_LOAD = ("known_at", "fetch_id", "turn")


class _PendingFetches(NamedTuple):
    """The `fetches` not yet loaded, with their `vendor_rows`, `bars` and indicator `values`.

    `turn` is a sequence number that increases in load order. Unlike a (time, id) pair, it lets aggregates select the
    latest version without sorting. `values` has one row per fetch and bar, and one unrounded column per series.
    """

    fetches: DataFrame
    vendor_rows: DataFrame
    bars: DataFrame
    values: DataFrame


def load_and_alert(
    store: Store,
    vendor_rows: DataFrame,
    rules: DataFrame,
    clock: datetime,
    start: datetime | None = None,
    receiver: str = DEFAULT_RECEIVER,
) -> None:
    """Load the fetches up to `clock`, and write a message to `monitor_outbox` whenever a rule fires or resolves.

    A fetch takes effect at its latest `fetched_at`, with indicators computed from its own bars only. All active
    rules are evaluated at every whole minute since the previous run (or since `start` on the first run), so later
    revisions never alter a message. Results do not depend on how the minutes are split across runs.
    """
    progress = store.table(MONITOR_PROGRESS)
    agg_exprs = exprs("count(*) AS vendor_rows", "max(fetched_at) AS known_at")
    all_fetches = checkpoint(vendor_rows.groupBy("fetch_id").agg(*agg_exprs))

    def get_due_fetches(minute: int) -> DataFrame:
        due_fetches = all_fetches.filter(
            f"known_at <= timestamp_seconds({minute * MINUTE}L)"
        )
        sorted_fetches = absent_rows(
            store.read(LOADED_FETCHES), due_fetches, LOADED_FETCHES.key
        ).orderBy("known_at", "fetch_id")
        return broadcast_if_small(
            sorted_fetches.selectExpr("*", "monotonically_increasing_id() AS turn")
        )

    current_minute = math.floor(as_utc(clock).timestamp() / MINUTE)
    first_minute = (
        math.ceil(as_utc(start).timestamp() / MINUTE) if start else current_minute
    )
    if progress_row := progress.read().first():
        first_minute = progress_row.last_minute + 1
        if not (overdue := get_due_fetches(progress_row.last_minute)).isEmpty():
            _load_pending_fetches(
                store, _prepare_pending_fetches(overdue, vendor_rows), clock
            )
    if minutes := range(first_minute, current_minute + 1):
        pending = _prepare_pending_fetches(get_due_fetches(minutes[-1]), vendor_rows)
        evaluations = evaluations_as_known(
            rules, _get_visible_points(store, pending, rules, minutes, clock), minutes
        )
        publish_status_changes(
            store, evaluations, receiver, MONITOR_OUTBOX, MONITOR_STATUSES
        )
        progress.replace(store.spark.sql(f"SELECT {minutes[-1]}L AS last_minute"))
        _load_pending_fetches(store, pending, clock)


def _prepare_pending_fetches(
    fetches: DataFrame, vendor_rows: DataFrame
) -> _PendingFetches:
    pending_rows = vendor_rows.join(fetches.select(*_LOAD), "fetch_id")
    bars = staged(
        deduplicate_bars(pending_rows, within=_LOAD).select(
            *_LOAD, *BAR_KEY, *BAR_VALUES
        ),
        "fetched-bars",
    )
    values = staged(
        compute_session_indicators(bars, within=_LOAD).drop("date"), "fetched-values"
    )
    return _PendingFetches(fetches, pending_rows, bars, values)


def _get_latest_per_series(
    values: DataFrame, keys: Sequence[str], order: str, metadata_col: str
) -> DataFrame:
    """Return the latest valid value by `order` for each group and series, with `metadata_col` from the same row."""
    agg_exprs = (
        f"max_by({column}, IF({fits_indicator_type(name)}, {order}, NULL)) AS {alias}"
        for name in STANDARD_INDICATORS.series
        for column, alias in ((name, name), (metadata_col, f"{name}_{metadata_col}"))
    )
    return values.groupBy(*keys).agg(*exprs(*agg_exprs))


def _unpivot_series(
    last: DataFrame, keep: Sequence[str], metadata_col: str
) -> DataFrame:
    """Unpivot the output of `_get_latest_per_series` into the long format used for storage."""
    series = STANDARD_INDICATORS.series
    stack_args = ", ".join(
        f"'{kind}', {name}, {period}, {name}_{metadata_col}"
        for name, (kind, period) in series.items()
    )
    stack_expr = f"stack({len(series)}, {stack_args}) AS (indicator_type, value, period, {metadata_col})"
    return normalize_indicator_values(last.selectExpr(*keep, stack_expr))


def _get_visible_points(
    store: Store,
    pending: _PendingFetches,
    rules: DataFrame,
    minutes: range,
    clock: datetime,
) -> DataFrame:
    """Return the stored and pending data points that may be visible to a rule during `minutes`.

    Pending points are reduced to the latest per fetch, series and first visible minute, as no evaluation sees the rest.
    """
    start_expr = lookback_start(f"timestamp_seconds({minutes.start * MINUTE}L)")
    bars, values, lineage = (
        filter_since_earliest(
            filter_time_range(store.scan(spec), end=clock), rules, start_expr
        )
        for spec in (PRICES, INDICATORS, POINT_FETCHES)
    )
    join_key = list(POINT_FETCHES.key)
    stored_points = series_points(bars, values).join(
        lineage.select(*join_key, "fetch_id").hint("merge"), join_key, "left"
    )
    group_keys = [*_LOAD, "symbol", "minute"]
    minute_expr = f"{FIRST_VISIBLE_MINUTE} AS minute"
    closes = latest_per_key(
        pending.bars.selectExpr(*_LOAD, *BAR_KEY, "c", minute_expr), group_keys, "ts"
    )
    latest_values = _get_latest_per_series(
        pending.values.selectExpr("*", minute_expr), group_keys, "ts", "ts"
    )
    pending_points = series_points(
        closes, _unpivot_series(latest_values, group_keys, "ts"), _LOAD
    )
    return pending_points.unionByName(stored_points, allowMissingColumns=True)


def _load_pending_fetches(
    store: Store, pending: _PendingFetches, clock: datetime
) -> None:
    prices, indicators, lineage = map(store.table, (PRICES, INDICATORS, POINT_FETCHES))

    def upsert_latest_versions() -> None:
        (bars, price_partitions), (by_bar, indicator_partitions) = run_concurrently(
            store.spark,
            lambda: prices.settle(
                latest_per_key(pending.bars, BAR_KEY, "turn").drop("known_at", "turn")
            ),
            lambda: indicators.settle(
                _get_latest_per_series(pending.values, BAR_KEY, "turn", "fetch_id")
            ),
        )
        values = _unpivot_series(by_bar, BAR_KEY, "fetch_id")
        run_concurrently(
            store.spark,
            lambda: upsert_rows(prices, bars, clock, price_partitions),
            lambda: upsert_rows(indicators, values, clock, indicator_partitions),
            lambda: upsert_rows(
                lineage,
                series_points(bars, values, ["fetch_id"]),
                clock,
                price_partitions,
            ),
        )

    oversized = stack_indicators(
        pending.values.filter(has_rejected_value(STANDARD_INDICATORS.series))
    )
    run_concurrently(
        store.spark,
        upsert_latest_versions,
        lambda: quarantine_vendor_rows(store, pending.vendor_rows),
        lambda: quarantine_values(store, oversized, clock),
    )
    store.table(LOADED_FETCHES).append(
        pending.fetches.selectExpr("*", f"{timestamp_literal(clock)} AS loaded_at")
    )
