"""Single-table loads: validate rows, quarantine the invalid ones, and merge the rest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from candlemill.functions.times import timestamp_literal
from candlemill.jobs.writes import insert_absent, upsert_rows, write_merge
from candlemill.operators.history import with_date
from candlemill.operators.indicators import (
    IndicatorSet,
    calculate_indicators,
    days_at_risk_of_overflow,
    compute_indicator_values,
    compute_session_indicators,
    stack_indicators,
)
from candlemill.operators.joins import cached_lookup, join_by_bar
from candlemill.operators.merge import MergeResult, merge_batch, latest_per_key, upsert
from candlemill.operators.normalize import (
    has_rejected_value,
    deduplicate_bars,
    rejected_bars,
    rejected_values,
    normalize_indicator_values,
)
from candlemill.schemas import (
    BAR_KEY,
    INDICATOR_KEY,
    INDICATORS,
    PRICE_CHANGES,
    PRICES,
    REJECTED_BARS,
    REJECTED_LINES,
    REJECTED_UPDATES,
    REJECTED_VALUES,
    SESSION_KEY,
)
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.store import Store


class ComputedIndicators(NamedTuple):
    """Materialized, unrounded indicator `values`. `all_fit` is true if none overflows the storage type.

    Values computed from full days are also available in wide format as `by_bar`, with one column per series.
    """

    values: DataFrame
    all_fit: bool
    by_bar: DataFrame | None = None

    @classmethod
    def of(
        cls, full_day_bars: DataFrame, indicator_set: IndicatorSet
    ) -> ComputedIndicators:
        """Compute and checkpoint the indicators, checking for overflow in the same Spark job."""
        observation = Observation()
        rejected_count = expr(
            f"count_if({has_rejected_value(indicator_set.series)}) AS faulty"
        )
        by_bar = checkpoint(
            compute_session_indicators(full_day_bars, indicator_set).observe(
                observation, rejected_count
            )
        )
        return cls(
            stack_indicators(by_bar, indicator_set),
            observation.get["faulty"] == 0,
            by_bar,
        )

    @property
    def storable(self) -> DataFrame:
        return normalize_indicator_values(self.values)

    def quarantine(self, store: Store, clock: datetime) -> None:
        """Quarantine values that overflow, skipping the extra scan if there are none."""
        if self.all_fit:
            store.table(REJECTED_VALUES).create()
        else:
            quarantine_values(store, self.values, clock)


def quarantine_vendor_rows(store: Store, vendor_rows: DataFrame) -> None:
    """Write invalid vendor rows to `rejected_bars`."""
    insert_absent(store.table(REJECTED_BARS), rejected_bars(vendor_rows))


def quarantine_values(store: Store, values: DataFrame, clock: datetime) -> None:
    """Write computed `values` that overflow the storage type to `rejected_values`, once per key per day."""
    oversized = latest_per_key(rejected_values(values), INDICATOR_KEY, "value")
    insert_absent(
        store.table(REJECTED_VALUES),
        oversized.selectExpr("*", f"{timestamp_literal(clock)} AS rejected_at"),
    )


def quarantine_oversized(
    store: Store,
    bars: DataFrame,
    indicator_set: IndicatorSet,
    clock: datetime,
    within: Sequence[str] = (),
) -> None:
    """Quarantine values that overflow, computing only the days at risk. Use when output is too large to materialize."""
    with cached_lookup(days_at_risk_of_overflow(bars)) as at_risk_days:
        if not at_risk_days.isEmpty():
            at_risk_bars = with_date(bars).join(
                at_risk_days, list(SESSION_KEY), "left_semi"
            )
            quarantine_values(
                store,
                compute_indicator_values(at_risk_bars, indicator_set, within),
                clock,
            )


def quarantine_lines(store: Store, lines: DataFrame) -> None:
    """Write malformed or invalid vendor file lines to `rejected_lines`, with their occurrence counts."""
    invalid = rejected_bars(lines).selectExpr(
        "file_path", "line", "IF(bad_line IS NULL, reason, 'malformed') AS reason"
    )
    insert_absent(
        store.table(REJECTED_LINES),
        invalid.groupBy(*invalid.columns).agg(expr("count(*) AS copies")),
    )


def load_prices(store: Store, vendor_rows: DataFrame, clock: datetime) -> int:
    """Upsert vendor rows into `prices`, keeping the highest `row_id` per key, and return the valid row count.

    `price_changes` records the action taken on each written bar. It is written first and is insert-only,
    so a rerun with the same `clock` preserves the actions recorded by the first attempt.
    """
    prices = store.table(PRICES)
    run_ts = timestamp_literal(clock)

    def load() -> int:
        bars, partitions = prices.settle(deduplicate_bars(vendor_rows))
        merge = merge_batch(prices.read(partitions), bars, BAR_KEY, clock).settled()
        changes = merge.written.selectExpr("*", f"{run_ts} AS merged_at")
        record_changes = partial(
            insert_absent,
            store.table(PRICE_CHANGES),
            changes,
            partitions,
            f"merged_at = {run_ts}",
        )
        return write_merge(prices, merge, partitions, after=record_changes).deliveries

    return run_concurrently(
        store.spark, load, lambda: quarantine_vendor_rows(store, vendor_rows)
    )[0]


def get_price_audit(store: Store, clock: datetime) -> DataFrame:
    """Return every stored bar with the `action` taken on it by the `load_prices` run at `clock`."""
    prices = store.table(PRICES)
    changes = store.table(PRICE_CHANGES)
    changed_partitions = changes.partitions()
    joined = join_by_bar(
        prices.read(changed_partitions),
        changes.read().filter(f"merged_at = {timestamp_literal(clock)}"),
    )
    all_bars = joined.unionByName(
        prices.read(prices.partitions() - changed_partitions), allowMissingColumns=True
    )
    return all_bars.selectExpr(
        *PRICES.columns, "coalesce(action, 'untouched') AS action"
    )


def load_indicator_updates(store: Store, updates: DataFrame, clock: datetime) -> int:
    """Upsert values into `indicators`, the highest `update_id` winning, and return the number of valid updates."""
    values = latest_per_key(
        normalize_indicator_values(updates),
        INDICATOR_KEY,
        "update_id",
        count_as="deliveries",
    )
    counts, _ = run_concurrently(
        store.spark,
        lambda: upsert_rows(store.table(INDICATORS), values, clock),
        lambda: insert_absent(store.table(REJECTED_UPDATES), rejected_values(updates)),
    )
    return counts.deliveries


def backfill_indicators(
    store: Store, bars: DataFrame, indicator_set: IndicatorSet, clock: datetime
) -> None:
    """Compute and upsert the series in `indicator_set` for full days of `bars`. Other series are copied unchanged."""
    indicators = store.table(INDICATORS)

    def merge_series() -> None:
        partitions = indicators.partitions_of(bars)
        existing = indicators.read(partitions)
        merged = upsert(
            existing.filter(indicator_set.condition),
            calculate_indicators(bars, indicator_set),
            INDICATOR_KEY,
            clock,
        )
        write_merge(
            indicators,
            MergeResult(merged, existing.filter(f"NOT {indicator_set.condition}")),
            partitions,
        )

    run_concurrently(
        store.spark,
        merge_series,
        lambda: quarantine_oversized(store, bars, indicator_set, clock),
    )
