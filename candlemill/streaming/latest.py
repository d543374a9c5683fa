"""Streams that maintain the latest-value tables. State is bounded to a few rows per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.writes import insert_absent, upsert_latest
from candlemill.operators.normalize import rejected_values, normalize_indicator_values
from candlemill.operators.reads import latest_indicators
from candlemill.operators.summary import market_summary, summary_bars
from candlemill.schemas import (
    INDICATORS,
    LIVE_INDICATORS,
    LIVE_SUMMARY,
    REJECTED_UPDATES,
    SUMMARY_BARS,
)
from candlemill.session import run_concurrently
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_stream


def start_market_summary(
    store: Store, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `live_summary` as the market summary of all bars received so far.

    If a bar has multiple versions, the one with the latest `updated_at` is used.
    """

    def process_batch(batch_df: DataFrame) -> None:
        state_table = store.table(SUMMARY_BARS)
        combined_bars = state_table.read().unionByName(
            batch_df.selectExpr(*SUMMARY_BARS.columns)
        )
        state_table.replace(summary_bars(combined_bars, "struct(ts, updated_at, c, v)"))
        store.table(LIVE_SUMMARY).replace(market_summary(state_table.read()))

    return start_stream(store, LIVE_SUMMARY.name, bars, process_batch, every)


def start_latest_indicators(
    store: Store,
    updates: DataFrame,
    indicators: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest value of each series into `live_indicators`.

    On the first run, the table is seeded from `indicators`, which defaults to the store's indicators.
    The row with the latest `ts` is kept, with ties broken by the highest `update_id`. Seed rows have a
    null `update_id`, so updates take precedence in a tie.
    """
    latest_table = store.table(LIVE_INDICATORS)
    if not latest_table.exists():
        seed_df = store.read(INDICATORS) if indicators is None else indicators
        latest_table.replace(
            latest_indicators(seed_df).selectExpr("*", "NULL AS update_id")
        )

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: upsert_latest(
                store.table(LIVE_INDICATORS),
                normalize_indicator_values(batch_df),
                "struct(ts, update_id)",
            ),
            lambda: insert_absent(
                store.table(REJECTED_UPDATES), rejected_values(batch_df)
            ),
        )

    return start_stream(store, LIVE_INDICATORS.name, updates, process_batch, every)
