"""Incrementally update `prices` and `indicators` from a stream of vendor rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.loading import quarantine_vendor_rows
from candlemill.jobs.sessions import restate_sessions
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.bloom import bloom_split_by_minute
from candlemill.operators.exchanges import UTC_DAYS, ExchangeZones
from candlemill.operators.filters import filter_watched
from candlemill.operators.indicators import STANDARD_INDICATORS, IndicatorSet
from candlemill.operators.joins import join_by_bar
from candlemill.operators.merge import latest_per_key
from candlemill.operators.normalize import deduplicate_bars
from candlemill.schemas import BAR_KEY, BAR_VERSIONS, PRICES
from candlemill.session import cached, checkpoint, run_concurrently
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_stream


def upsert_bars(
    store: Store,
    bars: DataFrame,
    clock: datetime,
    zones: ExchangeZones,
    indicators: IndicatorSet,
) -> None:
    """Upsert bars that are not superseded by a higher `row_id`, and recompute their sessions.

    `bar_versions` tracks the highest `row_id` per bar, since `prices` has no such column. A replay selects
    the same bars whether or not `bar_versions` was updated, so the writes can run in any order.
    """
    versions = store.table(BAR_VERSIONS)
    partitions = versions.partitions_of(bars)
    candidates, unaffected = bloom_split_by_minute(
        versions.read(partitions), bars, ["symbol"]
    )
    joined = join_by_bar(bars, candidates.withColumnRenamed("row_id", "known_id"))
    updates = checkpoint(joined.filter("row_id >= coalesce(known_id, row_id)"))
    latest_versions = latest_per_key(
        candidates.unionByName(updates.select(*BAR_VERSIONS.columns)), BAR_KEY, "row_id"
    )

    def write_main_tables() -> None:
        upsert_rows(store.table(PRICES), updates, clock, partitions)
        restate_sessions(store, updates, clock, zones, indicators)

    run_concurrently(
        store.spark,
        write_main_tables,
        lambda: versions.replace(latest_versions, partitions, unaffected),
    )


def start_ingest(
    store: Store,
    vendor_rows: DataFrame,
    watchlist: DataFrame,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    indicators: IndicatorSet = STANDARD_INDICATORS,
    every: str | None = None,
    zones: ExchangeZones = UTC_DAYS,
) -> StreamingQuery:
    """Ingest vendor rows for watchlist symbols. `clock` is called once per batch for the audit timestamps."""

    def process_batch(batch: DataFrame) -> None:
        with cached(filter_watched(deduplicate_bars(batch), watchlist)) as bars:
            run_concurrently(
                store.spark,
                lambda: upsert_bars(store, bars, clock(), zones, indicators),
                lambda: quarantine_vendor_rows(store, batch),
            )

    return start_stream(store, "ingest", vendor_rows, process_batch, every)
