"""Initialize a store: empty, with seed bars, or from external tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from candlemill.jobs.daily import rebuild_daily_aggregates
from candlemill.jobs.latest import create_latest_tables
from candlemill.jobs.views import register_store_views
from candlemill.jobs.writes import copy_into, insert_absent
from candlemill.operators.merge import with_audit_timestamps
from candlemill.operators.normalize import deduplicate_bars
from candlemill.operators.reports import control_totals
from candlemill.schemas import INDICATORS, MAIN_TABLES, PRICES, TableSpec
from candlemill.session import run_concurrently
from candlemill.sources.database import Database, read_database_table
from candlemill.sources.store import DEFAULT_NUM_SHARDS, Store

_BARS_PER_SQUARED_SHARD = 40_000


def estimate_shard_count(bars: DataFrame, at_least: int = DEFAULT_NUM_SHARDS) -> int:
    """Estimate a store's shard count from the number of `bars`.

    More shards reduce the data rewritten for a late-arriving bar, but create more files. Square-root scaling
    makes both grow slowly: four million bars get 10 shards, and four trillion get 10,000.
    """
    return max(at_least, math.isqrt(bars.count() // _BARS_PER_SQUARED_SHARD))


def configure_shards(store: Store, bars: DataFrame) -> None:
    """Set a new store's shard count based on the `bars` about to be loaded."""
    if store.shards() == DEFAULT_NUM_SHARDS and not store.tables():
        store.set_shards(estimate_shard_count(bars))


def import_tables(store: Store, sources: Mapping[TableSpec, DataFrame]) -> None:
    """Copy full tables into the store, including audit timestamps. Existing rows are left unchanged."""
    run_concurrently(
        store.spark,
        *(partial(copy_into, store.table(spec), df) for spec, df in sources.items()),
    )


def import_database(store: Store, database: Database) -> DataFrame:
    """Import `prices` and `indicators` from a SQL database, and return the control totals of the stored tables."""

    def copy_table(spec: TableSpec) -> None:
        copy_into(store.table(spec), read_database_table(store.spark, database, spec))

    run_concurrently(store.spark, *(partial(copy_table, spec) for spec in MAIN_TABLES))
    return control_totals(store.read(PRICES), store.read(INDICATORS))


def bootstrap(
    store: Store, clock: datetime, vendor_rows: DataFrame | None = None
) -> None:
    """Create missing tables, insert seed bars, build the daily aggregates and register the SQL views.

    Seed bars never overwrite existing ones, so deduplication keeps the first row per key.
    """
    for spec in MAIN_TABLES:
        store.table(spec).create()
    if vendor_rows is not None:
        seed_bars = deduplicate_bars(vendor_rows, order="~row_id")
        insert_absent(store.table(PRICES), with_audit_timestamps(seed_bars, clock))
    bars = store.read(PRICES)
    run_concurrently(
        store.spark,
        lambda: create_latest_tables(store),
        lambda: rebuild_daily_aggregates(store, bars),
    )
    register_store_views(store)
