"""Queries that load vendor rows and indicator values, and report on ingestion runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.ingest import ingest, report_runs
from candlemill.jobs.ledger import load_feed
from candlemill.jobs.loading import (
    get_price_audit,
    load_indicator_updates,
    load_prices,
    quarantine_vendor_rows,
)
from candlemill.jobs.sessions import load_sessions, restate_sessions
from candlemill.operators import normalize, quality, reports
from candlemill.operators.exchanges import ExchangeZones
from candlemill.operators.indicators import with_stored_indicators
from candlemill.plans.clocks import LOAD_CLOCK, READ_CLOCK
from candlemill.plans.stores import new_store, create_sized_store, store_with_copies
from candlemill.schemas import (
    BAR_FEED,
    FETCHES,
    INDICATOR_KEY,
    INDICATOR_UPDATES,
    INDICATORS,
    LOAD_LEDGER,
    PRICES,
    RAW_BARS,
    REJECTED_BARS,
    WATCHLIST,
)
from candlemill.sources.dataset import read_table

EXCHANGES = ExchangeZones("America/New_York", {".QE": "Australia/Sydney"})

log = logging.getLogger(__name__)


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid vendor rows into bars with the storage column types."""
    return normalize.normalize_bars(read_table(spark, data_dir, RAW_BARS))


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid vendor rows to the quarantine table and return them with their rejection reasons."""
    store = new_store(spark)
    quarantine_vendor_rows(store, read_table(spark, data_dir, RAW_BARS))
    return store.read(REJECTED_BARS).select(
        "row_id", "fetch_id", "symbol", "bar_time", "reason"
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor rows into the prices table and return every bar with its merge action."""
    store = store_with_copies(spark, data_dir, PRICES)
    log.info(
        "merged %d valid vendor rows",
        load_prices(store, read_table(spark, data_dir, RAW_BARS), LOAD_CLOCK),
    )
    return get_price_audit(store, LOAD_CLOCK)


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the indicators table and return the resulting table."""
    store = store_with_copies(spark, data_dir, INDICATORS)
    updates = read_table(spark, data_dir, INDICATOR_UPDATES)
    log.info(
        "merged %d valid indicator updates",
        load_indicator_updates(store, updates, LOAD_CLOCK),
    )
    return store.read(INDICATORS)


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one batch and return every stored bar joined with its stored indicators."""
    store = store_with_copies(spark, data_dir, PRICES, INDICATORS)
    ingest(
        store,
        read_table(spark, data_dir, RAW_BARS),
        read_table(spark, data_dir, WATCHLIST),
        LOAD_CLOCK,
    )
    return with_stored_indicators(store.read(PRICES), store.read(INDICATORS))


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty store batch by batch and return the upsert counts per batch and symbol."""
    feed = read_table(spark, data_dir, BAR_FEED)
    store = create_sized_store(feed)
    load_feed(store, feed, LOAD_CLOCK)
    return store.read(LOAD_LEDGER).drop("loaded_at")


def exchange_day_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill indicators by exchange-local date, load the vendor rows, and return the restated indicators."""
    store = store_with_copies(spark, data_dir, PRICES)
    restate_sessions(store, store.read(PRICES), READ_CLOCK, EXCHANGES)
    load_sessions(store, read_table(spark, data_dir, RAW_BARS), LOAD_CLOCK, EXCHANGES)
    session_date = f"{EXCHANGES.local_date} AS session_date"
    return store.read(INDICATORS).selectExpr(
        *INDICATOR_KEY, "value", session_date, "created_at", "updated_at"
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report success, failure, price and indicator counts for each ingestion run, per symbol and in total."""
    return report_runs(
        new_store(spark),
        read_table(spark, data_dir, FETCHES),
        read_table(spark, data_dir, RAW_BARS),
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive fetch failures with their recovery times."""
    return reports.failure_streaks(read_table(spark, data_dir, FETCHES))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each bar received from the vendor."""
    vendor_rows = read_table(spark, data_dir, RAW_BARS)
    return quality.build_revision_history(
        normalize.normalize_bars(vendor_rows, keep=("row_id", "fetched_at")),
        vendor_rows,
    )
