"""Streaming queries that process all available input and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.operators.joins import join_by_bar
from candlemill.plans.clocks import LOAD_CLOCK
from candlemill.plans.loading import EXCHANGES
from candlemill.plans.stores import new_store, store_with_copies
from candlemill.schemas import (
    ALERT_RULES,
    INDICATOR_KEY,
    INDICATOR_UPDATES,
    INDICATORS,
    PRICES,
    RAW_BARS,
    TICKS,
    WATCHLIST,
)
from candlemill.sources.dataset import read_table, stream_table
from candlemill.streaming import alerts, candles, ingest, joins, latest


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor rows as a stream and return every stored indicator value with its bar's close."""
    store = store_with_copies(spark, data_dir, PRICES, INDICATORS)
    vendor_rows = stream_table(spark, data_dir, RAW_BARS)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    ingest.start_ingest(
        store, vendor_rows, watchlist, lambda: LOAD_CLOCK
    ).awaitTermination()
    return join_by_bar(store.read(INDICATORS), store.read(PRICES)).select(
        *INDICATOR_KEY, "value", "c"
    )


def stream_exchange_day_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor rows as a stream and return the indicators for each affected exchange-local date."""
    store = store_with_copies(spark, data_dir, PRICES)
    vendor_rows = stream_table(spark, data_dir, RAW_BARS)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    ingest.start_ingest(
        store, vendor_rows, watchlist, lambda: LOAD_CLOCK, zones=EXCHANGES
    ).awaitTermination()
    return store.read(INDICATORS).selectExpr(
        *INDICATOR_KEY, "value", f"{EXCHANGES.local_date} AS session_date"
    )


def stream_ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from a trade stream with late and duplicate events."""
    store = new_store(spark)
    candles.start_trade_bars(
        store, stream_table(spark, data_dir, TICKS)
    ).awaitTermination()
    return store.read(schemas.TRADE_BARS)


def stream_revised_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles from a vendor bar stream with duplicates and revisions."""
    store = new_store(spark)
    candles.start_candles(
        store, stream_table(spark, data_dir, RAW_BARS)
    ).awaitTermination()
    return store.read(schemas.CANDLES)


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest price and price change from a bar stream."""
    store = new_store(spark)
    latest.start_market_summary(
        store, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return store.read(schemas.LIVE_SUMMARY)


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per indicator series across stored values and streamed updates."""
    store = new_store(spark)
    updates = stream_table(spark, data_dir, INDICATOR_UPDATES)
    latest.start_latest_indicators(
        store, updates, read_table(spark, data_dir, INDICATORS)
    ).awaitTermination()
    return store.read(schemas.LIVE_INDICATORS).drop("update_id")


def stream_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard alert rule per symbol on a bar stream, in ten-minute windows sliding every minute."""
    store = new_store(spark)
    alerts.start_alert_windows(
        store, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return store.read(schemas.ALERT_WINDOWS)


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate price alert rules on a bar stream and return their firing and resolved transitions."""
    store = new_store(spark)
    rules = read_table(spark, data_dir, ALERT_RULES)
    alerts.start_alert_transitions(
        store, stream_table(spark, data_dir, PRICES), rules
    ).awaitTermination()
    return store.read(schemas.TRANSITION_OUTBOX).select(
        "rule_id", "evaluated_at", "status", "value"
    )


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-symbol gaps longer than ten minutes in a bar stream and report when the feed resumed."""
    store = new_store(spark)
    alerts.start_feed_outages(
        store, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return store.read(schemas.FEED_OUTAGES)


def stream_bars_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars to their indicator values using a stream-stream join."""
    store = new_store(spark)
    bars = stream_table(spark, data_dir, PRICES)
    indicators = stream_table(spark, data_dir, INDICATORS)
    joins.start_bars_with_indicators(store, bars, indicators).awaitTermination()
    return store.read(schemas.BARS_WITH_INDICATORS)
