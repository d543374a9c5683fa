"""Store maintenance queries: bootstrap, backfill, retention and daily table refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.daily import (
    rebuild_daily_aggregates,
    rebuild_daily_ohlcv,
    refresh_days,
)
from candlemill.jobs.loading import backfill_indicators
from candlemill.jobs.retention import apply_retention
from candlemill.jobs.setup import bootstrap, import_tables
from candlemill.jobs.upkeep import run_maintenance
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.history import distinct_symbol_dates
from candlemill.operators.indicators import IndicatorSet
from candlemill.operators.normalize import deduplicate_bars
from candlemill.operators.reports import store_totals
from candlemill.plans.clocks import CLEANUP_CLOCK, LOAD_CLOCK, UPKEEP_CLOCK
from candlemill.plans.stores import new_store, store_with_copies
from candlemill.schemas import (
    DAILY_AGGREGATES,
    DAILY_OHLCV,
    INDICATORS,
    PRICES,
    RAW_BARS,
    SESSION_KEY,
)
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.dataset import read_table

SMA_20 = IndicatorSet(ema_periods=(), rsi_periods=(), sma_periods=(20,))


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the store and its views, insert vendor bars not already stored, and return the prices table."""
    store = store_with_copies(spark, data_dir, PRICES, INDICATORS)
    bootstrap(store, LOAD_CLOCK, read_table(spark, data_dir, RAW_BARS))
    return spark.table(PRICES.name).drop("date")


def retention_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows older than 30 days and report deleted and retained row counts per table."""
    return apply_retention(
        store_with_copies(spark, data_dir, PRICES, INDICATORS), CLEANUP_CLOCK
    )


def scheduled_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending fetches in order, apply retention, and return price and indicator totals per symbol and day."""
    store = store_with_copies(spark, data_dir, PRICES, INDICATORS)
    run_maintenance(store, read_table(spark, data_dir, RAW_BARS), UPKEEP_CLOCK)
    return store_totals(store.read(PRICES), store.read(INDICATORS))


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily aggregates table, which has one row per bar with that day's open and close."""
    store = new_store(spark)
    rebuild_daily_aggregates(store, read_table(spark, data_dir, PRICES))
    return store.read(DAILY_AGGREGATES)


def refresh_daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily OHLCV table, which has one bar per symbol and day."""
    store = new_store(spark)
    rebuild_daily_ohlcv(store, read_table(spark, data_dir, PRICES))
    return store.read(DAILY_OHLCV)


def incremental_daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor bars, refresh only the affected days, and return daily OHLCV with a `refreshed` flag."""
    store = new_store(spark)
    prices = read_table(spark, data_dir, PRICES)
    bars, *_ = run_concurrently(
        spark,
        lambda: checkpoint(deduplicate_bars(read_table(spark, data_dir, RAW_BARS))),
        lambda: import_tables(store, {PRICES: prices}),
        lambda: rebuild_daily_ohlcv(store, prices),
    )
    upsert_rows(store.table(PRICES), bars, LOAD_CLOCK)
    affected_days = distinct_symbol_dates(bars)
    refresh_days(store, affected_days)
    flagged_df = store.read(DAILY_OHLCV).join(
        affected_days.selectExpr("*", "true AS refreshed"), list(SESSION_KEY), "left"
    )
    return flagged_df.fillna({"refreshed": False})


def backfill_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 20-bar simple moving average over the full price history and return the stored series."""
    store = store_with_copies(spark, data_dir, INDICATORS)
    backfill_indicators(store, read_table(spark, data_dir, PRICES), SMA_20, LOAD_CLOCK)
    return (
        store.read(INDICATORS).filter(SMA_20.condition).drop("indicator_type", "period")
    )
