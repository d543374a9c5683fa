"""Queries that aggregate trades into bars, resample bars and run data quality checks on stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import candles, quality, reports
from candlemill.plans.clocks import READ_CLOCK
from candlemill.schemas import INDICATORS, PRICES, TICKS, WATCHLIST
from candlemill.sources.dataset import read_table


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored minute bars to 5-minute, 15-minute, hourly and daily bars."""
    return candles.resample_all(read_table(spark, data_dir, PRICES))


def exchange_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars for the New York session, aligned to 09:30 local time across DST transitions."""
    return candles.exchange_bars(read_table(spark, data_dir, PRICES))


def ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into one-minute bars."""
    return candles.trades_to_bars(
        candles.clean_trades(read_table(spark, data_dir, TICKS))
    )


def fill_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps to produce a continuous minute series per symbol and day."""
    return quality.fill_minute_grid(read_table(spark, data_dir, PRICES))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing minutes per symbol and day, for backfilling."""
    return quality.bar_gaps(read_table(spark, data_dir, PRICES))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid stored bars per symbol and day."""
    return quality.quality_report(read_table(spark, data_dir, PRICES))


def ticks_with_prior_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its symbol's last completed bar, to validate trade prices against the store."""
    return quality.trades_with_prior_bar(
        read_table(spark, data_dir, TICKS), read_table(spark, data_dir, PRICES)
    )


def indicator_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored indicators with values recomputed from the stored bars."""
    return quality.reconcile_indicators(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, INDICATORS)
    )


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol as fresh, stale, missing or unwatched."""
    watchlist = read_table(spark, data_dir, WATCHLIST)
    return reports.watchlist_freshness(
        watchlist, read_table(spark, data_dir, PRICES), READ_CLOCK
    )
