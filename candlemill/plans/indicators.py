"""Queries that compute indicators and technical studies, and derive signals from the stored indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.loading import quarantine_oversized
from candlemill.operators import indicators, signals, studies
from candlemill.operators.indicators import STANDARD_INDICATORS, IndicatorSet
from candlemill.plans.clocks import LOAD_CLOCK
from candlemill.plans.stores import new_store
from candlemill.schemas import INDICATORS, PRICES
from candlemill.sources.dataset import read_table


def calculate_indicators(
    spark: SparkSession, data_dir: str, wanted: IndicatorSet = STANDARD_INDICATORS
) -> DataFrame:
    """Compute EMA and RSI per symbol and day in the storage format, quarantining values that overflow it."""
    bars = read_table(spark, data_dir, PRICES)
    quarantine_oversized(new_store(spark), bars, wanted, LOAD_CLOCK)
    return indicators.calculate_indicators(bars, wanted)


def full_history_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA and RSI over each symbol's full history, without the daily reset."""
    return indicators.history_indicators(read_table(spark, data_dir, PRICES))


def bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's delta, gain and loss, and its percent change since the session open."""
    return studies.bar_changes(read_table(spark, data_dir, PRICES))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD 12/26 with its 9-bar signal line, per symbol and day."""
    return studies.macd(read_table(spark, data_dir, PRICES))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-bar moving average of the close."""
    return studies.bollinger_bands(read_table(spark, data_dir, PRICES))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-period RSI over each symbol's full history."""
    return studies.wilder_rsi(read_table(spark, data_dir, PRICES))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session's running volume-weighted average price at every bar."""
    return studies.session_vwap(read_table(spark, data_dir, PRICES))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with at least five times the mean volume of the preceding 20 bars."""
    return studies.volume_spikes(read_table(spark, data_dir, PRICES))


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the stored EMA 9 and EMA 21, with the close at each crossover."""
    return signals.ema_crossovers(
        read_table(spark, data_dir, INDICATORS), read_table(spark, data_dir, PRICES)
    )


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which the stored RSI stayed overbought or oversold."""
    return signals.rsi_zone_episodes(read_table(spark, data_dir, INDICATORS))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over the 30 minutes after the stored RSI became overbought or oversold."""
    return signals.signal_forward_returns(
        read_table(spark, data_dir, INDICATORS), read_table(spark, data_dir, PRICES)
    )
