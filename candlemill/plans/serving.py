"""Serving queries: read requests, latest values, SQL views, charts and exports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import views
from candlemill.jobs.publishing import export_quotes, record_rejected_requests
from candlemill.operators import charts, reads, requests
from candlemill.plans.clocks import READ_CLOCK
from candlemill.plans.stores import new_store
from candlemill.schemas import (
    INDICATORS,
    PRICES,
    QUOTE_EXPORT,
    READ_REQUESTS,
    WATCHLIST,
)
from candlemill.sources.dataset import read_table

DASHBOARD_START = READ_CLOCK - timedelta(days=7)


def _read_validated_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    requests_df = read_table(spark, data_dir, READ_REQUESTS).filter(
        f"endpoint = '{endpoint}'"
    )
    record_rejected_requests(new_store(spark), requests_df)
    return requests_df


def serve_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for recent quotes and record any rejected requests."""
    return requests.serve_quotes(
        _read_validated_requests(spark, data_dir, "quotes"),
        read_table(spark, data_dir, PRICES),
    )


def serve_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for the latest quote of selected symbols or all symbols."""
    requests_df = read_table(spark, data_dir, READ_REQUESTS)
    return requests.serve_latest_quotes(
        requests_df, read_table(spark, data_dir, PRICES)
    )


def serve_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for recent indicator values and record any rejected requests."""
    requests_df = _read_validated_requests(spark, data_dir, "indicators")
    return requests.serve_indicators(
        requests_df, read_table(spark, data_dir, INDICATORS)
    )


def serve_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for the latest value of selected indicator series or all series."""
    requests_df = read_table(spark, data_dir, READ_REQUESTS)
    return requests.serve_latest_indicators(
        requests_df, read_table(spark, data_dir, INDICATORS)
    )


def serve_available_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for the stored indicator types and their periods."""
    requests_df = read_table(spark, data_dir, READ_REQUESTS)
    return requests.serve_catalogue(
        requests_df, read_table(spark, data_dir, INDICATORS)
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per out-of-range argument of each rejected read request."""
    return requests.rejected_requests(read_table(spark, data_dir, READ_REQUESTS))


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent quotes using the defaults: the latest 100 across all symbols in the last 24 hours."""
    return reads.recent_quotes(read_table(spark, data_dir, PRICES), READ_CLOCK)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol."""
    return reads.latest_quotes(read_table(spark, data_dir, PRICES))


def recent_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent indicator values using the defaults: the latest 100 in the last 24 hours."""
    return reads.recent_indicators(read_table(spark, data_dir, INDICATORS), READ_CLOCK)


def latest_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each indicator series."""
    return reads.latest_indicator_values(read_table(spark, data_dir, INDICATORS))


def available_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored indicator types and their periods."""
    return reads.available_indicators(read_table(spark, data_dir, INDICATORS))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the prices table."""
    return reads.distinct_symbols(read_table(spark, data_dir, PRICES))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of the latest bar per symbol."""
    views.register_latest_prices(read_table(spark, data_dir, PRICES))
    return spark.table("latest_prices")


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of the latest row per indicator series."""
    views.register_latest_indicators(read_table(spark, data_dir, INDICATORS))
    return spark.table("latest_indicators")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view of each symbol's latest price, volume and price change."""
    views.register_market_summary(read_table(spark, data_dir, PRICES))
    return spark.table("market_summary")


def sql_market_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trend and RSI zone using a SQL query over the latest-value views."""
    views.register_latest_prices(read_table(spark, data_dir, PRICES))
    views.register_latest_indicators(read_table(spark, data_dir, INDICATORS))
    return views.screen_market(spark)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past week's close, volume, EMA 21 and RSI 14 for all symbols as chart points."""
    bars = read_table(spark, data_dir, PRICES)
    indicators = read_table(spark, data_dir, INDICATORS)
    return charts.dashboard_panels(bars, indicators, DASHBOARD_START, READ_CLOCK)


def _read_panel_series(spark: SparkSession, data_dir: str, panel: str) -> DataFrame:
    bars = read_table(spark, data_dir, PRICES)
    indicators = read_table(spark, data_dir, INDICATORS)
    return charts.panel_series(bars, indicators, panel, DASHBOARD_START, READ_CLOCK)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close price panel's series in chronological order."""
    return _read_panel_series(spark, data_dir, "close")


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume panel's series in chronological order."""
    return _read_panel_series(spark, data_dir, "volume")


def ema_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EMA 21 panel's series in chronological order."""
    return _read_panel_series(spark, data_dir, "ema_21")


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RSI 14 panel's series in chronological order."""
    return _read_panel_series(spark, data_dir, "rsi_14")


def candlestick_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute candles joined with the stored EMA 21 and RSI 14."""
    bars = read_table(spark, data_dir, PRICES)
    indicators = read_table(spark, data_dir, INDICATORS)
    return charts.candlestick_chart(bars, indicators).drop("bars")


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the close series to the first, last, minimum and maximum points per symbol and hour."""
    return charts.downsample(read_table(spark, data_dir, PRICES))


def export_quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the past week's quotes for watchlist symbols as JSON Lines and read them back."""
    store = new_store(spark)
    export_quotes(
        store,
        read_table(spark, data_dir, PRICES),
        read_table(spark, data_dir, WATCHLIST),
        READ_CLOCK,
    )
    return store.read(QUOTE_EXPORT)
