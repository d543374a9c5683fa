"""Cross-symbol queries for market-wide and watchlist analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import returns, summary, watchlists
from candlemill.schemas import PRICES, WATCHLIST
from candlemill.sources.dataset import read_table


def market_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly point-in-time snapshots of the market summary."""
    return summary.market_summary_history(read_table(spark, data_dir, PRICES))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols trading above, below or at their daily open for each minute."""
    return summary.market_breadth(read_table(spark, data_dir, PRICES))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return returns.top_movers(read_table(spark, data_dir, PRICES))


def symbol_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volatility and maximum drawdown."""
    return returns.risk_summary(read_table(spark, data_dir, PRICES))


def watchlist_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns of each watchlist as an equal-weighted basket."""
    return watchlists.basket_returns(
        read_table(spark, data_dir, WATCHLIST), read_table(spark, data_dir, PRICES)
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist."""
    return watchlists.watched_correlations(
        read_table(spark, data_dir, WATCHLIST), read_table(spark, data_dir, PRICES)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components formed by highly correlated watchlist pairs."""
    return watchlists.comovement_groups(
        read_table(spark, data_dir, WATCHLIST), read_table(spark, data_dir, PRICES)
    )
