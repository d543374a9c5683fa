"""Statistical and machine learning queries over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import forecasts, market, neighbours, outliers, sessions
from candlemill.plans.clocks import TRAINING_END
from candlemill.schemas import PRICES
from candlemill.sources.dataset import read_table


def fit_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta by regressing its daily returns on market returns."""
    return market.market_beta(read_table(spark, data_dir, PRICES))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's loading on the first principal component of daily returns."""
    return market.market_factor(read_table(spark, data_dir, PRICES))


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by daily returns."""
    return neighbours.similar_symbols(read_table(spark, data_dir, PRICES))


def tune_ema_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the EMA period that best predicts each symbol's next close, using the last week as the test set."""
    return forecasts.tune_ema_span(read_table(spark, data_dir, PRICES), TRAINING_END)


def predict_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next close is higher for each bar in the last week."""
    return forecasts.predict_next_move(
        read_table(spark, data_dir, PRICES), TRAINING_END
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each bar in the last week from the preceding bars."""
    return forecasts.forecast_volume(read_table(spark, data_dir, PRICES), TRAINING_END)


def cluster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trading sessions into four clusters by intraday volume profile."""
    return sessions.cluster_sessions(read_table(spark, data_dir, PRICES))


def clip_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical bar-to-bar return after removing outliers."""
    return outliers.clip_return_outliers(read_table(spark, data_dir, PRICES))


def score_unusual_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by its distance from the symbol's typical return, range and volume to help find bad prints."""
    return outliers.score_unusual_bars(read_table(spark, data_dir, PRICES))
