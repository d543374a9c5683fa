"""Queries that compute approximate quantiles and counts with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import sketches
from candlemill.schemas import PRICES, RAW_BARS, READ_REQUESTS
from candlemill.sources.dataset import read_table


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of bar-to-bar returns for each symbol."""
    return sketches.return_quantiles(read_table(spark, data_dir, PRICES))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar ingestion latency per day."""
    return sketches.ingest_delay(read_table(spark, data_dir, PRICES))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct bar counts in the raw vendor data, to measure duplication."""
    return sketches.distinct_bars(read_table(spark, data_dir, RAW_BARS))


def approx_popular_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently requested symbols."""
    return sketches.popular_symbols(read_table(spark, data_dir, READ_REQUESTS))
