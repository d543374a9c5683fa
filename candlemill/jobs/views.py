"""Make the tables and their standard views available to `spark.sql` by name.

A store's short names are views over its catalog tables, so they reflect later loads and cleanups. The
latest-value views and the market summary read small tables maintained by the jobs instead of scanning history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import literal
from candlemill.jobs.latest import create_latest_tables
from candlemill.operators.reads import latest_indicators, latest_prices
from candlemill.operators.signals import rsi_zone
from candlemill.operators.summary import market_summary, market_summary_query
from candlemill.schemas import (
    DAILY_AGGREGATES,
    DAILY_OHLCV,
    MAIN_TABLES,
    SUMMARY_PRICES,
)
from candlemill.sources.store import Store

SCREENER_SQL = f"""
    SELECT bar.symbol, bar.ts, bar.c,
           ema.value AS ema_21, ema.ts AS ema_ts,
           rsi.value AS rsi_14, rsi.ts AS rsi_ts,
           CASE WHEN bar.c > ema.value THEN 'above'
                WHEN bar.c < ema.value THEN 'below'
                WHEN bar.c = ema.value THEN 'equal' END AS trend,
           {rsi_zone("rsi.value")} AS zone
    FROM latest_prices bar
    LEFT JOIN latest_indicators ema ON ema.symbol = bar.symbol AND ema.indicator_type = 'ema' AND ema.period = 21
    LEFT JOIN latest_indicators rsi ON rsi.symbol = bar.symbol AND rsi.indicator_type = 'rsi' AND rsi.period = 14
"""
_SUMMARY_FUNCTION_SQL = """
    CREATE OR REPLACE {kind} FUNCTION {prefix}get_market_summary() RETURNS TABLE
    RETURN SELECT * FROM {prefix}market_summary ORDER BY symbol
"""


def register_latest_prices(bars: DataFrame) -> None:
    """Register the `latest_prices` temp view with the latest bar for each symbol."""
    latest_prices(bars).createOrReplaceTempView("latest_prices")


def register_latest_indicators(indicators: DataFrame) -> None:
    """Register the `latest_indicators` temp view with the latest row for each series."""
    latest_indicators(indicators).createOrReplaceTempView("latest_indicators")


def register_market_summary(bars: DataFrame) -> None:
    """The view `market_summary`, and the table function `get_market_summary()`, which sorts it by symbol."""
    market_summary(bars).createOrReplaceTempView("market_summary")
    bars.sparkSession.sql(_SUMMARY_FUNCTION_SQL.format(kind="TEMPORARY", prefix=""))


def register_store_views(store: Store) -> None:
    """Register the store's tables as temp views under their short names, along with the market summary.

    The main, latest-value and daily tables are created if they are missing.
    """
    _create_sql_objects(store, "TEMPORARY", "")


def publish_store(store: Store, database: str = "default") -> None:
    """Create the same views and function as `register_store_views`, but as permanent objects in `database`.

    Any session that shares the catalog can use them without setup and without this library.
    Existing objects with the same names in that database are replaced.
    """
    if not database.isidentifier() or database == store.database:
        raise ValueError(f"{database!r} cannot hold the store's names")
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {literal(f'{store.location}/published')}"
    )
    _create_sql_objects(store, "", f"`{database}`.")


def _create_sql_objects(store: Store, kind: str, prefix: str) -> None:
    for spec in (*MAIN_TABLES, DAILY_AGGREGATES, DAILY_OHLCV):
        store.table(spec).create()
    create_latest_tables(store)
    views = {
        spec.name: f"SELECT {', '.join(spec.scanned_columns)} FROM {store.table(spec).name}"
        for spec in store.tables()
    }
    views["market_summary"] = market_summary_query(store.table(SUMMARY_PRICES).name)
    for name, query in views.items():
        store.spark.sql(f"CREATE OR REPLACE {kind} VIEW {prefix}{name} AS {query}")
    store.spark.sql(_SUMMARY_FUNCTION_SQL.format(kind=kind, prefix=prefix))


def screen_market(spark: SparkSession) -> DataFrame:
    """Return each symbol's trend (latest close versus EMA 21) and RSI zone from the two latest-value views."""
    return spark.sql(SCREENER_SQL)
