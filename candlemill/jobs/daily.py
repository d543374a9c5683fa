"""Keep the stored daily tables in sync with the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.jobs.writes import restate
from candlemill.operators.candles import daily_aggregates, daily_ohlcv
from candlemill.schemas import DAILY_AGGREGATES, DAILY_OHLCV, PRICES, SESSION_KEY
from candlemill.sources.partitions import Partition
from candlemill.sources.store import Store


def rebuild_daily_aggregates(store: Store, bars: DataFrame) -> None:
    """Overwrite `daily_aggregates`, which contains every bar with its day's open and close."""
    store.table(DAILY_AGGREGATES).replace(daily_aggregates(bars))


def rebuild_daily_ohlcv(store: Store, bars: DataFrame) -> None:
    """Overwrite `daily_ohlcv`, which contains one bar per symbol and day."""
    store.table(DAILY_OHLCV).replace(daily_ohlcv(bars))


def refresh_days(store: Store, symbol_dates: DataFrame) -> None:
    """Recompute `daily_ohlcv` for the given symbols and dates from the stored bars, leaving other rows unchanged.

    A revised bar can lower a day's high, so each day is fully recomputed rather than updated incrementally.
    """
    prices = store.table(PRICES)
    shards = prices.partitions_of(symbol_dates, dated_by="date")
    # Aggregate first so the join processes one row per symbol and day instead of every bar.
    recomputed = daily_ohlcv(prices.read(shards)).join(
        symbol_dates, list(SESSION_KEY), "left_semi"
    )
    restate(
        store.table(DAILY_OHLCV),
        recomputed,
        symbol_dates,
        {Partition(shard.day) for shard in shards},
    )
