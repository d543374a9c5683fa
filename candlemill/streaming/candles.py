"""Streaming aggregation of trades into bars, and of vendor bars into candles.

Both jobs recompute every hour affected by a batch. This is a single aggregation over sorted files,
which is cheaper than a join to find the changed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import DAY, HOUR, MINUTE
from candlemill.jobs.writes import insert_absent, upsert_latest
from candlemill.operators.candles import resample, trades_to_bars, clean_trades
from candlemill.operators.normalize import deduplicate_bars
from candlemill.schemas import CANDLE_BARS, CANDLES, TRADE_BARS, TRADES
from candlemill.session import cached
from candlemill.sources.partitions import expand_hourly_partitions
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_stream


def start_trade_bars(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `trade_bars` with one bar per symbol and minute, aggregated from deduplicated trades."""

    def process_batch(batch: DataFrame) -> None:
        trades = store.table(TRADES)
        affected = insert_absent(trades, clean_trades(batch))
        store.table(TRADE_BARS).replace(trades_to_bars(trades.read(affected)), affected)

    return start_stream(store, TRADE_BARS.name, ticks, process_batch, every)


def start_candles(
    store: Store,
    vendor_rows: DataFrame,
    seconds: int = 5 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `candles` from the latest version of each bar, so superseded versions do not affect the result."""
    if seconds < 1 or DAY % seconds:
        raise ValueError(
            f"a day must hold a whole number of candles, but they are {seconds} seconds long"
        )
    # Maximum number of hours a candle can extend past the hour in which it starts.
    overlap_hours = -(-seconds // HOUR) if HOUR % seconds else 0

    def process_batch(batch: DataFrame) -> None:
        bars_table = store.table(CANDLE_BARS)
        candles = store.table(CANDLES)
        with cached(deduplicate_bars(batch)) as bars:
            affected = expand_hourly_partitions(
                upsert_latest(bars_table, bars, "row_id"), before=overlap_hours
            )
        resampled = resample(
            bars_table.read(expand_hourly_partitions(affected, after=overlap_hours)),
            seconds,
        )
        candles.replace(candles.within(resampled, affected), affected)

    return start_stream(store, CANDLES.name, vendor_rows, process_batch, every)
