"""Aggregate trades into OHLCV bars and resample bars to longer intervals. Bars are labelled by start time."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, expr, lit

from candlemill.functions.sql import UNBOUNDED_FRAME, exprs, over
from candlemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    utc_date,
)
from candlemill.operators.history import with_date
from candlemill.schemas import BAR_VALUES, SESSION_KEY

INTERVALS = {"5m": 5 * MINUTE, "15m": 15 * MINUTE, "1h": HOUR, "1d": DAY}

_OHLCV_AGGREGATES = (
    "min_by(o, ts) AS o",
    "max(h) AS h",
    "min(l) AS l",
    "max_by(c, ts) AS c",
    "sum(v) AS v",
)


def resample(bars: DataFrame, seconds: int) -> DataFrame:
    """Resample bars to the given interval, aligned to 00:00 UTC. The `bars` column counts the source bars."""
    buckets = bars.groupBy("symbol", expr(f"{bucket_start('ts', seconds)} AS start"))
    return buckets.agg(
        *exprs(*_OHLCV_AGGREGATES, "count(*) AS bars")
    ).withColumnRenamed("start", "ts")


def resample_all(
    bars: DataFrame, intervals: Mapping[str, int] = INTERVALS
) -> DataFrame:
    """Resample bars to several named intervals in one scan, rolling up from the finest granularity.

    No bucket crosses a `span` boundary, so one shuffle of the finest bars serves all intervals.
    """
    interval_map = create_map(
        *(lit(item) for pair in intervals.items() for item in pair)
    )
    base_bars = resample(bars, math.gcd(*intervals.values()))
    with_span = base_bars.selectExpr(
        "*", f"{bucket_number('ts', math.lcm(*intervals.values()))} AS span"
    )
    exploded = with_span.repartition("symbol", "span").select(
        "*", explode(interval_map).alias("bar_interval", "seconds")
    )
    start_expr = (
        "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), seconds)) AS start"
    )
    buckets = exploded.groupBy("bar_interval", "symbol", "span", expr(start_expr))
    return (
        buckets.agg(*exprs(*_OHLCV_AGGREGATES, "sum(bars) AS bars"))
        .withColumnRenamed("start", "ts")
        .drop("span")
    )


def exchange_bars(
    bars: DataFrame,
    zone: str = "America/New_York",
    opens: time = time(9, 30),
    closes: time = time(16, 0),
    seconds: int = HOUR,
) -> DataFrame:
    """Resample bars within an exchange's trading hours, aligned to its local opening time on every date."""
    zone = ZoneInfo(zone).key
    open_seconds, close_seconds = (
        t.hour * HOUR + t.minute * MINUTE + t.second for t in (opens, closes)
    )
    localized = bars.selectExpr(
        "*", f"unix_seconds(from_utc_timestamp(ts, '{zone}')) AS wall_clock"
    )
    in_trading_hours = localized.filter(
        f"pmod(wall_clock, {DAY}) >= {open_seconds} AND pmod(wall_clock, {DAY}) < {close_seconds}"
    )
    local_start_expr = f"timestamp_seconds(wall_clock - (pmod(wall_clock, {DAY}) - {open_seconds}) % {seconds}) AS local_start"
    candles = in_trading_hours.groupBy("symbol", expr(local_start_expr)).agg(
        *exprs(*_OHLCV_AGGREGATES, "count(*) AS bars")
    )
    return candles.selectExpr(
        "symbol",
        f"to_utc_timestamp(local_start, '{zone}') AS ts",
        f"{utc_date('local_start')} AS local_date",
        *BAR_VALUES,
        "bars",
    )


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Drop incomplete trades, uppercase symbols and deduplicate. Redelivered trades are exact duplicates."""
    complete_ticks = ticks.filter(
        "symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL"
    )
    return complete_ticks.selectExpr(
        "tick_id", "upper(symbol) AS symbol", "ts", "price", "quantity"
    ).distinct()


def trades_to_bars(trades: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Aggregate the output of `clean_trades` into bars. Timestamp ties are ordered by ascending `tick_id`."""
    buckets = trades.groupBy("symbol", expr(f"{bucket_start('ts', seconds)} AS start"))
    return buckets.agg(
        *exprs(
            "min_by(price, struct(ts, tick_id)) AS o",
            "max(price) AS h",
            "min(price) AS l",
            "max_by(price, struct(ts, tick_id)) AS c",
            "sum(quantity) AS v",
            "count(*) AS trades",
        )
    ).withColumnRenamed("start", "ts")


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one OHLCV row per symbol and UTC day."""
    return resample(bars, DAY).selectExpr(
        "symbol",
        f"{utc_date('ts')} AS date",
        "l AS day_low",
        "h AS day_high",
        "o AS day_open",
        "c AS day_close",
        "v AS day_volume",
        "bars AS data_points",
    )


def daily_aggregates(bars: DataFrame) -> DataFrame:
    """Return one row per bar, with that day's open and close.

    The other columns describe the individual bar, and `day_low` is that bar's open. Existing reports
    depend on this format; use `daily_ohlcv` for a true daily summary.
    """
    day_window = over(SESSION_KEY, frame=UNBOUNDED_FRAME)
    return with_date(bars).selectExpr(
        *SESSION_KEY,
        "o AS day_low",
        "h AS day_high",
        f"first(o) {day_window} AS day_open",
        f"last(c) {day_window} AS day_close",
        "v AS day_volume",
        "1L AS data_points",
    )
