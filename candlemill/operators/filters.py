"""Row filters by time, series and symbol. All of them are pushed down to the scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.times import as_utc, timestamp_literal, utc_date
from candlemill.operators.joins import lookup_join

# Default and maximum values for the read query arguments; the minimum for both is 1.
DEFAULT_HOURS, MAX_HOURS = 24, 168
DEFAULT_LIMIT, MAX_LIMIT = 100, 1000


def check_range(name: str, value: int, max_value: int) -> None:
    """Raise `ValueError` unless `value` is between 1 and `max_value` inclusive."""
    if not 1 <= value <= max_value:
        raise ValueError(f"{name} must be from 1 to {max_value}, not {value}")


def filter_time_range(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep rows with `ts` from `start` to `end` inclusive. On a store scan, other date partitions are pruned."""
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound is not None:
            df = df.filter(f"ts {comparison} {timestamp_literal(bound)}")
            if "date" in df.columns:
                df = df.filter(
                    f"date {comparison} {utc_date(timestamp_literal(bound))}"
                )
    return df


def filter_since_earliest(df: DataFrame, bounds_df: DataFrame, start: str) -> DataFrame:
    """Filter like `filter_time_range`, starting at the minimum of the `start` expression over `bounds_df`."""
    df = df.filter(col("ts") >= bounds_df.selectExpr(f"min({start})").scalar())
    if "date" in df.columns:
        df = df.filter(
            col("date") >= bounds_df.selectExpr(utc_date(f"min({start})")).scalar()
        )
    return df


def filter_lookback(
    df: DataFrame, now: datetime, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Keep rows at most `hours` old, including rows with timestamps after `now`."""
    check_range("hours", hours, MAX_HOURS)
    return filter_time_range(df, start=as_utc(now) - timedelta(hours=hours))


def filter_series(
    df: DataFrame,
    symbol: str | None = None,
    indicator_type: str | None = None,
    period: int | None = None,
) -> DataFrame:
    """Filter by symbol, type and period. Arguments are case-insensitive; `None`, "" and 0 match any value."""
    criteria = {
        "symbol": (symbol or "").upper(),
        "indicator_type": (indicator_type or "").lower(),
        "period": period,
    }
    for name, value in criteria.items():
        if value:
            df = df.filter(col(name) == value)
    return df


def watchlist_members(watchlist: DataFrame) -> DataFrame:
    """Return the distinct uppercased symbols of each watchlist."""
    return (
        watchlist.filter("symbol IS NOT NULL")
        .selectExpr("list_id", "upper(symbol) AS symbol")
        .distinct()
    )


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct uppercased symbols across all watchlists."""
    return (
        watchlist.filter("symbol IS NOT NULL")
        .selectExpr("upper(symbol) AS symbol")
        .distinct()
    )


def filter_watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose symbol is on a watchlist. Symbols on several lists do not produce duplicates."""
    return lookup_join(df, watched_symbols(watchlist), ["symbol"], "left_semi")
