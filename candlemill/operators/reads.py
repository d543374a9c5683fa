"""Read queries for a single request. See `requests` for serving a table of requests in one batch.

A query with no matches returns no rows. An out-of-range argument raises `ValueError`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, posexplode

from candlemill.functions.sql import exprs
from candlemill.operators.filters import (
    DEFAULT_HOURS,
    DEFAULT_LIMIT,
    MAX_LIMIT,
    check_range,
    filter_lookback,
    filter_series,
)
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import SERIES_KEY

# Response schemas: full column names, and doubles instead of decimals.
QUOTE_RECORD_COLUMNS = (
    "symbol",
    "ts AS timestamp",
    "CAST(o AS DOUBLE) AS open",
    "CAST(h AS DOUBLE) AS high",
    "CAST(l AS DOUBLE) AS low",
    "CAST(c AS DOUBLE) AS close",
    "v AS volume",
)
INDICATOR_RECORD_COLUMNS = (
    "symbol",
    "ts AS timestamp",
    "indicator_type",
    "CAST(value AS DOUBLE) AS value",
    "period",
)


def to_quote_records(bars: DataFrame) -> DataFrame:
    """Project stored bars to the quote response schema."""
    return bars.selectExpr(*QUOTE_RECORD_COLUMNS)


def to_indicator_records(indicators: DataFrame) -> DataFrame:
    """Project stored indicator rows to the indicator response schema."""
    return indicators.selectExpr(*INDICATOR_RECORD_COLUMNS)


def latest_prices(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol, regardless of age."""
    return latest_per_key(bars.drop("date"), ["symbol"], "ts")


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return the latest row for each series, regardless of age."""
    return latest_per_key(indicators.drop("date"), SERIES_KEY, "ts")


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Return the distinct symbols in `bars`."""
    return bars.select("symbol").distinct()


def recent_quotes(
    bars: DataFrame,
    clock: datetime,
    symbol: str | None = None,
    limit: int = DEFAULT_LIMIT,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the latest `limit` quotes from the last `hours`, for one symbol or across all symbols."""
    check_range("limit", limit, MAX_LIMIT)
    candidates = filter_series(filter_lookback(bars, clock, hours), symbol)
    return to_quote_records(candidates.orderBy(desc("ts"), "symbol").limit(limit))


def parse_symbol_list(symbols: str | None) -> list[str]:
    """Parse a comma-separated string into trimmed, uppercase symbols."""
    return [entry.strip().upper() for entry in symbols.split(",")] if symbols else []


def latest_quotes(bars: DataFrame, symbols: str | None = None) -> DataFrame:
    """Return the latest quote for each entry of a comma-separated list, in list order. Defaults to all symbols."""
    requested_symbols = parse_symbol_list(symbols)
    if not requested_symbols:
        return to_quote_records(latest_prices(bars))
    symbol_positions = bars.sparkSession.range(1).select(
        posexplode(lit(requested_symbols)).alias("position", "symbol")
    )
    latest_bars = latest_prices(bars.filter(col("symbol").isin(requested_symbols)))
    return to_quote_records(
        latest_bars.join(symbol_positions, "symbol").orderBy("position")
    )


def recent_indicators(
    indicators: DataFrame,
    clock: datetime,
    symbol: str | None = None,
    indicator_type: str | None = None,
    period: int | None = None,
    limit: int = DEFAULT_LIMIT,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the latest `limit` values from the last `hours`, across all matching series."""
    check_range("limit", limit, MAX_LIMIT)
    candidates = filter_series(
        filter_lookback(indicators, clock, hours), symbol, indicator_type, period
    )
    return to_indicator_records(
        candidates.orderBy(desc("ts"), *SERIES_KEY).limit(limit)
    )


def latest_indicator_values(
    indicators: DataFrame, symbol: str | None = None, indicator_type: str | None = None
) -> DataFrame:
    """Return the latest value for each matching series."""
    return to_indicator_records(
        latest_indicators(filter_series(indicators, symbol, indicator_type))
    )


def indicator_catalogue(indicators: DataFrame) -> DataFrame:
    """Return one row with a map from each stored indicator type to its ascending periods, and the type count."""
    return _periods_by_type(indicators).agg(
        *exprs(
            "map_from_entries(array_sort(collect_list(struct(indicator_type, periods)))) AS available_indicators",
            "count(*) AS total_types",
        )
    )


def available_indicators(indicators: DataFrame) -> DataFrame:
    """Return the catalogue as a flat table: one row per indicator type, with comma-separated periods."""
    type_periods = _periods_by_type(indicators)
    formatted = type_periods.selectExpr(
        "indicator_type", "array_join(CAST(periods AS ARRAY<STRING>), ',') AS periods"
    )
    return formatted.withColumn(
        "total_types", type_periods.selectExpr("count_if(size(periods) > 0)").scalar()
    )


def _periods_by_type(indicators: DataFrame) -> DataFrame:
    return indicators.groupBy("indicator_type").agg(
        expr("array_sort(collect_set(period)) AS periods")
    )
