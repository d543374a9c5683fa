"""Normalize vendor rows and indicator values to the storage schema, and separate out invalid rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import (
    fits_indicator_type,
    fits_price,
    round_indicator,
    round_price,
)
from candlemill.functions.sql import evaluate_once
from candlemill.functions.times import parse_bar_time
from candlemill.operators.merge import latest_per_key

# Maps each stored price column to its vendor column name.
VENDOR_PRICE_COLUMNS = {"o": "open", "h": "high", "l": "low", "c": "close"}

_BAR_REJECTION_REASON = f"""
    CASE WHEN symbol IS NULL THEN 'missing_symbol'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN {" OR ".join(f"{name} IS NULL OR isnan({name})" for name in VENDOR_PRICE_COLUMNS.values())}
              THEN 'missing_price'
         WHEN NOT ({" AND ".join(map(fits_price, VENDOR_PRICE_COLUMNS.values()))}) THEN 'price_overflow'
         WHEN volume IS NULL THEN 'missing_volume'
    END"""

_VALUE_REJECTION_REASON = f"""
    CASE WHEN symbol IS NULL OR ts IS NULL OR indicator_type IS NULL OR period IS NULL THEN 'missing_key'
         WHEN value IS NULL OR isnan(value) THEN 'missing_value'
         WHEN NOT {fits_indicator_type("value")} THEN 'value_overflow'
    END"""


def _with_parsed_timestamp(vendor_rows: DataFrame) -> DataFrame:
    if "ts" in vendor_rows.columns:
        return vendor_rows
    return vendor_rows.selectExpr(
        "*", f"{evaluate_once(parse_bar_time('bar_time'))} AS ts"
    )


def _valid_bars(vendor_rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    price_exprs = [
        f"{source} AS {name}" for name, source in VENDOR_PRICE_COLUMNS.items()
    ]
    valid_rows = _with_parsed_timestamp(vendor_rows).filter(
        f"{_BAR_REJECTION_REASON} IS NULL"
    )
    return valid_rows.selectExpr(
        *keep, "upper(symbol) AS symbol", "ts", *price_exprs, "volume AS v"
    )


def _round_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {name: expr(round_price(name)) for name in VENDOR_PRICE_COLUMNS}
    )


def normalize_bars(
    vendor_rows: DataFrame, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Convert valid vendor rows to bars with uppercase symbols, UTC timestamps and prices rounded to cents.

    The timestamp is parsed from the `bar_time` string, unless a reader has already provided `ts`.
    Duplicates and revisions are retained. The columns in `keep` are passed through.
    """
    return _round_prices(_valid_bars(vendor_rows, keep))


def deduplicate_bars(
    vendor_rows: DataFrame,
    order: str = "row_id",
    keep: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Normalize like `normalize_bars`, keeping each bar's latest version by `order` with a `deliveries` count.

    `within` adds columns to the deduplication key, for example to deduplicate each fetch separately.
    """
    versions = _valid_bars(vendor_rows, [*within, *keep])
    return _round_prices(
        latest_per_key(
            versions, [*within, "symbol", "ts"], order, count_as="deliveries"
        )
    )


def rejected_bars(vendor_rows: DataFrame) -> DataFrame:
    """Return the rows rejected by `normalize_bars`, unchanged, each with the first matching `reason`."""
    validated = _with_parsed_timestamp(vendor_rows).selectExpr(
        *vendor_rows.columns, f"{_BAR_REJECTION_REASON} AS reason"
    )
    return validated.filter("reason IS NOT NULL")


def normalize_indicator_values(values: DataFrame) -> DataFrame:
    """Return indicator rows with a complete key and an in-range `value`, rounded to the storage type."""
    return values.filter(f"{_VALUE_REJECTION_REASON} IS NULL").withColumn(
        "value", expr(round_indicator("value"))
    )


def has_rejected_value(series_columns: Iterable[str]) -> str:
    """Build a predicate for wide rows (one column per series), true if `rejected_values` would flag any value."""
    invalid_conditions = (
        f"{name} IS NOT NULL AND (isnan({name}) OR NOT {fits_indicator_type(name)})"
        for name in series_columns
    )
    return " OR ".join(["symbol IS NULL", "ts IS NULL", *invalid_conditions])


def rejected_values(values: DataFrame) -> DataFrame:
    """Return the rows rejected by `normalize_indicator_values`, unchanged, each with its `reason`."""
    return values.selectExpr("*", f"{_VALUE_REJECTION_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )
