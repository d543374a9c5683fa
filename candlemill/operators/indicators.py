"""Stored indicators: exponential and simple moving averages (EMA, SMA) and the relative strength index (RSI).

Windows are measured in bars rather than minutes, so time gaps have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.functions.numbers import cents
from candlemill.functions.sql import UNBOUNDED_FRAME, exprs, trailing_frame, over
from candlemill.operators.exchanges import UTC_DAYS, ExchangeZones
from candlemill.operators.history import (
    CHUNK_ROWS,
    distinct_symbol_dates,
    split_history,
)
from candlemill.operators.joins import join_by_bar
from candlemill.operators.normalize import normalize_indicator_values
from candlemill.operators.smoothing import ema_decay, decay_horizon_rows, with_ema
from candlemill.schemas import BAR_KEY, SESSION_KEY
from candlemill.session import spread


@dataclass(frozen=True)
class IndicatorSet:
    """The indicator series to compute. A group needs at least `min_bars` bars and a full period for each series."""

    ema_periods: tuple[int, ...] = (9, 21, 50)
    rsi_periods: tuple[int, ...] = (14,)
    sma_periods: tuple[int, ...] = ()
    min_bars: int = 20

    def __post_init__(self) -> None:
        periods = [period for _, period in self.series.values()]
        if not periods or min(periods) < 1:
            raise ValueError(
                f"give at least one period, and none below 1, not {periods}"
            )

    @property
    def series(self) -> dict[str, tuple[str, int]]:
        """Mapping from column name, such as `ema_21`, to indicator type and period."""
        periods_by_type = {
            "ema": self.ema_periods,
            "rsi": self.rsi_periods,
            "sma": self.sma_periods,
        }
        return {
            f"{indicator_type}_{period}": (indicator_type, period)
            for indicator_type, periods in periods_by_type.items()
            for period in periods
        }

    @property
    def condition(self) -> str:
        """SQL predicate matching rows in the storage format that belong to any of these series."""
        return (
            "("
            + " OR ".join(
                is_series(indicator_type, period)
                for indicator_type, period in self.series.values()
            )
            + ")"
        )


STANDARD_INDICATORS = IndicatorSet()
CHART_INDICATORS = IndicatorSet(ema_periods=(21,))


def is_series(indicator_type: str, period: int) -> str:
    """Build a SQL predicate matching rows in the storage format with exactly this type and period."""
    return f"(indicator_type = '{indicator_type}' AND period = {period})"


def compute_close_deltas(
    bars: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    keep: Sequence[str] = (),
    zones: ExchangeZones = UTC_DAYS,
) -> DataFrame:
    """Compute each bar's zero-based `position`, its group size `group_bars`, and `close` and `delta` in cents.

    `delta` is the change from the previous close, or 0 for the first bar.
    """
    closes = zones.dated(bars).selectExpr(*keys, *keep, "ts", f"{cents('c')} AS close")
    return spread(closes, keys).selectExpr(
        "*",
        f"row_number() {over(keys)} - 1 AS position",
        f"count(*) {over(keys, frame=UNBOUNDED_FRAME)} AS group_bars",
        f"coalesce(close - lag(close) {over(keys)}, 0) AS delta",
    )


def rolling_mean(cents_expr: str, period: int, keys: Sequence[str]) -> str:
    """Build a SQL expression for the `period`-bar mean of `cents_expr` as a price; null until the window is full."""
    rolling_sum = f"sum({cents_expr}) {over(keys, frame=trailing_frame(period))}"
    return f"IF(position >= {period - 1}, {rolling_sum} / {100 * period}, NULL)"


def rsi(period: int, keys: Sequence[str]) -> str:
    """Build a SQL expression for RSI: gains as a percentage of total absolute change over the last `period` bars.

    The result is null until the window is full, and when the close is flat throughout the window.
    """
    window = over(keys, frame=trailing_frame(period))
    gain_pct = (
        f"try_divide(100 * sum(greatest(delta, 0)) {window}, sum(abs(delta)) {window})"
    )
    return f"IF(position >= {period - 1}, {gain_pct}, NULL)"


def with_rolling_indicators(
    deltas: DataFrame, keys: Sequence[str], wanted: IndicatorSet
) -> DataFrame:
    """Add the fixed-window indicators, RSI and SMA, to the output of `compute_close_deltas`."""
    rolling_exprs = [
        f"{rsi(period, keys)} AS rsi_{period}" for period in set(wanted.rsi_periods)
    ]
    rolling_exprs += [
        f"{rolling_mean('close', period, keys)} AS sma_{period}"
        for period in set(wanted.sma_periods)
    ]
    return deltas.selectExpr("*", *rolling_exprs)


def with_indicators(
    deltas: DataFrame, keys: Sequence[str], wanted: IndicatorSet
) -> DataFrame:
    """Add one unrounded column per series to the output of `compute_close_deltas`, with no look-ahead."""
    ema_periods = {f"ema_{period}": period for period in wanted.ema_periods}
    return with_ema(
        with_rolling_indicators(deltas, keys, wanted), keys, "close / 100", ema_periods
    )


def _mask_short_series(wanted: IndicatorSet, bars: str) -> list[str]:
    return [
        f"IF({bars} >= {period}, {name}, NULL) AS {name}"
        for name, (_, period) in wanted.series.items()
    ]


def compute_session_indicators(
    bars: DataFrame,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    within: Sequence[str] = (),
    zones: ExchangeZones = UTC_DAYS,
) -> DataFrame:
    """Compute one unrounded column per series for each bar, resetting daily in the symbol's time zone.

    `within` lists additional grouping columns, such as the bar's source fetch. Days with too few
    bars are dropped; once a day has enough, its early bars get values too.
    """
    keys = [*within, *SESSION_KEY]
    deltas = compute_close_deltas(bars, keys, zones=zones).filter(
        f"group_bars >= {wanted.min_bars}"
    )
    return with_indicators(deltas, keys, wanted).selectExpr(
        *keys, "ts", *_mask_short_series(wanted, "group_bars")
    )


def history_indicators(
    bars: DataFrame,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute indicators like `compute_session_indicators`, but over each symbol's full history with no daily reset."""
    warm_up_rows = max(
        decay_horizon_rows(ema_decay(period)) if indicator_type == "ema" else period
        for indicator_type, period in wanted.series.values()
    )
    chunks = split_history(bars, ["symbol"], warm_up_rows, chunk_rows).filter(
        f"history_rows >= {wanted.min_bars}"
    )
    keys = ["symbol", "chunk"]
    indicators = with_indicators(
        compute_close_deltas(chunks, keys, ["history_rows", "is_warm_up"]), keys, wanted
    )
    return indicators.filter("NOT is_warm_up").selectExpr(
        "symbol", "ts", *_mask_short_series(wanted, "history_rows")
    )


def stack_indicators(
    wide_df: DataFrame,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the series columns into the long storage format, with one row per non-null value."""
    stack_args = ", ".join(
        f"'{indicator_type}', {name}, {period}"
        for name, (indicator_type, period) in wanted.series.items()
    )
    stack_expr = (
        f"stack({len(wanted.series)}, {stack_args}) AS (indicator_type, value, period)"
    )
    return wide_df.selectExpr(*keep, "symbol", "ts", stack_expr).filter(
        "value IS NOT NULL"
    )


def latest_value_aggregates(wanted: IndicatorSet) -> list[str]:
    """Build aggregate expressions that pivot the storage format to one column per series with its latest value per group."""
    return [
        f"max_by(value, IF({is_series(indicator_type, period)}, ts, NULL)) AS {name}"
        for name, (indicator_type, period) in wanted.series.items()
    ]


def with_stored_indicators(
    bars: DataFrame, indicators: DataFrame, wanted: IndicatorSet = STANDARD_INDICATORS
) -> DataFrame:
    """Left-join each bar to its values in `indicators`, pivoted to one column per series."""
    pivoted = (
        indicators.filter(wanted.condition)
        .groupBy(*BAR_KEY)
        .agg(*exprs(*latest_value_aggregates(wanted)))
    )
    return join_by_bar(bars, pivoted)


def compute_indicator_values(
    bars: DataFrame,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    within: Sequence[str] = (),
    zones: ExchangeZones = UTC_DAYS,
) -> DataFrame:
    """Compute unrounded session indicators in the storage format."""
    return stack_indicators(
        compute_session_indicators(bars, wanted, within, zones), wanted, within
    )


def calculate_indicators(
    bars: DataFrame,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    within: Sequence[str] = (),
    zones: ExchangeZones = UTC_DAYS,
) -> DataFrame:
    """Compute session indicators for storage, rounding to four decimal places and dropping values that overflow."""
    return normalize_indicator_values(
        compute_indicator_values(bars, wanted, within, zones)
    )


def days_at_risk_of_overflow(bars: DataFrame) -> DataFrame:
    """Return the symbols and dates whose values may overflow the storage type. A mean never exceeds its largest close."""
    return distinct_symbol_dates(bars.filter("c > 999999.99 OR c < -999999.99"))
