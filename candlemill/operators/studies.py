"""Additional technical studies, computed from bars on demand and not stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.numbers import cents, double, percent_change
from candlemill.functions.sql import CUMULATIVE_FRAME, trailing_frame, over
from candlemill.operators.history import (
    CHUNK_ROWS,
    split_history,
    with_date,
    with_running_aggregate,
)
from candlemill.operators.indicators import compute_close_deltas, rolling_mean
from candlemill.operators.smoothing import (
    decay_horizon_rows,
    with_decayed_sums,
    with_ema,
)
from candlemill.schemas import SESSION_KEY

_SESSION_WINDOW = over(SESSION_KEY)
_RUNNING_SESSION_WINDOW = over(SESSION_KEY, frame=CUMULATIVE_FRAME)


def bar_changes(bars: DataFrame) -> DataFrame:
    """Compute each bar's intraday close-to-close delta, gain and loss, and its percent change since the open."""
    deltas = with_date(bars).selectExpr(
        "symbol",
        "ts",
        "c",
        f"c - lag(c) {_SESSION_WINDOW} AS delta",
        f"first(o) {_RUNNING_SESSION_WINDOW} AS day_open",
    )
    return deltas.selectExpr(
        "symbol",
        "ts",
        "delta",
        "CAST(greatest(delta, 0) AS DECIMAL(11,2)) AS gain",
        "CAST(greatest(-delta, 0) AS DECIMAL(11,2)) AS loss",
        f"{percent_change('c', 'day_open')} AS percent_from_open",
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the MACD line, signal line and histogram for sessions with at least `slow` bars."""
    # Smoothing the change since the first close gives the same MACD, and exactly 0 on a flat day.
    deltas = compute_close_deltas(bars).filter(f"group_bars >= {slow}")
    changes = deltas.selectExpr(
        "*", f"sum(delta) {_RUNNING_SESSION_WINDOW} / 100 AS move"
    )
    macd_df = with_ema(
        changes, SESSION_KEY, "move", {"fast": fast, "slow": slow}
    ).selectExpr("*", "fast - slow AS macd")
    signal_df = with_ema(macd_df, SESSION_KEY, "macd", {"signal_line": signal})
    return signal_df.selectExpr(
        "symbol", "ts", "macd", "signal_line", "macd - signal_line AS histogram"
    )


def bollinger_bands(bars: DataFrame, period: int = 20, width: float = 2.0) -> DataFrame:
    """Compute the rolling mean close per session, with bands `width` population standard deviations from it."""
    rolling_stats = compute_close_deltas(bars).selectExpr(
        "symbol",
        "ts",
        f"{rolling_mean('close', period, SESSION_KEY)} AS middle_band",
        f"{double(width)} * stddev_pop(close) {over(SESSION_KEY, frame=trailing_frame(period))} / 100 AS reach",
    )
    return rolling_stats.filter("middle_band IS NOT NULL").selectExpr(
        "symbol",
        "ts",
        "middle_band",
        "middle_band + reach AS upper_band",
        "middle_band - reach AS lower_band",
    )


def wilder_rsi(
    bars: DataFrame, period: int = 14, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute Wilder's RSI over each symbol's full history.

    Average gain and loss are seeded with the simple means of the first `period` changes and then
    smoothed with alpha = 1/`period`. The RSI is null until the close first changes.
    """
    if period < 2:
        raise ValueError(f"period must be at least 2, not {period}")
    decay = (period - 1) / period
    keys = ["symbol", "chunk"]
    deltas = compute_close_deltas(
        split_history(bars, ["symbol"], decay_horizon_rows(decay), chunk_rows),
        keys,
        ["is_warm_up"],
    )
    # Scale up the initial changes to offset their decay, so they have equal weight in the seed average.
    weight = f"IF(position < {period}, pow({double(decay)}, position - {period}), 1)"
    sum_specs = {
        "gains": (f"greatest(delta, 0) * {weight}", decay),
        "moves": (f"abs(delta) * {weight}", decay),
    }
    smoothed = with_decayed_sums(deltas, keys, sum_specs).filter(
        f"NOT is_warm_up AND position >= {period}"
    )
    # Both sums decay to 0 over a long flat period, so compute the RSI on price changes and forward-fill it.
    rsi_expr = f"IF(moves > 0 AND (delta != 0 OR position = {period}), struct(ts, 100 * (gains / moves) AS rsi), NULL)"
    sparse_rsi = smoothed.selectExpr(*keys, "ts", f"{rsi_expr} AS fresh")
    filled_rsi = with_running_aggregate(
        sparse_rsi, ["symbol"], "max", {"reading": "fresh"}, part="chunk"
    )
    return filled_rsi.selectExpr("symbol", "ts", "reading.rsi")


def session_vwap(bars: DataFrame) -> DataFrame:
    """Compute cumulative volume and the VWAP of the typical price per session. Only positive volume counts."""
    typical_prices = with_date(bars).selectExpr(
        *SESSION_KEY,
        "ts",
        "greatest(v, 0) AS volume",
        f"{cents('h + l + c')} / 300 AS typical",
    )
    running_totals = typical_prices.selectExpr(
        "symbol",
        "ts",
        f"sum(volume) {_RUNNING_SESSION_WINDOW} AS running_volume",
        f"sum(typical * volume) {_RUNNING_SESSION_WINDOW} AS turnover",
    )
    return running_totals.selectExpr(
        "symbol", "ts", "running_volume", "try_divide(turnover, running_volume) AS vwap"
    )


def volume_spikes(bars: DataFrame, period: int = 20, factor: int = 5) -> DataFrame:
    """Return bars with at least `factor` times the mean volume of the preceding `period` bars in the session."""
    lookback_window = over(
        SESSION_KEY, frame=f"ROWS BETWEEN {period} PRECEDING AND 1 PRECEDING"
    )
    # Decimals keep sums and products exact where 64-bit integers would overflow.
    volume = "CAST(v AS DECIMAL(19,0))"
    rolling_volume = with_date(bars.filter("v >= 0")).selectExpr(
        "symbol",
        "ts",
        "v",
        f"row_number() {_SESSION_WINDOW} - 1 AS position",
        f"sum({volume}) {lookback_window} AS recent",
    )
    is_spike = f"{volume} * {period} >= recent * {factor}"
    spikes = rolling_volume.filter(
        f"position >= {period} AND recent > 0 AND {is_spike}"
    )
    baseline = f"CAST(recent AS DOUBLE) / {period} AS baseline"
    return spikes.selectExpr("symbol", "ts", "v", baseline, "v / baseline AS ratio")
