"""Tests for indicators against hand-computed values and, for long series, sequential reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from candlemill.jobs.loading import quarantine_oversized
from candlemill.operators import studies
from candlemill.operators.indicators import (
    IndicatorSet,
    calculate_indicators,
    history_indicators,
    compute_session_indicators,
)
from candlemill.schemas import REJECTED_VALUES
from tests.frames import NOON, at, bar, column, money, prices, rows, series, to_pandas


def ramp(count: int, start: float = 150, step: float = 0.5) -> list[float]:
    return [start + step * index for index in range(count)]


def random_walk(count: int, seed: int = 1) -> list[float]:
    return list(
        (10_000 + np.random.default_rng(seed).integers(-20, 21, count).cumsum()) / 100
    )


def make_uneven_day_bars(closes: list[float]) -> list[dict]:
    """Build bars with skewed daily row counts, so that some days far exceed the chunk size."""
    rng, bars, day = random.Random(2), [], NOON
    while len(bars) < len(closes):
        count = rng.choice([1, 1, 1, 2, 5, 40, 300, 300, 5000])
        bars += series(closes[len(bars) : len(bars) + count], start=day, step_s=1)
        day += timedelta(days=rng.choice([1, 3]))
    return bars


def simple_rsi(closes: list[float], period: int) -> pd.Series:
    deltas = (pd.Series(closes) * 100).round().diff().fillna(0)
    return (
        100
        * deltas.clip(lower=0).rolling(period).sum()
        / deltas.abs().rolling(period).sum()
    )


@pytest.mark.parametrize(
    ("closes", "total", "last_values"),
    [
        (ramp(60, 150.5), 227, {9: 178.0, 21: 175.0989, 50: 170.742, 14: 100}),
        (ramp(50), 187, {9: 172.5004, 21: 169.7148, 50: 166.1617, 14: 100}),
        (ramp(50, 200, -1), 187, {9: 154.9993, 21: 160.5704, 50: 167.6765, 14: 0}),
        (ramp(20, step=1), 27, {9: 165.2333, 14: 100}),
        ([100] * 20, 20, {9: 100}),
        ([150.5], 0, {}),
    ],
)
def test_known_series(spark, closes, total, last_values):
    values = rows(
        calculate_indicators(prices(spark, series(closes))).orderBy("ts"),
        "period",
        "value",
    )
    assert len(values) == total
    assert dict(values) == {
        period: money(value) for period, value in last_values.items()
    }


def test_ema_uses_adjusted_weights_from_first_bar(spark):
    values = calculate_indicators(prices(spark, series(ramp(50))))
    expected_by_period = {
        9: [150, 150.2778, 150.5738],
        21: [150, 150.2619, 150.5317],
        50: [150, 150.255, 150.5133],
    }
    for period, expected in expected_by_period.items():
        assert column(values.where(f"period = {period}"), "value")[:3] == list(
            map(money, expected)
        )


def test_indicators_require_twenty_bars_and_a_full_period_per_day(spark):
    bars = [
        row
        for count in (19, 20, 21, 49, 50)
        for row in series(ramp(count), f"S{count}")
    ]
    counts = calculate_indicators(prices(spark, bars)).groupBy("symbol").count()
    assert dict(rows(counts)) == {"S20": 27, "S21": 50, "S49": 134, "S50": 187}


def test_rsi_uses_simple_averages_and_starts_on_fourteenth_bar(spark):
    closes = 100 + np.cumsum([0, *([2, -1, 2] * 5)])
    values = calculate_indicators(
        prices(spark, series(closes)), IndicatorSet(ema_periods=(), min_bars=1)
    )
    expected = [
        (at(13), money(81.8182)),
        (at(14), money(78.2609)),
        (at(15), money(78.2609)),
    ]
    assert sorted(rows(values, "ts", "value")) == expected


def test_indicators_reset_daily_regardless_of_row_order(spark):
    bars = (
        series(ramp(25))
        + series(ramp(25, 70), start=at(days=1))
        + series(ramp(25, 9), "BBB")
    )
    random.Random(1).shuffle(bars)
    values = calculate_indicators(prices(spark, bars).repartition(5)).where(
        "period = 9"
    )
    first_rows = {
        row
        for row in rows(values, "symbol", "ts", "value")
        if row[1] in (NOON, at(days=1))
    }
    assert first_rows == {("AAA", NOON, 150), ("AAA", at(days=1), 70), ("BBB", NOON, 9)}


def test_overflowing_values_are_quarantined(spark, store):
    bars = prices(spark, series([999_999] * 19 + [1_000_100]) + series(ramp(20), "BBB"))
    quarantine_oversized(store, bars, IndicatorSet(), NOON)
    assert rows(store.read(REJECTED_VALUES), "ts", "period", "reason") == [
        (at(19), 9, "value_overflow")
    ]
    assert (
        calculate_indicators(bars).where("symbol = 'AAA' AND period = 9").count() == 19
    )


@pytest.mark.parametrize(
    "periods", [{"ema_periods": (0,)}, {"ema_periods": (), "rsi_periods": ()}]
)
def test_invalid_periods_are_rejected(periods):
    with pytest.raises(ValueError, match="period"):
        IndicatorSet(**periods)


def test_ema_is_numerically_stable_for_any_period_on_long_session(spark):
    closes = random_walk(20_000)
    closes[2040], closes[2050] = 99_999_999.99, -99_999_999.99
    periods = (1, 2, 3, 9, 50, 200, 5000)
    bars = prices(spark, series(closes, step_s=1))
    result = to_pandas(
        compute_session_indicators(bars, IndicatorSet(periods, ())), "ts"
    )
    for period in periods:
        expected = pd.Series(closes).ewm(span=period).mean()
        np.testing.assert_allclose(
            result[f"ema_{period}"], expected, rtol=1e-10, atol=1e-9
        )


@pytest.mark.parametrize(
    ("wanted", "chunk_rows"),
    [(IndicatorSet(), 1), (IndicatorSet(), 5000), (IndicatorSet((), (14,), (20,)), 25)],
)
def test_history_indicators_are_independent_of_chunk_size(spark, wanted, chunk_rows):
    closes = random_walk(15_000)
    closes[700:730] = [55.0] * 30
    result = to_pandas(
        history_indicators(
            prices(spark, make_uneven_day_bars(closes)), wanted, chunk_rows
        ),
        "ts",
    )
    reference_impls = {
        "ema": lambda period: pd.Series(closes).ewm(span=period).mean(),
        "rsi": lambda period: simple_rsi(closes, period),
        "sma": lambda period: pd.Series(closes).rolling(period).mean(),
    }
    for name, (indicator_type, period) in wanted.series.items():
        np.testing.assert_allclose(
            result[name], reference_impls[indicator_type](period), rtol=1e-11
        )


def smoothed_rsi(closes: list[float]) -> list[float]:
    deltas = np.diff(np.round(np.array(closes) * 100))
    gain = deltas[:14].clip(min=0).mean()
    loss = (-deltas[:14]).clip(min=0).mean()
    values = [100 * gain / (gain + loss) if gain + loss else np.nan]
    for delta in deltas[14:]:
        gain = (13 * gain + max(delta, 0)) / 14
        loss = (13 * loss + max(-delta, 0)) / 14
        values.append(100 * gain / (gain + loss) if delta else values[-1])
    return values


def test_wilder_rsi_handles_constant_prices_spanning_multiple_chunks(spark):
    closes = (
        [100.0] * 40 + random_walk(3000) + [90.0] * 14_000 + random_walk(3000, seed=2)
    )
    result = to_pandas(
        studies.wilder_rsi(prices(spark, make_uneven_day_bars(closes)), chunk_rows=1),
        "ts",
    )
    np.testing.assert_allclose(result["rsi"], smoothed_rsi(closes), atol=1e-9, rtol=0)
    assert result["rsi"].isna().sum() >= 26


def test_wilder_rsi_matches_reference_for_every_symbol(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/prices.parquet")
    histories = [
        list(history["c"])
        for _, history in to_pandas(bars, "symbol", "ts").groupby("symbol")
    ]
    expected = [
        value
        for closes in histories
        if len(closes) >= 15
        for value in smoothed_rsi(closes)
    ]
    result = to_pandas(studies.wilder_rsi(bars), "symbol", "ts")["rsi"]
    np.testing.assert_allclose(result, expected, atol=1e-9, rtol=0)
    assert result.dropna().between(0, 100).all()


def test_constant_prices_yield_zero_macd_and_bollinger_band_width(spark):
    bars = prices(spark, series([987_654.32] * 40))
    assert set(rows(studies.macd(bars), "macd", "signal_line", "histogram")) == {
        (0, 0, 0)
    }
    assert set(
        rows(studies.bollinger_bands(bars), "lower_band", "middle_band", "upper_band")
    ) == {(987_654.32,) * 3}


def test_volume_spike_threshold_is_exact_for_large_volumes(spark):
    baseline = 2**58 + 1
    volumes = {
        "HIT": [baseline] * 20 + [5 * baseline],
        "MISS": [baseline] * 20 + [5 * baseline - 1],
        "DRY": [0] * 20 + [9],
    }
    bars = [
        bar(symbol, at(minute), 1, v=v)
        for symbol, day_volumes in volumes.items()
        for minute, v in enumerate(day_volumes)
    ]
    assert rows(
        studies.volume_spikes(prices(spark, bars)), "symbol", "ts", "ratio"
    ) == [("HIT", at(20), 5.0)]


def test_volume_spike_is_detected_when_rolling_sum_overflows_int64(spark):
    bars = [
        bar("AAA", at(minute), 1, v=multiplier * 5 * 10**17)
        for minute, multiplier in enumerate([1] * 20 + [5])
    ]
    assert rows(studies.volume_spikes(prices(spark, bars)), "ts", "ratio") == [
        (at(20), 5.0)
    ]
