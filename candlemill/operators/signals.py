"""Trading signals derived from the stored indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import percent_change
from candlemill.functions.sql import exprs, over
from candlemill.functions.times import MINUTE, shift
from candlemill.operators.history import asof_join, with_date
from candlemill.operators.indicators import (
    IndicatorSet,
    is_series,
    latest_value_aggregates,
)
from candlemill.operators.joins import join_by_bar
from candlemill.operators.runs import with_run_number
from candlemill.schemas import BAR_KEY, SESSION_KEY

OVERBOUGHT, OVERSOLD = 70, 30


def rsi_zone(value: str) -> str:
    """Build SQL classifying RSI as 'overbought', 'oversold' or 'neutral'. Exact thresholds are neutral; null stays null."""
    return (
        f"CASE WHEN {value} > {OVERBOUGHT} THEN 'overbought' WHEN {value} < {OVERSOLD} THEN 'oversold' "
        f"WHEN {value} IS NOT NULL THEN 'neutral' END"
    )


def ema_crossovers(
    indicators: DataFrame, bars: DataFrame, fast: int = 9, slow: int = 21
) -> DataFrame:
    """Find intraday crossovers of the fast and slow EMAs, with the close if a matching bar exists."""
    ema_pair = IndicatorSet(ema_periods=(fast, slow), rsi_periods=())
    by_day = with_date(indicators.filter(ema_pair.condition)).repartition(*SESSION_KEY)
    pivoted = by_day.groupBy(*SESSION_KEY, "ts").agg(
        *exprs(*latest_value_aggregates(ema_pair))
    )
    unequal_emas = pivoted.filter(f"ema_{fast} != ema_{slow}")
    fast_above_slow = f"(ema_{fast} > ema_{slow})"
    crossovers = unequal_emas.selectExpr(
        "*",
        f"{fast_above_slow} != lag({fast_above_slow}) {over(SESSION_KEY)} AS crossed",
    ).filter("crossed")
    return join_by_bar(crossovers, bars.select(*BAR_KEY, "c")).selectExpr(
        *BAR_KEY,
        f"IF({fast_above_slow}, 'up', 'down') AS direction",
        *ema_pair.series,
        "c",
    )


def _rsi_readings_with_zone(indicators: DataFrame, period: int) -> DataFrame:
    readings = with_date(indicators.filter(is_series("rsi", period)))
    return readings.selectExpr(
        *SESSION_KEY, "ts", "value", f"{rsi_zone('value')} AS zone"
    )


def rsi_zone_episodes(indicators: DataFrame, period: int = 14) -> DataFrame:
    """Return each intraday run of overbought or oversold RSI readings, with its most extreme value."""
    runs = with_run_number(
        _rsi_readings_with_zone(indicators, period), SESSION_KEY, "ts", ["zone"]
    ).filter("zone != 'neutral'")
    episodes = runs.groupBy(*SESSION_KEY, "run", "zone").agg(
        *exprs(
            "min(ts) AS start_ts",
            "max(ts) AS end_ts",
            "count(*) AS points",
            "IF(zone = 'overbought', max(value), min(value)) AS extreme_value",
        )
    )
    return episodes.select(
        "symbol", "start_ts", "end_ts", "zone", "points", "extreme_value"
    )


def signal_forward_returns(
    indicators: DataFrame,
    bars: DataFrame,
    period: int = 14,
    horizon_s: int = 30 * MINUTE,
) -> DataFrame:
    """Summarize forward returns over the horizon after RSI enters a zone, per symbol and zone.

    A signal is `measured` if it has a bar, a later bar within the horizon, and both closes are positive.
    """
    readings = _rsi_readings_with_zone(indicators, period).withColumn(
        "left_zone", expr(f"lag(zone) {over(SESSION_KEY)}")
    )
    signals = readings.filter("zone != 'neutral' AND zone != left_zone").select(
        *BAR_KEY, "zone"
    )
    probes = signals.selectExpr("*", f"explode(array(0, {horizon_s})) AS delay")
    with_prices = asof_join(
        probes, bars.select(*BAR_KEY, "c"), ["symbol"], shift("ts", "delay")
    )
    trades = with_prices.groupBy(*BAR_KEY, "zone").agg(
        *exprs(
            "max(IF(point_ts = ts, point_c, NULL)) AS entry",
            "max(IF(point_ts > ts, point_c, NULL)) AS exit",
        )
    )
    forward_return = f"IF(entry > 0 AND exit > 0, {percent_change('exit', 'entry')}, NULL) AS outcome"
    return (
        trades.selectExpr("symbol", "zone", forward_return)
        .groupBy("symbol", "zone")
        .agg(
            *exprs(
                "count(*) AS signals",
                "count(outcome) AS measured",
                "count_if(outcome > 0) AS rises",
                "avg(outcome) AS mean_return_percent",
            )
        )
    )
