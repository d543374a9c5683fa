"""Time series for dashboards. Each chart point has a `time`, a `metric` (the symbol) and a `value`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import exprs
from candlemill.functions.times import HOUR, MINUTE, bucket_number, bucket_start
from candlemill.operators.candles import resample
from candlemill.operators.filters import filter_time_range
from candlemill.operators.indicators import (
    CHART_INDICATORS,
    IndicatorSet,
    is_series,
    latest_value_aggregates,
)

BAR_PANELS = {"close": "c", "volume": "v"}
PANELS = (*BAR_PANELS, *CHART_INDICATORS.series)


def panel_series(
    bars: DataFrame, indicators: DataFrame, panel: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the points for one of the `PANELS` from `start` to `end` inclusive, in ascending time order."""
    if panel in BAR_PANELS:
        source_df, value_col = bars, BAR_PANELS[panel]
    elif panel in CHART_INDICATORS.series:
        source_df = indicators.filter(is_series(*CHART_INDICATORS.series[panel]))
        value_col = "value"
    else:
        raise ValueError(f"panel must be one of {PANELS}, not {panel!r}")
    points = filter_time_range(source_df, start, end)
    return points.selectExpr(
        "ts AS time", "symbol AS metric", f"CAST({value_col} AS DOUBLE) AS value"
    ).orderBy("time", "metric")


def dashboard_panels(
    bars: DataFrame, indicators: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the unordered points for all `PANELS`, with one scan per table and no shuffle."""
    stack_args = ", ".join(
        f"'{panel}', CAST({column} AS DOUBLE)" for panel, column in BAR_PANELS.items()
    )
    bar_points = filter_time_range(bars, start, end).selectExpr(
        "symbol", "ts", f"stack({len(BAR_PANELS)}, {stack_args}) AS (panel, value)"
    )
    indicator_points = filter_time_range(
        indicators.filter(CHART_INDICATORS.condition), start, end
    ).selectExpr(
        "symbol",
        "ts",
        "concat(indicator_type, '_', period) AS panel",
        "CAST(value AS DOUBLE) AS value",
    )
    return bar_points.unionByName(indicator_points).selectExpr(
        "panel", "ts AS time", "symbol AS metric", "value"
    )


def candlestick_chart(
    bars: DataFrame,
    indicators: DataFrame,
    seconds: int = 5 * MINUTE,
    overlays: IndicatorSet = CHART_INDICATORS,
) -> DataFrame:
    """Resample bars into candles and join each overlay's latest stored value within the candle's interval."""
    overlay_values = (
        indicators.filter(overlays.condition)
        .groupBy("symbol", expr(f"{bucket_start('ts', seconds)} AS start"))
        .agg(*exprs(*latest_value_aggregates(overlays)))
    )
    return resample(bars, seconds).join(
        overlay_values.withColumnRenamed("start", "ts"), ["symbol", "ts"], "left"
    )


def downsample(bars: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Downsample to each bucket's first, last, lowest and highest close (M4), preserving the chart's shape."""
    buckets = bars.groupBy("symbol", expr(bucket_number("ts", seconds))).agg(
        *exprs(
            "min(struct(ts, c)) AS first",
            "max(struct(ts, c)) AS last",
            "min_by(struct(ts, c), struct(c, ts)) AS lowest",
            "min_by(struct(ts, c), struct(-c, ts)) AS highest",
        )
    )
    points = buckets.selectExpr(
        "symbol", "inline(array_distinct(array(first, last, lowest, highest)))"
    )
    return points.selectExpr("ts AS time", "symbol AS metric", "c AS value")
