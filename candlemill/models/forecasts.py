"""One-step forecasts. Each learns from the bars before a split time and is scored on those from then on.

Features look only backwards within a symbol's day, so a later bar never changes a forecast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from candlemill.functions.numbers import clamp
from candlemill.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    trailing_frame,
    over,
)
from candlemill.functions.times import as_utc, timestamp_literal
from candlemill.operators.filters import filter_time_range
from candlemill.operators.history import with_date
from candlemill.operators.indicators import (
    IndicatorSet,
    compute_close_deltas,
    with_indicators,
)
from candlemill.operators.smoothing import with_ema
from candlemill.schemas import SESSION_KEY
from candlemill.session import cached

_SESSION_WINDOW = over(SESSION_KEY)
# Just enough of a penalty to keep a fit stable when features are constant or collinear.
_RIDGE = 1e-4


def _with_features(rows: DataFrame, features: Iterable[str]) -> DataFrame:
    return rows.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )


def _fit_before_split(
    estimator: Estimator,
    examples_of: Callable[[DataFrame], DataFrame],
    bars: DataFrame,
    split: datetime,
) -> tuple[Model | None, DataFrame]:
    """The model fitted on the examples before `split`, or None without any, and the examples from then on."""
    earlier = filter_time_range(bars, end=split).filter(
        f"ts < {timestamp_literal(split)}"
    )
    with cached(examples_of(earlier).select("label", "features")) as training:
        model = estimator.fit(training) if training.count() else None
    day_start = as_utc(split).replace(hour=0, minute=0, second=0, microsecond=0)
    return model, examples_of(filter_time_range(bars, start=day_start)).filter(
        f"ts >= {timestamp_literal(split)}"
    )


def _build_move_examples(bars: DataFrame) -> DataFrame:
    """Moves are measured in recent typical moves and squashed, so one model fits all price levels."""
    place_in_range = clamp(
        "coalesce(try_divide(CAST(2 * c - h - l AS DOUBLE), h - l), 0)", 1
    )
    steps = compute_close_deltas(
        bars.selectExpr("*", f"{place_in_range} AS place_in_range"),
        keep=["place_in_range"],
    )
    context = steps.selectExpr(
        "*",
        f"lag(delta) {_SESSION_WINDOW} AS earlier_delta",
        f"lead(delta) {_SESSION_WINDOW} AS next_delta",
        f"avg(abs(delta)) {over(SESSION_KEY, frame=trailing_frame(14))} AS typical_move",
    )
    described = with_indicators(
        context, SESSION_KEY, IndicatorSet(ema_periods=(9,))
    ).filter("next_delta != 0")
    moves = ("delta", "earlier_delta", "close - 100 * ema_9")
    features = [
        f"tanh(coalesce(try_divide({move}, 2 * typical_move), 0))" for move in moves
    ]
    labelled = described.selectExpr(
        "*", "next_delta > 0 AS went_up", "CAST(next_delta > 0 AS DOUBLE) AS label"
    )
    return _with_features(
        labelled, [*features, "place_in_range", "coalesce(rsi_14, 50) / 50 - 1"]
    )


def predict_next_move(bars: DataFrame, split: datetime) -> DataFrame:
    """The probability that the next close of the day is higher, for bars whose next close differs."""
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-4)
    model, later = _fit_before_split(estimator, _build_move_examples, bars, split)
    if model is None:
        return later.selectExpr("symbol", "ts", "went_up", "0.5D AS p_up")
    # `model.transform` would send the training summary to the tasks, and with it the session, which cannot
    # be serialised once it has had an `Observation`.
    features = vector_to_array(col("features"))
    log_odds = sum(
        features[place] * weight
        for place, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return later.select(
        "symbol",
        "ts",
        "went_up",
        (1 / (1 + exp(-(log_odds + model.intercept)))).alias("p_up"),
    )


def _build_volume_examples(bars: DataFrame) -> DataFrame:
    """A bar with five bars before it, described by the mean log volume over several reaches."""
    frames = {
        f"mean_{rows}": f"ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING"
        for rows in (1, 5, 20)
    }
    frames["mean_day"] = PRECEDING_FRAME
    volumes = with_date(bars.filter("v >= 0")).selectExpr(
        *SESSION_KEY, "ts", "log1p(v) AS label"
    )
    described = volumes.selectExpr(
        "*",
        f"row_number() {_SESSION_WINDOW} - 1 AS position",
        *(
            f"avg(label) {over(SESSION_KEY, frame=frame)} AS {name}"
            for name, frame in frames.items()
        ),
    )
    return _with_features(described.filter("position >= 5"), [*frames, "ln(position)"])


def forecast_volume(bars: DataFrame, split: datetime) -> DataFrame:
    """A forecast of ln(1 + volume) from the bars before. With nothing to learn from, the last value is repeated."""
    model, later = _fit_before_split(
        LinearRegression(solver="normal", regParam=_RIDGE),
        _build_volume_examples,
        bars,
        split,
    )
    scored = (
        later.withColumnRenamed("mean_1", "prediction")
        if model is None
        else model.transform(later)
    )
    return scored.selectExpr(
        "symbol", "ts", "label AS log_volume", "prediction AS forecast"
    )


def tune_ema_span(
    bars: DataFrame,
    split: datetime,
    periods: Sequence[int] = (2, 3, 5, 9, 21, 50),
    min_bars: int = 20,
) -> DataFrame:
    """Per symbol and period, the mean absolute error of the day's EMA as a forecast of the next close.

    `chosen` marks the shortest period whose error before `split` is the least, give or take 1e-9.
    """
    # Prices are taken relative to the day's first close, so a flat day has no error at all.
    moves = compute_close_deltas(bars).selectExpr(
        *SESSION_KEY,
        "position - 1 AS position",
        "group_bars",
        f"ts < {timestamp_literal(split)} AS is_training",
        f"sum(delta) {over(SESSION_KEY, frame=CUMULATIVE_FRAME)} / 100 AS actual",
        f"sum(delta) {over(SESSION_KEY, frame=PRECEDING_FRAME)} / 100 AS known",
    )
    forecasts = {f"ema_{period}": period for period in periods}
    predicted = with_ema(moves.filter("position >= 0"), SESSION_KEY, "known", forecasts)
    trials = ", ".join(
        f"struct({period} AS period, avg(abs({name} - actual)) FILTER (WHERE is_training) AS train_error, "
        f"avg(abs({name} - actual)) FILTER (WHERE NOT is_training) AS test_error)"
        for name, period in forecasts.items()
    )
    symbols = predicted.groupBy("symbol").agg(
        *exprs("count_if(is_training) AS trained", f"array({trials}) AS trials")
    )
    errors = symbols.filter(f"trained >= {min_bars}").selectExpr(
        "symbol", "inline(trials)", "array_min(trials.train_error) AS least_error"
    )
    best = f"min(IF(train_error <= least_error + 1e-9, period, NULL)) {over(['symbol'], 'period', UNBOUNDED_FRAME)}"
    return errors.selectExpr(
        "symbol", "period", "train_error", "test_error", f"period = {best} AS chosen"
    )
