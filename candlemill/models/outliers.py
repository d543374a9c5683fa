"""Per-symbol outlier detection using statistics that are robust to bad prints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from candlemill.functions.numbers import cents, clamp, double, has_multiple_values
from candlemill.functions.sql import exprs, over
from candlemill.operators.history import with_date
from candlemill.operators.joins import lookup_join
from candlemill.operators.returns import bar_returns
from candlemill.schemas import SESSION_KEY
from candlemill.session import checkpoint

# Lower bound on each feature's spread. Without it, a flat symbol's first price change would have
# an infinite z-score. Move, range and tick are fractions of the price.
_MIN_SPREAD = {
    "move": "greatest(1e-4, tick)",
    "range": "greatest(1e-4, tick)",
    "volume": "greatest(1, 0.2 * volume_usual[1])",
}
# The 5% and 95% quantiles of a normal distribution lie this many standard deviations apart.
_QUANTILE_SPAN = 3.29
# Correlations are shrunk by this factor, which keeps their matrix safely invertible.
_SHRINKAGE = 0.9


def clip_return_outliers(
    bars: DataFrame, deviations: float = 4.0, max_passes: int = 10
) -> DataFrame:
    """Estimate each symbol's log return `sigma` by iterative sigma clipping at `deviations` standard deviations.

    The retained returns always form an interval, so each pass is one aggregation that narrows each symbol's
    bounds. A symbol converges once no return is out of bounds, and `rounds` counts its passes until then.
    """
    returns = checkpoint(bar_returns(bars).select("symbol", "ts", "log_return"))
    inliers = returns.selectExpr("*", "CAST(NULL AS BIGINT) AS total")
    max_deviation = f"{double(deviations)} * sigma"
    results = []
    for iteration in range(max_passes + 1):
        moments = inliers.groupBy("symbol").agg(
            *exprs(
                "count(*) AS kept",
                "coalesce(max(total), count(*)) AS total",
                "avg(log_return) AS mean",
                f"IF({has_multiple_values('log_return')}, stddev_samp(log_return), 0) AS sigma",
                "min(log_return) AS lowest",
                "max(log_return) AS highest",
            )
        )
        state = checkpoint(
            moments.selectExpr(
                "*",
                f"greatest(lowest, mean - {max_deviation}) AS low",
                f"least(highest, mean + {max_deviation}) AS high",
                f"{iteration < max_passes} AND lowest < highest AND (lowest < low OR highest > high) AS goes_on",
            )
        )
        finished = state.filter("NOT goes_on AND total >= 2")
        results.append(
            finished.selectExpr(
                "symbol",
                "kept",
                "total - kept AS discarded",
                f"{iteration} AS rounds",
                "sigma",
            )
        )

        bounds = state.filter("goes_on").selectExpr("symbol", "total", "low", "high")
        if bounds.isEmpty():
            break
        inliers = lookup_join(returns, bounds, ["symbol"]).filter(
            "log_return BETWEEN low AND high"
        )
    return reduce(DataFrame.unionByName, results)


def _bar_features(bars: DataFrame) -> DataFrame:
    """Compute the move, range and volume features, which are defined for any stored values.

    The move is the smaller of the changes from the previous two closes, so the reversal after a bad
    print is not flagged. A day's first bars fall back to their own open. Volume uses a cube root,
    because a log transform would make every minute without trades an outlier.
    """

    def relative_change(new: str, old: str) -> str:
        return f"coalesce(try_divide(2 * ({new} - {old}), abs({new}) + abs({old})), 0)"

    in_cents = with_date(bars).selectExpr(
        *SESSION_KEY, "ts", "v", *(f"{cents(name)} AS {name}" for name in "ohlc")
    )
    lagged = in_cents.selectExpr(
        "*",
        *(f"lag(c, {offset}) {over(SESSION_KEY)} AS c_{offset}" for offset in (1, 2)),
    )
    lag1_change = relative_change("c", "coalesce(c_1, o)")
    lag2_change = relative_change("c", "coalesce(c_2, o)")
    return lagged.selectExpr(
        "symbol",
        "ts",
        f"IF(abs({lag1_change}) <= abs({lag2_change}), {lag1_change}, {lag2_change}) AS move",
        f"{relative_change('h', 'l')} AS range",
        "cbrt(v) AS volume",
        "1 / greatest(abs(c), 1) AS own_tick",
    )


def _join_symbol_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
    """Join per-symbol aggregates to every row, checkpointing them first so that retries see the same values."""
    return lookup_join(
        df, checkpoint(df.groupBy("symbol").agg(*exprs(*aggregates))), ["symbol"]
    )


def score_unusual_bars(bars: DataFrame, review_from: float = 8.0) -> DataFrame:
    """Compute each bar's anomaly score relative to its symbol's typical move, range and volume.

    Each feature is converted to a z-score using the symbol's median and quantile spread. `score` is the
    Mahalanobis distance of the three, so a wide bar on heavy volume scores lower than one with no volume.
    `cause` is the feature with the largest absolute z-score; `needs_review` flags scores of at least `review_from`.
    """
    quantile_exprs = [
        f"percentile_approx({name}, array(0.05, 0.5, 0.95), 1000) AS {name}_usual"
        for name in _MIN_SPREAD
    ]
    features = checkpoint(_bar_features(bars))
    with_quantiles = _join_symbol_aggregates(
        features, *quantile_exprs, "percentile_approx(own_tick, 0.5, 100) AS tick"
    )
    z_scores = with_quantiles.selectExpr(
        "symbol",
        "ts",
        *(
            f"({name} - {name}_usual[1]) / greatest(({name}_usual[2] - {name}_usual[0]) / {_QUANTILE_SPAN}, {min_spread})"
            f" AS {name}_z"
            for name, min_spread in _MIN_SPREAD.items()
        ),
    )

    def correlation_expr(left: str, right: str) -> str:
        x = clamp(f"{left}_z", 3)
        y = clamp(f"{right}_z", 3)
        return f"{_SHRINKAGE} * coalesce(try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y}))), 0)"

    with_correlations = _join_symbol_aggregates(
        z_scores,
        f"{correlation_expr('move', 'range')} AS move_range",
        f"{correlation_expr('move', 'volume')} AS move_volume",
        f"{correlation_expr('range', 'volume')} AS range_volume",
    )
    # Cholesky whitening: regress each feature on the preceding ones, leaving uncorrelated residuals.
    whitened = with_correlations.selectExpr(
        "*",
        "sqrt(1 - move_range * move_range) AS range_freedom",
        "(range_volume - move_range * move_volume) / range_freedom AS rest_volume",
        "(range_z - move_range * move_z) / range_freedom AS range_rest",
        "(volume_z - move_volume * move_z - rest_volume * range_rest)"
        " / sqrt(1 - move_volume * move_volume - rest_volume * rest_volume) AS volume_rest",
    )
    feature_distances = ", ".join(
        f"struct(abs({name}_z) AS distance, '{name}' AS feature)"
        for name in _MIN_SPREAD
    )
    return whitened.selectExpr(
        "symbol",
        "ts",
        *(f"{name}_z" for name in _MIN_SPREAD),
        "sqrt(move_z * move_z + range_rest * range_rest + volume_rest * volume_rest) AS score",
        f"greatest({feature_distances}).feature AS cause",
        f"score >= {double(review_from)} AS needs_review",
    )
