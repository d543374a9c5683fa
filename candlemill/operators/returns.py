"""Bar-to-bar and daily returns. Non-positive closes have no defined return and are skipped.

Ratios are computed on whole cents, so equal price changes give exactly equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import cents, clamp, percent_change
from candlemill.functions.sql import exprs, over
from candlemill.operators.history import with_date, with_running_aggregate
from candlemill.schemas import SESSION_KEY

# Minimum number of days for daily return statistics, and the absolute daily return at which models clip.
MIN_DAYS = 10
RETURN_LIMIT = 0.1


def _positive_closes(bars: DataFrame) -> DataFrame:
    return with_date(bars.filter("c > 0")).selectExpr(
        *SESSION_KEY, "ts", f"{cents('c')} AS close"
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's return from the previous close on the same day, as `percent` and `log_return`."""
    lagged = _positive_closes(bars).selectExpr(
        "*", f"lag(close) {over(SESSION_KEY)} AS previous"
    )
    return lagged.filter("previous IS NOT NULL").selectExpr(
        *SESSION_KEY,
        "ts",
        "100 * (close - previous) / previous AS percent",
        "ln(close / previous) AS log_return",
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily close, its previous daily close regardless of age, and the resulting `day_return`."""
    daily_closes = (
        with_date(bars.filter("c > 0"))
        .groupBy(*SESSION_KEY)
        .agg(expr("max_by(c, ts) AS day_close"))
    )
    lagged = daily_closes.selectExpr(
        "*", f"lag(day_close) {over(['symbol'], 'date')} AS previous_close"
    )
    return lagged.filter("previous_close IS NOT NULL").selectExpr(
        "*",
        f"{cents('day_close - previous_close')} / {cents('previous_close')} AS day_return",
    )


def clipped_daily_returns(bars: DataFrame, limit: float = RETURN_LIMIT) -> DataFrame:
    """Clip `daily_returns` to `[-limit, limit]` so that a single bad price cannot dominate a model."""
    return daily_returns(bars).selectExpr(
        *SESSION_KEY, f"{clamp('day_return', limit)} AS day_return"
    )


def collect_return_series(returns: DataFrame) -> DataFrame:
    """Collect one row per symbol with a `returns` map from date to return. The map has at most one entry per day."""
    return returns.groupBy("symbol").agg(
        expr(
            "map_from_entries(array_sort(collect_list(struct(date, day_return)))) AS returns"
        )
    )


def top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` gainers and losers. Ties are broken by symbol."""
    # Rank on decimals: ratios of stored prices can differ by as little as 1e-20, which is beyond double precision.
    abs_return = (
        "CAST(abs(day_close - previous_close) AS DECIMAL(30,22)) / previous_close"
    )
    movers = daily_returns(bars).filter("day_close != previous_close")
    classified = movers.selectExpr(
        "*", "IF(day_close > previous_close, 'gainer', 'loser') AS side"
    )
    ranked = classified.selectExpr(
        "date",
        "side",
        f"row_number() {over(['date', 'side'], f'{abs_return} DESC, symbol')} AS position",
        "symbol",
        "day_close",
        "previous_close",
        f"{percent_change('day_close', 'previous_close')} AS change_percent",
    )
    return ranked.filter(f"position <= {count}")


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each symbol's intraday realized volatility, maximum drawdown and trough timestamp."""
    with_peak = with_running_aggregate(
        _positive_closes(bars), ["symbol"], "max", {"peak": "close"}
    )
    bar_metrics = with_peak.selectExpr(
        "symbol",
        "ts",
        "(peak - close) / peak AS drawdown",
        f"ln(close / lag(close) {over(SESSION_KEY)}) AS log_return",
    )
    day_count = "count_if(log_return IS NULL)"
    return bar_metrics.groupBy("symbol").agg(
        *exprs(
            f"{day_count} AS days",
            f"sqrt(coalesce(sum(log_return * log_return), 0) / {day_count}) AS daily_volatility",
            "max(drawdown) AS max_drawdown",
            "min_by(ts, struct(-drawdown, ts)) AS trough_ts",
        )
    )
