"""Market-wide views: current and historical price summaries, and market breadth.

A symbol's change is measured from its last close before the *cutoff*, which is one minute before
the latest bar across all symbols. A symbol with no bars since the cutoff therefore shows no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import percent_change
from candlemill.functions.sql import CUMULATIVE_FRAME, UNBOUNDED_FRAME, exprs, over
from candlemill.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    next_boundary_number,
    shift,
)
from candlemill.operators.history import with_date
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import SESSION_KEY

_CUTOFF = shift("max(ts)", -MINUTE)
_LATEST_AND_BASE_AGGREGATES = (
    "max_by(c, ts) AS latest_price",
    "max_by(v, ts) AS latest_volume",
    "max(ts) AS last_updated",
    "max_by(c, IF(ts < cutoff, ts, NULL)) AS base",
)
_CHANGE_COLUMNS = (
    "latest_price - coalesce(base, latest_price) AS price_change",
    f"{percent_change('latest_price', 'base')} AS price_change_percent",
)
_SUMMARY_COLUMNS = (
    "symbol",
    "latest_price",
    "latest_volume",
    *_CHANGE_COLUMNS,
    "last_updated",
)


def with_cutoff(bars: DataFrame) -> DataFrame:
    """Add the market-wide `cutoff` column using a scalar subquery."""
    return bars.withColumn("cutoff", bars.selectExpr(_CUTOFF).scalar())


def summary_bars(bars: DataFrame, order_by: str = "ts") -> DataFrame:
    """Return the bars at or after the cutoff, plus each symbol's last bar before it.

    The cutoff only advances, so neither current nor future summaries need any older bars. `order_by`
    must increase with `ts`, and determines which version of a bar is kept when deduplicating.
    """
    keyed_bars = with_cutoff(bars).selectExpr(
        *bars.columns, "IF(ts < cutoff, NULL, ts) AS slot"
    )
    return latest_per_key(keyed_bars, ["symbol", "slot"], order_by).drop("slot")


def latest_with_previous(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close, volume and time, with its last close before the cutoff (if any) as `base`."""
    return with_cutoff(bars).groupBy("symbol").agg(*exprs(*_LATEST_AND_BASE_AGGREGATES))


def market_summary(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest price and volume, and its price change since the cutoff."""
    return latest_with_previous(bars).selectExpr(*_SUMMARY_COLUMNS)


def market_summary_query(table_name: str) -> str:
    """Return the SQL equivalent of `market_summary`, for defining a view over `table_name`."""
    return f"""
        WITH timed AS (SELECT *, (SELECT {_CUTOFF} FROM {table_name}) AS cutoff FROM {table_name}),
             latest AS (SELECT symbol, {", ".join(_LATEST_AND_BASE_AGGREGATES)} FROM timed GROUP BY symbol)
        SELECT {", ".join(_SUMMARY_COLUMNS)} FROM latest
    """


def _market_hours(bucketed_bars: DataFrame) -> DataFrame:
    """Return each hour that has bars, with its index `step`, the total `steps`, its cutoff and the next cutoff."""
    hours = bucketed_bars.groupBy("hour").agg(expr(f"{_CUTOFF} AS cutoff"))
    return hours.selectExpr(
        "*",
        "row_number() OVER (ORDER BY hour) AS step",
        f"count(*) OVER (ORDER BY hour {UNBOUNDED_FRAME}) AS steps",
        "lead(cutoff) OVER (ORDER BY hour) AS next_cutoff",
    )


def market_summary_history(bars: DataFrame) -> DataFrame:
    """Return a snapshot of the market summary as of the end of every hour that has bars.

    Bars are pre-aggregated to one row per symbol and hour, so each window partition holds at most one
    row per calendar hour regardless of skew. Each row is then forward-filled until the symbol's next one.
    """
    bucketed_bars = bars.selectExpr(
        "symbol", "ts", "c", f"{next_boundary_number('ts', HOUR)} AS hour"
    )
    hours = broadcast_if_small(_market_hours(bucketed_bars))
    # The next hour's cutoff can fall within this hour, but later cutoffs cannot.
    hourly_prices = (
        bucketed_bars.join(hours, "hour")
        .groupBy("symbol", "step", "steps")
        .agg(
            *exprs(
                "max_by(c, ts) AS latest_price",
                "max(ts) AS last_updated",
                "max_by(c, IF(ts < cutoff, ts, NULL)) AS own_base",
                "max_by(c, IF(ts < next_cutoff, ts, NULL)) AS next_base",
            )
        )
    )
    window = over(["symbol"], "step")
    price_intervals = hourly_prices.selectExpr(
        "* EXCEPT (next_base)",
        f"coalesce(next_base, lag(latest_price) {window}) AS next_base",
        f"coalesce(lead(step) {window} - 1, steps) AS last_step",
    ).selectExpr(
        "*",
        f"IF(lag(step) {window} = step - 1, lag(next_base) {window}, lag(latest_price) {window}) AS older_base",
    )
    forward_filled = price_intervals.selectExpr(
        "*", "explode(sequence(0, last_step - step)) AS age"
    ).selectExpr(
        "symbol",
        "latest_price",
        "last_updated",
        "step + age AS step",
        "CASE age WHEN 0 THEN coalesce(own_base, older_base) WHEN 1 THEN next_base END AS base",
    )
    return forward_filled.join(hours.select("step", "hour"), "step").selectExpr(
        f"timestamp_seconds(hour * {HOUR}) AS as_of",
        "symbol",
        "latest_price",
        *_CHANGE_COLUMNS,
        "last_updated",
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Count the symbols above, below and at their session open for every minute that has bars.

    The counts are running sums of per-bar deltas, so inactive symbols need no forward fill.
    """
    sides = {"advancing": 1, "declining": -1, "unchanged": 0}
    classified = with_date(bars).selectExpr(
        *SESSION_KEY,
        "ts",
        f"CAST(sign(c - first(o) {over(SESSION_KEY, frame=CUMULATIVE_FRAME)}) AS INT) AS side",
    )
    transitions = classified.selectExpr(
        "date",
        f"{bucket_start('ts', MINUTE)} AS minute",
        "side",
        f"lag(side) {over(SESSION_KEY)} AS left_side",
    )
    net_changes = transitions.groupBy("date", "minute").agg(
        *exprs(
            *(
                f"count_if(side = {side}) - count_if(left_side = {side}) AS {name}"
                for name, side in sides.items()
            )
        )
    )
    running_window = over(["date"], "minute", CUMULATIVE_FRAME)
    return net_changes.selectExpr(
        "minute AS ts", *(f"sum({name}) {running_window} AS {name}" for name in sides)
    )
