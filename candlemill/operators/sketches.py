"""Approximate aggregations using mergeable sketches. Each task shuffles a small summary instead of its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import double
from candlemill.functions.sql import CUMULATIVE_FRAME, exprs
from candlemill.functions.text import normalize_symbol
from candlemill.functions.times import HOUR, bucket_start, micros_between
from candlemill.operators.history import with_date
from candlemill.operators.returns import bar_returns

# Bounds the relative rank error of a quantile at 1 in 10,000.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# With this many top-k counters, the error of any count is at most 0.04% of all mentions.
TRACKED_SYMBOLS = 10_000


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[str]:
    """Build one SQL expression per quantile. Spark computes the shared sketch only once."""
    sketch = f"percentile_approx({column}, array({', '.join(map(double, probabilities.values()))}), {QUANTILE_ACCURACY})"
    return [f"{sketch}[{index}] AS {name}" for index, name in enumerate(probabilities)]


def return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate each symbol's median and tail bar-to-bar returns in percent, as a guide for alert thresholds."""
    quantiles = _quantiles("percent", {"p01": 0.01, "p50": 0.5, "p99": 0.99})
    return bar_returns(bars).groupBy("symbol").agg(*exprs("count(*) AS n", *quantiles))


def ingest_delay(bars: DataFrame) -> DataFrame:
    """Summarize ingestion latency per day, in seconds from a bar's start until it was first stored."""
    delays = with_date(bars.filter("created_at IS NOT NULL")).selectExpr(
        "date", f"{micros_between('ts', 'created_at')} / 1000000 AS delay"
    )
    quantiles = _quantiles("delay", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return delays.groupBy("date").agg(
        *exprs("count(*) AS n", "max(delay) AS max_delay", *quantiles)
    )


def distinct_bars(vendor_rows: DataFrame) -> DataFrame:
    """Count the rows received per fetch hour, and estimate the hourly and cumulative distinct bar counts.

    The cumulative count merges one sketch per hour, so it never rescans the rows.
    """
    keyed_rows = vendor_rows.filter("symbol IS NOT NULL AND bar_time IS NOT NULL")
    hourly_sketches = keyed_rows.groupBy(
        expr(f"{bucket_start('fetched_at', HOUR)} AS hour_start")
    ).agg(
        *exprs(
            "count(*) AS rows_received",
            f"hll_sketch_agg(xxhash64(upper(symbol), bar_time), {DISTINCT_PRECISION}) AS sketch",
        )
    )
    return hourly_sketches.selectExpr(
        "hour_start",
        "rows_received",
        "hll_sketch_estimate(sketch) AS distinct_bars",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY hour_start {CUMULATIVE_FRAME})) AS distinct_so_far",
    )


def popular_symbols(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the symbols with at least `min_share` of all mentions in read requests, with estimated counts.

    The threshold is lowered by the sketch's maximum error, so symbols just below `min_share` may also appear.
    """
    threshold = min_share - 4 / TRACKED_SYMBOLS
    if threshold * TRACKED_SYMBOLS < 8:
        raise ValueError(
            f"a share of {min_share} is too small for {TRACKED_SYMBOLS} counters"
        )
    entries = requests.selectExpr(
        "explode(array_append(split(coalesce(symbols, ''), ','), symbol)) AS entry"
    )
    mentions = entries.selectExpr(f"{normalize_symbol('entry')} AS symbol").filter(
        "symbol != ''"
    )
    top_k_summary = mentions.selectExpr(
        f"approx_top_k(symbol, {int(2 / threshold)}, {TRACKED_SYMBOLS}) AS leaders",
        "count(*) AS total_mentions",
    )
    top_symbols = top_k_summary.selectExpr(
        "inline(leaders) AS (symbol, mentions)", "total_mentions"
    )
    return top_symbols.filter(f"mentions >= {double(threshold)} * total_mentions")
