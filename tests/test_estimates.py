"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from candlemill.operators import sketches
from candlemill.plans import estimates
from tests.frames import rows, to_pandas


def assert_quantiles(
    values: pd.Series, estimate: pd.Series, quantiles: dict[str, float]
) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    assert estimate["n"] == count
    for name, quantile in quantiles.items():
        ranks = np.clip(
            [
                math.floor((quantile - 0.001) * count),
                math.ceil((quantile + 0.001) * count) + 1,
            ],
            1,
            count,
        )
        assert (
            sorted_values[ranks[0] - 1] <= estimate[name] <= sorted_values[ranks[1] - 1]
        )


def assert_distinct_counts(result: pd.DataFrame, vendor_rows: pd.DataFrame) -> None:
    valid_rows = vendor_rows.dropna(subset=["symbol", "bar_time"])
    hourly_groups = list(valid_rows.groupby(valid_rows["fetched_at"].dt.floor("h")))
    seen_keys = set()
    assert list(result["hour_start"]) == [hour for hour, _ in hourly_groups]
    for estimate, (_, hour_rows) in zip(result.itertuples(), hourly_groups):
        bar_keys = set(zip(hour_rows["symbol"].str.upper(), hour_rows["bar_time"]))
        seen_keys |= bar_keys
        assert estimate.rows_received == len(hour_rows)
        assert estimate.distinct_bars == pytest.approx(len(bar_keys), rel=0.05, abs=2)
        assert estimate.distinct_so_far == pytest.approx(
            len(seen_keys), rel=0.05, abs=2
        )


def assert_heavy_hitters(result: list[tuple], requests: list[tuple]) -> None:
    entries = [
        entry
        for symbol, symbols in requests
        for entry in [symbol or "", *(symbols or "").split(",")]
    ]
    exact_counts = Counter(entry.strip().upper() for entry in entries if entry.strip())
    total = exact_counts.total()
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in result}
    for symbol, mentions, total_mentions in result:
        assert total_mentions == total
        assert exact_counts[symbol] >= 0.004 * total
        assert abs(mentions - exact_counts[symbol]) <= 0.001 * total


def test_return_quantiles(spark, data_dir):
    bars = to_pandas(
        spark.read.parquet(f"{data_dir}/prices.parquet").where("c > 0"), "symbol", "ts"
    )
    cents = (bars["c"] * 100).round()
    prev_cents = cents.groupby([bars["symbol"], bars["ts"].dt.date]).shift()
    returns = (
        bars.assign(move=100 * (cents - prev_cents) / prev_cents)
        .dropna(subset="move")
        .groupby("symbol")["move"]
    )
    result = to_pandas(
        estimates.approx_return_quantiles(spark, data_dir), "symbol"
    ).set_index("symbol")
    assert list(result.index) == list(returns.groups)
    for symbol, symbol_returns in returns:
        assert_quantiles(
            symbol_returns, result.loc[symbol], {"p01": 0.01, "p50": 0.5, "p99": 0.99}
        )


def test_ingest_delay(spark, data_dir):
    bars = to_pandas(spark.read.parquet(f"{data_dir}/prices.parquet"), "ts").dropna(
        subset="created_at"
    )
    delays_by_date = (
        (bars["created_at"] - bars["ts"]) / pd.Timedelta(microseconds=1) / 1e6
    ).groupby(bars["ts"].dt.date)
    result = to_pandas(
        estimates.approx_ingest_delay(spark, data_dir), "date"
    ).set_index("date")
    assert list(result.index) == list(delays_by_date.groups)
    for date, delays in delays_by_date:
        assert result.loc[date, "max_delay"] == delays.max()
        assert_quantiles(
            delays, result.loc[date], {"p50": 0.5, "p95": 0.95, "p99": 0.99}
        )


def test_quantiles_stay_within_bounds_after_sketch_compression(spark):
    bars = spark.range(0, 400_000, 1, 16).selectExpr(
        "timestamp_seconds(0) AS ts",
        "timestamp_seconds(id * 7919 % 400000) AS created_at",
    )
    estimate = to_pandas(sketches.ingest_delay(bars), "date").iloc[0]
    assert_quantiles(
        pd.Series(range(400_000)), estimate, {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def test_distinct_bars(spark, data_dir):
    result = to_pandas(estimates.approx_distinct_bars(spark, data_dir), "hour_start")
    assert_distinct_counts(result, pd.read_parquet(f"{data_dir}/raw_bars.parquet"))


def test_distinct_counts_stay_within_bounds_when_cardinality_exceeds_sketch_size(spark):
    raw_bars = spark.range(300_000).selectExpr(
        "timestamp_seconds(id div 100000 * 3600) AS fetched_at",
        "'aaa' AS symbol",
        "string(id % 170000) AS bar_time",
    )
    assert_distinct_counts(
        to_pandas(sketches.distinct_bars(raw_bars), "hour_start"),
        to_pandas(raw_bars, "fetched_at"),
    )


def test_popular_symbols(spark, data_dir):
    requests = spark.read.parquet(f"{data_dir}/read_requests.parquet")
    assert_heavy_hitters(
        rows(estimates.approx_popular_symbols(spark, data_dir)),
        rows(requests, "symbol", "symbols"),
    )


def test_heavy_hitters_are_detected_when_symbols_outnumber_counters(spark):
    symbol_expr = """CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out'
                     WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    requests = spark.range(0, 200_000, 1, 4).selectExpr(
        f"{symbol_expr} AS symbol", "CAST(NULL AS STRING) AS symbols"
    )
    result = rows(sketches.popular_symbols(requests))
    assert {row[0] for row in result} == {"HOT", "IN"}
    assert_heavy_hitters(result, rows(requests))
