"""Tests for read queries, summaries, charts and candles, using small hand-verifiable tables."""

import pytest

from candlemill.functions.times import HOUR, MINUTE
from candlemill.operators import candles, charts, reads, requests, summary
from candlemill.operators.filters import filter_lookback, filter_watched
from candlemill.schemas import READ_REQUESTS
from tests.comparison import assert_same_rows
from tests.frames import (
    NOON,
    at,
    bar,
    make_df,
    indicators,
    money,
    prices,
    rows,
    series,
    watchlist,
)


@pytest.fixture(scope="module")
def bars(spark):
    falling_bars = [
        bar(
            "AAA",
            at(-age),
            150.5 + age,
            o=150 + age,
            h=151 + age,
            l=149.5 + age,
            v=10 * age,
        )
        for age in (1, 2, 3)
    ]
    return prices(spark, [*falling_bars, bar("BBB", at(-5), 300.5)])


@pytest.fixture(scope="module")
def values(spark):
    return indicators(
        spark,
        ("AAA", at(-1), "ema", 150.25, 21),
        ("AAA", at(-2), "ema", 149, 21),
        ("AAA", at(-1), "rsi", 65.5, 14),
        ("BBB", at(days=-9), "ema", 299, 9),
    )


def test_recent_quotes_returns_plain_records_newest_first(bars):
    quotes_df = reads.recent_quotes(bars, NOON)
    assert quotes_df.columns == [
        "symbol",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]
    assert rows(quotes_df, "close") == [(151.5,), (152.5,), (153.5,), (300.5,)]
    assert rows(reads.recent_quotes(bars, NOON, limit=1)) == [
        ("AAA", at(-1), 151.0, 152.0, 150.5, 151.5, 10)
    ]


def test_symbol_filter_is_case_insensitive_and_unknown_symbol_returns_no_rows(bars):
    assert rows(reads.recent_quotes(bars, NOON, "bbb"), "symbol") == [("BBB",)]
    assert reads.recent_quotes(bars, NOON, "").count() == 4
    assert rows(reads.recent_quotes(bars, NOON, "nope")) == []


def test_limit_is_global_and_breaks_ties_by_ascending_symbol(spark):
    tied_df = prices(spark, [bar(symbol, NOON, 1) for symbol in "DBCA"])
    assert rows(reads.recent_quotes(tied_df, NOON, limit=2), "symbol") == [
        ("A",),
        ("B",),
    ]


def test_lookback_has_inclusive_start_and_no_upper_bound(spark):
    times = [at(hours=-2, microseconds=-1), at(hours=-2), at(days=1)]
    recent_df = filter_lookback(
        prices(spark, [bar("AAA", ts, 1) for ts in times]),
        NOON.replace(tzinfo=None),
        hours=2,
    )
    assert sorted(rows(recent_df, "ts")) == [(ts,) for ts in times[1:]]


@pytest.mark.parametrize(
    "arguments", [{"limit": 0}, {"limit": 1001}, {"hours": 0}, {"hours": 169}]
)
def test_out_of_range_arguments_raise(bars, values, arguments):
    for read_fn, df in ((reads.recent_quotes, bars), (reads.recent_indicators, values)):
        with pytest.raises(ValueError, match=next(iter(arguments))):
            read_fn(df, NOON, **arguments)


def test_rejected_requests_reports_each_out_of_range_argument(spark):
    cases = [
        ("quotes", 0, 169),
        ("indicators", None, 0),
        ("quotes", 1000, 168),
        ("quotes/latest", 0, 0),
    ]
    request_rows = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "endpoint": endpoint,
            "row_limit": limit,
            "hours": hours,
        }
        for request_id, (endpoint, limit, hours) in enumerate(cases)
    ]
    rejected_df = requests.rejected_requests(
        make_df(spark, READ_REQUESTS, request_rows)
    )
    assert sorted(rows(rejected_df, "request_id", "argument", "given", "allowed")) == [
        (0, "hours", 169, "1 to 168"),
        (0, "row_limit", 0, "1 to 1000"),
        (1, "hours", 0, "1 to 168"),
    ]


def test_latest_quotes_preserves_requested_order_and_duplicates(bars):
    assert rows(reads.latest_quotes(bars, " bbb,AAA,nope,\tbbb"), "close") == [
        (300.5,),
        (151.5,),
        (300.5,),
    ]
    assert sorted(rows(reads.latest_quotes(bars), "symbol")) == sorted(
        rows(reads.distinct_symbols(bars))
    )


def test_indicator_filters_combine(values):
    assert rows(reads.recent_indicators(values, NOON, period=14)) == [
        ("AAA", at(-1), "rsi", 65.5, 14)
    ]
    assert rows(reads.recent_indicators(values, NOON, "aaa", "EMA", 0), "value") == [
        (150.25,),
        (149.0,),
    ]
    assert sorted(
        rows(reads.latest_indicator_values(values, indicator_type="Ema"), "value")
    ) == [(150.25,), (299.0,)]


def test_indicator_catalogue_maps_types_to_sorted_periods(spark, values):
    assert tuple(reads.indicator_catalogue(values).first()) == (
        {"ema": [9, 21], "rsi": [14]},
        2,
    )
    assert tuple(reads.indicator_catalogue(indicators(spark)).first()) == ({}, 0)


def test_market_summary_uses_one_cutoff_for_all_symbols(bars):
    assert sorted(rows(summary.market_summary(bars))) == [
        ("AAA", money(151.5), 10, -2, pytest.approx(-1.3029, abs=1e-4), at(-1)),
        ("BBB", money(300.5), 100, 0, 0, at(-5)),
    ]


def test_percent_change_is_zero_for_missing_or_zero_baseline(spark):
    prices_df = prices(spark, [*series([0, 4, 5]), bar("NEW", at(2), 9)])
    changes = rows(
        summary.market_summary(prices_df),
        "symbol",
        "price_change",
        "price_change_percent",
    )
    assert sorted(changes) == [("AAA", 5, 0), ("NEW", 0, 0)]


def test_summary_history_cutoff_can_fall_in_previous_hour(spark):
    closes = {-3000: 10, -45: 20, -10: 30, 0: 40}
    df = prices(
        spark,
        [
            *(bar("AAA", at(seconds=s), c) for s, c in closes.items()),
            bar("BBB", at(seconds=30), 1),
        ],
    )
    history_df = summary.market_summary_history(df).filter("symbol = 'AAA'")
    assert sorted(rows(history_df, "as_of", "price_change")) == [
        (NOON, 30),
        (at(60), 20),
    ]


@pytest.mark.parametrize(
    ("panel", "expected"),
    [
        ("close", [152.5, 151.5]),
        ("volume", [20, 10]),
        ("ema_21", [149, 150.25]),
        ("rsi_14", [65.5]),
    ],
)
def test_panel_series_is_oldest_first_with_inclusive_bounds(
    bars, values, panel, expected
):
    points_df = charts.panel_series(bars, values, panel, at(-2), at(-1))
    assert points_df.columns == ["time", "metric", "value"]
    assert [value for _, _, value in rows(points_df)] == expected


def test_unknown_panel_raises(bars, values):
    with pytest.raises(ValueError, match="panel"):
        charts.panel_series(bars, values, "macd", NOON, NOON)


def test_daily_ohlcv_and_daily_aggregates(bars):
    symbol_df = bars.filter("symbol = 'AAA'")
    day = NOON.date()
    assert rows(candles.daily_ohlcv(symbol_df)) == [
        ("AAA", day, money(150.5), 154, 153, money(151.5), 60, 3)
    ]
    expected_per_bar = [
        ("AAA", day, 150 + age, 151 + age, 153, money(151.5), 10 * age, 1)
        for age in (1, 2, 3)
    ]
    assert sorted(rows(candles.daily_aggregates(symbol_df))) == expected_per_bar


def test_two_step_resampling_matches_direct_resampling(spark, awkward_dir):
    prices_df = spark.read.parquet(f"{awkward_dir}/prices.parquet")
    two_step_df = candles.resample(candles.resample(prices_df, 5 * MINUTE), HOUR)
    assert_same_rows(
        two_step_df.drop("bars"), candles.resample(prices_df, HOUR).drop("bars")
    )


def test_duplicate_watchlist_entries_do_not_duplicate_bars(spark, bars):
    assert rows(
        filter_watched(bars, watchlist(spark, "bbb", "BBB", " AAA", None)), "symbol"
    ) == [("BBB",)]
