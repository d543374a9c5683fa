"""Tests for normalizing vendor rows and indicator values to the table schemas. Corrupt values are synthetic."""

import math
from datetime import UTC, datetime

import numpy as np

from candlemill.functions.numbers import round_indicator
from candlemill.operators.normalize import (
    deduplicate_bars,
    normalize_bars,
    rejected_bars,
    rejected_values,
    normalize_indicator_values,
)
from candlemill.schemas import INDICATOR_UPDATES, RAW_BARS
from tests.frames import (
    NOON,
    bar,
    column,
    make_fetch_rows,
    make_df,
    money,
    rows,
    series,
    vendor_rows,
)


def changed(spark, *overrides):
    """Build one vendor row per dict of field overrides, with valid defaults for the other fields."""
    return vendor_rows(
        spark,
        [
            row | fields
            for row, fields in zip(
                make_fetch_rows(1, series([5.0] * len(overrides))), overrides
            )
        ],
    )


def test_normalized_bars_have_table_columns_and_uppercase_symbol(spark):
    raw_df = vendor_rows(
        spark,
        make_fetch_rows(
            1, [bar(" straße", NOON, 150.5, o=150.0, h=151.0, l=149.5, v=1_000_000)]
        ),
    )
    assert rows(normalize_bars(raw_df, keep=())) == [
        (" STRASSE", NOON, 150, 151, money(149.5), money(150.5), 1_000_000)
    ]


def test_prices_round_half_to_even_on_the_scaled_double(spark):
    raw_df = vendor_rows(
        spark,
        make_fetch_rows(
            1, series([0.125, 1.005, 1.015, 2.675, 150.125, -0.135, 99_999_999.994])
        ),
    )
    expected = ["0.12", "1.00", "1.01", "2.68", "150.12", "-0.14", "99999999.99"]
    assert column(normalize_bars(raw_df), "c") == list(map(money, expected))


def test_price_rounding_matches_numpy_for_every_tenth_of_a_cent(spark):
    closes = np.arange(5000) / 1000
    rounded = column(
        normalize_bars(vendor_rows(spark, make_fetch_rows(1, series(closes)))), "c"
    )
    assert list(map(float, rounded)) == list(closes.round(2))


def test_naive_timestamps_default_to_utc_and_offsets_are_converted(spark):
    texts = [
        "2024-01-02 09:30:00",
        "2024-01-02 09:30:00-05:00",
        "2024-01-02 09:30:00+05:45",
        "2024-03-10 02:30:00",
    ]
    timestamps = column(
        normalize_bars(changed(spark, *({"bar_time": text} for text in texts))),
        "ts",
        "row_id",
    )
    expected = [(1, 2, 9, 30), (1, 2, 14, 30), (1, 2, 3, 45), (3, 10, 2, 30)]
    assert timestamps == [datetime(2024, *parts, tzinfo=UTC) for parts in expected]


def test_invalid_rows_get_first_matching_rejection_reason(spark):
    cases = [
        ({"symbol": None, "bar_time": None}, "missing_symbol"),
        ({"bar_time": "2023-02-29 10:00:00", "close": None}, "bad_time"),
        ({"bar_time": "2024-01-02 10:00:00+05:60"}, "bad_time"),
        ({"bar_time": "0000-01-02 10:00:00"}, "bad_time"),
        ({"close": math.nan, "open": math.inf}, "missing_price"),
        ({"high": 99_999_999.996, "volume": None}, "price_overflow"),
        ({"low": -math.inf}, "price_overflow"),
        ({"volume": None}, "missing_volume"),
    ]
    raw_df = changed(
        spark,
        *(overrides for overrides, _ in cases),
        {"symbol": "", "close": -1.0, "volume": -1},
    )
    assert column(rejected_bars(raw_df), "reason", "row_id") == [
        reason for _, reason in cases
    ]
    assert rejected_bars(raw_df).columns == [*RAW_BARS.columns, "reason"]
    assert rows(normalize_bars(raw_df), "symbol", "c", "v") == [("", -1, -1)]


def test_deduplication_keeps_latest_valid_revision(spark):
    raw_df = vendor_rows(
        spark,
        make_fetch_rows(1, series([1.0])),
        make_fetch_rows(2, series([2.0], "aaa")),
        make_fetch_rows(3, series([math.nan])),
    )
    assert rows(deduplicate_bars(raw_df), "symbol", "c", "deliveries") == [
        ("AAA", 2, 2)
    ]


def test_indicator_values_round_half_away_from_zero_and_invalid_rows_are_rejected(
    spark,
):
    values = [
        0.00005,
        -2.00015,
        1.00105,
        math.nextafter(999_999.99995, 0),
        999_999.99995,
        math.inf,
        math.nan,
        None,
    ]
    records = [
        (update_id, "AAA", NOON, "ema", value, 9)
        for update_id, value in enumerate(values)
    ]
    updates_df = make_df(
        spark, INDICATOR_UPDATES, [*records, (99, "AAA", NOON, "ema", 1.0, None)]
    )
    valid_values = column(normalize_indicator_values(updates_df), "value", "update_id")
    assert valid_values == list(
        map(money, ["0.0001", "-2.0002", "1.0011", "999999.9999"])
    )
    reasons = column(rejected_values(updates_df), "reason", "update_id")
    assert reasons == [
        "value_overflow",
        "value_overflow",
        "missing_value",
        "missing_value",
        "missing_key",
    ]


def test_indicator_rounding_matches_decimal_cast_at_and_near_ties(spark):
    ties_df = spark.range(-50_000, 50_000).selectExpr(
        "explode(array(id / 2e4, 1e6 - id / 2e4, id / 7e0)) AS x"
    )
    values_df = ties_df.selectExpr(
        "explode(array(x, x * (1 + 3e-16), x * (1 - 3e-16), x + 1e-7, x * 1e300)) AS x"
    )
    assert values_df.filter(
        f"NOT {round_indicator('x')} <=> try_cast(x AS DECIMAL(10,4))"
    ).isEmpty()
