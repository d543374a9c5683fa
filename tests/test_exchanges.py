"""Tests for indicators computed per exchange-local trading day, using pandas as the reference."""

import random
from datetime import UTC, datetime

import pandas as pd
import pytest

from candlemill.jobs.sessions import load_sessions, restate_sessions
from candlemill.operators.exchanges import ExchangeZones
from candlemill.operators.indicators import (
    calculate_indicators,
    compute_session_indicators,
)
from candlemill.schemas import INDICATORS, PRICES, REJECTED_BARS, REJECTED_VALUES
from tests.comparison import assert_same_rows
from tests.frames import (
    at,
    make_fetch_rows,
    prices,
    rows,
    series,
    to_pandas,
    vendor_rows,
)

ZONES = ExchangeZones(
    "America/New_York", {"E": "Asia/Kolkata", ".QE": "Australia/Sydney"}
)


def test_session_indicators_match_pandas_per_local_day_across_dst_transitions(spark):
    starts = {
        ("AAA", "America/New_York"): datetime(2024, 3, 9, 5, tzinfo=UTC),
        ("BBB.QE", "Australia/Sydney"): datetime(2024, 4, 5, 13, tzinfo=UTC),
        ("CCE", "Asia/Kolkata"): datetime(2024, 3, 8, 18, 30, tzinfo=UTC),
    }
    closes = random.Random(0).choices(range(1, 99), k=3 * 96)
    bars = prices(
        spark,
        [
            row
            for (symbol, _), start in starts.items()
            for row in series(closes, symbol, start, 900)
        ],
    )
    result = to_pandas(compute_session_indicators(bars, zones=ZONES), "symbol", "ts")
    session_sizes = []
    for (symbol, zone), start in starts.items():
        local_closes = pd.Series(
            closes,
            pd.date_range(start, periods=len(closes), freq="15min").tz_convert(zone),
        )
        for date, day_closes in local_closes.groupby(local_closes.index.date):
            session_rows = result[(result.symbol == symbol) & (result.date == date)]
            session_sizes.append(len(session_rows))
            if len(day_closes) >= 20:
                deltas = day_closes.diff().fillna(0)
                rsi = (
                    100
                    * deltas.clip(lower=0).rolling(14).sum()
                    / deltas.abs().rolling(14).sum()
                )
                assert session_rows.ema_21.tolist() == pytest.approx(
                    day_closes.ewm(span=21).mean().tolist()
                )
                assert session_rows.rsi_14.tolist() == pytest.approx(
                    rsi.tolist(), nan_ok=True
                )
    assert session_sizes == [96, 92, 96, 0, 96, 100, 92, 96, 96, 96]


def test_late_bar_restates_only_its_session_across_both_date_partitions(spark, store):
    first_run = at(days=5)
    second_run = at(days=6)
    before_midnight = at(hours=11, minutes=50)
    sessions = [
        series([5.0] * 19 + [6.0], "AAA.QE", before_midnight),
        series([5.0] * 20, "AAA.QE", at(days=1, hours=2)),
        series([5.0] * 20, "BBB", before_midnight),
        series([2e6] * 20 + [None], "BIG"),
    ]
    load_sessions(
        store,
        vendor_rows(spark, *(make_fetch_rows(*fetch) for fetch in enumerate(sessions))),
        first_run,
        ZONES,
    )
    assert store.read(INDICATORS).where("indicator_type = 'rsi'").count() == 1

    late_bars = vendor_rows(
        spark, make_fetch_rows(9, series([5.0], "aaa.qe", at(hours=12, minutes=9)))
    )
    for _ in range(2):
        load_sessions(store, late_bars, second_run, ZONES)
    audit_df = store.scan(INDICATORS).selectExpr(
        "symbol", "day(date) AS day", "indicator_type", "created_at", "updated_at"
    )
    assert sorted(rows(audit_df.groupBy(*audit_df.columns).count())) == [
        ("AAA.QE", 2, "ema", first_run, second_run, 10),
        ("AAA.QE", 3, "ema", first_run, first_run, 20),
        ("AAA.QE", 3, "ema", first_run, second_run, 10),
        ("BBB", 2, "ema", first_run, first_run, 10),
        ("BBB", 3, "ema", first_run, first_run, 10),
    ]
    assert [store.read(spec).count() for spec in (REJECTED_BARS, REJECTED_VALUES)] == [
        1,
        20,
    ]


def test_restatement_write_tasks_scale_with_row_count_on_cluster(
    spark, store, monkeypatch
):
    monkeypatch.setattr("candlemill.sources.table.is_local", lambda _: False)
    monkeypatch.setattr("candlemill.sources.table._ROWS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    bars = prices(
        spark, [row for index in range(100) for row in series(range(60), f"S{index}")]
    )
    store.set_shards(1)
    store.table(PRICES).replace(bars)
    restate_sessions(store, bars, at(days=1), ZONES)
    rows_per_file = rows(
        store.table(INDICATORS).stored().groupBy("_metadata.file_path").count(), "count"
    )
    assert max(rows_per_file) < (6000,)
    expected = calculate_indicators(bars, zones=ZONES)
    assert_same_rows(store.read(INDICATORS).select(*expected.columns), expected)
