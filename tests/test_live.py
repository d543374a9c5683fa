"""Streaming alerts and indicators: one trigger per batch, state in Spark's state store, and immutable results."""

import os
import random
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill import schemas
from candlemill.jobs import writes
from candlemill.operators.alerts import (
    build_alert_timeline,
    find_price_transitions,
    evaluate_sliding_windows,
    merge_state_intervals,
)
from candlemill.operators.exchanges import ExchangeZones
from candlemill.operators.indicators import IndicatorSet, calculate_indicators
from candlemill.schemas import (
    BAR_FEED,
    FINAL_INDICATORS,
    LIVE_OUTBOX,
    LIVE_TIMELINE,
    LIVE_WINDOWS,
)
from candlemill.session import setting
from candlemill.sources.dataset import stream_files
from candlemill.sources.table import Table
from candlemill.streaming import live
from candlemill.streaming.horizon import drop_superseded_deliveries
from candlemill.streaming.sessions import SessionState
from tests.comparison import assert_same_rows
from tests.frames import (
    NOON,
    make_arrow_table,
    at,
    bar,
    batch,
    make_df,
    prices,
    rows,
    count_rows_on_disk,
    rules,
    series,
)

LATENESS_S = 120
SHORT_SERIES = IndicatorSet(
    ema_periods=(1, 4, 12), rsi_periods=(3, 12), sma_periods=(2,), min_bars=5
)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes one file per batch to a landing directory and returns a stream over it."""
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()

    def write_batches(*batches):
        for deliveries in batches:
            batch_no = deliveries[0]["batch_no"]
            pq.write_table(
                make_arrow_table(BAR_FEED.ddl, deliveries),
                landing_dir / f"{batch_no}.parquet",
            )
            os.utime(landing_dir / f"{batch_no}.parquet", (batch_no, batch_no))
        return stream_files(spark, str(landing_dir), BAR_FEED, files_per_batch=1)

    return write_batches


def make_out_of_order_feed() -> tuple[list[list[dict]], list[dict], list[tuple]]:
    """Return four overlapping batches ending at minute 40, the deduplicated on-time bars, and the late delivery IDs."""
    rng, batches, on_time_bars, late_ids, watermark = random.Random(0), [], {}, [], NOON
    for batch_no in range(1, 5):
        timestamps = [
            at(max(10 * batch_no - rng.randrange(50) / 3, 0)) for _ in range(30)
        ]
        bars = [
            bar(rng.choice(["AAA", "AAA", "BBB"]), ts, rng.choice([250, 260, 270]))
            for ts in timestamps
        ]
        batches.append(
            batch(
                batch_no,
                [*bars, bar("IDLE", NOON, 1), bar("IDLE", at(10 * batch_no), 1)],
            )
        )
        on_time_bars |= {
            (row["symbol"], row["ts"]): row
            for row in batches[-1]
            if row["ts"] >= watermark
        }
        late_ids += [
            (row["delivery_id"],) for row in batches[-1] if row["ts"] < watermark
        ]
        watermark = at(10 * batch_no, seconds=-LATENESS_S)
    return batches, list(on_time_bars.values()), late_ids


@pytest.fixture
def varied_rules(spark):
    lookbacks = ({"lookback_s": seconds} for seconds in (-1, 0, 30, 90, 600))
    return rules(
        spark,
        *lookbacks,
        {"symbol": "BBB", "op": "lt"},
        {"symbol": "UNKNOWN"},
        {"is_paused": True},
    )


def test_notifications_match_batch_transitions_across_restarts(
    spark, store, land, stopped_at, varied_rules
):
    def run_stream(*batches):
        query = live.start_live_notifications(
            store, land(*batches), varied_rules, LATENESS_S
        )
        query.awaitTermination()
        return [progress.numInputRows > 0 for progress in query.recentProgress]

    batches, bars, late_ids = make_out_of_order_feed()
    assert run_stream(*batches[:2]) == [True, True, False]
    with stopped_at(LIVE_OUTBOX.name):
        run_stream(*batches[2:])
    run_stream()
    columns = "rule_id", "evaluated_at", "status", "value"
    expected = find_price_transitions(varied_rules, prices(spark, bars)).filter(
        f"evaluated_at < '{at(38)}'"
    )
    assert_same_rows(
        store.read(LIVE_OUTBOX).select(*columns), expected.select(*columns)
    )
    assert set(rows(store.read(LIVE_OUTBOX), "batch_no")) == {(1,), (2,), (3,), (4,)}
    assert sorted(rows(store.read(schemas.LATE_BARS), "delivery_id")) == late_ids
    assert store.tables() == [schemas.LATE_BARS, LIVE_OUTBOX]


def test_notifications_are_immutable_and_watermark_has_microsecond_precision(
    spark, store, land
):
    def run_stream(*batches):
        live.start_live_notifications(
            store, land(*batches), rules(spark, {}), LATENESS_S
        ).awaitTermination()
        return sorted(
            rows(store.read(LIVE_OUTBOX), "evaluated_at", "status", "batch_no")
        )

    watermark = at(2, microseconds=500)
    first_batch = batch(
        1,
        [*series([250, 270]), bar("BBB", watermark + timedelta(seconds=LATENESS_S), 1)],
    )
    assert run_stream(first_batch) == [(at(1), "firing", 1)]
    edge_bars = [
        bar("AAA", at(1), 240),
        bar("AAA", at(2, microseconds=499), 241),
        bar("AAA", watermark, 255),
    ]
    assert run_stream(batch(2, [*edge_bars, bar("BBB", at(6), 1)])) == [
        (at(1), "firing", 1),
        (at(3), "resolved", 2),
    ]
    assert sorted(rows(store.read(schemas.LATE_BARS), "c")) == [(240,), (241,)]


def test_timeline_matches_batch_and_replay_is_idempotent(
    spark, store, land, stopped_at, varied_rules
):
    def run_stream(*batches):
        live.start_live_timeline(
            store, land(*batches), varied_rules, LATENESS_S
        ).awaitTermination()

    batches, bars, late_ids = make_out_of_order_feed()
    with stopped_at(LIVE_TIMELINE.name):
        run_stream(*batches)
    with stopped_at(schemas.LATE_TIMELINE_BARS.name):
        run_stream()
    run_stream()
    minutes_expr = (
        "explode(sequence(first_at, last_at, INTERVAL 1 MINUTE)) AS evaluated_at"
    )
    expected = build_alert_timeline(varied_rules, prices(spark, bars), NOON, at(37))
    assert_same_rows(
        store.read(LIVE_TIMELINE).selectExpr("rule_id", minutes_expr, "state", "value"),
        expected,
    )
    assert (
        sorted(rows(store.read(schemas.LATE_TIMELINE_BARS), "delivery_id")) == late_ids
    )


def test_idle_symbol_becomes_no_data_after_lookback_without_notifying(
    spark, store, land
):
    feed = land(
        batch(1, [bar("AAA", NOON, 270), bar("BBB", at(7), 1)]),
        batch(5, [bar("BBB", at(32), 1)]),
    )
    for start_query in (live.start_live_timeline, live.start_live_notifications):
        start_query(store, feed, rules(spark, {}), LATENESS_S).awaitTermination()
    assert sorted(
        rows(merge_state_intervals(store.read(LIVE_TIMELINE), "batch_no"))
    ) == [
        ("r0", NOON, at(4), "firing", 1, 5, 1350, 270),
        ("r0", at(5), at(10), "firing", 5, 6, 1620, 270),
        ("r0", at(11), at(29), "no_data", 5, 19, None, None),
    ]
    assert rows(store.read(LIVE_OUTBOX), "evaluated_at", "status") == [(NOON, "firing")]


def test_closed_windows_match_batch_and_late_bars_are_recorded(
    spark, store, land, stopped_at
):
    def run_stream(*batches):
        live.start_live_windows(
            store, land(*batches), lookback_s=150, lateness_s=LATENESS_S
        ).awaitTermination()

    bars = series(range(245, 285), step_s=30)
    late_bars = [bar("AAA", at(1), 1)]
    run_stream(batch(1, bars[:18] + bars[20:22]))
    with stopped_at(LIVE_WINDOWS.name):
        run_stream(batch(2, late_bars + bars[18:20] + bars[22:]))
    run_stream()
    expected = evaluate_sliding_windows(prices(spark, bars), lookback_s=150).filter(
        f"evaluated_at < '{at(17.5)}'"
    )
    assert_same_rows(
        store.read(LIVE_WINDOWS), expected.withColumnRenamed("bars", "deliveries")
    )
    assert rows(store.read(schemas.LATE_WINDOW_BARS), "batch_no", "ts", "c") == [
        (2, at(1), 1)
    ]


def test_state_size_is_bounded(spark, store, land):
    feed = land(
        *(batch(hour, series([1] * 60, start=at(hours=hour))) for hour in range(1, 5))
    )
    query = live.start_live_windows(store, feed, lateness_s=LATENESS_S)
    query.awaitTermination()
    state_sizes = [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_sizes[1] == state_sizes[2] == state_sizes[3] > state_sizes[4] == 13

    live.start_live_timeline(
        store, feed, rules(spark, {}), LATENESS_S
    ).awaitTermination()
    (state,) = spark.read.load(
        store.stream_checkpoint(LIVE_TIMELINE.name), "statestore"
    ).collect()
    bytes_per_bar = 32
    assert len(state.value.groupState.bars) == 4 * bytes_per_bar


def test_skewed_symbol_is_reduced_to_one_row_per_task_and_minute(spark):
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "'BUSY' AS symbol",
        "timestamp_seconds(1 + id % 300) AS ts",
        "id AS delivery_id",
        "1 AS batch_no",
        "1.0 AS c",
    )
    assert drop_superseded_deliveries(skewed_df, ["symbol"]).count() == 4 * 5


@pytest.mark.parametrize(
    "slot_s, at_once", [(60, 10**6), (60, 40), (60, 8), (1e-6, 10**6)]
)
def test_deduplication_keeps_latest_delivery_per_symbol_batch_and_slot(
    spark, monkeypatch, slot_s, at_once
):
    rng = random.Random(0)
    bars = [
        bar(
            rng.choice(["AAA", None]),
            at(rng.randrange(9) / 3),
            rng.choice([1, 2, None]),
        )
        for _ in range(400)
    ]
    deliveries = batch(1, bars[:200]) + batch(2, bars[200:])
    latest_ids = {}
    for row in sorted(
        (row for row in deliveries if row["c"]),
        key=lambda row: (row["ts"], row["delivery_id"]),
    ):
        slot = (NOON - row["ts"]) // timedelta(seconds=slot_s)
        latest_ids[row["symbol"], row["batch_no"], slot] = (row["delivery_id"],)

    monkeypatch.setattr("candlemill.streaming.horizon._THINNED_AT_ONCE", at_once)
    feed = make_df(spark, BAR_FEED, rng.sample(deliveries, len(deliveries))).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "200"):
        retained_ids = rows(
            drop_superseded_deliveries(feed, ["symbol"], round(slot_s * 10**6)),
            "delivery_id",
        )
    assert len(set(retained_ids)) == len(retained_ids) and set(retained_ids) >= set(
        latest_ids.values()
    )
    assert (len(retained_ids) == len(latest_ids)) == (len(latest_ids) <= at_once // 2)


def reference_indicator_value(
    cents: list[int], indicator_type: str, period: int
) -> float | None:
    """Return the expected indicator value at the last close, or None if it is undefined."""
    if indicator_type == "ema":
        return (
            np.average(
                cents[::-1],
                weights=((period - 1) / (period + 1)) ** np.arange(len(cents)),
            )
            / 100
        )
    deltas = np.diff(cents, prepend=cents[0])[-period:]
    if len(cents) < period or (indicator_type == "rsi" and not deltas.any()):
        return None
    return (
        np.mean(cents[-period:]) / 100
        if indicator_type == "sma"
        else 100 * deltas.clip(0).sum() / abs(deltas).sum()
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([-5, 0, 700, 700, 701, 10**9]), max_size=20),
        max_size=6,
    )
)
def test_session_emits_each_value_once_regardless_of_chunking(chunks):
    state, closes, emitted = SessionState.at_open(SHORT_SERIES), [], []
    for chunk in chunks:
        new_bars = np.array(list(enumerate(chunk, len(closes))), np.int64).reshape(
            -1, 2
        )
        state, outputs = state.advance(new_bars, SHORT_SERIES)
        closes += chunk
        emitted += [
            ((kind, period, ts), value)
            for kind, period, *points in outputs
            for ts, value in zip(*points)
        ]
        assert len(state.recent) <= 12
    expected = {
        (kind, period, index): value
        for kind, period in SHORT_SERIES.series.values()
        for index in range(
            len(closes) if len(closes) >= max(period, SHORT_SERIES.min_bars) else 0
        )
        if (value := reference_indicator_value(closes[: index + 1], kind, period))
        is not None
    }
    assert len(emitted) == len(expected)
    assert dict(emitted) == pytest.approx(expected, rel=1e-9, abs=1e-7)


def test_final_indicators_match_batch_and_are_written_exactly_once(
    spark, store, land, stopped_at
):
    def run_stream(*batches):
        live.start_live_indicators(
            store, land(*batches), wanted=SHORT_SERIES, lateness_s=LATENESS_S
        ).awaitTermination()

    batches, bars, late_ids = make_out_of_order_feed()
    run_stream(*batches[:2])
    with stopped_at(schemas.LATE_SESSION_BARS.name):
        run_stream(*batches[2:])
    run_stream()
    expected = calculate_indicators(
        prices(spark, bars).filter(f"ts < '{at(38)}'"), SHORT_SERIES
    )
    assert_same_rows(store.read(FINAL_INDICATORS).select(*expected.columns), expected)
    assert count_rows_on_disk(store, FINAL_INDICATORS) == expected.count()
    assert set(rows(store.read(FINAL_INDICATORS), "final_at")) == {
        (at(minute),) for minute in (8, 18, 28, 38)
    }
    assert (
        sorted(rows(store.read(schemas.LATE_SESSION_BARS), "delivery_id")) == late_ids
    )


def test_session_state_spans_utc_midnight_and_expires_at_local_midnight(
    spark, store, land
):
    zones = ExchangeZones("UTC", {".QE": "Australia/Sydney"})
    ema_only = IndicatorSet((3,), (), min_bars=4)
    closes_by_symbol = {
        "AAA.QE": [1, 2, 3, 4],
        "AAA": [1, 2, 3, 4],
        "BIG.QE": [2e6] * 4,
    }
    bars = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in series(closes, symbol, at(-2, hours=12))
    ]
    feed = land(
        batch(1, bars), batch(2, [bar("NEXT", at(days=2), 1)]), batch(3, bars[:1])
    )
    live.start_live_indicators(
        store, feed, zones, ema_only, LATENESS_S
    ).awaitTermination()

    actual = rows(
        store.read(FINAL_INDICATORS).orderBy("ts").selectExpr("symbol", "double(value)")
    )
    assert actual == [("AAA.QE", value) for value in (1, 1.6667, 2.4286, 3.2667)]
    assert rows(store.read(schemas.REJECTED_VALUES), "symbol") == [("BIG.QE",)] * 4
    assert rows(store.read(schemas.LATE_SESSION_BARS), "batch_no") == [(3,)]
    state_df = spark.read.load(
        store.stream_checkpoint(FINAL_INDICATORS.name), "statestore"
    )
    assert rows(state_df, "key.symbol") == [("NEXT",)]


def test_deliveries_are_repartitioned_before_window_expansion(store, land, capsys):
    query = live.start_live_windows(store, land(batch(1, series([270] * 30))))
    query.awaitTermination()
    query.explain()
    plan_below_expand = (
        capsys.readouterr().out.partition("Expand")[2].partition("FileScan")[0]
    )
    assert "Exchange hashpartitioning(symbol" in plan_below_expand
    assert sorted(rows(store.read(LIVE_WINDOWS), "deliveries")) == [
        (min(count, 11),) for count in range(1, 20)
    ]


@pytest.fixture
def copied_tables(monkeypatch):
    """Record the specs of tables whose new rows are staged through `Table.settle`."""
    specs, original_settle = set(), Table.settle
    monkeypatch.setattr(
        Table,
        "settle",
        lambda table, df: specs.add(table.spec) or original_settle(table, df),
    )
    return specs


def test_final_indicators_skip_staging_and_overflows_are_quarantined(
    store, land, copied_tables
):
    bars = series([1, 2, 3, 2_000_000, 5, 6])
    ema_only = IndicatorSet(ema_periods=(1,), rsi_periods=(), min_bars=1)
    feed = land(batch(1, bars[:3]), batch(2, bars[3:]))
    live.start_live_indicators(
        store, feed, wanted=ema_only, lateness_s=0
    ).awaitTermination()
    assert sorted(rows(store.read(FINAL_INDICATORS), "value")) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert rows(store.read(schemas.REJECTED_VALUES), "value", "reason") == [
        (2_000_000, "value_overflow")
    ]
    assert FINAL_INDICATORS not in copied_tables


def test_timeline_evaluations_skip_staging(spark, store, land, copied_tables):
    bars = series([250, 270, 280, 240, 230])
    feed = land(batch(1, bars[:3]), batch(2, bars[3:]))
    live.start_live_timeline(
        store, feed, rules(spark, {}), lateness_s=0
    ).awaitTermination()
    actual = rows(
        store.read(LIVE_TIMELINE).orderBy("first_at"), "value", "state", "batch_no"
    )
    assert actual == [
        (250, "normal", 1),
        (270, "firing", 1),
        (280, "firing", 2),
        (240, "normal", 2),
    ]
    assert LIVE_TIMELINE not in copied_tables


def test_notifications_skip_outbox_anti_join_on_first_attempt(
    spark, store, land, monkeypatch
):
    join_keys, anti_join = [], writes.absent_rows
    monkeypatch.setattr(
        writes,
        "absent_rows",
        lambda old, new, key: join_keys.append(key) or anti_join(old, new, key),
    )
    bars = series([250, 270, 280, 240, 230])
    feed = land(batch(1, bars[:3]), batch(2, bars[3:]))
    live.start_live_notifications(
        store, feed, rules(spark, {}), lateness_s=0
    ).awaitTermination()
    assert sorted(rows(store.read(LIVE_OUTBOX), "batch_no", "status")) == [
        (1, "firing"),
        (2, "resolved"),
    ]
    assert LIVE_OUTBOX.key not in join_keys
