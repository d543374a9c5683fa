"""Tests that streams produce the same tables regardless of arrival order, batching, replays and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill import schemas
from candlemill.jobs.retention import apply_retention, trim_side_tables
from candlemill.jobs.setup import import_tables
from candlemill.operators.alerts import evaluate_sliding_windows
from candlemill.operators.candles import resample
from candlemill.operators.normalize import deduplicate_bars
from candlemill.plans import streams, streams_sql
from candlemill.schemas import (
    INDICATOR_UPDATES,
    INDICATORS,
    PRICES,
    RAW_BARS,
    REJECTED_BARS,
    TICKS,
)
from candlemill.sources.dataset import read_table, stream_files
from candlemill.sources.table import Table
from candlemill.streaming import alerts, candles, ingest, latest
from tests.comparison import assert_same_rows, run_sql
from tests.frames import (
    NOON,
    make_arrow_table,
    at,
    bar,
    make_fetch_rows,
    prices,
    rows,
    count_rows_on_disk,
    rules,
    series,
    vendor_rows,
    watchlist,
)

# Query name -> (streaming source tables, table to inject a one-time failure before writing).
STREAMS = {
    "ingest_stream": ([RAW_BARS], "prices"),
    "stream_exchange_day_indicators": ([RAW_BARS], "indicators"),
    "stream_ticks_to_bars": ([TICKS], "trade_bars"),
    "stream_revised_candles": ([RAW_BARS], "candles"),
    "stream_market_summary": ([PRICES], "live_summary"),
    "stream_latest_indicators": ([INDICATOR_UPDATES], "rejected_updates"),
    "stream_alert_windows": ([PRICES], "alert_windows"),
    "stream_alert_transitions": ([PRICES], "transition_outbox"),
    "stream_feed_outages": ([PRICES], "feed_outages"),
    "stream_bars_with_indicators": ([PRICES, INDICATORS], "bars_with_indicators"),
}
PRELOADED_TABLES = {
    "ingest_stream": (PRICES, INDICATORS),
    "stream_exchange_day_indicators": (PRICES,),
}


def deliveries(source_path: Path, seed: int) -> list:
    """Split a table into three batches with late-arriving days, days split across batches and duplicate rows."""
    table = pq.read_table(source_path)
    rng = random.Random(seed)
    time_col = "ts" if "ts" in table.column_names else "bar_time"
    day_keys = [
        (symbol, str(ts)[:10])
        for symbol, ts in zip(table["symbol"].to_pylist(), table[time_col].to_pylist())
    ]
    batch_by_day = {key: rng.choice([0, 1, 2, None]) for key in day_keys}
    row_batch_ids = [
        rng.randrange(3) if batch_by_day[key] is None else batch_by_day[key]
        for key in day_keys
    ]
    batch_indices = [
        [idx for idx, batch_id in enumerate(row_batch_ids) if batch_id == i]
        for i in range(3)
    ]
    batch_indices[2] += batch_indices[0][:5]
    return [table.take(indices) for indices in batch_indices]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    spark, store, awkward_dir, tmp_path, monkeypatch, stopped_at, name
):
    sources, failing_table = STREAMS[name]
    landing = tmp_path / "landing"
    shutil.copytree(
        awkward_dir,
        landing,
        ignore=shutil.ignore_patterns(*(f"{spec.name}.parquet" for spec in sources)),
    )
    if name in PRELOADED_TABLES:
        import_tables(
            store,
            {
                spec: read_table(spark, awkward_dir, spec)
                for spec in PRELOADED_TABLES[name]
            },
        )
    for factory_name in ("new_store", "store_with_copies"):
        monkeypatch.setattr(streams, factory_name, lambda *_: store)

    query = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())
    batches = {
        spec: deliveries(Path(awkward_dir) / f"{spec.name}.parquet", seed)
        for seed, spec in enumerate(sources)
    }
    for batch_id in range(3):
        for spec in sources:
            source_dir = landing / f"{spec.name}.parquet"
            source_dir.mkdir(exist_ok=True)
            pq.write_table(batches[spec][batch_id], source_dir / f"{batch_id}.parquet")
        if batch_id == 1:
            with stopped_at(failing_table):
                query(spark, str(landing))
        # The last batch contains duplicates that must not be counted twice, so compare against the original data.
        reference_dir = awkward_dir if batch_id == 2 else str(landing)
        assert_same_rows(
            query(spark, str(landing)), run_sql(reference_sql, reference_dir)
        )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that adds a file to a landing directory and returns a one-file-per-batch stream over it."""
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()

    def add_file(spec, records):
        pq.write_table(
            make_arrow_table(spec.ddl, records),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return stream_files(spark, str(landing_dir), spec, files_per_batch=1)

    return add_file


def test_revised_bar_recomputes_its_day_and_preserves_created_at(spark, store, land):
    def load(records, now):
        ingest.start_ingest(
            store, land(RAW_BARS, records), watchlist(spark, "AAA"), lambda: now
        ).awaitTermination()
        return set(
            rows(store.read(INDICATORS), "indicator_type", "created_at", "updated_at")
        )

    t1, t2, t3, t4 = (at(hours=hour) for hour in range(1, 5))
    assert load(make_fetch_rows(1, series([5.0] * 19 + [None])), t1) == set()
    assert load(make_fetch_rows(2, [bar("AAA", at(19), 6.0)]), t2) == {
        ("ema", t2, t2),
        ("rsi", t2, t2),
    }
    assert load(make_fetch_rows(4, [bar("AAA", at(19), 5.0)]), t3) == {("ema", t2, t3)}
    assert load(make_fetch_rows(3, [bar("AAA", at(19), 9.0)]), t4) == {("ema", t2, t3)}
    assert set(rows(store.read(PRICES), "c", "created_at", "updated_at")) == {
        (5, t1, t1),
        (5, t2, t3),
    }
    assert rows(store.read(REJECTED_BARS), "reason") == [("missing_price",)]


def test_retention_during_batch_does_not_fail_stream(spark, store, land, monkeypatch):
    import_tables(store, {PRICES: prices(spark, [bar("OLD", at(days=-40), 1)])})
    original_register = Table.register
    pending = [lambda: apply_retention(store, NOON)]

    def register_after_retention(table: Table, *args) -> None:
        if table.spec == PRICES and pending:
            pending.pop()()
        original_register(table, *args)

    monkeypatch.setattr(Table, "register", register_after_retention)
    ingest.start_ingest(
        store,
        land(RAW_BARS, make_fetch_rows(1, series([5.0]))),
        watchlist(spark, "AAA"),
    ).awaitTermination()
    assert rows(store.read(PRICES), "symbol", "c") == [("AAA", 5)]


def test_late_bar_retracts_transition_on_later_day(spark, store, land):
    def load(*bars):
        alerts.start_alert_transitions(
            store, land(PRICES, bars), rules(spark, {})
        ).awaitTermination()
        return sorted(
            rows(store.read(schemas.TRANSITION_OUTBOX), "evaluated_at", "status")
        )

    assert load(bar("AAA", NOON, 250), bar("AAA", at(days=9), 270)) == [
        (at(days=9), "firing")
    ]
    assert load(bar("AAA", at(days=4), 280)) == [(at(days=4), "firing")]


def test_rule_state_is_preserved_when_old_days_are_trimmed(spark, store, land):
    def load(*bars):
        alerts.start_alert_transitions(
            store, land(PRICES, bars), rules(spark, {})
        ).awaitTermination()
        return sorted(
            rows(store.read(schemas.TRANSITION_OUTBOX), "evaluated_at", "status")
        )

    assert load(bar("AAA", NOON, 250), bar("AAA", at(days=1), 270)) == [
        (at(days=1), "firing")
    ]
    trim_side_tables(store, at(days=40))
    assert store.read(schemas.RULE_POINTS).isEmpty()
    assert store.read(schemas.DAY_ENDS[schemas.RULE_POINTS]).count() == 1
    assert load(bar("AAA", at(days=40), 280), bar("AAA", at(days=41), 240)) == [
        (at(days=41), "resolved")
    ]


def test_outages_are_opened_closed_split_and_retracted(store, land):
    def load(*bars):
        alerts.start_feed_outages(store, land(PRICES, bars)).awaitTermination()
        return sorted(
            rows(
                store.read(schemas.FEED_OUTAGES).filter("symbol = 'AAA'").drop("symbol")
            )
        )

    assert load(bar("AAA", NOON, 1), bar("BBB", at(15), 1)) == [(NOON, None, 900)]
    assert load(bar("AAA", at(30), 1)) == [(NOON, at(30), 1800)]
    assert load(bar("AAA", at(19), 1)) == [(NOON, at(19), 1140), (at(19), at(30), 660)]
    assert load(bar("AAA", at(10), 1), bar("AAA", at(20), 1)) == []


def test_running_stream_processes_new_files(store, land):
    query = latest.start_market_summary(
        store, land(PRICES, series([10, 11, 12])), every="100 milliseconds"
    )
    try:
        changes = []
        for bars in (
            [],
            [bar("AAA", at(2), 15, updated_at=at(3))],
            [bar("BBB", at(9), 1)],
        ):
            land(PRICES, bars)
            query.processAllAvailable()
            changes += rows(
                store.read(schemas.LIVE_SUMMARY).filter("symbol = 'AAA'"),
                "price_change",
            )
    finally:
        query.stop()
    assert changes == [(2,), (5,), (0,)]


def test_rows_written_per_batch_stay_bounded_within_day(store, land):
    row_counts = [0]
    for fetch_id in range(20):
        stream_df = land(
            RAW_BARS,
            make_fetch_rows(fetch_id, series([5.0] * 30, start=at(30 * fetch_id))),
        )
        candles.start_candles(store, stream_df).awaitTermination()
        row_counts.append(
            count_rows_on_disk(store, schemas.CANDLE_BARS, schemas.CANDLES)
        )
    assert [after - before for before, after in zip(row_counts, row_counts[1:])] == [
        30 + 6,
        60 + 12,
    ] * 10


def test_trades_rebuild_only_affected_hourly_partitions(store, land):
    row_counts = []
    for tick_id, hour in enumerate((0, 1, 2, 0)):
        candles.start_trade_bars(
            store, land(TICKS, [(tick_id, "AAA", at(hours=hour), 5, 10)])
        ).awaitTermination()
        row_counts.append(count_rows_on_disk(store, schemas.TRADE_BARS))
    assert row_counts == [1, 2, 3, 4]
    assert sorted(rows(store.read(schemas.TRADE_BARS), "ts", "v")) == [
        (NOON, 20),
        (at(hours=1), 10),
        (at(hours=2), 10),
    ]


def test_candle_can_span_multiple_hourly_partitions(spark, store, land):
    bars = series(map(float, range(255, 267)), step_s=3000)
    for fetch_id, batch in enumerate((bars[::3] + bars[1::3], bars[2::3])):
        candles.start_candles(
            store, land(RAW_BARS, make_fetch_rows(fetch_id, batch)), 9600
        ).awaitTermination()
    assert_same_rows(
        store.read(schemas.CANDLES),
        resample(deduplicate_bars(vendor_rows(spark, make_fetch_rows(0, bars))), 9600),
    )


def test_lookback_can_exceed_one_day(spark, store, land):
    bars = [bar("AAA", NOON, 270), bar("AAA", at(hours=26), 250)]
    for row in bars:
        alerts.start_alert_windows(
            store, land(PRICES, [row]), lookback_s=100_000
        ).awaitTermination()
    assert_same_rows(
        store.read(schemas.ALERT_WINDOWS),
        evaluate_sliding_windows(prices(spark, bars), lookback_s=100_000),
    )
