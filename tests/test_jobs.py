"""Tests for batch job side outputs, failure recovery and idempotency."""

import json
import math
from pathlib import Path

import pytest
from pyspark import TaskContext

from candlemill import schemas
from candlemill.jobs import alerting, daily, loading, publishing
from candlemill.jobs.ingest import ingest
from candlemill.jobs.monitoring import load_and_alert
from candlemill.jobs.retention import apply_retention, trim_side_tables
from candlemill.jobs.setup import bootstrap, import_tables
from candlemill.jobs.upkeep import run_maintenance
from candlemill.plans.clocks import UPKEEP_CLOCK
from candlemill.schemas import INDICATORS, PRICES
from candlemill.sources.dataset import read_table
from candlemill.sources.store import Store
from tests.comparison import assert_same_rows
from tests.frames import (
    NOON,
    at,
    bar,
    column,
    make_fetch_rows,
    get_input_files,
    make_df,
    indicators,
    prices,
    rows,
    count_rows_on_disk,
    rules,
    series,
    get_shard_partition,
    vendor_rows,
    watchlist,
)

EVENING, NIGHT = at(hours=7), at(hours=11)


def snapshot(store: Store, *specs) -> list:
    return [sorted(rows(store.read(spec)), key=str) for spec in specs]


def test_upsert_sets_audit_timestamps_and_logs_each_change_type(spark, store):
    existing_bars = [
        row | {"created_at": NOON, "updated_at": NOON}
        for row in series([1, 2]) + series([8], "BBB")
    ]
    import_tables(store, {PRICES: prices(spark, existing_bars)})
    raw_bars = vendor_rows(
        spark,
        make_fetch_rows(1, series([1.0, 4.0, 5.0])),
        make_fetch_rows(2, series([math.nan, 3.0])),
    )
    for _ in range(2):
        assert loading.load_prices(store, raw_bars, EVENING) == 4
        assert sorted(
            rows(store.read(PRICES), "symbol", "c", "created_at", "updated_at")
        ) == [
            ("AAA", 1, NOON, EVENING),
            ("AAA", 3, NOON, EVENING),
            ("AAA", 5, EVENING, EVENING),
            ("BBB", 8, NOON, NOON),
        ]
        assert column(store.read(schemas.PRICE_CHANGES), "action") == [
            "rewritten",
            "revised",
            "inserted",
        ]
        assert rows(store.read(schemas.REJECTED_BARS), "fetch_id", "reason") == [
            (2, "missing_price")
        ]


def test_load_accepts_sentinel_dates(spark, store):
    # These timestamps are synthetic.
    timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
        "9999-12-31 23:59:59-04:00",
    ]
    timestamps.append("0001-01-01 00:00:00+01:00")
    raw_bars = vendor_rows(
        spark,
        [
            row | {"bar_time": ts}
            for row, ts in zip(make_fetch_rows(1, series([1.0] * 5)), timestamps)
        ],
    )
    for _ in range(2):
        assert loading.load_prices(store, raw_bars, EVENING) == 5
    assert sorted(rows(store.scan(PRICES).selectExpr("year(date)"))) == [
        (0,),
        (1,),
        (1582,),
        (9999,),
        (10_000,),
    ]


def test_empty_batch_leaves_files_unchanged(spark, store):
    import_tables(store, {PRICES: prices(spark, series([1]))})
    assert loading.load_prices(store, vendor_rows(spark), EVENING) == 0
    assert count_rows_on_disk(store, PRICES) == 1


def test_indicator_update_load_counts_duplicates_and_quarantines_invalid_rows_once(
    spark, store
):
    records = [
        (2, "AAA", NOON, "ema", 2.0, 9),
        (1, "AAA", NOON, "ema", 1.0, 9),
        (3, "AAA", None, "ema", 3.0, 9),
    ]
    for _ in range(2):
        assert (
            loading.load_indicator_updates(
                store, make_df(spark, schemas.INDICATOR_UPDATES, records), EVENING
            )
            == 2
        )
        assert rows(store.read(INDICATORS), "value", "created_at") == [(2, EVENING)]
        assert rows(store.read(schemas.REJECTED_UPDATES), "update_id", "reason") == [
            (3, "missing_key")
        ]


@pytest.mark.parametrize("unfinished", [PRICES, INDICATORS], ids=lambda spec: spec.name)
def test_ingest_retry_populates_both_tables_after_failure(
    spark, store, stopped_at, unfinished
):
    raw_bars = vendor_rows(
        spark,
        make_fetch_rows(1, series(map(float, range(1, 21)), "aaa")),
        make_fetch_rows(2, series([2e6] * 20, "BIG")),
        make_fetch_rows(3, series([5.0, None], "UNWATCHED")),
    )
    watchlist_df = watchlist(spark, "AAA", "aaa", "big", "QUIET")
    with stopped_at(unfinished.name):
        ingest(store, raw_bars, watchlist_df, EVENING)
    assert store.read(unfinished).count() == 0

    counts = ingest(store, raw_bars, watchlist_df, EVENING)
    assert sorted(rows(counts, "symbol", "prices", "indicators")) == [
        ("AAA", 20, 27),
        ("BIG", 20, 0),
        ("QUIET", 0, 0),
    ]
    tables = (PRICES, INDICATORS, schemas.REJECTED_BARS, schemas.REJECTED_VALUES)
    assert [store.read(spec).count() for spec in tables] == [40, 27, 1, 20]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    raw_bars = vendor_rows(
        spark, make_fetch_rows(1, series([*map(float, range(30)), None]))
    ).coalesce(2)
    baseline_store = Store(spark, str(tmp_path / "undisturbed"))
    ingest(baseline_store, raw_bars, watchlist(spark, "AAA"), EVENING)
    ingest(
        store,
        raw_bars.mapInArrow(fail_first_attempt, raw_bars.schema),
        watchlist(spark, "AAA"),
        EVENING,
    )
    tables = (PRICES, INDICATORS, schemas.REJECTED_BARS, schemas.INGEST_COUNTS)
    assert snapshot(store, *tables) == snapshot(baseline_store, *tables)


def test_retention_keeps_rows_at_cutoff_and_resumes_after_failure(
    spark, store, stopped_at
):
    timestamps = [at(days=-3), at(microseconds=-1), NOON, at(days=1)]
    indicators_df = indicators(
        spark, *(("AAA", ts, "ema", 1, 9) for ts in timestamps[:2])
    )
    import_tables(
        store,
        {
            PRICES: prices(spark, [bar("AAA", ts, 1) for ts in timestamps]),
            INDICATORS: indicators_df,
        },
    )
    cutoff_partition = get_shard_partition("AAA", NOON)
    later_partition = get_shard_partition("AAA", at(days=1))
    later_files = get_input_files(store.table(PRICES).read([later_partition]))
    with stopped_at(PRICES.name):
        apply_retention(store, at(days=30))

    assert rows(apply_retention(store, at(days=30))) == [
        ("prices", 2, 2, NOON),
        ("indicators", 0, 0, None),
    ]
    assert rows(apply_retention(store, at(days=30)), "rows_deleted") == [(0,), (0,)]
    assert store.table(PRICES).partitions() == {cutoff_partition, later_partition}
    assert get_input_files(store.table(PRICES).read([later_partition])) == later_files


def test_retention_skips_partitions_without_expired_rows(spark, store):
    bars = [
        bar("AAA", at(days=-2), 1),
        *series([2, 3], start=at(-1)),
        *series([4, 5], "OTHER"),
    ]
    table = store.table(PRICES)
    unaffected_partitions = [get_shard_partition("OTHER", NOON)]
    table.replace(prices(spark, bars))
    assert rows(apply_retention(store, at(days=30, hours=-12)), "rows_deleted") == [
        (1,),
        (0,),
    ]
    assert count_rows_on_disk(store, PRICES) == len(bars)

    files = get_input_files(table.read(unaffected_partitions))
    assert rows(apply_retention(store, at(days=30)), "rows_deleted") == [(1,), (0,)]
    assert column(table.read(), "c", "c") == [3, 4, 5]
    assert (
        get_input_files(table.read(unaffected_partitions)),
        count_rows_on_disk(store, PRICES),
    ) == (files, len(bars) + 1)


def test_trimming_drops_expired_dates_from_side_tables_only(spark, store):
    loading.load_prices(
        store,
        vendor_rows(spark, make_fetch_rows(1, series([1.0, 2.0, None], step_s=86_400))),
        EVENING,
    )
    daily.rebuild_daily_ohlcv(store, store.read(PRICES))
    tables = (PRICES, schemas.DAILY_OHLCV, schemas.PRICE_CHANGES, schemas.REJECTED_BARS)
    trim_side_tables(store, at(days=30, hours=11))
    assert [store.read(spec).count() for spec in tables] == [2, 2, 2, 1]
    trim_side_tables(store, at(days=30, hours=12))
    assert [store.read(spec).count() for spec in tables] == [2, 2, 1, 0]


def test_results_are_independent_of_shard_count(spark, store, awkward_dir, tmp_path):
    sharded_store = Store(spark, str(tmp_path / "sharded"))
    sharded_store.set_shards(3)
    for target in (store, sharded_store):
        import_tables(
            target,
            {
                spec: read_table(spark, awkward_dir, spec)
                for spec in (PRICES, INDICATORS)
            },
        )
        run_maintenance(
            target, read_table(spark, awkward_dir, schemas.RAW_BARS), UPKEEP_CLOCK
        )
    for spec in (PRICES, INDICATORS, schemas.REJECTED_VALUES):
        assert_same_rows(sharded_store.read(spec), store.read(spec))


def test_retention_rejects_zero_days(store):
    with pytest.raises(ValueError, match="days"):
        apply_retention(store, NOON, days=0)


def test_maintenance_matches_sequential_ingest_regardless_of_arrival_order(
    spark, store, tmp_path, stopped_at
):
    fetches = [
        make_fetch_rows(1, series(map(float, range(10, 35)))),
        make_fetch_rows(2, series([50.0 + index % 3 for index in range(22)])),
        make_fetch_rows(3, series([7.0] * 20)),
    ]
    sequential_store = Store(spark, str(tmp_path / "one_by_one"))
    for fetch_rows in fetches:
        ingest(
            sequential_store,
            vendor_rows(spark, fetch_rows),
            watchlist(spark, "AAA"),
            NIGHT,
        )

    run_maintenance(store, vendor_rows(spark, fetches[0], fetches[2]), NIGHT)
    with stopped_at(INDICATORS.name):
        run_maintenance(store, vendor_rows(spark, *fetches), NIGHT)
    assert column(store.read(schemas.LOADED_FETCHES), "fetch_id", "fetch_id") == [1, 3]
    run_maintenance(store, vendor_rows(spark, *fetches), NIGHT)
    run_maintenance(store, vendor_rows(spark, *fetches), at(days=1))
    assert snapshot(store, PRICES, INDICATORS) == snapshot(
        sequential_store, PRICES, INDICATORS
    )


def test_late_fetch_in_separate_batch_preserves_newer_rows_and_rewrites_only_its_partition(
    spark, store
):
    run_maintenance(
        store,
        vendor_rows(
            spark,
            make_fetch_rows(2, series([20.0])),
            make_fetch_rows(3, series([30.0], start=at(days=1))),
        ),
        NIGHT,
    )
    run_maintenance(
        store, vendor_rows(spark, make_fetch_rows(1, series([10.0, 11.0]))), at(days=2)
    )
    stored_bars = store.read(PRICES).orderBy("ts")
    assert rows(stored_bars, "c", "updated_at") == [
        (20, NIGHT),
        (11, at(days=2)),
        (30, NIGHT),
    ]
    assert count_rows_on_disk(store, PRICES) == 2 + 2


def test_bootstrap_preserves_existing_rows_and_registers_views(spark, store):
    bootstrap(store, NOON)
    assert spark.sql("SELECT * FROM get_market_summary()").count() == 0
    bootstrap(
        store,
        EVENING,
        vendor_rows(
            spark,
            make_fetch_rows(1, series([1.0], "BBB")),
            make_fetch_rows(2, series([2.0], "BBB")),
        ),
    )
    bootstrap(
        store,
        NIGHT,
        vendor_rows(spark, make_fetch_rows(3, series([3.0], "BBB") + series([4.0]))),
    )

    assert sorted(rows(store.read(PRICES), "symbol", "c", "updated_at")) == [
        ("AAA", 4, NIGHT),
        ("BBB", 1, EVENING),
    ]
    assert rows(spark.sql("SELECT symbol, price_change FROM get_market_summary()")) == [
        ("AAA", 0),
        ("BBB", 0),
    ]
    view_names = [
        "prices",
        "latest_prices",
        "daily_aggregates",
        "market_summary",
        "indicators",
        "latest_indicators",
    ]
    assert [spark.table(name).count() for name in view_names] == [2, 2, 2, 2, 0, 0]


@pytest.mark.parametrize(
    ("rebuild", "spec"),
    [
        (daily.rebuild_daily_ohlcv, schemas.DAILY_OHLCV),
        (daily.rebuild_daily_aggregates, schemas.DAILY_AGGREGATES),
    ],
)
def test_rebuild_overwrites_entire_daily_table(spark, store, rebuild, spec):
    rebuild(store, prices(spark, series([1], "OLD", at(days=-1))))
    rebuild(store, prices(spark, series([2])))
    assert rows(store.read(spec), "symbol") == [("AAA",)]


def test_refresh_days_can_lower_daily_high_and_preserves_other_rows(spark, store):
    daily.rebuild_daily_ohlcv(store, prices(spark, series([1, 9]) + series([5], "BBB")))
    import_tables(store, {PRICES: prices(spark, series([1, 2]) + series([6], "BBB"))})
    daily.refresh_days(
        store, make_df(spark, "symbol STRING, date DATE", [("AAA", NOON.date())])
    )
    assert sorted(rows(store.read(schemas.DAILY_OHLCV), "symbol", "day_high")) == [
        ("AAA", 2),
        ("BBB", 5),
    ]


def test_outbox_writes_are_idempotent(spark, store):
    for closes in ([250, 270], [250, 270], [250, 270, 240]):
        alerting.notify(store, rules(spark, {}), prices(spark, series(closes)))
    assert column(store.read(schemas.ALERT_OUTBOX), "status", "evaluated_at") == [
        "firing",
        "resolved",
    ]


def test_trimmed_message_keeps_its_status_and_is_not_reemitted(
    spark, store, stopped_at
):
    bars = prices(spark, [bar("AAA", NOON, 270), bar("AAA", at(days=40), 250)])
    alerting.notify(store, rules(spark, {}), bars.filter("c = 270"))
    with stopped_at(schemas.ALERT_OUTBOX.name):
        trim_side_tables(store, at(days=39))
    trim_side_tables(store, at(days=39))
    assert rows(alerting.get_latest_statuses(store, schemas.ALERT_OUTBOX)) == [
        ("r0", "firing", NOON)
    ]
    alerting.notify(store, rules(spark, {}), bars)
    assert rows(store.read(schemas.ALERT_OUTBOX), "status") == [("resolved",)]


def test_rule_change_resolves_alert_and_retry_does_not_duplicate_messages(
    spark, store, stopped_at
):
    change_log_exprs = "7L AS change_id", f"TIMESTAMP '{at(2.5)}' AS changed_at"
    rule_changes = rules(spark, {"threshold": 300.0}).selectExpr(*change_log_exprs, "*")
    inputs = (
        rules(spark, {}),
        rule_changes,
        prices(spark, series([250, 270])),
        indicators(spark),
    )
    with stopped_at(schemas.CHECK_PROGRESS.name):
        alerting.catch_up_rules(store, *inputs, at(2))
    for as_of in (at(9), at(4)):
        alerting.catch_up_rules(store, *inputs, as_of)
    messages = rows(
        store.read(schemas.CHECK_OUTBOX), "evaluated_at", "status", "change_id"
    )
    assert sorted(messages) == [(at(1), "firing", None), (at(3), "resolved", 7)]


def test_repeated_rule_checks_emit_each_status_change_once(spark, store, stopped_at):
    bars = prices(spark, series([250, 270, 275]) + [bar("AAA", at(60), 240)])
    indicators_df = indicators(spark, ("AAA", NOON, "rsi", 70.0001, 14))
    price_rule = {}
    rsi_rule = {"indicator_type": "rsi", "period": 14, "threshold": 70.0}

    alerting.check_rules(store, rules(spark, price_rule), bars, indicators_df, NOON)
    with stopped_at(schemas.RULE_STATUSES.name):
        alerting.check_rules(
            store, rules(spark, price_rule), bars, indicators_df, at(1)
        )
    alerting.check_rules(store, rules(spark, price_rule), bars, indicators_df, at(1))
    for minute in (2, 30, 60, 2):
        alerting.check_rules(
            store, rules(spark, price_rule, rsi_rule), bars, indicators_df, at(minute)
        )

    assert sorted(
        rows(
            store.read(schemas.CHECK_OUTBOX),
            "rule_id",
            "evaluated_at",
            "status",
            "value",
        )
    ) == [
        ("r0", at(1), "firing", 270),
        ("r0", at(60), "resolved", 240),
        ("r1", at(2), "firing", 70.0001),
    ]


def test_monitor_is_point_in_time_correct_across_failures(spark, store, stopped_at):
    arrivals = {
        3: (at(4), [250.0, 270.0]),
        2: (at(6, seconds=1), [250.0, 240.0]),
        1: (at(30), [250.0, 280.0]),
    }
    fetches = (
        [row | {"fetched_at": ts} for row in make_fetch_rows(fetch_id, series(closes))]
        for fetch_id, (ts, closes) in arrivals.items()
    )
    future_dated_rows = [
        row | {"fetched_at": NOON}
        for row in make_fetch_rows(4, series([290.0], start=at(35)))
    ]
    inputs = vendor_rows(spark, *fetches, future_dated_rows), rules(spark, {})
    for failing_table in (schemas.MONITOR_PROGRESS, schemas.POINT_FETCHES):
        with stopped_at(failing_table.name):
            load_and_alert(store, *inputs, at(8), start=NOON)
    load_and_alert(store, *inputs, at(40))
    assert sorted(
        rows(
            store.read(schemas.MONITOR_OUTBOX),
            "evaluated_at",
            "status",
            "value_ts",
            "fetch_id",
        )
    ) == [
        (at(4), "firing", at(1), 3),
        (at(7), "resolved", at(1), 2),
        (at(35), "firing", at(35), 4),
    ]
    assert column(store.read(PRICES), "c") == [250, 280, 290]


def test_export_writes_json_lines_and_overwrites_previous_export(spark, store):
    bars = prices(spark, [bar("AAA", at(microseconds=7), 1.5), bar("BBB", NOON, 2)])
    publishing.export_quotes(store, bars, watchlist(spark, "BBB"), EVENING)
    export_dir = Path(
        publishing.export_quotes(
            store, bars, watchlist(spark, "aaa"), EVENING
        ).removeprefix("file:")
    )
    records = [
        json.loads(line)
        for file in export_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    ohlc = dict.fromkeys(["open", "high", "low", "close"], 1.5)
    assert records == [
        {
            "symbol": "AAA",
            "timestamp": "2024-01-02T12:00:00.000007+00:00",
            **ohlc,
            "volume": 100,
        }
    ]
    assert rows(spark.table(f"{store.database}.quote_export"), "symbol") == [("AAA",)]
