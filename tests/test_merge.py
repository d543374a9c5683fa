"""Tests for upsert shuffle cost, write counts, and the load ledger."""

import random
import uuid
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from candlemill.jobs.ledger import load_batch, load_feed
from candlemill.jobs.loading import ComputedIndicators
from candlemill.jobs.setup import bootstrap
from candlemill.jobs.writes import WriteCounts, insert_absent, upsert_rows
from candlemill.operators import bloom
from candlemill.operators.indicators import STANDARD_INDICATORS, calculate_indicators
from candlemill.operators.merge import merge_batch, upsert
from candlemill.schemas import (
    BAR_FEED,
    BAR_KEY,
    INDICATORS,
    LOAD_LEDGER,
    PENDING_LEDGER,
    PRICES,
    REJECTED_VALUES,
)
from candlemill.session import setting
from candlemill.sources.table import Table
from tests.comparison import assert_same_rows
from tests.frames import (
    NOON,
    at,
    bar,
    batch,
    corrupt_files,
    get_input_files,
    make_df,
    prices,
    rows,
    series,
    get_shard_partition,
)

STORED_BARS = [row for i in range(10) for row in series([1] * 300, f"S{i}")]
INCOMING_BARS = [
    bar("S1", NOON, 1),
    bar("S1", at(299), 2),
    bar("S2", at(7, seconds=30), 3),
    bar("NEW", NOON, 4),
]
EXPECTED_COUNTS = WriteCounts(
    deliveries=4,
    inserted=2,
    revised=1,
    rewritten=1,
    joined=1,
    copied=len(STORED_BARS) - 3,
)


@pytest.fixture
def table(spark, store):
    store.set_shards(1)
    store.table(PRICES).replace(prices(spark, STORED_BARS))
    return store.table(PRICES)


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_upsert_does_not_shuffle_unmatched_existing_rows(spark, table, monkeypatch):
    original_write, shuffle_counts = Table._write, []

    def instrumented_write(target, df):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            sorted_df = target._sorted(df)
            sorted_df.collect()
        shuffle_counts.append(
            count_shuffled_rows(sorted_df._jdf.queryExecution().executedPlan())
        )
        return original_write(target, df)

    monkeypatch.setattr(Table, "_write", instrumented_write)
    assert (
        upsert_rows(table, prices(spark, INCOMING_BARS), at(hours=9)) == EXPECTED_COUNTS
    )
    assert len(INCOMING_BARS) < sum(shuffle_counts) < 6 * len(INCOMING_BARS)
    expected = upsert(
        prices(spark, STORED_BARS), prices(spark, INCOMING_BARS), BAR_KEY, at(hours=9)
    )
    assert_same_rows(table.read(), expected.select(*PRICES.columns))


def test_insert_absent_shuffles_only_matching_existing_keys(spark, table, monkeypatch):
    original_append, shuffle_counts = Table.append, []

    def instrumented_append(target, df, partitions):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        original_append(target, df, partitions)

    monkeypatch.setattr(Table, "append", instrumented_append)
    assert insert_absent(table, prices(spark, INCOMING_BARS)) == table.partitions()
    assert 0 < sum(shuffle_counts) <= 2 * len(INCOMING_BARS)
    assert_same_rows(table.read(), prices(spark, STORED_BARS + INCOMING_BARS[2:]))


def test_quarantine_runs_no_spark_job_when_no_value_overflows(spark, store):
    def count_quarantine_jobs(closes: list[float]) -> int:
        computed = ComputedIndicators.of(
            prices(spark, series(closes)), STANDARD_INDICATORS
        )
        group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            computed.quarantine(store, NOON)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))

    count_quarantine_jobs([])
    assert store.tables() == [REJECTED_VALUES]
    assert (
        count_quarantine_jobs([999_999.99] * 20)
        == count_quarantine_jobs([10**6] * 19)
        == 0
    )
    assert count_quarantine_jobs([10**6] + [1] * 19) > 0
    assert rows(store.read(REJECTED_VALUES), "ts", "period", "reason") == [
        (NOON, 9, "value_overflow")
    ]


def test_retried_write_task_is_not_double_counted_in_cluster_plan(
    spark, table, monkeypatch
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    original_sort = Table._sorted
    monkeypatch.setattr("candlemill.sources.table.is_local", lambda _: False)
    monkeypatch.setattr(
        Table,
        "_sorted",
        lambda *args: original_sort(*args).mapInArrow(fail_once, PRICES.stored_ddl),
    )
    assert (
        upsert_rows(table, prices(spark, INCOMING_BARS), at(hours=9)) == EXPECTED_COUNTS
    )
    assert table.read().count() == len(STORED_BARS) + 2


def test_bloom_filter_false_positives_do_not_change_merge_result(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 48)
    rng = random.Random(0)
    keys = sorted(
        {
            (f"S{rng.randrange(9)}", at(rng.randrange(900) / 2, days=-20_000 * (n % 2)))
            for n in range(900)
        }
    )
    existing_df, incoming_df = (
        prices(spark, [bar(*key, close) for key in rng.sample(keys, 400)])
        for close in (1, 2)
    )
    result = merge_batch(existing_df, incoming_df, BAR_KEY, NOON)
    assert (
        0
        < result.copied.count()
        < existing_df.join(incoming_df, list(BAR_KEY), "left_anti").count()
    )
    expected = upsert(existing_df, incoming_df, BAR_KEY, NOON).select(*PRICES.columns)
    assert_same_rows(
        result.joined.select(*PRICES.columns).union(result.copied), expected
    )
    assert (
        bloom.bloom_split_by_key(existing_df, incoming_df, BAR_KEY)
        .others.join(incoming_df, list(BAR_KEY))
        .isEmpty()
    )


def test_load_does_not_list_or_read_other_date_partitions(spark, store, monkeypatch):
    bootstrap(store, NOON)
    load_batch(store, make_df(spark, BAR_FEED, batch(1, series(range(20)))), NOON)
    for spec in (PRICES, INDICATORS):
        corrupt_files(
            get_input_files(store.table(spec).read([get_shard_partition("AAA", NOON)]))
        )
    original_sql, statements = SparkSession.sql, []

    def record_sql(session, statement):
        statements.append(statement)
        return original_sql(session, statement)

    monkeypatch.setattr(SparkSession, "sql", record_sql)
    load_batch(
        store,
        make_df(spark, BAR_FEED, batch(2, series(range(20), start=at(days=1)))),
        NOON,
    )
    listing_prefixes = tuple(
        f"SHOW PARTITIONS {store.table(spec).name}" for spec in (PRICES, INDICATORS)
    )
    listings = [
        statement for statement in statements if statement.startswith(listing_prefixes)
    ]
    assert listings and all(
        str(at(days=1).date()) in statement for statement in listings
    )


def test_ledger_records_counts_exactly_once_after_interrupted_loads(
    spark, store, stopped_at
):
    first = batch(1, series(range(20)))
    second = batch(2, [*series([9, 5]), *series([0]), bar("AAA", at(20), 3)])
    load_batch(store, make_df(spark, BAR_FEED, first), NOON)
    for failing_spec in (PENDING_LEDGER, INDICATORS, LOAD_LEDGER):
        with stopped_at(failing_spec.name):
            load_batch(store, make_df(spark, BAR_FEED, second), NOON)
    with pytest.raises(ValueError, match="batch 2 was stopped"):
        load_batch(store, make_df(spark, BAR_FEED, batch(3, series([1]))), NOON)
    with pytest.raises(ValueError, match="one batch"):
        load_batch(store, make_df(spark, BAR_FEED, first + second), NOON)

    for loaded_at in (at(1), at(2)):
        load_feed(store, make_df(spark, BAR_FEED, first + second), loaded_at)
    assert sorted(rows(store.read(LOAD_LEDGER).drop("loaded_at"))) == [
        (1, "AAA", 20, 20, 0, 0, 27, 0),
        (2, "AAA", 4, 1, 1, 1, 23, 27),
    ]
    assert [store.read(spec).count() for spec in (PRICES, INDICATORS)] == [21, 50]
    assert set(rows(store.read(PRICES), "updated_at")) == {(NOON,), (at(1),)}


def test_indicator_load_shuffles_one_row_per_bar_and_matches_per_value_upsert(
    spark, store, monkeypatch
):
    store.set_shards(1)
    bars = (
        series([5] * 20 + list(range(40)))
        + series([2e6] + [1] * 19, "BIG")
        + series(range(20), None)
    )
    matched = [
        ("AAA", NOON, "ema", 9),
        ("AAA", at(1), "ema", 21),
        ("AAA", at(1), "ema", 21),
        ("BIG", at(19), "ema", 9),
    ]
    undefined = [
        ("AAA", at(14), "rsi", 14),
        ("BIG", NOON, "ema", 9),
        ("AAA", at(99), "ema", 9),
    ]
    unmatched = [
        ("AAA", NOON, "sma", 20),
        ("AAA", NOON, None, 9),
        ("BBB", NOON, "ema", 9),
        (None, NOON, "ema", 9),
    ]
    existing_rows = [
        (*key[:3], 7, key[3], at(days=-2), at(days=-1))
        for key in matched + undefined + unmatched
    ]
    existing_df = make_df(
        spark, INDICATORS, [*existing_rows, ("AAA", at(2), "ema", None, 9)]
    )
    store.table(INDICATORS).replace(existing_df)
    original_write, shuffle_counts = Table._write, []

    def instrumented_write(target, df):
        if target.spec == INDICATORS:
            with setting(spark, "spark.sql.adaptive.enabled", "false"):
                sorted_df = target._sorted(df)
                sorted_df.collect()
            shuffle_counts.append(
                count_shuffled_rows(sorted_df._jdf.queryExecution().executedPlan())
            )
        return original_write(target, df)

    monkeypatch.setattr(Table, "_write", instrumented_write)
    load_batch(store, make_df(spark, BAR_FEED, batch(1, bars)), NOON)
    assert 0 < sum(shuffle_counts) < len(bars)
    expected = upsert(
        existing_df, calculate_indicators(prices(spark, bars)), INDICATORS.key, NOON
    ).localCheckpoint()
    assert_same_rows(store.read(INDICATORS), expected.select(*INDICATORS.columns))
    action_counts = Counter(
        rows(
            expected.filter("action != 'untouched'").selectExpr(
                "symbol", "action = 'inserted'"
            )
        )
    )
    assert set(
        rows(
            store.read(LOAD_LEDGER),
            "symbol",
            "indicators_inserted",
            "indicators_updated",
        )
    ) == {
        (symbol, action_counts[symbol, True], action_counts[symbol, False])
        for symbol in ("AAA", "BIG", None)
    }


def test_join_key_with_wider_type_matches_existing_row(spark):
    def make_indicator_df(period: str, value: int):
        key_exprs = f"'AAA' AS symbol, timestamp_seconds(0) AS ts, 'ema' AS indicator_type, {period} AS period"
        return spark.sql(
            f"SELECT {key_exprs}, {value} AS value, ts AS created_at, ts AS updated_at"
        )

    existing_df = make_indicator_df("9", 1)
    incoming_df = make_indicator_df("9L", 2)
    result = merge_batch(existing_df, incoming_df, INDICATORS.key, NOON)
    assert (rows(result.joined, "value", "action"), rows(result.copied)) == (
        [(2, "revised")],
        [],
    )
    assert bloom.bloom_split_by_key(
        existing_df, incoming_df, INDICATORS.key
    ).others.isEmpty()
