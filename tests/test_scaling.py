"""Tests for query plan properties that matter on a cluster and code paths used only for large data."""

import re

import pytest
from pyspark.sql import DataFrame

from candlemill.operators import joins, reads
from candlemill.operators.filters import filter_lookback
from candlemill.schemas import FEED_BARS, PRICES, WINDOW_BARS, TableSpec
from candlemill.sources.partitions import Partition, to_epoch_day
from candlemill.streaming import sequences
from tests.comparison import assert_same_rows, run_sql
from tests.frames import (
    NOON,
    at,
    bar,
    get_input_files,
    prices,
    rows,
    series,
    get_shard_partition,
)
from tests.test_named_queries import QUERIES, get_reference_sql

LAZY_AREAS = ("serving", "indicators", "bars", "alerts", "market", "estimates")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcast joins, as if every table were too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__.endswith(LAZY_AREAS)],
)
def test_plan_has_no_cross_joins_nested_loops_or_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "export_quote_records",
        "indicator_alerts",
        "sustained_alerts",
        "alert_rule_statistics",
        "market_summary_history",
    ],
)
def test_results_match_reference_without_broadcast_joins(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(get_reference_sql(name), awkward_dir)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "normalize_bars": 0,
        "dashboard_panels": 0,
        "recent_quotes": 0,
        "calculate_indicators": 1,
        "macd": 1,
        "fill_minute_grid": 1,
        "rsi_zone_episodes": 1,
        "latest_prices": 1,
    }.items(),
)
def test_shuffle_count(spark, awkward_dir, plan_of, name, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                plan_of(QUERIES[name](spark, awkward_dir)),
                re.MULTILINE,
            )
        )
        == shuffles
    )


def test_indicator_calculation_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["calculate_indicators"](spark, awkward_dir))
    assert "ReadSchema: struct<symbol:string,ts:timestamp,c:decimal(10,2)>" in plan


def test_read_filters_are_pushed_down_to_scan(spark, awkward_dir, plan_of):
    df = spark.read.parquet(f"{awkward_dir}/indicators.parquet")
    filters = re.search(
        r"PushedFilters: .*",
        plan_of(reads.recent_indicators(df, NOON, "aaa", "EMA", 9)),
    ).group()
    assert "GreaterThanOrEqual(ts," in filters
    for predicate in (
        "EqualTo(symbol,AAA)",
        "EqualTo(indicator_type,ema)",
        "EqualTo(period,9)",
    ):
        assert predicate in filters


@pytest.mark.parametrize(
    "name", ["serve_quotes", "serve_indicators", "daily_top_movers"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, awkward_dir))
    )


def test_lookback_prunes_older_date_partitions(spark, store):
    store.table(PRICES).append(prices(spark, series([1, 2], step_s=5 * 86_400)))
    # Corrupt the older partition's files so the query fails if it reads them.
    for file in get_input_files(
        store.table(PRICES).read([get_shard_partition("AAA", NOON)])
    ):
        file.write_bytes(b"no longer Parquet")
    assert rows(filter_lookback(store.scan(PRICES), at(days=5)), "c") == [(2,)]


def test_partition_filter_does_not_repeat_hour_expression_per_partition(
    spark, store, plan_of
):
    day = to_epoch_day(NOON.date())
    table = store.table(WINDOW_BARS)
    df = prices(
        spark, [*series(range(14), step_s=3600), bar("AAA", None, 99)]
    ).localCheckpoint()
    one_hour_df = table.within(df, [Partition(day, 12)])
    many_hours_df = table.within(
        df,
        [Partition(), Partition(day + 1, 1), *(Partition(day, h) for h in range(15))],
    )
    assert sorted(rows(many_hours_df, "c")) == [(0,), (1,), (2,), (13,), (99,)]
    assert plan_of(many_hours_df).count("unix_seconds") == plan_of(one_hour_df).count(
        "unix_seconds"
    )


@pytest.mark.parametrize(("count", "is_shared"), [(100, False), (300_000, True)])
def test_large_single_day_append_is_parallelized_on_cluster(
    spark, store, monkeypatch, count, is_shared
):
    monkeypatch.setattr("candlemill.sources.table.is_local", lambda _: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    table = store.table(
        TableSpec("notes", "note STRING, ts TIMESTAMP", ("note",), "ts")
    )
    table.create()
    table.append(
        spark.range(count).selectExpr(
            "md5(string(id)) AS note", "timestamp_micros(id) AS ts"
        )
    )
    assert table.read().count() == count
    assert (table.files().count() > 1) == is_shared


def test_restated_points_are_sorted_across_multiple_tasks(spark, store):
    bars_df = prices(spark, [row for i in range(40) for row in series([1, 2], f"S{i}")])
    points_df = sequences.upsert_points(store, FEED_BARS, bars_df, "ts").points
    rows_per_task = [
        n
        for _, n in rows(
            points_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(rows_per_task) == 80
    assert max(rows_per_task) < 40


def test_restated_output_is_matched_per_day_not_per_point(spark, store):
    output = store.table(WINDOW_BARS)
    initial_df = prices(
        spark,
        series([1] * 50)
        + series([1, 1], "AAA", at(days=3), 86_400)
        + series([1], "BBB"),
    )
    output.replace(initial_df)
    sequences.upsert_points(store, FEED_BARS, initial_df, "ts")
    restated = sequences.upsert_points(
        store, FEED_BARS, prices(spark, [bar("AAA", at(10), 2)]), "ts"
    )
    assert sorted(rows(restated.days, "symbol", "since")) == [
        ("AAA", at(10)),
        ("AAA", at(days=3, hours=-12)),
    ]
    output.replace(
        restated.applied(output, initial_df.selectExpr("* EXCEPT (c)", "2 AS c")),
        restated.partitions,
    )
    assert (
        rows(output.read().orderBy("symbol", "ts"), "c")
        == [(1,)] * 10 + [(2,)] * 41 + [(1,)] * 2
    )


def test_upsert_points_write_tasks_scale_with_row_count_on_cluster(
    spark, store, monkeypatch
):
    monkeypatch.setattr("candlemill.sources.table.is_local", lambda _: False)
    monkeypatch.setattr("candlemill.sources.table._ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    for batch in (
        [row for i in range(200) for row in series([1] * 10, f"S{i}")],
        series([1]),
    ):
        sequences.upsert_points(store, FEED_BARS, prices(spark, batch), "ts")
        assert max(
            rows(
                store.table(FEED_BARS).stored().groupBy("_metadata.file_path").count(),
                "count",
            )
        ) < (600,)
    assert store.read(FEED_BARS).count() == 2001
