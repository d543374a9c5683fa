"""Tests that the skew-resistant join, window and graph operators match their naive equivalents."""

import random
from itertools import groupby, zip_longest

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from candlemill.operators.components import connected_components
from candlemill.operators.history import (
    asof_join,
    with_date,
    with_lag_lead,
    with_running_aggregate,
)
from candlemill.operators.joins import range_join, salted_join
from candlemill.operators.quality import build_revision_history
from candlemill.operators.returns import top_movers
from tests.comparison import assert_same_rows
from tests.frames import at, make_df, prices, rows, series


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("AAAB"), at(hours=hour), rng.randrange(-50, 50))
        for hour in rng.sample(range(2000), 200)
    ]
    return make_df(spark, "key STRING, ts TIMESTAMP, x BIGINT", records)


@pytest.mark.parametrize(
    ("aggregate", "backwards"), [("sum", False), ("max", False), ("min", True)]
)
def test_running_aggregate_matches_window_function(points, aggregate, backwards):
    result = with_running_aggregate(
        with_date(points), ["key"], aggregate, {"y": "x"}, backwards=backwards
    ).drop("date")
    running_expr = f"{aggregate}(x) OVER (PARTITION BY key ORDER BY ts {'DESC' if backwards else 'ASC'}) AS y"
    assert_same_rows(
        result,
        points.selectExpr(
            "*", running_expr, f"{aggregate}(x) OVER (PARTITION BY key) AS whole_y"
        ),
    )


def test_lag_lead_matches_window_functions(points):
    result = with_lag_lead(with_date(points), ["key"], before=["x"], after=["ts"]).drop(
        "date"
    )
    window = "OVER (PARTITION BY key ORDER BY ts)"
    assert_same_rows(
        result,
        points.selectExpr(
            "*", f"lag(x) {window} AS previous_x", f"lead(ts) {window} AS next_ts"
        ),
    )


def test_asof_join_finds_latest_point_at_or_before_timestamp(spark, points):
    lookups = [
        (key, at(hours=hour)) for key in "ABC" for hour in range(-5, 2100, 7)
    ] * 2
    points_desc = rows(points.orderBy(desc("ts")))
    expected = [
        (key, ts, next((x for k, t, x in points_desc if k == key and t <= ts), None))
        for key, ts in lookups
    ]
    joined_df = asof_join(
        make_df(spark, "key STRING, asked TIMESTAMP", lookups), points, ["key"], "asked"
    )
    assert sorted(rows(joined_df, "key", "asked", "point_x")) == sorted(expected)


def test_range_join_matches_naive_join_and_filter(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        8.0,
        64.0,
        *(rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 8) for _ in range(40)),
    ]
    numbers += [number + offset for number in numbers for offset in (0.001, 0.3)]
    bounds = [(rng.choice(numbers), rng.choice([None, *numbers])) for _ in range(150)]
    bounds += [(number + rng.choice([0, 0.001, -0.5]), number) for number in numbers]
    ranges_df = make_df(
        spark,
        "key INT, a DOUBLE, b DOUBLE",
        [(rng.randrange(2), a, b) for a, b in bounds],
    )
    points_df = make_df(
        spark,
        "key INT, x DOUBLE",
        [(key, x) for key in range(2) for x in [*numbers, 1e300]],
    )
    expected = ranges_df.join(points_df, "key").filter(
        "b IS NULL OR x BETWEEN least(a, b) AND greatest(a, b)"
    )
    assert_same_rows(
        range_join(ranges_df, points_df, ["key"], ("a", "b"), "x"), expected
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(6000).selectExpr("IF(id < 5000, 0, id % 100) AS key", "id")
    small_df = spark.range(180).selectExpr("id % 90 AS key", "id AS other")
    joined_df = salted_join(skewed_df, small_df, ["key"], "id")
    assert_same_rows(joined_df, skewed_df.join(small_df, "key"))
    hot_key_partitions = (
        joined_df.select("key", spark_partition_id().alias("task"))
        .filter("key = 0")
        .distinct()
    )
    assert hot_key_partitions.count() >= 3


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(1).sample(range(10_000), 700)
    path = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots = connected_components(
        make_df(spark, "a INT, b INT", edges + edges[:9]), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(rows(roots)) == sorted(expected)


def test_top_movers_ranks_ratios_beyond_double_precision(spark):
    closes = {
        "A": [99_999_999.98, 0.01],
        "B": [99_999_999.99, 0.01],
        "C": [2, 1],
        "D": [4, 2],
    }
    bars = prices(
        spark,
        [
            record
            for symbol, pair in closes.items()
            for record in series(pair, symbol, step_s=86_400)
        ],
    )
    assert rows(top_movers(bars, 3).orderBy("position"), "symbol") == [
        ("B",),
        ("A",),
        ("C",),
    ]


@pytest.mark.parametrize(
    "closes",
    [[7], [*random.Random(2).choices([1, 2], k=300), *[3] * 400, 1, 2, 1]],
    ids=len,
)
def test_versions_are_consecutive_across_slices_of_frequently_revised_bar(
    spark, closes
):
    schema = "row_id BIGINT, fetched_at TIMESTAMP, symbol STRING, ts TIMESTAMP, c INT, o INT, h INT, l INT, v INT"
    deliveries_df = make_df(
        spark,
        schema,
        [(n, at(n), "AAA", at(), close, 1, 1, 1, 1) for n, close in enumerate(closes)],
    )
    runs = [list(run) for _, run in groupby(range(len(closes)), closes.__getitem__)]
    assert sorted(
        rows(
            build_revision_history(deliveries_df),
            "version",
            "c",
            "deliveries",
            "valid_from",
            "valid_to",
        )
    ) == [
        (version, closes[run[0]], len(run), at(run[0]), next_run and at(next_run[0]))
        for version, (run, next_run) in enumerate(zip_longest(runs, runs[1:]), 1)
    ]
