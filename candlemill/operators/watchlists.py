"""Watchlist basket returns, and correlations between symbols that share a watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from candlemill.functions.numbers import correlation, double
from candlemill.functions.sql import exprs
from candlemill.operators.components import connected_components
from candlemill.operators.filters import watchlist_members
from candlemill.operators.joins import join_totals, salted_join
from candlemill.operators.reads import distinct_symbols
from candlemill.operators.returns import MIN_DAYS, daily_returns, collect_return_series


def basket_returns(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted daily return and cumulative growth factor."""
    member_returns = salted_join(
        watchlist_members(watchlist), daily_returns(bars), ["symbol"], "list_id"
    )
    daily_means = member_returns.groupBy("list_id", "date").agg(
        *exprs("count(*) AS members", "avg(day_return) AS mean_return")
    )
    running_window = Window.partitionBy("list_id").orderBy("date")
    return daily_means.withColumn(
        "growth", product(expr("1 + mean_return")).over(running_window)
    )


def watched_pairs(members: DataFrame) -> DataFrame:
    """Return the symbol pairs that share a watchlist, with their co-occurrence count as `lists`.

    The output requires every pair in each list, so the self-join is unavoidable. Salting spreads a
    large list over many tasks, and repeated pairs are partially aggregated before the shuffle.
    """
    left, right = (
        members.withColumnRenamed("symbol", name) for name in ("symbol_a", "symbol_b")
    )
    pairs = salted_join(left, right, ["list_id"], "symbol_a").filter(
        "symbol_a < symbol_b"
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(expr("count(*) AS lists"))


def watched_correlations(
    watchlist: DataFrame, bars: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute the correlation of daily returns for each watched pair with at least `min_days` days in common.

    The correlation is null if either symbol's returns are constant. Symbols with insufficient history
    are filtered out before pairing, and each pair is computed once however many lists contain it.
    """
    return_series = collect_return_series(daily_returns(bars)).filter(
        f"size(returns) >= {min_days}"
    )
    pairs = watched_pairs(
        watchlist_members(watchlist).join(return_series, "symbol", "left_semi")
    )
    for side in "ab":
        pairs = join_totals(
            pairs,
            return_series.toDF(f"symbol_{side}", f"returns_{side}"),
            [f"symbol_{side}"],
        )
    returns_by_date = "map_zip_with(returns_a, returns_b, (date, a, b) -> named_struct('a', a, 'b', b))"
    paired_returns = pairs.selectExpr(
        "symbol_a", "symbol_b", "lists", f"inline(map_values({returns_by_date}))"
    )
    correlations = (
        paired_returns.filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("symbol_a", "symbol_b", "lists")
        .agg(*exprs("count(*) AS days", f"{correlation('a', 'b')} AS correlation"))
    )
    return correlations.filter(f"days >= {min_days}")


def comovement_groups(
    watchlist: DataFrame, bars: DataFrame, min_correlation: float = 0.7
) -> DataFrame:
    """Assign each stored symbol to its connected component in the graph of strongly correlated watched pairs.

    Each group is identified by its lexicographically smallest symbol. An isolated symbol forms its own group.
    """
    edges = watched_correlations(watchlist, bars).filter(
        f"correlation >= {double(min_correlation)}"
    )
    components = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_symbol"
    )
    non_root_counts = components.groupBy("group_symbol").agg(
        expr("count(*) AS followers")
    )
    joined = distinct_symbols(bars).join(components, "symbol", "left")
    assignments = joined.selectExpr(
        "symbol", "coalesce(group_symbol, symbol) AS group_symbol"
    )
    return assignments.join(non_root_counts, "group_symbol", "left").selectExpr(
        "symbol", "group_symbol", "coalesce(followers, 0) + 1 AS group_size"
    )
