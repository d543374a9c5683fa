"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of any length converges in a logarithmic number of iterations. Every edge
is directed from a `node` to a smaller `target`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import exprs
from candlemill.operators.joins import join_totals
from candlemill.session import checkpoint


def _min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(target) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum target of its current target."""
    next_targets = _min_targets(edges).withColumnRenamed("node", "target")
    return join_totals(edges, next_targets, ["target"], "left").selectExpr(
        "node", "coalesce(least, target) AS target"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other targets to its minimum target."""
    with_min_target = join_totals(edges, _min_targets(edges), ["node"])
    return with_min_target.selectExpr(
        "IF(target = least, node, target) AS node", "least AS target"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node with an outgoing edge has a degree above one."""
    endpoints = edges.selectExpr("stack(2, node, true, target, false) AS (end, leaves)")
    degrees = endpoints.groupBy("end").agg(
        *exprs("bool_or(leaves) AS leaves", "count(*) AS edges")
    )
    return degrees.filter("leaves AND edges > 1").isEmpty()


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to the `root` (minimum node) of its component. Roots themselves are omitted."""
    edges = links.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS target",
    )
    edges = checkpoint(edges.filter("node != target"))
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("target", "root")
