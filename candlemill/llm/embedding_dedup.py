"""Find near-duplicate embeddings by cosine similarity, using a robust-pruned proximity graph.

1. Identical vectors are deduplicated into one node with a count of its copies.
2. Nodes are assigned to overlapping cluster shards. Oversized shards are split into blocks.
3. A graph is built per block, and each node's adjacency lists are merged into one flat graph.
4. Every node is queried against each block of its shards: a greedy search from the block's medoid,
   then a range expansion over neighbours within the threshold. Candidates are verified in double precision.
5. Recall is measured by comparing one bounded sample with all nodes. Real links may be rare, so the sample
   is extended with *probes*: its vectors, rotated to just inside the threshold. Probes are queried like
   nodes, but have no copies and join no component. If recall is too low, the search is retried with wider
   parameters and finally falls back to exact search.

Tasks return link counts and spanning stars, so a near-duplicate group is never materialized as pairs. When
more than a block of nodes are close enough to one centre that they must all be linked, they form a
*clique*: its links are counted directly, and its members search only the other blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, struct, xxhash64

from candlemill.functions.sql import CUMULATIVE_FRAME, UNBOUNDED_FRAME, exprs, over
from candlemill.llm.proximity_graph import (
    build_bidirectional_graph,
    build_graph,
    dot_products,
    to_edge_list,
    expand_range,
    greedy_search,
    label_components,
)
from candlemill.llm.vector_shards import assign_overlapping_shards, to_unit_vectors
from candlemill.operators.components import connected_components
from candlemill.operators.joins import join_totals
from candlemill.session import spread, staged

# The search runs in single precision, so it uses a slightly looser threshold than verification does.
_SEARCH_MARGIN = 1e-4
_PLACE = ("shard", "clique", "block", "blocks", "first_block", "own_blocks")
# Range of a probe's cosine above the threshold, as a fraction of the gap between the threshold and 1.
_PROBE_DEPTH = (0.02, 0.2)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search settings. Two vectors are linked when their cosine similarity is at least `min_cosine`.

    A block has about `block_rows` nodes with `degree` neighbours each. Raising `overlap` and `beam` improves
    recall, which is measured on `audited` sampled nodes and as many probes. If it does not reach `min_recall`
    within `attempts` tries, the search falls back to `exact` mode, which compares every pair of blocks without
    cluster shards or a graph. Exact mode finds every link in bounded memory, but takes quadratic time.
    """

    min_cosine: float = 0.95
    block_rows: int = 1024
    degree: int = 16
    overlap: int = 3
    beam: int = 16
    audited: int = 1000
    min_recall: float = 0.95
    attempts: int = 4
    exact: bool = False


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the smallest connected id), `kept` and `recall`.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, and
    neither are vectors of different dimensions. Duplicate rows count once, rows with a null id are dropped,
    other columns are ignored, and empty input gives an empty result. `recall` is null if the sample
    has no links and no probes, for example when every vector has fewer than two dimensions.
    """
    is_finite = "x -> x IS NOT NULL AND abs(x) < double('inf')"
    is_valid = f"forall(embedding, {is_finite}) AND exists(embedding, x -> x != 0)"
    digest = f"IF({is_valid}, struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low), NULL)"
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    )
    digests = staged(
        rows.selectExpr("vec_id", f"{digest} AS digest").distinct(), "vector-digests"
    )
    digest_groups = (
        digests.dropna()
        .groupBy("digest")
        .agg(*exprs("min(vec_id) AS node", "count(*) AS copies"))
    )
    representatives = digest_groups.withColumnRenamed("node", "vec_id")
    nodes = rows.selectExpr("*", f"{digest} AS digest").join(
        representatives, ["vec_id", "digest"]
    )
    nodes = staged(nodes.dropDuplicates(["vec_id"]).drop("digest"), "vector-nodes")

    matches, recall = _search_with_recall_check(nodes, search)
    roots = connected_components(matches, "vec_id", "least")
    link_counts = matches.groupBy(col("vec_id").alias("node")).agg(
        expr("sum(linked_copies) AS linked_copies")
    )
    component = "coalesce(root, node, vec_id)"
    group_stats = digest_groups.join(link_counts, "node", "left").join(
        roots, "node", "left"
    )
    return digests.join(group_stats, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(linked_copies, 0) AS n_links",
        f"{component} AS component_id",
        f"vec_id = {component} AS kept",
        f"CAST({'NULL' if recall is None else recall} AS DOUBLE) AS recall",
    )


def _search_with_recall_check(
    nodes: DataFrame, search: GraphSearchConfig
) -> tuple[DataFrame, float | None]:
    if search.exact:
        return staged(_findings(nodes, search), "vector-findings"), 1.0
    sample = nodes.orderBy(xxhash64("vec_id")).limit(search.audited).toArrow()
    probes = staged(_generate_probes(sample, nodes, search), "vector-probes")
    queries = pa.concat_tables([sample, probes.toArrow()], promote_options="permissive")
    true_counts = _true_link_counts(queries, nodes, search).join(
        probes.select("vec_id", "copies"), "vec_id", "left"
    )
    # Measure recall per stratum, or a clique's directly counted links would mask the links that the search missed.
    stratum = f"struct(copies IS NOT NULL AS is_probe, links >= {search.block_rows} AS is_crowded) AS sort"
    ground_truth = staged(
        true_counts.selectExpr("vec_id", "links", stratum), "vector-audit"
    )
    for _ in range(search.attempts):
        matches = staged(
            _findings(nodes.unionByName(probes), search), "vector-findings"
        )
        found_counts = matches.groupBy("vec_id").agg(expr("sum(linked) AS found"))
        comparison = ground_truth.join(found_counts, "vec_id", "left").fillna(0)
        # Large groups account for most links, so take the lower of micro- and macro-averaged recall.
        recall_expr = expr(
            "least(sum(found) / sum(links), avg(found / links), 1D) AS recall"
        )
        recall = (
            comparison.groupBy("sort")
            .agg(recall_expr)
            .selectExpr("round(min(recall), 6)")
            .first()[0]
        )
        if recall is None or recall >= search.min_recall:
            return matches, recall
        log.warning("recall is only %.3f with %s", recall, search)
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    return _search_with_recall_check(nodes, replace(search, exact=True))


def _generate_probes(
    sample: pa.Table, nodes: DataFrame, search: GraphSearchConfig
) -> DataFrame:
    """Rotate each sampled vector in a random direction to create a probe node with an unused id and zero copies."""
    rng, rotated = np.random.default_rng(0), []
    for _, points in _group_by_dimension(sample):
        if points.shape[1] > 1:
            orthogonal = rng.normal(size=points.shape)
            orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
            cosines = search.min_cosine + (1 - search.min_cosine) * rng.uniform(
                *_PROBE_DEPTH, (len(points), 1)
            )
            orthogonal *= np.sqrt(1 - cosines**2) / np.linalg.norm(
                orthogonal, axis=1, keepdims=True
            )
            rotated += (cosines * points + orthogonal).tolist()
    ids = rng.integers(-(2**63), 0, len(rotated))
    columns = {
        "vec_id": ids,
        "embedding": pa.array(rotated, pa.list_(pa.float64())),
        "copies": np.zeros_like(ids),
    }
    probes = nodes.sparkSession.createDataFrame(pa.table(columns)).join(
        nodes, "vec_id", "left_anti"
    )
    return probes.withColumn("embedding", col("embedding").cast("ARRAY<FLOAT>"))


def _true_link_counts(
    sample: pa.Table, nodes: DataFrame, search: GraphSearchConfig
) -> DataFrame:
    """Count links exactly by comparing the bounded `sample` with all nodes in blocks. Unlinked nodes are omitted."""
    queries_by_dim = {
        points.shape[1]: (ids, points) for ids, points in _group_by_dimension(sample)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + 2048]
            for batch in batches
            for start in range(0, len(batch), 2048)
        )
        for ids, points in (
            group for block in blocks for group in _group_by_dimension(block)
        ):
            if points.shape[1] in queries_by_dim:
                query_ids, queries = queries_by_dim[points.shape[1]]
                links = (
                    (queries @ points.T >= search.min_cosine)
                    & (query_ids[:, None] != ids)
                ).sum(axis=1)
                yield pa.record_batch(
                    {"vec_id": query_ids[links > 0], "links": links[links > 0]}
                )

    partial_counts = nodes.mapInArrow(count_links, "vec_id BIGINT, links BIGINT")
    return partial_counts.groupBy("vec_id").agg(F.sum("links").alias("links"))


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(rows["embedding"])
    for dimension in pc.unique(dimensions):
        group = rows.filter(pc.equal(dimensions, dimension))
        yield group["vec_id"].to_numpy(), to_unit_vectors(group["embedding"])


def _findings(nodes: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return `linked` and `linked_copies` counts and the smallest connected id (`least`) per tile and linked node."""
    if search.exact:
        shards = nodes.selectExpr(
            "vec_id", "CAST(size(embedding) AS BIGINT) AS shard", "false AS is_core"
        )
    else:
        shards = assign_overlapping_shards(
            nodes, search.block_rows, search.overlap, search.min_cosine
        )
    cliques = staged(_find_cliques(shards, search), "vector-cliques")
    assignments = _assign_blocks(
        shards.drop("is_core").join(cliques, "vec_id", "left"), search
    )

    # A tile pairs one block's graph with the queries from the same or a later block.
    skipped_blocks = "nvl2(clique, own_blocks, 0)"
    tiled = (
        _build_flat_graph(assignments.join(nodes, "vec_id"), search)
        .join(nodes, "vec_id")
        .selectExpr(
            "vec_id",
            "copies",
            "embedding",
            "neighbours",
            "places.shard AS shards",
            "inline(places)",
        )
        .filter(f"blocks > {skipped_blocks}")
        .selectExpr(
            "*", f"explode(sequence(0L, blocks - {skipped_blocks} - 1)) AS step"
        )
        .selectExpr(
            "*", f"IF(step < first_block, step, step + {skipped_blocks}) AS other"
        )
        .selectExpr(
            "*", "least(block, other) AS searched", "greatest(block, other) AS asking"
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vec_id"), search)

    keys = ["shard", "searched", "asking"]
    schema = "vec_id BIGINT, linked BIGINT, linked_copies BIGINT, least BIGINT"
    return (
        spread(tiled, keys)
        .groupBy(*keys)
        .applyInArrow(search_tile, schema)
        .union(_summarize_clique_links(cliques, nodes))
    )


def _find_cliques(shards: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return the `vec_id` and `clique` of each node in a shard core with more than `block_rows` members."""
    cores = (
        shards.filter("is_core").groupBy("vec_id").agg(F.min("shard").alias("clique"))
    )
    large_cores = (
        cores.groupBy("clique").count().filter(col("count") > search.block_rows)
    )
    return join_totals(cores, large_cores, ["clique"], "left_semi")


def _summarize_clique_links(cliques: DataFrame, nodes: DataFrame) -> DataFrame:
    members = cliques.join(nodes, "vec_id").drop("embedding")
    aggs = exprs(
        "count_if(copies > 0) AS size",
        "sum(copies) AS weight",
        "min(IF(copies > 0, vec_id, NULL)) AS least",
    )
    return join_totals(
        members, members.groupBy("clique").agg(*aggs), ["clique"]
    ).selectExpr(
        "vec_id",
        "size - least(copies, 1)",
        "weight - copies",
        "IF(copies > 0, least, vec_id)",
    )


def _assign_blocks(members: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Hash each member to one of its shard's `blocks`. A clique gets `own_blocks` blocks, starting at `first_block`."""
    keys = ["shard", "party"]
    members = members.selectExpr("*", "struct(clique) AS party")
    block_counts = members.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {search.block_rows}) AS own_blocks")
    )
    block_ranges = block_counts.selectExpr(
        "*",
        f"sum(own_blocks) {over(['shard'], 'party', CUMULATIVE_FRAME)} - own_blocks AS first_block",
        f"sum(own_blocks) {over(['shard'], 'party', UNBOUNDED_FRAME)} AS blocks",
    )
    block_expr = "first_block + pmod(xxhash64(vec_id, shard), own_blocks) AS block"
    return join_totals(members, block_ranges, keys).selectExpr(
        "* EXCEPT (party)", block_expr
    )


def _build_flat_graph(members: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return each `vec_id` with its block assignments (`places`) and the union of its `neighbours` across them."""
    assignment = struct(*_PLACE)
    if search.exact:
        return members.select(
            "vec_id",
            array("vec_id").alias("neighbours"),
            array(assignment).alias("places"),
        )

    def build_block_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        graph = build_graph(
            to_unit_vectors(block["embedding"]).astype(np.float32),
            search.degree,
            search.beam,
        )
        sources, targets = to_edge_list(graph)
        offsets = np.searchsorted(sources, np.arange(len(graph) + 1))
        neighbours = pa.ListArray.from_arrays(
            offsets, block["vec_id"].to_numpy()[targets]
        )
        return block.select(["vec_id", *_PLACE]).append_column("neighbours", neighbours)

    keys = ["shard", "block"]
    schema = (
        "".join(f"{name} BIGINT, " for name in ("vec_id", *_PLACE))
        + "neighbours ARRAY<BIGINT>"
    )
    aggs = (
        expr(
            "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
        ),
        collect_list(assignment).alias("places"),
    )
    return (
        spread(members, keys)
        .groupBy(*keys)
        .applyInArrow(build_block_graph, schema)
        .groupBy("vec_id")
        .agg(*aggs)
    )


def _search_tile(tile: pa.Table, search: GraphSearchConfig) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    block = tile["block"].to_numpy()
    vectors = to_unit_vectors(tile["embedding"])
    point_idx, query_idx = (
        np.flatnonzero(block == tile[key][0].as_py()) for key in ("searched", "asking")
    )
    linked = np.zeros((len(ids), len(ids)), bool)
    if len(point_idx) and len(query_idx):
        points = vectors[point_idx].astype(np.float32)
        queries = vectors[query_idx].astype(np.float32)
        rows, cols = np.nonzero(
            _range_search(
                tile.take(point_idx),
                points,
                queries,
                point_idx[0] == query_idx[0],
                search,
            )
        )
        rows, cols = query_idx[rows], point_idx[cols]
        verified = (dot_products(vectors, rows, vectors, cols) >= search.min_cosine) & (
            rows != cols
        )
        linked[rows[verified], cols[verified]] = linked[
            cols[verified], rows[verified]
        ] = True

    matched_idx = np.flatnonzero(linked.any(axis=1))
    tile, linked = tile.take(matched_idx), linked[np.ix_(matched_idx, matched_idx)]
    is_non_probe = tile["copies"].to_numpy() > 0
    counted_links = linked & is_non_probe & ~_share_a_smaller_shard(tile)
    cols = {
        "vec_id": ids[matched_idx],
        "linked": counted_links.sum(axis=1),
        "linked_copies": counted_links @ tile["copies"].to_numpy(),
        "least": ids[matched_idx][
            label_components(linked & is_non_probe & is_non_probe[:, None])
        ],
    }
    return pa.table(cols)


def _range_search(
    block: pa.Table,
    points: np.ndarray,
    queries: np.ndarray,
    is_same_block: bool,
    search: GraphSearchConfig,
) -> np.ndarray:
    """Return a mask of candidate `points` per query. Queries from the same block also use themselves as seeds."""
    if search.exact:
        return queries @ points.T >= search.min_cosine - _SEARCH_MARGIN
    sources, targets = _edges_within(block)
    nearest_first = np.argsort(
        -dot_products(points, sources, points, targets), kind="stable"
    )
    graph = build_bidirectional_graph(
        sources[nearest_first], targets[nearest_first], len(points), 3 * search.degree
    )
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[sources, targets] = adjacency[targets, sources] = True

    seeds = greedy_search(points, graph, queries, search.beam)
    if is_same_block:
        seeds = np.column_stack([seeds, np.arange(len(points))])
    return expand_range(
        points, adjacency, queries, seeds, search.min_cosine - _SEARCH_MARGIN
    )


def _edges_within(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat graph's edges with both endpoints in the block, as source and target row indices."""
    neighbours = block["neighbours"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), block["vec_id"].combine_chunks())
    sources = pc.list_parent_indices(neighbours).filter(targets.is_valid())
    return sources.to_numpy(), targets.drop_null().to_numpy().astype(np.int64)


def _share_a_smaller_shard(tile: pa.Table) -> np.ndarray:
    """Flag node pairs that also share a shard with a lower id, so each link is counted only in the lowest one."""
    shards = tile["shards"].combine_chunks()
    rows = pc.list_parent_indices(shards).to_numpy()
    shard_ids = shards.flatten().to_numpy()
    is_lower = shard_ids < tile["shard"].to_numpy()[rows]
    lower_shards, cols = np.unique(shard_ids[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(lower_shards)), np.float32)
    membership[rows[is_lower], cols] = 1
    return membership @ membership.T > 0
