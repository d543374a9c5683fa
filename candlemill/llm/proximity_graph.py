"""Build and search a single-layer proximity graph over the unit vectors in one task.

Based on Subramanya et al., "DiskANN" (2019). Searches are vectorized: all queries in a batch advance one hop
per iteration. A graph is an adjacency array with one row of neighbours per node, padded with `NO_NODE`.
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.arrays import changes, concat_ranges, runs

NO_NODE = -1


def medoid(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def to_edge_list(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sources, columns = np.nonzero(graph != NO_NODE)
    return sources, graph[sources, columns]


def build_bidirectional_graph(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int, max_degree: int
) -> np.ndarray:
    """Build a graph from the given edges, adding reverse edges up to `max_degree` neighbours per node."""
    edges = np.concatenate(
        [sources * num_nodes + targets, targets * num_nodes + sources]
    )
    edges = edges[np.sort(np.unique(edges, return_index=True)[1])]
    sources, targets = np.divmod(
        edges[(edges // num_nodes).argsort(kind="stable")], num_nodes
    )
    column = concat_ranges(0, runs(changes(sources))[1])
    graph = np.full((num_nodes, max_degree), NO_NODE)
    graph[sources[column < max_degree], column[column < max_degree]] = targets[
        column < max_degree
    ]
    return graph


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, final_alpha: float = 1.2
) -> np.ndarray:
    """Refine a random graph in two passes, each searching for every node and pruning its candidate neighbours."""
    num_nodes = len(points)
    graph = np.random.default_rng(0).integers(num_nodes, size=(num_nodes, degree))
    graph[:, 0] = np.roll(np.arange(num_nodes), 1)
    for alpha in (1.0, final_alpha):
        neighbours = build_bidirectional_graph(
            *to_edge_list(graph), num_nodes, 2 * degree
        )
        visited = greedy_search(points, neighbours, points, beam_width)
        graph = robust_prune(
            points, np.concatenate([visited, neighbours], axis=1), degree, alpha
        )
    return graph


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to `degree` neighbours per node using DiskANN's RobustPrune.

    Each step selects the nearest candidate and drops those over `alpha` times closer to it than to the node.
    """
    rows = np.arange(len(points))
    vectors = points[candidates]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * (vectors @ centres[:, :, None])[:, :, 0], 0)

    distance = np.where(
        (candidates == NO_NODE) | (candidates == rows[:, None]),
        np.inf,
        squared_distances(points),
    )
    graph = np.full((len(points), degree), NO_NODE)
    for column in range(degree):
        nearest = distance.argmin(axis=1)
        chosen = graph[:, column] = np.where(
            np.isinf(distance[rows, nearest]), NO_NODE, candidates[rows, nearest]
        )
        distance[
            (alpha**2 * squared_distances(points[chosen]) < distance)
            | (candidates == chosen[:, None])
        ] = np.inf
    return graph


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run a beam search from the medoid and return the nodes expanded for each query, padded with `NO_NODE`."""
    num_queries, start = len(queries), medoid(points)
    seen = np.zeros((num_queries, len(points) + 1), bool)
    seen[:, [start, NO_NODE]] = True
    beam = np.full((num_queries, beam_width), NO_NODE)
    beam_scores = np.full((num_queries, beam_width), -np.inf, np.float32)
    beam[:, 0], beam_scores[:, 0] = start, queries @ points[start]
    pending = beam != NO_NODE

    visited = []
    while len(active := np.flatnonzero(pending.any(axis=1))):
        column = pending[active].argmax(axis=1)
        pending[active, column] = False
        visited.append(np.full(num_queries, NO_NODE))
        visited[-1][active] = beam[active, column]

        neighbours = graph[beam[active, column]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        scores = np.where(
            is_new, (points[neighbours] @ queries[active, :, None])[:, :, 0], -np.inf
        )
        order = np.argsort(
            -np.concatenate([beam_scores[active], scores], axis=1), axis=1
        )[:, :beam_width]
        for current, added in (
            (beam, neighbours),
            (beam_scores, scores),
            (pending, is_new),
        ):
            current[active] = np.take_along_axis(
                np.concatenate([current[active], added], axis=1), order, axis=1
            )
    return np.column_stack(visited)


def expand_range(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Run a breadth-first range search from each query's `seeds` and return a query-by-point match mask.

    A point matches if its cosine similarity is at least `min_cosine`. Only matching points are expanded.
    """
    matches = np.zeros((len(queries), len(points)), bool)
    visited = matches.copy()
    query_ids, point_ids = to_edge_list(seeds)
    adjacency = adjacency.astype(np.float32)
    while len(query_ids):
        visited[query_ids, point_ids] = True
        in_range = dot_products(queries, query_ids, points, point_ids) >= min_cosine
        active, row = np.unique(query_ids[in_range], return_inverse=True)
        matches[query_ids[in_range], point_ids[in_range]] = True
        frontier = np.zeros((len(active), len(points)), np.float32)
        frontier[row, point_ids[in_range]] = 1
        row, point_ids = np.nonzero((frontier @ adjacency > 0) & ~visited[active])
        query_ids = active[row]
    return matches


def dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute dot products for the given vector pairs. For dense pairs, one matrix multiplication is cheaper."""
    if len(rows) > len(left) * len(right) / 32:
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the smallest node id in its connected component."""
    labels = np.arange(len(adjacency))
    for node in np.flatnonzero(adjacency.any(axis=1)):
        frontier = np.array([node]) if labels[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (labels != node)
            )
            labels[frontier] = node
    return labels
