"""Partition similar vectors into overlapping shards using hierarchical k-means.

Each shard's centroids are fitted in a task and joined to its members, so nothing is collected or
broadcast, and each vector is compared with a bounded number of centroids per level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs, over
from candlemill.session import spread, staged

MAX_CENTROIDS = 256
SAMPLES_PER_CENTROID = 64

_BATCH_ROWS = 4096


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of nonzero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assign_overlapping_shards(
    vectors: DataFrame, shard_rows: int, overlap: int, min_cosine: float
) -> DataFrame:
    """Return one row per (`vec_id`, `shard`) assignment. Vectors of different dimensions never share a shard.

    When a shard is split, each member is assigned to up to `overlap` nearest centroids. Each vector is then
    capped at `2 * overlap` shards in total, so replication does not compound across levels.

    `is_core` marks members close enough to the centroid that, by the triangle inequality, any two of them
    have a cosine similarity of at least `min_cosine`. A group of near-duplicates stays together as a core
    and does not count towards the size of its shard.
    """
    is_core_expr = f"closeness > {math.sqrt((1 + min_cosine) / 2) + 1e-9}D AS is_core"
    members = vectors.selectExpr(
        "vec_id",
        "CAST(size(embedding) AS BIGINT) AS shard",
        "-1D AS closeness",
        "CAST(NULL AS BIGINT) AS parent",
    )
    while True:
        flagged = members.selectExpr("vec_id", "shard", is_core_expr, "parent")
        sizes = flagged.groupBy("shard").agg(
            *exprs(
                "count_if(NOT is_core) AS rows",
                "count_if(is_core) AS core_rows",
                "max(parent) AS parent",
            )
        )
        splittable = sizes.filter(
            f"rows > {3 * shard_rows} AND coalesce(rows < 0.5 * parent, true)"
        )
        large_shards = staged(splittable.drop("parent"), "large-shards")
        if large_shards.isEmpty():
            return flagged.drop("parent")
        reassigned = _split_shards(
            flagged.join(large_shards, "shard").join(vectors, "vec_id"),
            shard_rows,
            overlap,
            min_cosine,
        )
        candidates = members.join(large_shards, "shard", "left_anti").unionByName(
            reassigned
        )
        ranked = candidates.selectExpr(
            "*", f"row_number() {over(['vec_id'], 'closeness DESC, shard')} AS rank"
        )
        members = staged(
            ranked.filter(f"rank <= {2 * overlap}").drop("rank"), "vector-shards"
        )


def _split_shards(
    members: DataFrame, shard_rows: int, overlap: int, min_cosine: float
) -> DataFrame:
    def fit(sample: pa.Table) -> pa.Table:
        points = to_unit_vectors(
            sample.sort_by([("is_core", "ascending"), ("draw", "ascending")])[
                "embedding"
            ]
        )
        # The leading points seed the centroids: one core point, if there is one, followed by non-core points.
        centroids = _fit_centroids(
            np.roll(points.astype(np.float32), 1, axis=0),
            sample["wanted"][0].as_py(),
            min_cosine,
        )
        return sample.select(["shard", "chunks"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def assign(chunk: pa.Table, fitted: pa.Table) -> pa.Table:
        rows = np.empty(0, np.int64)
        centroid_ids = np.empty(0, np.int64)
        similarities = np.empty(0)
        if chunk.num_rows:
            points = to_unit_vectors(chunk["embedding"])
            centroids = np.frombuffer(fitted["centres"][0].as_py(), np.float32).reshape(
                -1, points.shape[1]
            )
            rows, centroid_ids, similarities = _nearest_centroids(
                points, centroids.astype(np.float64), overlap, min_cosine
            )
        assigned = chunk.select(["vec_id", "shard", "rows"]).take(rows)
        return assigned.append_column("centre", [centroid_ids]).append_column(
            "closeness", [similarities]
        )

    with_split_params = members.selectExpr(
        "*",
        "shiftrightunsigned(xxhash64(shard, vec_id), 1) AS draw",
        f"CAST(least(ceil({1.5 * overlap} * rows / {shard_rows}), {MAX_CENTROIDS}) AS INT) AS wanted",
        f"ceil((rows + core_rows) / {_BATCH_ROWS}) AS chunks",
    )
    sample = with_split_params.filter(
        f"draw % IF(is_core, core_rows, rows) < {SAMPLES_PER_CENTROID} * wanted"
    )
    fitted = sample.groupBy("shard").applyInArrow(
        fit, "shard BIGINT, chunks BIGINT, centres BINARY"
    )
    chunk_centroids = staged(fitted, "centres").selectExpr(
        "shard", "centres", "explode(sequence(0L, chunks - 1)) AS chunk"
    )
    keys = ["shard", "chunk"]
    chunks = with_split_params.selectExpr(
        "vec_id", "embedding", "shard", "rows", "draw % chunks AS chunk"
    )
    cogrouped = (
        spread(chunks, keys)
        .groupBy(*keys)
        .cogroup(spread(chunk_centroids, keys).groupBy(*keys))
    )
    assigned = cogrouped.applyInArrow(
        assign,
        "vec_id BIGINT, shard BIGINT, rows BIGINT, centre BIGINT, closeness DOUBLE",
    )
    return assigned.selectExpr(
        "vec_id", "xxhash64(shard, centre) AS shard", "closeness", "rows AS parent"
    )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int, min_cosine: float
) -> tuple[np.ndarray, ...]:
    """Return row indices, centroid indices and cosine similarities for up to `k` nearest centroids per point.

    A centroid more than `2 * arccos(min_cosine)` further away than the nearest one is pruned, because it
    cannot be the nearest centroid of any vector whose similarity to the point is at least `min_cosine`.
    """
    cosines = (points @ centroids.T / np.linalg.norm(centroids, axis=1)).clip(-1, 1)
    nearest = np.argsort(-cosines, axis=1)[:, :k]
    angles = np.arccos(np.take_along_axis(cosines, nearest, axis=1))
    rows, ranks = np.nonzero(angles <= angles[:, :1] + 2 * np.arccos(min_cosine))
    return rows, nearest[rows, ranks], cosines[rows, nearest[rows, ranks]]


def _fit_centroids(
    points: np.ndarray, k: int, min_cosine: float, iterations: int = 6
) -> np.ndarray:
    """Run spherical k-means, dropping any centroid whose similarity to an earlier one is at least `min_cosine`."""
    centroids = points[:k]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= min_cosine, -1).any(axis=1)
        ]
    return centroids
