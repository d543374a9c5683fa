"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from candlemill.llm import embedding_dedup, queries
from candlemill.llm.embedding_dedup import (
    GraphSearchConfig,
    find_near_duplicate_vectors,
)
from candlemill.llm.proximity_graph import NO_NODE, robust_prune
from candlemill.llm.vector_shards import assign_overlapping_shards
from tests.llm.corpus import index_by_id, reference_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, node INT"


def generate_clustered_points():
    """Generate singletons, close and borderline pairs, a chain, a large near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    perturbed = [
        base[:100] + 0.05 * rng.normal(size=(100, 32)),
        base[100:200] + 0.32 * rng.normal(size=(100, 32)),
    ]
    return np.concatenate(
        [
            base,
            *perturbed,
            chain,
            base[200] + 0.1 * rng.normal(size=(500, 32)),
            base[[0] * 30],
        ]
    )


def expected_adjacency(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_edges_and_components_match_brute_force(spark):
    points = generate_clustered_points()
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf"), *[1.0] * 31],
    ] * 2
    vectors = [
        *points.tolist(),
        *invalid_vectors,
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    df = spark.createDataFrame([*rows, rows[0], (None, vectors[0], 0)], SCHEMA)
    actual = index_by_id(
        find_near_duplicate_vectors(df, GraphSearchConfig(block_rows=128)),
        "n_links",
        "component_id",
    )

    adjacency = expected_adjacency(points)
    degrees, components = np.array([actual[vec_id] for vec_id in range(len(points))]).T
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.99 * adjacency.sum()
    assert (
        np.mean(
            components
            == reference_connected_components(len(points), zip(*np.nonzero(adjacency)))
        )
        >= 0.995
    )
    invalid_ids = range(len(points), len(points) + len(invalid_vectors))
    assert [actual[vec_id] for vec_id in invalid_ids] == [
        (0, vec_id) for vec_id in invalid_ids
    ]
    assert [actual[invalid_ids.stop + n] for n in range(3)] == [
        (1, invalid_ids.stop),
        (1, invalid_ids.stop),
        (0, invalid_ids.stop + 2),
    ]


def test_audit_widens_search_when_recall_is_low(spark):
    points = np.random.default_rng(1).normal(size=(700, 4))
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(points.tolist())], SCHEMA
    )
    rows = find_near_duplicate_vectors(
        df, GraphSearchConfig(block_rows=64, overlap=1)
    ).collect()
    assert (
        0.95
        <= rows[0].recall
        <= sum(row.n_links for row in rows) / expected_adjacency(points).sum() + 1e-6
    )


@pytest.mark.parametrize("clique", [0, 100])
def test_falls_back_to_exact_search_when_unsampled_pair_is_missed(
    spark, monkeypatch, clique
):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 32))
    points[:clique] = 1 + 0.01 * points[:clique]
    points[-1] = points[-2] + 0.01
    ids = [row.id for row in spark.range(len(points)).orderBy(xxhash64("id")).collect()]
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(points)}))
    stub_rows = [
        (vec_id, clique - 1, clique - 1, min(ids[:clique])) for vec_id in ids[:clique]
    ]
    stub_df = spark.createDataFrame(
        stub_rows, "vec_id BIGINT, linked BIGINT, linked_copies BIGINT, least BIGINT"
    )
    original = embedding_dedup._findings
    monkeypatch.setattr(
        embedding_dedup,
        "_findings",
        lambda nodes, config: original(nodes, config) if config.exact else stub_df,
    )
    actual = index_by_id(
        find_near_duplicate_vectors(
            df, GraphSearchConfig(block_rows=64, audited=150, attempts=1)
        ),
        "n_links",
    )
    assert actual == dict(zip(ids, expected_adjacency(points).sum(axis=1)))


def test_without_edges_measures_recall_in_one_bounded_pass_and_excludes_probes(
    spark, monkeypatch
):
    sample_sizes = []
    original = embedding_dedup._true_link_counts

    def spy_link_counts(sample, *args):
        sample_sizes.append(len(sample))
        return original(sample, *args)

    monkeypatch.setattr(embedding_dedup, "_true_link_counts", spy_link_counts)
    # Adjacent points on the circle are just below the similarity threshold, so each probe there is in range of two.
    angles = np.linspace(0, 2 * np.pi, 19, endpoint=False)
    vectors = [*np.column_stack([np.cos(angles), np.sin(angles)]), *np.eye(41)]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(60), "embedding": vectors})
    )
    result_df = find_near_duplicate_vectors(df, GraphSearchConfig(audited=25))
    assert index_by_id(result_df, "n_links", "kept", "recall") == dict.fromkeys(
        range(60), (0, True, 1)
    )
    assert sample_sizes == [2 * 25]


def test_exact_search_matches_brute_force(spark):
    points = generate_clustered_points()
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )
    actual = index_by_id(
        find_near_duplicate_vectors(df, GraphSearchConfig(block_rows=400, exact=True)),
        "n_links",
        "component_id",
    )
    adjacency = expected_adjacency(points)
    assert actual == dict(
        enumerate(
            zip(
                adjacency.sum(axis=1),
                reference_connected_components(
                    len(points), zip(*np.nonzero(adjacency))
                ),
            )
        )
    )


def test_query_matches_brute_force(spark, sample_dir):
    vectors = index_by_id(
        queries.read_corpus_table(spark, sample_dir, "embeddings"), "embedding"
    )
    adjacency = expected_adjacency(np.array(list(vectors.values())))
    assert index_by_id(queries.embedding_dedup(spark, sample_dir), "n_links") == dict(
        zip(vectors, adjacency.sum(axis=1))
    )


def test_large_cluster_does_not_skew_non_core_shard_sizes(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate(
        [rng.normal(size=(6000, 48)), 1 + 0.05 * rng.normal(size=(3000, 48))]
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )
    sizes_df = (
        assign_overlapping_shards(df, 16, 3, 0.95).groupBy("is_core", "shard").count()
    )
    max_sizes = index_by_id(sizes_df.groupBy("is_core").max("count"), "max(count)")
    assert max_sizes[True] == 3000 and max_sizes[False] <= 100


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(points, np.tile(np.arange(4), (4, 1)), 3, 1.2)[0].tolist() == [
        1,
        3,
        NO_NODE,
    ]
