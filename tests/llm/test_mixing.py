"""Tests for mix targets against iterative redistribution, and shard quotas against sequential Sainte-Lague allocation."""

from collections import Counter

import pytest

from candlemill.llm import queries
from candlemill.llm.mixing import (
    MixConfig,
    document_sizes,
    apply_mix_plan,
    plan_mix,
    repeating_weights,
    allocate_shard_quotas,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)


def expected_mixing_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 2 * sizes[source] if source in capped else scale * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_source_totals_approximate_capped_targets(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 20 + n) for n in range(400))]
    sources = (
        ["blank"] * 4
        + ["é"] * 4
        + [["Z", "a", "a", None, "b"][n % 5] for n in range(400)]
    )
    docs_df = documents(spark, texts, sources)
    sizes_df = document_sizes(with_duplicate_and_null_ids(docs_df))
    plan_df = plan_mix(sizes_df, repeating_weights(sizes_df, (5, 2, 1)))
    rows = sorted(plan_df.collect())
    assert [row.size for row in rows] == [
        len((text or "").encode().split()) for text in texts
    ]

    totals = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = expected_mixing_targets(
        totals, {"Z": 5, "a": 2, "b": 1, "blank": 5, "é": 2, None: 1}
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=MixConfig.block_tokens
        )
        shard_tokens = sum(
            piece.length
            for row in source_rows
            for piece in row.pieces
            if piece.shard == 5
        )
        assert shard_tokens == pytest.approx(
            target / MixConfig.shards, abs=2 * MixConfig.block_tokens
        )

    mixed_df = apply_mix_plan(docs_df, plan_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert mixed_df.columns == docs_df.columns
    assert all(
        abs(copy_counts[row.doc_id] * row.size - row.taken) <= (row.size + 1) / 2
        for row in rows
    )


@pytest.mark.parametrize("size_of_a", [9000, 2200])
def test_shard_quotas_match_capped_sainte_lague_allocation(spark, size_of_a):
    targets = {"a": 5300.0, "b": 2400.0, "c": 2400.0, "d": 130.0, "e": 10.0}
    sizes = dict.fromkeys(targets, 9000) | {"a": size_of_a}
    block_counts, expected = Counter(), Counter()
    for block in range(40):
        eligible_sources = [
            source
            for source in targets
            if 256 * (block_counts[source] + 1) <= 2 * sizes[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[selected_source] += 1
        expected[selected_source, block // 10] += 1
    rows = [(source, targets[source], sizes[source]) for source in targets]
    targets_df = spark.createDataFrame(
        rows, "party STRING, target DOUBLE, source_size BIGINT"
    )
    quotas = allocate_shard_quotas(
        targets_df, MixConfig(shards=4, block_tokens=256)
    ).collect()
    assert {
        (row.party, row.shard): row.blocks for row in quotas if row.blocks
    } == expected


def test_many_small_sources_fill_token_budget(spark):
    sizes_df = spark.range(60).selectExpr(
        "id AS doc_id", "string(id) AS source", "10L AS size"
    )
    rows = plan_mix(sizes_df, repeating_weights(sizes_df, (5, 2, 1))).collect()
    assert sum(row.taken for row in rows) == 900
    assert all(abs(row.taken - row.target) < 1 for row in rows)


def test_query_matches_reference_targets(spark, sample_dir):
    totals, sampled_tokens = Counter(), Counter()
    for row in queries.read_corpus_table(spark, sample_dir, "documents").collect():
        totals[row.source] += len(row.text.encode().split())
    targets = expected_mixing_targets(
        totals, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(totals))}
    )
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, rel=0.01)
    assert sampled_tokens.total() == pytest.approx(
        1.5 * totals.total(), abs=MixConfig.block_tokens
    )


def test_sampling_is_deterministic_per_seed_and_excludes_unweighted_sources(spark):
    sizes_df = spark.range(300).selectExpr(
        "id AS doc_id", "IF(id < 200, 'web', 'other') AS source", "10L AS size"
    )
    weights_df = spark.createDataFrame([("web", 1)], "source STRING, weight INT")

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in plan_mix(
                df, weights_df, MixConfig(volume=0.32, seed=seed)
            ).collect()
            if row.taken
        }

    baseline_ids = sample_doc_ids(sizes_df, 1)
    assert len(baseline_ids) == 96 and max(baseline_ids) < 200
    assert (
        sample_doc_ids(sizes_df.repartition(3), 1)
        == baseline_ids
        != sample_doc_ids(sizes_df, 2)
    )
