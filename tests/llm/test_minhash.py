"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from candlemill.llm.minhash import MinHashConfig, find_near_duplicates
from candlemill.session import spread
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_connected_components,
    generate_text,
    with_duplicate_and_null_ids,
    words,
)


def brute_force_clusters(texts):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
                if tokens
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    components = reference_connected_components(
        len(shingle_sets),
        ((i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(components)
    }


def edited(tokens, seed, num_edits):
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else token for pos, token in enumerate(tokens)
    )


@pytest.mark.parametrize("crowd_tiles", [0, 1000], ids=["with the bound", "without it"])
def test_clusters_match_brute_force(spark, monkeypatch, crowd_tiles):
    monkeypatch.setattr("candlemill.llm.minhash._CROWD_TILES", crowd_tiles)
    chain = words("chain", 400)
    original = words("original", 150)
    borderline = words("edge", 104)
    texts = [
        *("Few Words", "few\twords ", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain[start : start + 100]) for start in range(300, 0, -8)),
        *(edited(original, seed, 1 + seed % 5) for seed in range(120)),
        *(
            f"{generate_text('boilerplate', 80)} {generate_text(n, 4 + n)}"
            for n in range(30)
        ),
        *(" ".join(borderline[:length]) for length in (104, 84, 67)),
    ]
    result_df = find_near_duplicates(
        with_duplicate_and_null_ids(documents(spark, texts)),
        MinHashConfig(tile_shingles=6000),
    )
    assert index_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)
    assert result_df.count() == len(texts)


@pytest.mark.parametrize(
    "own_words", [[25], range(20, 40)], ids=["equally long", "of many lengths"]
)
def test_templated_pages_have_bounded_tile_fanout(spark, monkeypatch, own_words):
    shuffled_row_counts = []

    def spy_spread(tiled_df, keys):
        shuffled_row_counts.append(tiled_df.count())
        return spread(tiled_df, keys)

    monkeypatch.setattr("candlemill.llm.minhash.spread", spy_spread)
    texts = [
        f"{generate_text('template', 200)} {generate_text(n, own_words[n % len(own_words)])}"
        for n in range(450)
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHashConfig(tile_shingles=6000)
    )
    assert index_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)
    # Each page is compared with two or three leaders, varying randomly. All-pairs would need over 50 tiles per page.
    assert sum(shuffled_row_counts) <= 5 * len(texts)


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    config = MinHashConfig()
    rng = np.random.default_rng(1)
    unions = rng.integers(2**64, size=(600, 200), dtype=np.uint64)
    collisions = np.array(
        [
            (config.signature(union[:180]) == config.signature(union[20:])).sum()
            for union in unions
        ]
    )
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.2)
    assert collisions.min() >= config.min_collisions


def test_long_text_signature_covers_all_shingles():
    shingles = np.random.default_rng(2).integers(2**64, size=9000, dtype=np.uint64)
    assert (
        MinHashConfig().signature(shingles) == MinHashConfig().signature(shingles[::-1])
    ).all()


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        MinHashConfig(threshold=0.05)
