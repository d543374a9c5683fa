"""Tests for spelling variant detection against a brute-force search of all single-character edits."""

import random
import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest

from candlemill.llm import spelling
from candlemill.llm.spelling import (
    VariantSearchConfig,
    find_spelling_variants,
    count_words,
)
from tests.frames import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_duplicate_and_null_ids


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {word: set() for word in counts}
    patterns = {}
    for word in counts:
        for pos in range(len(word)):
            patterns.setdefault((word[:pos], word[pos + 1 :]), set()).add(word)
    for (prefix, suffix), matches in patterns.items():
        for word in matches:
            neighbors[word] |= matches - {word}
            if prefix + suffix in counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def collect_variants(spark, counts, config=VariantSearchConfig()) -> list[tuple]:
    return sorted(
        rows(
            find_spelling_variants(
                make_df(spark, "word STRING, n BIGINT", counts), config
            )
        )
    )


@pytest.mark.parametrize(
    "search",
    [VariantSearchConfig(), VariantSearchConfig(groups=3, subtrie_letters=150)],
)
def test_dense_vocabulary_matches_brute_force(spark, search):
    # 'a' and 'l' map to the same character group; with only three groups, many other letters collide too.
    rng = random.Random(1)
    words = {"".join(rng.choices("ablé😀", k=rng.randint(1, 6))) for _ in range(1500)}
    counts = {
        word: rng.choice([1, 2, 10, 20, 200, 2000, 20_000]) for word in sorted(words)
    }
    assert collect_variants(spark, counts.items(), search) == brute_force_variants(
        counts
    )


def test_splitting_anagram_leaf_preserves_all_variants(spark):
    counts = {"".join(letters): 2 for letters in permutations("abcdefg")}
    counts |= {"abcdefh": 30, "abcdefgg": 20, "bcdefg": 500, "lbcdefg": 7}
    assert collect_variants(
        spark, counts.items(), VariantSearchConfig(groups=4, subtrie_letters=9000)
    ) == brute_force_variants(counts)


def count_near_words(words: list[str], num_groups: int) -> dict[str, int]:
    """Count each word's neighbors at edit distance 1, using one trie per word length."""
    by_length = {
        length: [word for word in words if len(word) == length]
        for length in set(map(len, words))
    }
    code_points = {
        length: np.array([list(map(ord, word)) for word in bucket], np.uint32)
        for length, bucket in by_length.items()
    }
    neighbor_counts = Counter(dict.fromkeys(words, 0))
    for length, indexed_words in by_length.items():
        for query_length in {length, length - 1} & by_length.keys():
            query_rows, match_rows = spelling._Trie(
                code_points[length], num_groups
            ).near(code_points[query_length])
            neighbor_counts.update(
                [by_length[query_length][row] for row in query_rows]
                + [indexed_words[row] for row in match_rows]
            )
    return dict(neighbor_counts)


@pytest.mark.parametrize("tall_stack", [0, 2, 16])
def test_splitting_large_buckets_preserves_all_pairs(monkeypatch, tall_stack):
    monkeypatch.setattr(spelling, "_TALL_STACK", tall_stack)
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("abl", repeat=length)
    ]
    words = random.Random(0).sample(words, 5000)
    assert count_near_words(words, 1) == {
        word: n_near
        for word, *_, n_near, _ in brute_force_variants(dict.fromkeys(words, 1))
    }


def test_anagrams_with_shared_prefix_avoid_all_pairs_comparison(monkeypatch):
    original_check = spelling._one_edit_apart
    comparison_counts = []

    def count_comparisons(left, *args):
        comparison_counts.append(len(left))
        return original_check(left, *args)

    monkeypatch.setattr(spelling, "_one_edit_apart", count_comparisons)
    words = ["prefixed" + "".join(letters) for letters in permutations("abcdefg")] + [
        "prefixedabcdef"
    ]
    assert count_near_words(words, 11)["prefixedabcdef"] == 7
    assert sum(comparison_counts) < 20 * len(words)


def test_resolves_chains_breaks_ties_and_drops_invalid_rows(spark):
    chain = [("spelling" + "s" * i, 10**i) for i in range(7)]
    tied = [
        ("colour", 1),
        ("colour", 1),
        ("color", 20),
        ("colours", 20),
        ("cloour", 90),
    ]
    variants = {
        word: rest
        for word, *rest in collect_variants(
            spark, chain + tied + [(None, 5), ("", 5), ("x", None)]
        )
    }
    assert variants["spelling"] == ["spellings", "spellingssssss", 1, 1, 10]
    assert variants["colour"] == ["color", "color", 2, 2, 20]
    assert variants["cloour"] == [None, "cloour", 90, 0, None]
    assert len(variants) == 11


def test_counts_words_and_neighbors_in_edge_case_documents(spark):
    long_word = "ab" * 20_000
    texts = [
        "Spelling, ÉCOLIERS-spelling2short",
        *EDGE_CASE_TEXTS,
        f"{long_word} {long_word}c " * 2,
        "ÉcoliERS lonesome",
    ]
    counts = count_words(with_duplicate_and_null_ids(documents(spark, texts)))
    corpus_text = " ".join(filter(None, texts + texts[:3]))
    expected = Counter(
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]{7,}", corpus_text)
    )
    assert dict(rows(counts)) == {word: n for word, n in expected.items() if n > 1}
    neighbor_counts = dict(rows(find_spelling_variants(counts), "word", "n_near"))
    assert neighbor_counts == {
        "spelling": 0,
        "Écoliers": 0,
        long_word: 1,
        f"{long_word}c": 1,
    }


def test_empty_input_returns_empty_result(spark):
    assert find_spelling_variants(count_words(documents(spark, []))).collect() == []
