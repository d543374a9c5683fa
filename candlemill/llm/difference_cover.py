"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3), local to one task.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.arrays import changes, sliding_uint64_view


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of `symbols`, which must be positive.

    The order of suffixes that share their first `depth` symbols is unspecified. Each recursion level
    triples the prefix length that a symbol represents, so there are at most log3(depth) levels.
    """
    size = len(symbols)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, size + 2) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sampled triples. The mod-1 half always ends in a padded triple, which separates it from the mod-2 half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = triples.argsort()
    is_new = changes(triples[order])
    if depth > 3 and not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = build_suffix_array(triple_ranks, -(-depth // 3))
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Advancing both suffixes by one or two symbols puts them in the sample, where they can be compared by rank.
    def one_symbol_key(suffixes: np.ndarray) -> np.ndarray:
        return text[suffixes] * (size + 1) + rank[suffixes + 1]

    def two_symbol_key(suffixes: np.ndarray) -> np.ndarray:
        return pairs[suffixes] * (size + 1) + rank[suffixes + 2]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[one_symbol_key(non_sample).argsort()]
    is_mod1 = sample % 3 == 1
    n_smaller = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    n_smaller += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    # Keep the positions increasing: the two sort keys may disagree on suffixes that are equal up to `depth`.
    positions = np.maximum.accumulate(n_smaller) + np.arange(len(non_sample))
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def prefix_changes(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Flag the sorted `suffixes` whose first `length` bytes differ from the previous one's. Requires `length` >= 8."""
    windows = sliding_uint64_view(data)
    differs = changes(windows[suffixes + length - 8])
    for offset in range(0, length - 8, 8):
        differs |= changes(windows[suffixes + offset])
    return differs
