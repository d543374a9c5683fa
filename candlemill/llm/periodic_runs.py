"""Detect and collapse consecutive repeats of a word sequence, such as those produced by a looping text generator.

Every run has a period that is the longest Lyndon word at its position, under either a given word
ordering or its reverse (Bannai et al., "The 'Runs' Theorem", 2017). The first phase of Baier's suffix
sorting algorithm finds those words without building a suffix array ("Linear-time Suffix Sorting", 2016).
Longest common extension queries then determine how far each Lyndon root repeats to the left and right.

Every word in a run belongs to an n-gram of half the minimum run length that occurs at least twice in the
text. Runs cannot cross words outside such n-grams, so texts are split at those words before grouping.
Runs never cross documents either, so the job needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    ODD_MULTIPLIER,
    changes,
    mix,
    batch_slices,
    concat_ranges,
    runs,
    start_offsets,
)
from candlemill.llm.documents import select_texts

MIN_RUN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_BATCH_BYTES = 2**19
# Matches a word with its leading whitespace. The last match is whatever follows the last word.
_SPACED_WORD = re.compile(r"\s*\S*", re.ASCII)


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, keep_layout: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` (sorted by start and period) and the `collapsed` text for each row of `docs`.

    Words are split on whitespace and compared exactly. A run (`start`, `length`, `period`), measured in words,
    is a maximal span of at least `min_words` words that contains its smallest period at least twice.
    Runs may overlap or nest. The collapsed text drops every word after the first period of any run and joins
    the rest with single spaces. With `keep_layout`, only dropped words and their leading whitespace are
    removed, so lines and paragraphs are preserved and a text without runs is unchanged.

    Null texts are treated as empty, and blank texts have no runs or words. Each text is searched in full
    within one task, regardless of length. Duplicate rows each get the same result, rows without an id are
    dropped, other columns are ignored, and empty input produces an empty result.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least 2 words, not {min_words}")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
            ):
                yield _find_runs_in_batch(batch[rows], min_words, keep_layout)

    run_fields = ", ".join(f"{name}: BIGINT" for name in _RUN_FIELDS)
    schema = f"doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<{run_fields}>>, collapsed STRING"
    return select_texts(docs).mapInArrow(process_batches, schema)


def lyndon_array(symbols: Sequence[int]) -> list[int]:
    """Return the length of the longest Lyndon word starting at each position, using Baier's grouping.

    Positions are grouped by their *context*, a Lyndon word that is initially one symbol long. The contexts
    of the highest group are final. Each is appended to the context on its left, whose position then moves to
    a new group directly above its old one. Positions with more appended contexts move to higher groups.
    """
    size = len(symbols)
    # Each group is a tuple of its positions and the subgroups split from it, highest first.
    initial_groups = {symbol: ([], []) for symbol in sorted(set(symbols))}
    group_of = [initial_groups[symbol] for symbol in symbols]
    for position, group in enumerate(group_of):
        group[0].append(position)
    lengths = [1] * size
    left_of = list(range(-1, size))

    stack = [(group, iter(group[1])) for group in initial_groups.values()]
    while stack:
        group, subgroups = stack[-1]
        if subgroup := next(subgroups, None):
            stack.append((subgroup, iter(subgroup[1])))
            continue
        stack.pop()
        child_counts = {}
        for position in group[0]:
            if group_of[position] is group:
                parent = left_of[position + lengths[position]] = left_of[position]
                if parent >= 0:
                    lengths[parent] += lengths[position]
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        new_groups = {}
        for parent in sorted(child_counts, key=child_counts.get, reverse=True):
            old_group = group_of[parent]
            if (group_key := (id(old_group), child_counts[parent])) not in new_groups:
                old_group[1].append(new_groups.setdefault(group_key, ([], [])))
            group_of[parent] = new_groups[group_key]
            group_of[parent][0].append(parent)
    return lengths


def _find_runs_in_batch(
    batch: pa.RecordBatch, min_words: int, keep_layout: bool
) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(batch["text"])
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    symbols = words.dictionary_encode().indices.to_numpy()
    start, length, period = _find_runs_in_spans(
        symbols, *_find_candidate_spans(symbols, row_ids, min_words), min_words
    )

    def group_by_row(rows: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32), values
        )

    n_words = np.bincount(row_ids, minlength=len(batch))
    kept = ~_coverage_mask(start + period, start + length, len(words))
    run_structs = pa.StructArray.from_arrays(
        [start - start_offsets(n_words)[row_ids[start]], length, period], _RUN_FIELDS
    )
    if keep_layout:
        kept_by_text = np.split(kept, start_offsets(n_words)[1:])
        collapsed = pa.array(
            map(_filter_words, batch["text"].to_pylist(), kept_by_text), words.type
        )
    else:
        collapsed = pc.binary_join(
            group_by_row(row_ids[kept], words.filter(kept)), pa.scalar(" ", words.type)
        )
    columns = {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "runs": group_by_row(row_ids[start], run_structs),
        "collapsed": collapsed,
    }
    return pa.record_batch(columns)


def _filter_words(text: str, kept: np.ndarray) -> str:
    return (
        text
        if kept.all()
        else "".join(compress(_SPACED_WORD.findall(text), [*kept, True]))
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_candidate_spans(
    symbols: np.ndarray, row_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the spans that could contain a run. Hash collisions only widen the spans.

    A run matches itself when shifted by its period, and both copies cover at least half of its words.
    """
    ngram_size = (min_words + 1) // 2
    n_ngrams = max(len(symbols) - ngram_size + 1, 0)
    word_hashes = mix(symbols.astype(np.uint64) + 1)
    ngram_hashes = row_ids[:n_ngrams].astype(np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * ODD_MULTIPLIER + word_hashes[offset : offset + n_ngrams]
        )
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(~changes(ngram_hashes[order]))
    repeat_starts = order[np.concatenate([duplicates - 1, duplicates])]
    is_covered = _coverage_mask(repeat_starts, repeat_starts + ngram_size, len(symbols))
    starts, lengths = runs(changes(is_covered) | changes(row_ids))
    is_candidate = is_covered[starts] & (lengths >= min_words)
    return starts[is_candidate], lengths[is_candidate]


def _find_runs_in_spans(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs within the given spans, sorted by start and period."""
    # Terminate each span with a unique sentinel so that extensions stop at span boundaries.
    positions = concat_ranges(starts, lengths + 1)
    text = symbols.take(positions, mode="clip").astype(np.int64)
    ends = np.cumsum(lengths + 1)
    text[ends - 1] = -ends
    spans = np.split(text, ends)[:-1]
    ranks = _prefix_doubling_ranks(text)

    results = []
    for sign in (1, -1):
        periods = np.array(
            [size for span in spans for size in lyndon_array((sign * span).tolist())],
            int,
        )
        roots = np.flatnonzero(
            np.arange(len(text)) + periods < np.repeat(ends, lengths + 1)
        )
        periods = periods[roots]
        left, right = (
            _longest_common_extensions(ranks, roots, periods, backward)
            for backward in (True, False)
        )
        length = left + periods + right
        results.append(
            np.stack([positions[roots - left], periods, length])[
                :, length >= np.maximum(2 * periods, min_words)
            ]
        )
    return np.unique(np.hstack(results), axis=1)[[0, 2, 1]]


def _prefix_doubling_ranks(text: np.ndarray) -> list[np.ndarray]:
    """Rank the substrings of length 2^k for k = 0, 1, ... until all are unique. Ranks match iff the substrings do."""
    ranks, pairs = [], text
    while True:
        unique_pairs, rank = np.unique(pairs, return_inverse=True)
        if len(unique_pairs) == len(text):
            return ranks
        pairs = rank * len(text) + np.roll(rank, -(2 ** len(ranks)))
        ranks.append(rank.astype(np.int32))


def _longest_common_extensions(
    ranks: list[np.ndarray], positions: np.ndarray, shifts: np.ndarray, backward: bool
) -> np.ndarray:
    """Return the match length between each position and its shifted position, extending forward or backward."""
    lengths = np.zeros(len(positions), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        indices = positions - lengths - 2**level if backward else positions + lengths
        lengths += (
            rank.take(indices, mode="wrap") == rank.take(indices + shifts, mode="wrap")
        ) * 2**level
    return lengths
