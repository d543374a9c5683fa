"""Group spelling variants by searching a trie of letter counts.

Letters are hashed into a few groups. A word's *frequency vector* is its length followed by its letter count
per group, and the trie has one level per entry. One edit increments at most one count and decrements at most
one, so a depth-first search may deviate from the word's own path by +1 once (*surplus*) and by -1 once
(*deficit*). Candidates in the leaves it reaches are then verified letter by letter. Each pair is searched
in one direction only: from the shorter word or, for equal lengths, from the one that uses its surplus first.

Spark traverses the oversized upper nodes of the trie and routes each query to the subtries reachable within
its edit budget. Each task then runs a bounded slice of those queries against a subtrie of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import exprs
from candlemill.llm.arrays import (
    Texts,
    changes,
    distinct,
    mix,
    batch_slices,
    concat_ranges,
    runs,
)
from candlemill.llm.documents import ascii_lower, extract_matches, select_texts
from candlemill.operators.joins import broadcast_if_small, join_totals
from candlemill.session import checkpoint, spread, staged

LETTER = r"[A-Za-zÀ-ÿ]"

_SUBTRIE = ["length", "node"]
_TILE = [*_SUBTRIE, "block", "slice"]
_SEARCHES_PER_WORD = 8
_LETTERS_AT_ONCE = 2**21
_TALL_STACK = 16


@dataclass(frozen=True)
class VariantSearchConfig:
    """Settings for the spelling variant search.

    A word's *form* (preferred spelling) is its most frequent neighbour at edit distance 1, provided that
    neighbour is at least `dominance` times as frequent as the word.

    A letter's group is its code point modulo `groups`, and `subtrie_letters` is the approximate maximum
    number of letters per subtrie. Neither affects the result.
    """

    dominance: int = 10
    groups: int = 11
    subtrie_letters: int = 500_000

    def __post_init__(self) -> None:
        if self.dominance < 2 or min(self.groups, self.subtrie_letters) < 1:
            raise ValueError(
                f"dominance must be at least 2, and groups and subtrie_letters at least 1: {self}"
            )


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Return each `word` that meets the length and frequency thresholds, with its corpus-wide count `n`.

    Words are maximal runs of Latin-1 letters, with A-Z lowercased. Texts and words are never truncated, and null
    or empty texts have no words. Duplicate rows are each counted. Rows with a null id and extra columns are ignored.
    """
    tokens = select_texts(docs).selectExpr(
        f"explode_outer({extract_matches('text', f'{LETTER}{{{min_letters},}}')}) AS letters"
    )
    counts = (
        tokens.dropna()
        .groupBy(expr(f"{ascii_lower('letters')} AS word"))
        .agg(expr("count(*) AS n"))
    )
    return counts.filter(f"n >= {min_count}")


def find_spelling_variants(
    counts: DataFrame, config: VariantSearchConfig = VariantSearchConfig()
) -> DataFrame:
    """Return each `word` in `counts` with its `form`, the `root` of its chain of forms, `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. Frequency ties
    are broken by code point order. A word without a form is its own root. Counts for duplicate words are summed,
    rows without a word or a positive `n` are dropped, and empty input returns an empty result.
    """
    totals = (
        counts.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(expr("CAST(sum(n) AS BIGINT) AS n"))
    )
    words = staged(_with_vectors(totals, config), "spelling-words")
    pairs = _find_near_pairs(words, config)
    neighbours = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        *exprs("count(*) AS n_near", "min(struct(-near_n AS rarity, near)) AS best")
    )
    word_forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF(-best.rarity div {config.dominance} >= n, best.near, NULL) AS form",
        "nvl2(form, -best.rarity, NULL) AS form_n",
    )
    word_forms = staged(word_forms, "spelling-forms")
    with_roots = word_forms.join(_resolve_roots(word_forms, config), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame, config: VariantSearchConfig) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer jumping.

    Each link multiplies the count by at least `dominance`, which bounds the chain length.
    """
    max_count = word_forms.selectExpr(
        f"coalesce(max(form_n), {config.dominance})"
    ).first()[0]
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range((math.ceil(math.log(max_count, config.dominance)) - 1).bit_length()):
        next_hops = join_totals(
            roots, roots.selectExpr("word AS root", "root AS beyond"), ["root"], "left"
        )
        roots = checkpoint(
            next_hops.selectExpr("word", "coalesce(beyond, root) AS root")
        )
    return roots


def _with_vectors(words: DataFrame, config: VariantSearchConfig) -> DataFrame:
    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _letter_count_vectors(
                _code_points(batch["word"]),
                pc.utf8_length(batch["word"]).to_numpy(),
                config.groups,
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * config.groups
            yield batch.append_column(
                "counts", pa.ListArray.from_arrays(offsets, vectors.ravel())
            )

    return words.mapInArrow(count_letters, "word STRING, n BIGINT, counts ARRAY<INT>")


def _find_oversized_nodes(words: DataFrame, config: VariantSearchConfig) -> DataFrame:
    """Return the internal nodes whose subtries have too many letters for one task, each with its `depth`."""
    leaves = words.groupBy(expr("length(word) AS length"), "counts").agg(
        expr("sum(length(word)) AS letters")
    )
    node = "aggregate(slice(counts, 1, depth), xxhash64(length), (parent, count) -> xxhash64(parent, count)) AS node"
    paths = leaves.selectExpr(
        "*", f"explode(sequence(0, {config.groups - 1})) AS depth"
    )
    sizes = paths.groupBy(expr(node), "depth").agg(expr("sum(letters) AS letters"))
    return broadcast_if_small(
        sizes.filter(f"letters > {config.subtrie_letters}").drop("letters")
    )


def _route_to_subtries(words: DataFrame, config: VariantSearchConfig) -> DataFrame:
    """Route each word to its own subtrie's root `node` for indexing, and to all reachable ones as a query (`asks`)."""
    oversized = _find_oversized_nodes(words, config)
    roles = (
        "stack(3, false, 0, false, false, true, 0, true, true, true, 1, true, false)"
    )
    frontier = words.selectExpr("*", f"{roles} AS (asks, growth, surplus, deficit)")
    frontier = frontier.selectExpr(
        "*", "length(word) + growth AS length", "xxhash64(length) AS node"
    )
    for level in range(oversized.selectExpr("coalesce(max(depth) + 1, 0)").first()[0]):
        delta = f"CASE WHEN depth IS NULL THEN 0 WHEN surplus THEN 1 WHEN deficit THEN -sign(counts[{level}]) END"
        joined = frontier.join(oversized, "node", "left")
        frontier = joined.selectExpr(
            "*", f"explode(sequence(0, int(coalesce({delta}, 0)))) AS step"
        ).selectExpr(
            "* EXCEPT (node, depth, step, surplus, deficit)",
            f"nvl2(depth, xxhash64(node, counts[{level}] + step), node) AS node",
            "surplus AND step < 1 AS surplus",
            "deficit AND step > -1 AS deficit",
        )
    return frontier.select(*_SUBTRIE, "asks", "word", "n")


def _find_near_pairs(words: DataFrame, config: VariantSearchConfig) -> DataFrame:
    """Return each pair at edit distance 1 once. Oversized leaves are split into blocks, and queries into slices."""
    routed = _route_to_subtries(words, config)

    def num_splits_sql(condition: str, max_letters: int) -> str:
        return f"least(ceil(sum(IF({condition}, length, 0)) / {max_letters}), count_if({condition}))"

    split_counts = routed.groupBy(*_SUBTRIE).agg(
        expr(f"{num_splits_sql('NOT asks', config.subtrie_letters)} AS blocks"),
        expr(
            f"{num_splits_sql('asks', _SEARCHES_PER_WORD * config.subtrie_letters)} AS slices"
        ),
    )
    tiled = (
        routed.join(broadcast_if_small(split_counts.filter("blocks > 0")), _SUBTRIE)
        .selectExpr("*", "pmod(xxhash64(word), IF(asks, slices, blocks)) AS own")
        .selectExpr("*", "explode(sequence(0L, IF(asks, blocks, slices) - 1)) AS met")
        .selectExpr(
            *_SUBTRIE,
            "IF(asks, met, own) AS block",
            "IF(asks, own, met) AS slice",
            "asks",
            "word",
            "n",
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        length = tile["length"][0].as_py()
        queries = tile.filter(tile["asks"])
        indexed = tile.filter(pc.invert(tile["asks"]))
        trie = _Trie(_code_point_matrix(indexed, length), config.groups)
        matches = []
        for query_length in (length, length - 1):
            batch = queries.filter(
                pc.equal(pc.utf8_length(queries["word"]), query_length)
            )
            query_ids, match_ids = trie.near(_code_point_matrix(batch, query_length))
            columns = [
                *batch.select(["word", "n"]).take(query_ids).columns,
                *indexed.select(["word", "n"]).take(match_ids).columns,
            ]
            matches.append(pa.table(columns, ["word", "n", "other", "other_n"]))
        return pa.concat_tables(matches)

    schema = "word STRING, n BIGINT, other STRING, other_n BIGINT"
    return spread(tiled, _TILE).groupBy(*_TILE).applyInArrow(search_tile, schema)


def _code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        Texts.of(words).data.tobytes().decode().encode("utf-32-le"), np.uint32
    )


def _code_point_matrix(table: pa.Table, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix with one row of code points per word."""
    return (
        _code_points(table["word"]).reshape(len(table), length)
        if len(table)
        else np.empty((0, length), np.uint32)
    )


def _letter_count_vectors(
    code_points: np.ndarray, lengths: np.ndarray, groups: int
) -> np.ndarray:
    bins = np.repeat(np.arange(len(lengths)) * groups, lengths) + code_points % groups
    return (
        np.bincount(bins, minlength=len(lengths) * groups)
        .astype(np.int32)
        .reshape(-1, groups)
    )


class _Trie:
    """A letter-count trie over equal-length words.

    `children[level][node, count]` is the child node or -1, and `leaves` maps each word to its leaf.
    """

    def __init__(self, letters: np.ndarray, groups: int) -> None:
        self.letters, self.children = letters, []
        self.vectors = _letter_count_vectors(
            letters.ravel(), np.full(*letters.shape), groups
        )
        self.leaves = np.zeros(len(letters), np.int32)
        num_nodes = 1
        for counts in self.vectors.T:
            # The last column is an empty sentinel for out-of-range counts, including -1.
            occupied = np.zeros((num_nodes, counts.max(initial=0) + 2), bool)
            occupied[self.leaves, counts] = True
            self.children.append(
                np.where(
                    occupied,
                    occupied.cumsum(dtype=np.int32).reshape(occupied.shape) - 1,
                    -1,
                )
            )
            self.leaves = self.children[-1][self.leaves, counts]
            num_nodes = occupied.sum()

    def reach(
        self, vectors: np.ndarray, deficit: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """For each path within the edit budget, yield matching vector ids, their leaves and an exact-match flag."""
        stack = [
            (
                0,
                np.arange(len(vectors)),
                np.zeros(len(vectors), np.int32),
                True,
                deficit,
            )
        ]
        while stack:
            level, vector_ids, nodes, surplus, deficit = stack.pop()
            if level == len(self.children):
                yield vector_ids, nodes, surplus
                continue
            table = self.children[level]
            for step in (0, 1) if surplus else (0, -1) if deficit else (0,):
                children = table[
                    nodes,
                    np.minimum(vectors[vector_ids, level] + step, table.shape[1] - 1),
                ]
                if len(active := np.flatnonzero(children >= 0)):
                    stack.append(
                        (
                            level + 1,
                            vector_ids[active],
                            children[active],
                            surplus and step < 1,
                            deficit and step > -1,
                        )
                    )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and trie row indices of all pairs at edit distance 1.

        `queries` must be the same length as the indexed words or one letter shorter. One edit leaves half of a
        word unchanged, so each leaf is indexed by both halves and a query is compared only with words that
        share one. This avoids an all-pairs comparison within large sets of anagrams.
        """
        query_trie = _Trie(queries, len(self.children))
        by_vector = np.argsort(query_trie.leaves, kind="stable")
        starts, sizes = runs(changes(query_trie.leaves[by_vector]))
        full_span = slice(0, queries.shape[1])
        extra = self.letters.shape[1] - queries.shape[1]
        indexes = _WordHashIndex.by_halves(
            self.letters, np.arange(len(self.letters)), self.leaves, full_span, extra
        )
        probes = [(_hash_letters(queries[:, index.shared]), index) for index in indexes]
        pairs = [np.empty(0, np.int64)]
        for vector_ids, leaves, is_same_leaf in self.reach(
            query_trie.vectors[by_vector[starts]], deficit=not extra
        ):
            query_ids = by_vector[concat_ranges(starts[vector_ids], sizes[vector_ids])]
            leaves = np.repeat(leaves, sizes[vector_ids])
            for hashes, index in probes:
                for left_ids, right_ids in index.look_up(
                    queries, query_ids, hashes[query_ids], leaves
                ):
                    is_match = _one_edit_apart(
                        queries[left_ids], self.letters[right_ids], is_same_leaf
                    )
                    pairs.append(left_ids[is_match] << 32 | right_ids[is_match])
        return np.divmod(distinct(np.concatenate(pairs)), 2**32)


def _hash_letters(letters: np.ndarray) -> np.ndarray:
    return (
        mix(letters @ mix(np.arange(1, letters.shape[1] + 1, dtype=np.uint64))) >> 32
    ).astype(np.int64)


class _WordHashIndex:
    """An index that buckets words by group and a 32-bit hash of the letters a query must match exactly.

    `shared` and `rest` are slices of the query word, which is `extra` letters shorter. The edit falls within `rest`.
    """

    def __init__(
        self,
        letters: np.ndarray,
        rows: np.ndarray,
        keys: np.ndarray,
        shared: slice,
        rest: slice,
        extra: int,
    ) -> None:
        self.letters = letters
        self.shared = shared
        self.rest = rest
        self.extra = extra
        order = np.argsort(keys)
        self.firsts, self.sizes = runs(changes(keys[order]))
        self.rows, self.keys = rows[order], keys[order[self.firsts]]

    @classmethod
    def by_halves(
        cls,
        letters: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
        edit_span: slice,
        extra: int,
    ) -> Iterator[_WordHashIndex]:
        """Yield two indexes over `rows`: one for an edit in the second half of `edit_span`, and one for the first."""
        middle = (edit_span.start + edit_span.stop) // 2
        head = slice(edit_span.start, middle)
        tail = slice(middle, edit_span.stop)
        for shared, rest, shift in ((head, tail, 0), (tail, head, extra)):
            hashes = _hash_letters(
                letters[rows, shared.start + shift : shared.stop + shift]
            )
            yield cls(
                letters,
                rows,
                groups.astype(np.int64) << 32 | hashes,
                shared,
                rest,
                extra,
            )

    def look_up(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        hashes: np.ndarray,
        groups: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs in bounded batches, pairing each of `query_ids` with the rows in its bucket.

        Oversized buckets are recursively re-indexed by the halves of `rest`, until at most one letter can differ.
        """
        keys = groups.astype(np.int64) << 32 | hashes
        buckets = np.searchsorted(self.keys[:-1], keys)
        is_found = self.keys[buckets] == keys
        query_ids = query_ids[is_found]
        buckets = buckets[is_found]
        is_oversized = self.sizes[buckets] > _TALL_STACK
        if self.rest.stop - self.rest.start > 1 and is_oversized.any():
            oversized = distinct(buckets[is_oversized])
            recurse_ids = query_ids[is_oversized]
            rows = self.rows[
                concat_ranges(self.firsts[oversized], self.sizes[oversized])
            ]
            for index in self.by_halves(
                self.letters,
                rows,
                np.repeat(oversized, self.sizes[oversized]),
                self.rest,
                self.extra,
            ):
                yield from index.look_up(
                    queries,
                    recurse_ids,
                    _hash_letters(queries[recurse_ids, index.shared]),
                    buckets[is_oversized],
                )
            query_ids = query_ids[~is_oversized]
            buckets = buckets[~is_oversized]
        starts = self.firsts[buckets]
        sizes = self.sizes[buckets]
        for batch in batch_slices(sizes, _LETTERS_AT_ONCE // self.letters.shape[1] + 1):
            yield np.repeat(query_ids[batch], sizes[batch]), self.rows[
                concat_ranges(starts[batch], sizes[batch])
            ]


def _one_edit_apart(
    ones: np.ndarray, others: np.ndarray, share_a_leaf: bool
) -> np.ndarray:
    """Return a mask of the word pairs at edit distance 1.

    Pairs within one leaf are found in both directions, so only the one with the smaller word first is kept.
    """
    if ones.shape != others.shape:
        return (
            np.logical_and.accumulate(ones == others[:, :-1], axis=1)
            | (ones == others[:, 1:])
        ).all(axis=1)
    is_match = np.count_nonzero(ones != others, axis=1) == 1
    return is_match & (ones < others).any(axis=1) if share_a_leaf else is_match
