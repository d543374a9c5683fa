"""Detect documents that contain benchmark items, using SimHash over item-sized windows.

Items are bucketed into a few window sizes, and every window of an item is fingerprinted. Documents are
fingerprinted at the same sizes with a stride of four words, so each copy of an item aligns with one of
its windows. A fingerprint has `radius + 2` blocks. Two fingerprints within the Hamming radius match on
at least two blocks, so one equi-join on all pairs of blocks finds every such pair (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Each candidate is then verified exactly
against the whole document using weighted shingles. Everything runs in Spark SQL.

Window matching finds every verbatim copy and most edited ones, but can miss some: an inserted word shifts
every window that spans it while breaking only four of the five-word shingles. As a fallback (`backstop`),
each item's rarest shingles are looked up at every word position. Every leak contains at least one of them.

Two kinds of items use only that lookup: those too short to align with a window, and those with boilerplate
shared by many items, whose windows would match all of those items to every document that contains it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get, lit

from candlemill.functions.sql import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    evaluate_once,
    over,
)
from candlemill.llm.documents import extract_matches, filter_by_ids, select_texts
from candlemill.operators.joins import join_totals
from candlemill.session import staged

WORD = r"[\p{L}\p{M}\p{N}]+"
STRIDE = 4
# Measured in word bigrams, which are the SimHash features. Odd sizes avoid ties in the per-bit majority vote.
WINDOW_SIZES = (3, 7, 13, 23, 39, 63)

_WORDS = extract_matches("lower(text)", WORD)
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
_WINDOW = ["size", "fingerprint"]
_WORDS_TO_LINE_UP = WINDOW_SIZES[0] + STRIDE

# Takes a DataFrame with `words`, the columns to keep and the sizes; returns rows of `position`, `size` and `fingerprint`.
Fingerprinter = Callable[[DataFrame, Sequence[str], Sequence[int]], DataFrame]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. A document leaks an item if it contains at least `threshold` of the item's shingle weight.

    Shingles are weighted by inverse item frequency, so boilerplate question wording counts for little.

    About `index_rows` key-fingerprint pairs are broadcast at a time; a larger benchmark is searched shard
    by shard. A shingle counts as boilerplate if more than `crowd_items` items share it. Disabling
    `backstop` makes the search faster but misses a few edited copies.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 4
    index_rows: int = 4_000_000
    crowd_items: int = 8
    backstop: bool = True

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 < self.shingle_words <= WINDOW_SIZES[-1]
        ):
            raise ValueError(
                f"threshold must lie in (0, 1], and shingle_words in [2, {WINDOW_SIZES[-1]}]: {self}"
            )

    @property
    def masks(self) -> list[int]:
        """The bitmask for each pair of blocks, as a signed 64-bit integer."""
        num_blocks = self.radius + 2
        blocks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        return [
            ((left | right) + 2**63) % 2**64 - 2**63
            for left, right in combinations(blocks, 2)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair where the document contains the item, with `similarity` and `first_word`.

    `by_windows` indicates whether window matching found the leak. Words are lowercased runs of letters and
    digits, so whitespace and punctuation are ignored. A copy that reaches the threshold is always found,
    regardless of text length or the number of inserted words. An item shorter than a shingle must appear
    in full, and an item with no words never matches. Items with identical words are deduplicated to the
    smallest ID. `first_word` is the start position with the most votes, with ties going to the earliest.
    """
    items = staged(_prepare_benchmark_items(benchmark), "benchmark-items")
    shingles = staged(_weighted_shingles(items, config), "benchmark-shingles")
    lookup_only_items = _find_short_or_formulaic_items(items, shingles, config)
    windows = staged(
        _item_windows(items.join(lookup_only_items, "item", "left_anti"), config),
        "benchmark-windows",
    )
    lookup_shingles = (
        shingles
        if config.backstop
        else shingles.join(lookup_only_items, "item", "left_semi")
    )
    rarest_shingles = staged(
        _select_rarest_shingles(lookup_shingles, config), "benchmark-rare"
    )

    texts = select_texts(docs)
    window_hits = _find_near_matches(
        texts, partial(_fingerprint_windows, stride=STRIDE), windows, config
    ).withColumn("by_windows", lit(True))
    shingle_hits = _find_near_matches(
        texts, _hash_shingles, rarest_shingles, replace(config, radius=0)
    ).withColumn("by_windows", lit(False))
    candidates = staged(
        _select_candidates(window_hits.unionByName(shingle_hits)), "leak-candidates"
    )
    leaks = _verify_candidates(candidates, texts, shingles, config).join(items, "item")
    return staged(
        leaks.select("doc_id", "item_id", "similarity", "first_word", "by_windows"),
        "leaks",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_items` matched and their highest `similarity` for each row of `docs`.

    `n_by_windows` counts the items found by window matching. Null or empty text is never flagged, and an empty
    benchmark flags nothing. Duplicate rows get the same result, rows with a null ID are dropped,
    other columns are ignored, and empty input gives an empty result.
    """
    agg_exprs = exprs(
        "count(*) AS n_items",
        "max(similarity) AS similarity",
        "count_if(by_windows) AS n_by_windows",
    )
    return (
        select_texts(docs)
        .join(
            find_leaks(docs, benchmark, config).groupBy("doc_id").agg(*agg_exprs),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(similarity, 0D) AS similarity",
            "coalesce(n_by_windows, 0) AS n_by_windows",
        )
    )


def _tokenize(texts: DataFrame, key: str) -> DataFrame:
    return texts.selectExpr(key, f"{evaluate_once(_WORDS)} AS words")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate benchmark items, returning `words`, their hash as `item`, and the smallest `item_id`."""
    grouped = _tokenize(benchmark, "item_id").filter("size(words) > 0").groupBy("words")
    return grouped.agg(*exprs("min(item_id) AS item_id", "xxhash64(words) AS item"))


def _collect_sizes(index: DataFrame) -> list[int]:
    return index.selectExpr("sort_array(collect_set(size))").first()[0]


def _hash_shingles(
    worded: DataFrame, keep: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Hash every shingle of `size` consecutive `words`, returning its `position` and `fingerprint`."""

    def build_hash_case(size: int) -> str:
        return f"WHEN {size} THEN xxhash64({', '.join(f'get(words, position + {offset})' for offset in range(size))})"

    return (
        worded.selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")
        .filter("position + size <= size(words)")
        .selectExpr(
            *keep,
            "position",
            "size",
            f"CASE size {' '.join(map(build_hash_case, sizes))} ELSE 0 END AS fingerprint",
        )
    )


def _get_first_offsets(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("item", *_WINDOW).agg(expr("min(position) AS offset"))


def _weighted_shingles(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each item's distinct shingles with their `offset`, item frequency (`sharers`) and IDF `weight`."""
    sized_items = items.selectExpr(
        "*", f"least(size(words), {config.shingle_words}) AS own"
    )
    all_shingles = _hash_shingles(
        sized_items, ["item", "own"], range(1, config.shingle_words + 1)
    )
    shingles = _get_first_offsets(all_shingles.filter("size = own"))
    # Use decimals so that sums do not depend on aggregation order.
    weight = f"CAST(ln(1 + {items.count()} / count(*)) AS DECIMAL(14,12)) AS weight"
    return join_totals(
        shingles,
        shingles.groupBy(*_WINDOW).agg(*exprs("count(*) AS sharers", weight)),
        _WINDOW,
    )


def _find_short_or_formulaic_items(
    items: DataFrame, shingles: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    short_items = items.filter(f"size(words) < {_WORDS_TO_LINE_UP}").select("item")
    return (
        shingles.filter(f"sharers > {config.crowd_items}")
        .select("item")
        .union(short_items)
        .distinct()
    )


def _select_rarest_shingles(shingles: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Select enough of each item's rarest shingles that the rest cannot reach the threshold (prefix filtering)."""
    preceding_weight, total_weight = (
        f"sum(weight) {over(['item'], 'weight DESC, fingerprint', frame)}"
        for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    ranked = shingles.selectExpr(
        "*",
        f"round(1 - double(coalesce({preceding_weight}, 0)) / {total_weight}, 9) AS reachable",
    )
    return ranked.filter(f"reachable >= {config.threshold}").select(
        "item", *_WINDOW, "offset"
    )


def _simhash(features: str, size: int) -> str:
    """Build SQL for the bitwise majority of the first `size` features. Each sum counts eight bits at once, one per byte."""
    low_bit_mask = f"{_LOW_BIT_OF_EACH_BYTE}L"
    majority_bias = f"{(64 - (size + 1) // 2) * _LOW_BIT_OF_EACH_BYTE}L"

    def build_majority_expr(bit: int) -> str:
        counts = " + ".join(
            f"(shiftright(get({features}, {index}), {bit}) & {low_bit_mask})"
            for index in range(size)
        )
        return f"shiftleft(shiftright({counts} + {majority_bias}, 6) & {low_bit_mask}, {bit})"

    return " | ".join(map(build_majority_expr, range(8)))


def _fingerprint_windows(
    worded: DataFrame, keep: Sequence[str], sizes: Sequence[int], stride: int
) -> DataFrame:
    """Compute a SimHash `fingerprint` at every `stride`th `position` of `words`, for each window `size` that fits."""
    bigram_hashes = (
        "transform(sequence(1, size(words) - 1), i -> xxhash64(words[i - 1], words[i]))"
    )
    windows = (
        worded.filter(f"size(words) > {sizes[0]}")
        .selectExpr(*keep, f"{bigram_hashes} AS pairs")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, size(pairs) - {sizes[0]}, {stride})) AS position",
        )
        .selectExpr(
            *keep, "position", f"slice(pairs, position + 1, {sizes[-1]}) AS features"
        )
    )
    # The lambda also keeps this large projection out of whole-stage codegen, where it would be too big to compile.
    hashed = windows.selectExpr(
        *keep,
        "position",
        f"filter(array({', '.join(map(str, sizes))}), size -> size <= size(features)) AS fitting",
        f"array({', '.join(_simhash('features', size) for size in sizes)}) AS fingerprints",
    )
    exploded = hashed.selectExpr("*", "posexplode_outer(fitting) AS (place, size)")
    return exploded.selectExpr(
        *keep, "position", "size", "coalesce(fingerprints[place], 0) AS fingerprint"
    )


def _item_windows(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Fingerprint each item at two window sizes: one to match a full copy and one to match the span between two edits.

    Inserting a word is the common edit that costs the least similarity, so the edit limit is derived from it and the threshold.
    """
    shingles_per_edit = config.shingle_words - 1
    max_edits = f"floor({1 - config.threshold:.9f} * (size(words) - {shingles_per_edit}) / {shingles_per_edit})"
    intact_length = f"least(ceil(size(words) / greatest({max_edits} + 1, 1)), ceil({config.threshold} * size(words)))"

    def build_size_expr(word_count: str) -> str:
        size_exprs = (
            f"IF({size + STRIDE} <= {word_count}, {size}, {WINDOW_SIZES[0]})"
            for size in WINDOW_SIZES
        )
        return f"greatest({', '.join(size_exprs)})"

    sized_items = items.selectExpr(
        "item",
        "words",
        f"{build_size_expr('size(words)')} AS whole",
        f"{build_size_expr(intact_length)} AS part",
    )
    return _get_first_offsets(
        _fingerprint_windows(
            sized_items, ["item", "whole", "part"], WINDOW_SIZES, 1
        ).filter("size IN (whole, part)")
    )


def _block_keys(fingerprints: DataFrame, config: LeakSearchConfig) -> DataFrame:
    masks = ", ".join(f"{mask}L" for mask in config.masks)
    size_salted = fingerprints.selectExpr("*", "fingerprint ^ xxhash64(size) AS sized")
    return size_salted.selectExpr("*", f"explode(array({masks})) AS mask").selectExpr(
        "*", "xxhash64(sized | ~mask) AS key"
    )


def _apply_bitmap_filter(
    probes: DataFrame, entries: DataFrame, num_keys: int
) -> DataFrame:
    """Keep the `probes` whose key has its bit set in a bitmap of `entries`, sized for about `num_keys` keys.

    Nearly all probes miss. The bitmap uses a few bytes per key, so unlike the join's hash table it fits in the CPU cache.
    """
    num_words = 2 ** (num_keys // 8).bit_length()
    word_index = expr(f"int(shiftright(key, 6) & {num_words - 1})")
    bit_mask = expr("shiftleft(1L, int(key & 63))")
    zero_words = entries.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitmap_words = (
        zero_words.union(entries.select(word_index, bit_mask))
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
    )
    bitmap = bitmap_words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return probes.filter(~get(bitmap, word_index).bitwiseAND(bit_mask).eqNullSafe(0))


def _find_near_matches(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    index: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    """Match each `doc_id` and `position` to `index` rows within the Hamming radius. `votes` counts shared block keys.

    Only distinct fingerprints are broadcast, which keeps the shards balanced. Shards are processed sequentially.
    """
    windows = index.select(*_WINDOW).distinct()
    num_keys = windows.count() * len(config.masks)
    num_shards = -(-num_keys // config.index_rows)
    if not num_shards:
        return index.limit(0).selectExpr(
            "*", "0L AS doc_id", "0 AS position", "0L AS votes"
        )
    probes = _block_keys(
        fingerprinter(_tokenize(texts, "doc_id"), ["doc_id"], _collect_sizes(index)),
        config,
    )

    def search_shard(shard: int) -> DataFrame:
        entries = _block_keys(
            windows.filter(f"pmod(xxhash64(fingerprint), {num_shards}) = {shard}"),
            config,
        )
        filtered_probes = _apply_bitmap_filter(probes, entries, num_keys // num_shards)
        joined = filtered_probes.join(
            broadcast(entries.selectExpr("key", "fingerprint AS indexed")), "key"
        )
        near_matches = joined.filter(
            f"bit_count(fingerprint ^ indexed) <= {config.radius}"
        )
        grouped = near_matches.groupBy(
            "doc_id", "position", "size", expr("indexed AS fingerprint")
        )
        return staged(grouped.agg(expr("count(*) AS votes")), "leak-hits")

    return join_totals(
        reduce(DataFrame.union, map(search_shard, range(num_shards))), index, _WINDOW
    )


def _select_candidates(hits: DataFrame) -> DataFrame:
    """Return each (`doc_id`, `item`) pair that has a hit, with the top-voted start position as `first_word`."""
    by_windows = "bool_or(by_windows) AS by_windows"
    return (
        hits.groupBy("doc_id", "item", expr("position - offset AS start"))
        .agg(*exprs("sum(votes) AS votes", by_windows))
        .groupBy("doc_id", "item")
        .agg(
            *exprs(
                "greatest(max_by(start, struct(votes, -start)), 0) AS first_word",
                by_windows,
            )
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingles: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    """Keep candidates whose `similarity` reaches the threshold. Each text is read once, however many items it may contain."""
    candidate_docs = _tokenize(filter_by_ids(texts, candidates), "doc_id")
    doc_shingles = (
        _hash_shingles(
            candidate_docs,
            ["doc_id"],
            _collect_sizes(shingles) or [config.shingle_words],
        )
        .drop("position")
        .distinct()
    )
    item_shingles = candidates.join(shingles, "item")
    joined = item_shingles.join(
        doc_shingles.withColumn("is_held", lit(True)).hint("merge"),
        ["doc_id", *_WINDOW],
        "left",
    )
    similarity = expr(
        "round(double(sum(IF(is_held, weight, 0))) / sum(weight), 9) AS similarity"
    )
    return (
        joined.groupBy(*candidates.columns)
        .agg(similarity)
        .filter(f"similarity >= {config.threshold}")
    )
