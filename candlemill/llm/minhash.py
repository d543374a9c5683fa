"""Cluster near-duplicate documents by joining on the coordinates of their MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed under every (coordinate, value) of its signature. A pair with `t`
   collisions must share a posting list outside either document's `t - 1` longest lists, so those are
   skipped and only the prefix of short lists is merged (Li, Lu and Lu, "Efficient Merging and Filtering
   Algorithms for Approximate String Searches", 2008). Boilerplate produces long lists, so it generates
   no candidate pairs.
3. Collisions are counted on all coordinates, including the skipped ones, and pairs that reach `t`
   are verified against their full shingle sets.

Posting lists are never expanded into pairs. Members are first compared with the list's leader, its most
central document, which links a group of near-duplicates in linear time. Then only the members outside the
largest component are compared with the rest. Both steps run in tiles of bounded size and emit only links
that connect two components.

Pages that share a template but fall below the threshold would all be compared pairwise in the second step.
When a group's probes span many tiles, an exact bound on the rarest shingles therefore prunes the pairs that
cannot match, and the remaining candidates are regrouped under new leaders.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlemill.functions.sql import exprs, over
from candlemill.llm.arrays import Texts, byte_lookup_table, distinct, mix, start_offsets
from candlemill.llm.documents import (
    WHITE_SPACE,
    join_by_id,
    filter_by_ids,
    select_texts,
)
from candlemill.operators.components import connected_components
from candlemill.operators.joins import join_totals
from candlemill.session import spread, staged

_SEPARATORS = byte_lookup_table(WHITE_SPACE.encode())
_BATCH_BYTES = 2**19
_SHINGLE_BATCH_SIZE = 2048
_TILE_KEY = ("leader", "probe_block", "member_block")
# Each tile of probes requires a copy of every member's text. Pruning shuffles each shingle twice,
# which costs as much as several such copies.
_CROWD_TILES = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose word shingles have a Jaccard similarity of at least `threshold`.

    `miss_rate` bounds the false negative probability for a pair exactly at the threshold; more similar
    pairs are missed far less often. `tile_shingles` bounds task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0
    tile_shingles: int = 60_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_collisions < 1:
            raise ValueError(
                f"the threshold must lie in (0, 1], and a low one needs more coordinates: {self}"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision cutoff that satisfies `miss_rate`, given that collision counts are binomial."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=(2, self.coordinates, 1), dtype=np.uint32
            )
            | 1
        )

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        chunks = (
            chunk.words(_SEPARATORS).shingles(self.shingle_words)
            for _, chunk in texts.split(_BATCH_BYTES)
        )
        return [distinct(shingles) for chunk in chunks for shingles in chunk]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, hashing each coordinate with the minimum shingle under its permutation."""
        if not len(shingles):
            return np.empty(0, np.int64)
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            chunks = np.array_split(shingles, len(shingles) // _SHINGLE_BATCH_SIZE + 1)
            shingles = chunks.pop()
            for chunk in chunks:
                shingles = self._firsts(np.concatenate([shingles, chunk]))
        return mix(
            self._firsts(shingles) + np.arange(self.coordinates, dtype=np.uint64)
        ).view(np.int64)

    def _firsts(self, shingles: np.ndarray) -> np.ndarray:
        masks, multipliers = self._permutations
        return shingles[
            ((shingles.astype(np.uint32) ^ masks) * multipliers).argmin(axis=1)
        ]


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (the smallest connected id) and `kept`.

    Text is split on whitespace and A-Z is lowercased. A text with too few words for a shingle is treated as
    a single shingle. Null or blank texts have no shingles and are never linked. Texts are never truncated.
    Duplicate rows count as one document, rows without an id are dropped, and empty input produces an
    empty result.
    """
    texts = select_texts(docs)
    sketches = staged(_compute_signatures(texts, config), "minhash-sketches")
    exact_groups = staged(_group_identical_sets(sketches), "minhash-classes")
    representatives = filter_by_ids(sketches, exact_groups.filter("doc_id = node"))
    members = staged(
        _build_candidate_groups(representatives, config), "minhash-followers"
    )
    candidates = staged(filter_by_ids(texts, members), "minhash-candidates")

    roots = connected_components(
        _find_links(_mark_leaders_as_probes(members), candidates, config),
        "node",
        "root",
    )
    unresolved = _filter_unresolved_groups(members, roots)
    probe_weights = (
        unresolved.filter("probes").groupBy("leader").agg(expr("sum(weight) AS weight"))
    )
    large_groups = probe_weights.filter(
        f"weight > {_CROWD_TILES * config.tile_shingles}"
    ).select("leader")
    if not large_groups.isEmpty():
        regrouped = _prune_candidates(
            join_totals(unresolved, large_groups, ["leader"]), candidates, config
        )
        roots = _merge_components(
            roots, _find_links(_mark_leaders_as_probes(regrouped), candidates, config)
        )
        other_members = join_totals(
            unresolved, large_groups, ["leader"], "left_anti"
        ).select(*regrouped.columns)
        unresolved = _filter_unresolved_groups(other_members.union(regrouped), roots)
    roots = _merge_components(roots, _find_links(unresolved, candidates, config))

    component = "coalesce(root, node)"
    return exact_groups.join(roots, "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        f"{component} AS component_id",
        f"doc_id = {component} AS kept",
    )


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    return (
        roots
        if links.isEmpty()
        else connected_components(roots.unionByName(links), "node", "root")
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in Texts.of(batch["text"]).split(_BATCH_BYTES):
                sets = config.shingle_sets(chunk)
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                        for shingles in sets
                    ],
                    "signature": pa.array(
                        map(config.signature, sets), pa.list_(pa.int64())
                    ),
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_sketches,
        "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>",
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to `node`, the smallest id with the same shingle set. Empty sets are never grouped."""
    min_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return (
        join_totals(sketches, min_ids, ["digest"], "left")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "max(n_shingles) AS n_shingles", "min(coalesce(first, doc_id)) AS node"
            )
        )
    )


def _build_candidate_groups(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Pair each `leader` with the members of all prefix posting lists it leads, including itself.

    Any two documents with enough collisions share a leader. The leader is the member with the most
    collisions overall, which in a group of edited copies is the one closest to the original.
    """
    postings = sketches.selectExpr("doc_id", "explode(signature) AS posting")
    list_lengths = (
        postings.groupBy("posting").agg(expr("count(*) AS length")).filter("length > 1")
    )
    colliding = (
        join_totals(postings, list_lengths, ["posting"])
        .groupBy("doc_id")
        .agg(
            *exprs(
                "sort_array(collect_set(struct(length, posting))) AS lists",
                "sum(length) AS collisions",
            )
        )
    )
    prefix = f"slice(lists.posting, 1, greatest(size(lists) - {config.min_collisions - 1}, 0))"
    prefixes = staged(
        colliding.selectExpr("doc_id", "collisions", f"explode({prefix}) AS posting"),
        "minhash-prefixes",
    )
    leaders = prefixes.groupBy("posting").agg(
        *exprs(
            "max(struct(collisions, doc_id)).doc_id AS leader", "count(*) AS members"
        )
    )
    members = (
        join_totals(prefixes, leaders.filter("members > 1"), ["posting"])
        .select("leader", "doc_id")
        .distinct()
    )
    return join_by_id(
        members,
        sketches.selectExpr("doc_id", f"n_shingles + {config.coordinates} AS weight"),
    )


def _filter_unresolved_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each group's non-leaders if they span multiple components, marking those outside the largest as probes."""
    with_roots = groups.filter("doc_id != leader").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = with_roots.selectExpr(
        "leader", "doc_id", "weight", "coalesce(root, doc_id) AS component"
    )
    largest = (
        members.groupBy("leader", "component")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("leader")
        .agg(
            *exprs(
                "max(struct(weight, component)).component AS largest",
                "count(*) AS components",
            )
        )
    )
    unresolved = join_totals(members, largest.filter("components > 1"), ["leader"])
    return staged(
        unresolved.selectExpr(*members.columns, "component != largest AS probes"),
        "minhash-unsettled",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the members that could still link to another component and regroup them under new leaders.

    For two sets that meet the threshold `t`, the symmetric difference is at most `(1 - t) / (1 + t)` of their
    combined size. A member's *slack* at a shingle is its share of that budget minus its number of rarer shingles.
    The slacks of two linked members sum to at least 0 at their rarest common shingle, so both are assigned to
    the member with the most slack at that shingle.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in Texts.of(batch["text"]).split(_BATCH_BYTES):
                sets = [
                    shingles.view(np.int64) for shingles in config.shingle_sets(chunk)
                ]
                keys = batch[rows].select(["doc_id", "component"])
                yield keys.append_column(
                    "shingles", pa.array(sets, pa.list_(pa.int64()))
                )

    member_texts = join_by_id(
        texts, members.select("doc_id", "component").distinct()
    ).dropDuplicates(["doc_id"])
    sets = member_texts.mapInArrow(
        compute_shingles, "doc_id BIGINT, component BIGINT, shingles ARRAY<BIGINT>"
    )
    postings = sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    stats = postings.groupBy("shingle").agg(
        *exprs("count(*) AS holders", "min(component) < max(component) AS is_shared")
    )
    num, denom = config.ratio.as_integer_ratio()
    rarest = (
        join_totals(postings, stats.filter("is_shared"), ["shingle"])
        .selectExpr(
            "*",
            f"size - row_number() {over(['doc_id'], 'holders DESC, shingle')} AS rarer",
        )
        .filter(f"{denom} * rarer <= {denom - num} * size")
        .selectExpr(
            "doc_id",
            "size",
            "shingle",
            f"{denom - num} * size - {denom + num} * rarer AS slack",
        )
    )
    rarest = staged(rarest, "minhash-rarest")
    max_slack = rarest.groupBy("shingle").agg(
        expr("max(struct(slack, doc_id)) AS best")
    )
    candidates = join_totals(rarest, max_slack, ["shingle"]).filter(
        "slack + best.slack >= 0"
    )
    weight = f"size + {config.coordinates} AS weight"
    return staged(
        candidates.selectExpr("best.doc_id AS leader", "doc_id", weight).distinct(),
        "minhash-hopeful",
    )


def _mark_leaders_as_probes(members: DataFrame) -> DataFrame:
    return members.selectExpr("*", "doc_id AS component", "doc_id = leader AS probes")


def _find_links(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each group's probes with all its members and return the links (`node`, `root`) between components."""
    blocks = members.groupBy("leader").agg(
        expr(
            f"ceil(sum(weight) FILTER (WHERE probes) / {config.tile_shingles}) AS probe_blocks"
        ),
        expr(f"ceil(sum(weight) / {config.tile_shingles}) AS member_blocks"),
        *exprs("count_if(probes) AS n_probes", "count(*) AS n_members"),
    )
    # Cap the block counts, since even a text larger than a block is assigned to only one.
    blocks = blocks.selectExpr(
        "leader",
        "least(probe_blocks, n_probes) AS probe_blocks",
        "least(member_blocks, n_members) AS member_blocks",
    )
    doc_row = "pmod(xxhash64(doc_id), probe_blocks)"
    doc_column = "pmod(xxhash64(doc_id), member_blocks)"

    def tiles_expr(count: str, row: str, column: str) -> str:
        return f"transform(sequence(0L, {count} - 1), block -> struct({row} AS probe_block, {column} AS member_block))"

    member_tiles = tiles_expr("probe_blocks", "block", doc_column)
    probe_tiles = tiles_expr("member_blocks", doc_row, "block")
    tiled = (
        join_totals(members, blocks, ["leader"])
        .join(texts, "doc_id")
        .selectExpr(
            "*",
            f"inline(IF(probes, array_union({member_tiles}, {probe_tiles}), {member_tiles}))",
        )
        .selectExpr(
            *_TILE_KEY,
            "component",
            "text",
            f"probes AND probe_block = {doc_row} AS probes",
        )
    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, config)

    links = (
        spread(tiled, _TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_candidates, "node BIGINT, root BIGINT")
    )
    return staged(links, "minhash-links")


def _find_links_in_tile(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    sets = config.shingle_sets(Texts.of(tile["text"]))
    signatures = np.stack(
        [config.signature(shingles) for shingles in sets if len(shingles)]
    )
    sizes = np.array([len(shingles) for shingles in sets])
    tile = tile.filter(sizes > 0)
    sizes = sizes[sizes > 0]
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts, ratio = start_offsets(sizes), config.ratio

    initial_component = tile["component"].to_numpy()
    component = initial_component.copy()
    is_pending = np.ones(len(sizes), bool)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_pending[probe] = False
        others = np.flatnonzero(is_pending & (component != component[probe]))
        others = others[
            (signatures[others] == signatures[probe]).sum(axis=1)
            >= config.min_collisions
        ]
        if len(others):
            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = 1
            overlap = np.add.reduceat(in_probe[shingle_ids], starts, dtype=np.int64)[
                others
            ]
            linked = others[
                ratio.denominator * overlap
                >= ratio.numerator * (sizes[others] + sizes[probe] - overlap)
            ]
            to_merge = component[np.append(linked, probe)]
            component[np.isin(component, to_merge)] = to_merge.min()

    nodes, rows = np.unique(initial_component, return_index=True)
    changed = nodes != component[rows]
    return pa.table({"node": nodes[changed], "root": component[rows][changed]})
