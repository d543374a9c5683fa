"""Mix sources to target weights so that every training shard has the same source distribution.

Each source's documents are concatenated in a seeded order, once per pass, and split into blocks with
equal token counts. Blocks are apportioned among sources by the Sainte-Laguë (highest quotient) method,
with sources as parties and blocks as seats. Filling the shards in order gives each source an integer
quota per shard, drawn from that source's next blocks. Blocks are represented as ranges rather than
materialized as rows, and planning a mix does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from candlemill.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    literal,
    over,
)
from candlemill.llm.documents import TOKEN, join_by_id, select_texts
from candlemill.session import get_shuffle_partitions, staged

MIN_BLOCKS_PER_SOURCE = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus token count, with at most `max_passes` passes per source.

    The block size is `block_tokens`, reduced if the smallest target would get too few blocks to approximate it well.
    """

    volume: float = 1.5
    max_passes: int = 2
    shards: int = 16
    block_tokens: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_passes, self.shards, self.block_tokens) < 1:
            raise ValueError(
                f"volume must not be negative, and the counts must be at least 1: {self}"
            )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size`, the number of whitespace-delimited tokens.

    Null texts have size 0, and texts are never truncated. Duplicate rows count as one document, and
    rows without an id are dropped.
    """
    sizes = select_texts(docs, col("source")).selectExpr(
        "doc_id",
        "source",
        f"CAST(regexp_count(text, {literal(TOKEN)}) AS BIGINT) AS size",
    )
    return staged(sizes.distinct(), "document-sizes")


def repeating_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    index = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    weights = ", ".join(f"{float(weight)}D" for weight in pattern)
    sources = sizes.select("source").distinct()
    return sources.selectExpr(
        "source", f"array({weights})[({index}) % {len(pattern)}] AS weight"
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `sizes` with its source's `source_size` and `target`, its tokens `taken` and its `pieces`.

    A piece (`shard`, `pass`, `start`, `length`) is a range of the document's tokens assigned to a shard.
    Null is treated as a regular source. Sources with no positive weight or no tokens contribute nothing.
    Ties between quotients go to the source that sorts first. Empty input produces an empty plan.
    """
    targets = staged(compute_source_targets(sizes, weights, config), "mix-targets")
    min_target = (
        targets.filter("target > 0").selectExpr("coalesce(min(target), 0)").first()[0]
    )
    config = replace(
        config,
        block_tokens=min(
            max(int(min_target) // MIN_BLOCKS_PER_SOURCE, 1), config.block_tokens
        ),
    )
    # Lanes are range buckets of the seeded order. They spread a large source across tasks while preserving that order.
    lane_bits = (16 * get_shuffle_partitions(sizes)).bit_length()
    hashed = sizes.selectExpr(
        "doc_id",
        "struct(source) AS party",
        "size",
        f"xxhash64({config.seed}L, doc_id) AS draw",
    )
    bucketed = hashed.selectExpr("*", f"shiftright(draw, {64 - lane_bits}) AS lane")

    offset = f"coalesce(sum(size) {over(['party', 'lane'], 'draw, doc_id, size', PRECEDING_FRAME)}, 0)"
    with_offsets = bucketed.selectExpr("*", f"{offset} AS in_lane").join(
        _assign_pieces_to_lanes(bucketed, targets, config), ["party", "lane"]
    )
    plan = with_offsets.selectExpr(
        "doc_id",
        "party.source",
        "size",
        "source_size",
        "target",
        f"{_clip_pieces('pieces', 'in_lane', 'size')} AS pieces",
    )
    return plan.withColumn(
        "taken", expr("aggregate(pieces, 0L, (total, piece) -> total + piece.length)")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mix as full rows of `docs`, emitting each document once per pass that includes its middle token.

    Input rows are deduplicated by id.
    """
    covers_midpoint = (
        "piece -> piece.start <= size div 2 AND size div 2 < piece.start + piece.length"
    )
    passes = plan.selectExpr(
        "doc_id", f"size(filter(pieces, {covers_midpoint})) AS passes"
    ).filter("passes > 0")
    selected = join_by_id(docs.select("doc_id", struct("*").alias("row")), passes)
    deduplicated = selected.groupBy("doc_id").agg(
        *exprs("first(row) AS row", "max(passes) AS passes")
    )
    return deduplicated.selectExpr("inline(array_repeat(row, passes))")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return `source_size` and `target` per `party`, the source wrapped in a struct to make a null-safe join key.

    Targets grow in proportion to the weights, up to each source's cap.
    """
    source_key = expr("struct(source) AS party")
    totals = sizes.groupBy(source_key).agg(expr("sum(size) AS source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(expr("CAST(max(weight) AS DOUBLE) AS weight"))
    )
    capped = totals.join(source_weights, "party", "left").selectExpr(
        "*", f"{config.max_passes} * source_size AS cap"
    )
    levels = _with_water_filling_level(
        capped, f"{float(config.volume)}D * sum(source_size) OVER ()", "weight", "cap"
    )
    return levels.selectExpr(
        "party", "source_size", "nvl2(weight, least(cap, weight * level), 0D) AS target"
    )


def _with_water_filling_level(
    sources: DataFrame, total: str, weight: str, cap: str, partition_by: str = ""
) -> DataFrame:
    """Add the `level` at which the shares `least(cap, weight * level)` sum to `total`, or all reach their caps.

    Assuming that the first k sources to saturate are at their caps gives a candidate level for the rest.
    The true level is the maximum over all k.
    """
    saturated_total = f"coalesce(sum({cap}) OVER ({partition_by} ORDER BY {cap} / {weight} NULLS LAST, party {PRECEDING_FRAME}), 0)"
    remaining_weight = f"sum({weight}) OVER ({partition_by} ORDER BY {cap} / {weight} DESC NULLS FIRST, party DESC {CUMULATIVE_FRAME})"
    candidates = sources.withColumn(
        "level", expr(f"({total} - {saturated_total}) / {remaining_weight}")
    )
    return candidates.withColumn("level", expr(f"max(level) OVER ({partition_by})"))


def allocate_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the `first_block` and number of `blocks` that each `party` contributes to each `shard`.

    Blocks are apportioned cumulatively: `house` is the total number of blocks up to and including a shard.
    Allocations never shrink as that total grows, so consecutive differences give the quotas. Each source is
    capped at `room`, the number of whole blocks it can supply, and the excess goes to the others. Two divisors
    determine all but about two blocks per source, so only those need to be ranked by quotient.
    """
    capacity = f"{config.max_passes} * source_size div {config.block_tokens} AS room"
    total_blocks = f"least(ceil(round(sum(target) OVER () / {config.block_tokens}, 3)), sum(room) OVER ())"
    source_shards = (
        targets.filter("target > 0")
        .selectExpr("party", "target", capacity)
        .selectExpr("*", f"{total_blocks} AS seats", "count(*) OVER () AS parties")
        .selectExpr("*", f"explode(sequence(0, {config.shards - 1})) AS shard")
        .selectExpr("*", f"seats * (shard + 1) div {config.shards} AS house")
    )
    for bound, margin in (("sure", "- parties / 2"), ("most", "+ parties / 2")):
        levels = _with_water_filling_level(
            source_shards, f"house {margin}", "target", "room", "PARTITION BY shard"
        )
        source_shards = levels.selectExpr(
            "*", f"least(greatest(floor(target * level + 0.5), 0), room) AS {bound}"
        )
    ranked = (
        source_shards.selectExpr(
            "*", "house - sum(sure) OVER (PARTITION BY shard) AS vacant"
        )
        .selectExpr("*", "explode(sequence(sure, most)) AS seat")
        .selectExpr(
            "*",
            f"row_number() {over(['shard'], 'seat = room, target / (2 * seat + 1) DESC, party')} AS place",
        )
    )
    allocations = ranked.groupBy("shard", "party").agg(
        expr("max(sure) + count_if(place <= vacant) AS seats")
    )
    prev_total = f"lag(seats, 1, 0) {over(['party'], 'shard')}"
    return allocations.selectExpr(
        "party",
        "shard",
        f"{prev_total} AS first_block",
        f"seats - {prev_total} AS blocks",
    )


def _assign_pieces_to_lanes(
    bucketed: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's lanes with the quota `pieces` that fall within them."""
    passes = allocate_shard_quotas(targets, config).selectExpr(
        "*", f"explode(sequence(0, {config.max_passes - 1})) AS pass"
    )
    quota = f"""named_struct(
        'shard', shard, 'pass', pass,
        'start', first_block * {config.block_tokens} - pass * source_size, 'length', blocks * {config.block_tokens})"""
    sources = (
        targets.join(passes, "party", "left")
        .groupBy("party", "source_size", "target")
        .agg(
            expr(
                f"sort_array(collect_list({quota}) FILTER (WHERE blocks > 0)) AS pieces"
            )
        )
    )
    lanes = bucketed.groupBy("party", "lane").agg(*exprs("sum(size) AS tokens"))
    offsets = lanes.selectExpr(
        "*",
        f"coalesce(sum(tokens) {over(['party'], 'lane', PRECEDING_FRAME)}, 0) AS before",
    )
    return offsets.join(sources, "party").selectExpr(
        "party",
        "lane",
        "source_size",
        "target",
        f"{_clip_pieces('pieces', 'before', 'tokens')} AS pieces",
    )


def _clip_pieces(pieces: str, start: str, length: str) -> str:
    """Build a SQL expression that clips `pieces` to a token range, with offsets relative to the range's start."""
    low = f"greatest(piece.start - {start}, 0)"
    high = f"least(piece.start + piece.length - {start}, {length})"
    clipped = f"named_struct('shard', piece.shard, 'pass', piece.pass, 'start', {low}, 'length', {high} - {low})"
    return f"transform(filter({pieces}, piece -> {high} > {low}), piece -> {clipped})"
