"""Shuffle rows uniformly into shards of exact sizes, without a global sort.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). A routing
matrix specifies how many rows each sender (a source partition) sends to each receiver (a contiguous range
of one shard). It is sampled from the hypergeometric distribution induced by a uniform permutation. Each sender
permutes its rows and routes them using its row of the matrix, then each receiver permutes the rows it receives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import AtomicType

from candlemill.functions.sql import PRECEDING_FRAME, over
from candlemill.llm.arrays import start_offsets
from candlemill.llm.documents import quoted
from candlemill.session import spread, staged

MIN_PARTITIONS = 512

_SKEW_TOLERANCE_ROWS = 64


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    rows_per_partition: int = 500_000,
) -> DataFrame:
    """Assign each row a `shard` and a zero-based `slot` within it. Shard sizes differ by at most one row.

    The result is deterministic for the given rows and arguments, regardless of file layout, partitioning
    or retries. Rows are hash-partitioned by `key`, so duplicate content and large sources do not cause skew.
    Rows with null or duplicate keys are kept, and hot keys are redistributed across all senders. Existing
    `shard` and `slot` columns are replaced. With fewer rows than shards, the last shards stay empty, and
    empty input returns an empty result. Shards are balanced by row count, regardless of text length or nulls.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    num_rows = df.count()
    num_senders = max(MIN_PARTITIONS, -(-num_rows // rows_per_partition))
    packed, sender_sizes = assign_senders(df, key, num_senders)
    receiver_sizes = np.stack(
        [
            _even_split(size, -(-num_senders // shards))
            for size in _even_split(num_rows, shards)
        ]
    )

    sender_window = over(["sender"], _identity_fields(df, key))
    numbered = spread(packed, ["sender"]).selectExpr(
        "*", f"row_number() {sender_window} AS number"
    )
    permuted = numbered.selectExpr("*", f"{_random_rank('sender', seed)} AS rank")
    matrix = spread(
        _build_routing_matrix(spark, sender_sizes, receiver_sizes.ravel(), seed),
        ["sender"],
    )
    routed = _with_receiver(
        permuted.join(matrix.hint("merge"), "sender"), receiver_sizes.size
    )

    received = spread(routed, ["receiver"]).selectExpr(
        "*", f"{_random_rank('receiver', seed)} AS rank"
    )
    sharded = received.join(
        broadcast(_build_receiver_table(spark, receiver_sizes)), "receiver"
    )
    return sharded.selectExpr(
        "row.*", "CAST(shard AS INT) AS shard", "first_slot + rank AS slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def assign_senders(
    df: DataFrame, key: Sequence[str], num_senders: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each row as a `row` struct with its `sender`, along with the row count per sender.

    Senders are assigned by key hash, so counting scans only the key columns. Rows from heavily
    skewed senders are redistributed, and only those rows are read in full.
    """

    def count_by_sender(assigned: DataFrame) -> np.ndarray:
        counts = dict(assigned.groupBy("sender").count().collect())
        return np.array(
            [counts.get(sender, 0) for sender in range(num_senders)], np.int64
        )

    key_bucket = pmod(xxhash64(*map(quoted, key)), lit(num_senders))
    packed = df.select(key_bucket.alias("sender"), struct("*").alias("row"))
    sender_sizes = count_by_sender(packed)
    skewed_senders = np.flatnonzero(
        sender_sizes > 2 * sender_sizes.mean() + _SKEW_TOLERANCE_ROWS
    )
    if not len(skewed_senders):
        return packed, sender_sizes
    is_skewed = col("sender").isin(skewed_senders.tolist())
    rebalanced = _distribute_skewed_rows(
        packed.filter(is_skewed), _identity_fields(df, key), num_senders
    )
    sender_sizes[skewed_senders] = 0
    return packed.filter(~is_skewed).unionByName(
        rebalanced
    ), sender_sizes + count_by_sender(rebalanced)


def sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw multivariate hypergeometric counts for `sample_size` items, without NumPy's population size limit.

    Bernoulli sampling gives a uniform sample of roughly the requested size. Items are then added or
    removed in the same way until the size is exact.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def sample_matrix_rows(
    row_sums: np.ndarray,
    column_sums: np.ndarray,
    seed: int,
    row_range: range,
    offset: int = 0,
) -> Iterator[np.ndarray]:
    """Yield the rows in `row_range` of a random matrix with the given `row_sums` and `column_sums`.

    The column sums are split recursively between two halves of the senders. Each split has its own
    seed, so tasks can sample their rows independently without materializing the full matrix.
    """
    if offset >= row_range.stop or offset + len(row_sums) <= row_range.start:
        return
    if len(row_sums) == 1:
        yield column_sums
        return
    half = len(row_sums) // 2
    rng = np.random.default_rng([seed % 2**64, offset, len(row_sums)])
    first_half_sums = sample_without_replacement(
        rng, column_sums, int(row_sums[:half].sum())
    )
    yield from sample_matrix_rows(
        row_sums[:half], first_half_sums, seed, row_range, offset
    )
    yield from sample_matrix_rows(
        row_sums[half:], column_sums - first_half_sums, seed, row_range, offset + half
    )


def _even_split(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def _identity_fields(df: DataFrame, key: Sequence[str]) -> str:
    """Return the SQL field list that identifies a packed `row`: key columns first, then other atomic columns."""
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return ", ".join(
        f"row.{quoted(name)}" for name in dict.fromkeys([*key, *atomic_columns])
    )


def _distribute_skewed_rows(
    skewed: DataFrame, identity_fields: str, num_senders: int
) -> DataFrame:
    """Assign rows to senders by content hash, distributing exact duplicates round-robin.

    Duplicates are numbered within salt buckets (`lane`). The salt is nondeterministic, so it is
    materialized to keep retries consistent. It does not affect the result.
    """
    salt = f"pmod(xxhash64(monotonically_increasing_id()), {num_senders}) AS lane"
    salted = staged(
        skewed.selectExpr("row", f"xxhash64({identity_fields}) AS content", salt),
        "shard-crowd",
    )
    sizes = salted.groupBy("content", "lane").agg(expr("count(*) AS copies"))
    offset = f"coalesce(sum(copies) {over(['content'], 'lane', PRECEDING_FRAME)}, 0) AS earlier"
    with_offsets = salted.join(
        sizes.selectExpr("content", "lane", offset).hint("merge"), ["content", "lane"]
    )
    position = f"pmod(content, {num_senders}) + earlier + row_number() {over(['content', 'lane'], 'lane')}"
    return with_offsets.selectExpr(f"({position}) % {num_senders} AS sender", "row")


def _random_rank(partition_column: str, seed: int) -> str:
    order = f"xxhash64({seed}L, '{partition_column}', sender, number), sender, number"
    return f"row_number() {over([partition_column], order)} - 1"


def _build_routing_matrix(
    spark: SparkSession, sender_sizes: np.ndarray, receiver_sizes: np.ndarray, seed: int
) -> DataFrame:
    """Return one row per `sender`, where `firsts` holds the first rank routed to each receiver."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            senders = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for sender, row in zip(
                senders,
                sample_matrix_rows(sender_sizes, receiver_sizes, seed, senders),
                strict=True,
            ):
                yield pa.record_batch(
                    {"sender": [sender], "firsts": [start_offsets(row)]}
                )

    num_tasks = len(sender_sizes) // 128
    return spark.range(0, len(sender_sizes), 1, num_tasks).mapInArrow(
        sample_batches, "sender BIGINT, firsts ARRAY<BIGINT>"
    )


def _with_receiver(ranked: DataFrame, num_receivers: int) -> DataFrame:
    """Add `receiver` by binary search for the last receiver whose first rank is at most the row's rank."""
    routed = ranked.withColumn("receiver", lit(0))
    for bit in reversed(range((num_receivers - 1).bit_length())):
        candidate = f"receiver + {2**bit}"
        routed = routed.withColumn(
            "receiver",
            expr(f"IF(get(firsts, {candidate}) <= rank, {candidate}, receiver)"),
        )
    return routed.drop("firsts", "rank")


def _build_receiver_table(spark: SparkSession, receiver_sizes: np.ndarray) -> DataFrame:
    """Build a small lookup table that maps each `receiver` partition to its `shard` and `first_slot`."""
    receiver_ids = np.arange(receiver_sizes.size)
    first_slot = (np.cumsum(receiver_sizes, axis=1) - receiver_sizes).ravel()
    return spark.createDataFrame(
        pa.table(
            {
                "receiver": receiver_ids,
                "shard": receiver_ids // receiver_sizes.shape[1],
                "first_slot": first_slot,
            }
        )
    )
