"""Bloom filters that let stored rows with no match in a batch bypass the join.

A filter is a sparse table of 64-bit words, with one row per non-zero word. The maximum number of
words is fixed, so the filter can be broadcast regardless of batch size. There are no false negatives,
and a false positive only sends an extra row through the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from candlemill.functions.times import DAY, HOUR, MINUTE, bucket_number

# At 12 bytes per row, this caps the filter at 9 MiB.
MAX_WORDS = 24 * 2**15


class BloomSplit(NamedTuple):
    """Rows that may match a batch (`may_name`) and the remaining rows (`others`), which are not shuffled."""

    may_name: DataFrame
    others: DataFrame


def bloom_split_by_key(
    df: DataFrame, batch: DataFrame, key: Sequence[str], among: str = "true"
) -> BloomSplit:
    """Split `df` with a Bloom filter on arbitrary `key` columns, setting three bits of one word per batch key.

    Rows that do not satisfy the `among` predicate always go to `others`.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    return _bloom_split(df, batch, f"pmod({hash_expr}, {MAX_WORDS})", bitmask, among)


def bloom_split_by_minute(
    df: DataFrame, batch: DataFrame, series: Sequence[str]
) -> BloomSplit:
    """Split `df` with a Bloom filter on the series key and the minute of `ts`.

    Only the series and the day are hashed; the hour selects the word and the minute selects the bit. A batch
    with the last few minutes of a whole market therefore never saturates the filter, regardless of symbol count.
    """
    block_index = f"pmod(xxhash64({', '.join(series)}, {bucket_number('ts', DAY)}), {MAX_WORDS // 24})"
    word_index = f"{block_index} * 24 + pmod({bucket_number('ts', HOUR)}, 24)"
    return _bloom_split(
        df,
        batch,
        word_index,
        f"shiftleft(1L, int(pmod({bucket_number('ts', MINUTE)}, 60)))",
    )


def _bloom_split(
    df: DataFrame, batch: DataFrame, word_index: str, bitmask: str, among: str = "true"
) -> BloomSplit:
    word_col = expr(f"int({word_index}) AS filter_word")
    # Hashes depend on the data type, so cast the batch to the column types of `df`.
    cast_batch = batch.withColumns(
        {
            name: col(name).try_cast(dtype)
            for name, dtype in df.dtypes
            if name in batch.columns
        }
    )
    bloom_filter = cast_batch.groupBy(word_col).agg(
        expr(f"bit_or({bitmask}) AS filter_bits")
    )
    probed = df.select("*", word_col).join(
        broadcast(bloom_filter), "filter_word", "left"
    )
    might_contain = (
        f"(~coalesce(filter_bits, 0) & ({bitmask})) <=> 0 AND ({among}) <=> true"
    )
    return BloomSplit(
        *(
            probed.filter(condition).select(*df.columns)
            for condition in (might_contain, f"NOT ({might_contain})")
        )
    )
