"""Join strategies for skewed keys, high fan-out and range conditions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from candlemill.functions.times import utc_date
from candlemill.schemas import BAR_KEY
from candlemill.session import (
    cached,
    checkpoint,
    get_shuffle_partitions,
    spread,
    apply_session_defaults,
)

MAX_BROADCAST_BYTES = 16 * 2**20

# Grid cells are 8^level wide, starting at about one cent. The top level is a single cell.
_FINEST_LEVEL, _TOP_LEVEL = -2, 7


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of `rows` is within the broadcast limit. Triggers a Spark job."""
    return (
        rows.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the result is small enough."""
    checkpointed_df = checkpoint(rows)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


@contextmanager
def cached_lookup(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `broadcast_if_small`, but cache `rows` only for the actions inside the `with` block."""
    with cached(rows) as cached_df:
        yield broadcast(cached_df) if fits_broadcast(cached_df) else cached_df


def join_by_bar(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two tables on symbol and timestamp, where both scale with the number of bars.

    Neither side is ever broadcast. Spark would estimate by file size, and sorted bars compress to a few bytes each.
    """
    return left.join(right.hint("merge"), list(BAR_KEY), "left")


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare a summary with a few rows per key for a join whose other side may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, so the summary must not keep the partitioning it was computed with.
    """
    apply_session_defaults(summary.sparkSession)
    return summary.hint("rebalance").hint("merge")


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to an aggregate grouped by the same `keys`."""
    return rows.join(prepare_for_skew_join(totals), list(keys), how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a `ts` to a few `lookup` rows per series, without shuffling a whole series to one task.

    The lookup is broadcast if its measured size is small enough. Otherwise it is replicated for each day
    on which its series has rows, and the day is added to the join key. `how` is 'inner' or 'left_semi'.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    dated_df = rows.selectExpr("*", f"{utc_date('ts')} AS lookup_day")
    daily_lookup = (
        dated_df.select(*keys, "lookup_day").distinct().join(lookup, list(keys))
    )
    return dated_df.join(daily_lookup, [*keys, "lookup_day"], how).drop("lookup_day")


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, always using the full number of shuffle partitions.

    Spark plans a join by input size. It would otherwise broadcast a side that was exploded after its
    size was estimated, or coalesce small inputs into one task that has to produce the entire output.
    """
    return spread(left, keys).join(spread(right, keys).hint("merge"), list(keys))


def salted_join(
    skewed_df: DataFrame, small_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join two DataFrames, salting the hot keys of `skewed_df`.

    Each hot key is salted by a hash of `salt_by`, with a salt count proportional to its share of the rows,
    and only the hot keys' rows in `small_df` are replicated. The number of keys that exceed one partition's
    share is less than the partition count, which bounds the broadcast list of hot keys.
    """
    key_counts = skewed_df.groupBy(*keys).agg(expr("count(*) AS key_rows"))
    counts_with_total = key_counts.withColumn(
        "all_rows", key_counts.selectExpr("sum(key_rows)").scalar()
    )
    salt_count_expr = f"least(ceil({get_shuffle_partitions(skewed_df)} * key_rows / all_rows), key_rows) AS salts"
    hot_keys = broadcast(
        counts_with_total.selectExpr(*keys, salt_count_expr).filter("salts > 1")
    )
    salted = skewed_df.join(hot_keys, list(keys), "left").selectExpr(
        *skewed_df.columns, f"pmod(xxhash64({salt_by}), coalesce(salts, 1)) AS salt"
    )
    replicated = small_df.join(hot_keys, list(keys), "left").selectExpr(
        *small_df.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return fan_out_join(salted, replicated, [*keys, "salt"]).drop("salt")


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    ends: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Join each range to the points with the same key whose `value_col` lies between its two `ends`, inclusive.

    The bounds may be in either order, and a range with a null bound matches all points. Each point is
    binned into one cell at each of several grid resolutions. A range probes only the grid whose cell
    size is close to its own width, so it is compared with nearby points rather than all points of its key.
    """
    first_bound, second_bound = (f"CAST({end} AS DOUBLE)" for end in ends)
    low = f"least({first_bound}, {second_bound})"
    high = f"greatest({first_bound}, {second_bound})"
    is_unbounded = f"{first_bound} IS NULL OR {second_bound} IS NULL"
    level_expr = (
        f"least(greatest(ceil(log(8, {high} - {low})), {_FINEST_LEVEL}), {_TOP_LEVEL})"
    )

    def build_cell_expr(value_expr: str) -> str:
        return f"IF(level = {_TOP_LEVEL}, 0, floor({value_expr} / pow(8, level)))"

    binned_ranges = ranges.selectExpr(
        "*", f"CAST(IF({is_unbounded}, {_TOP_LEVEL}, {level_expr}) AS INT) AS level"
    ).selectExpr(
        "*",
        f"explode(sequence({build_cell_expr(low)}, {build_cell_expr(high)})) AS cell",
    )
    binned_points = points.selectExpr(
        "*", f"explode(sequence({_FINEST_LEVEL}, {_TOP_LEVEL})) AS level"
    ).selectExpr("*", f"{build_cell_expr(value_col)} AS cell")
    candidates = fan_out_join(binned_ranges, binned_points, [*keys, "level", "cell"])
    return candidates.filter(
        f"{is_unbounded} OR {value_col} BETWEEN {low} AND {high}"
    ).drop("level", "cell")
