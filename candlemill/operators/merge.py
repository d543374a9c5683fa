"""Merge a batch into stored rows. These functions only define transformations; jobs write the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.functions.times import timestamp_literal, utc_date
from candlemill.operators.bloom import bloom_split_by_minute
from candlemill.session import checkpoint


class MergeResult(NamedTuple):
    """The result of an upsert: rows `joined` with the batch, and stored rows `copied` through unchanged."""

    joined: DataFrame
    copied: DataFrame
    is_settled: bool = False

    @property
    def written(self) -> DataFrame:
        """The upserted rows, with their audit timestamps and `action`."""
        return self.joined.filter("action != 'untouched'")

    def settled(self) -> MergeResult:
        """Checkpoint the join so that its rows can be reread even after the table has changed."""
        return (
            self
            if self.is_settled
            else MergeResult(checkpoint(self.joined), self.copied, True)
        )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by`. Tied rows must be exact duplicates.

    This uses an aggregation, so each task shuffles only one row per key regardless of how often it occurs.
    `count_as` names an extra column with the row count per key.
    """
    columns = df.columns
    agg_exprs = [
        f"max_by({name}, {order_by}) AS {name}" for name in columns if name not in key
    ]
    if count_as:
        agg_exprs.append(f"count(*) AS {count_as}")
        columns = [*columns, count_as]
    return (
        df.groupBy(*key).agg(*exprs(*agg_exprs)).selectExpr(*columns)
        if agg_exprs
        else df.distinct()
    )


def with_audit_timestamps(df: DataFrame, now: datetime) -> DataFrame:
    """Add `created_at` and `updated_at` to new rows, both set to `now`."""
    return df.selectExpr(
        "*",
        f"{timestamp_literal(now)} AS created_at",
        f"{timestamp_literal(now)} AS updated_at",
    )


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], now: datetime
) -> DataFrame:
    """Upsert `batch`, which must have one row per key, into `stored` and label each row with its `action`.

    A new key is 'inserted' and gets both audit timestamps. An existing key in the batch keeps `created_at`
    and gets a new `updated_at`; it is 'revised' if any value changed and 'rewritten' otherwise. All
    other rows are 'untouched'. Batch rows keep their `deliveries` count, which defaults to 1.
    """
    value_columns = [
        name
        for name in stored.columns
        if name not in (*key, "created_at", "updated_at")
    ]
    target = stored.selectExpr("*", "true AS was_stored")
    deliveries_expr = (
        "deliveries" if "deliveries" in batch.columns else "1L AS deliveries"
    )
    source = batch.selectExpr(
        *key,
        *(f"{name} AS new_{name}" for name in value_columns),
        deliveries_expr,
        "true AS in_batch",
    )
    is_unchanged = " AND ".join(f"{name} <=> new_{name}" for name in value_columns)
    merged = target.join(source, list(key), "full").selectExpr(
        *key,
        *(f"IF(in_batch, new_{name}, {name}) AS {name}" for name in value_columns),
        f"IF(was_stored, created_at, {timestamp_literal(now)}) AS created_at",
        f"IF(in_batch, {timestamp_literal(now)}, updated_at) AS updated_at",
        f"""CASE WHEN in_batch IS NULL THEN 'untouched'
                 WHEN was_stored IS NULL THEN 'inserted'
                 WHEN {is_unchanged} THEN 'rewritten'
                 ELSE 'revised' END AS action""",
        "deliveries",
    )
    return merged.selectExpr(*stored.columns, "action", "deliveries")


def merge_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], now: datetime
) -> MergeResult:
    """Run `upsert` at a cost that scales with the batch: stored rows of other series or minutes skip the shuffle."""
    split = bloom_split_by_minute(stored, batch, [name for name in key if name != "ts"])
    return MergeResult(upsert(split.may_name, batch, key, now), split.others)


def absent_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not yet stored. Stored keys are never broadcast, regardless of file size."""
    return batch.join(stored.hint("merge"), list(key), "left_anti")


def count_differences_by_day(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count keys per symbol and date that exist on one side only, differ in values or audit timestamps, or are identical."""
    audit_columns = ("created_at", "updated_at")
    value_columns_sql = ", ".join(
        name for name in left.columns if name not in (*key, *audit_columns)
    )
    row_struct = f"struct(struct({value_columns_sql}) AS held, struct({', '.join(audit_columns)}) AS stamps)"
    joined = left.selectExpr(*key, f"{row_struct} AS one").join(
        right.selectExpr(*key, f"{row_struct} AS other"), list(key), "full"
    )
    return joined.groupBy("symbol", *exprs(f"{utc_date('ts')} AS date")).agg(
        *exprs(
            "count_if(other IS NULL) AS only_one",
            "count_if(one IS NULL) AS only_other",
            "count_if(one.held != other.held) AS changed",
            "count_if(one.held = other.held AND one != other) AS restamped",
            "count_if(one = other) AS identical",
        )
    )
