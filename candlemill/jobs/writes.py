"""Idempotent table writes. Each lists, reads and rewrites only the partitions affected by the batch.

A batch is materialized once, unless the caller has already done so and passes its `partitions`. Tables with the
same partitioning and date logic share partitions, so one table's partitions can be reused for its derived tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.jobs.latest import propagate_writes, get_dependent_tables
from candlemill.operators.bloom import bloom_split_by_key
from candlemill.operators.merge import (
    MergeResult,
    absent_rows,
    merge_batch,
    latest_per_key,
)
from candlemill.operators.value_merge import ValueMergeResult
from candlemill.sources.partitions import Partitions
from candlemill.sources.table import Table

log = logging.getLogger(__name__)


class WriteCounts(NamedTuple):
    """Row counts for an upsert, collected by its write tasks.

    `deliveries` is the number of source records behind the batch, including duplicates. Existing rows with no
    matching key in the batch were either `joined` without finding a match or `copied` without a shuffle.
    """

    deliveries: int = 0
    inserted: int = 0
    revised: int = 0
    rewritten: int = 0
    joined: int = 0
    copied: int = 0


_COUNTED = {
    **{
        action: f"action <=> '{action}'"
        for action in ("inserted", "revised", "rewritten")
    },
    "joined": "action <=> 'untouched'",
    "deliveries": "deliveries",
}


def insert_absent(
    table: Table,
    rows: DataFrame,
    partitions: Partitions | None = None,
    among: str | None = None,
) -> Partitions:
    """Insert rows with new keys and return the partitions of all `rows`. Keys must be unique within `rows`.

    `among` is a predicate that every existing row with a matching key satisfies. It prunes the files to scan,
    and if no row satisfies it, as on any first attempt, the join is skipped. Without it, a Bloom filter on the
    incoming keys keeps unrelated existing rows out of the shuffle.
    """
    if not table.exists():
        copy_into(table, rows)
        return table.partitions()
    batch = rows.selectExpr(*table.spec.columns)
    if partitions is None:
        batch, partitions = table.settle(batch)
    if partitions:
        existing = table.read(partitions)
        key = table.spec.key
        candidates = (
            existing.filter(among)
            if among
            else bloom_split_by_key(existing.select(*key), batch, key).may_name
        )
        table.append(
            (
                batch
                if among and candidates.isEmpty()
                else absent_rows(candidates, batch, key)
            ),
            partitions,
        )
        propagate_writes(table, table.read(partitions))
    return partitions


def copy_into(table: Table, rows: DataFrame) -> None:
    """Bulk load with `insert_absent` semantics. If the table is empty, read the rows once and skip the key check."""
    if table.partitions():
        insert_absent(table, rows)
    else:
        table.replace(rows)
        propagate_writes(table, table.read())


def upsert_rows(
    table: Table,
    batch: DataFrame,
    clock: datetime,
    partitions: Partitions | None = None,
) -> WriteCounts:
    """Upsert the batch by key and maintain the audit timestamps. `batch` must have one row per key."""
    if partitions is None:
        batch, partitions = table.settle(batch)
    return write_merge(
        table,
        merge_batch(table.read(partitions), batch, table.spec.key, clock),
        partitions,
    )


def write_merge(
    table: Table,
    merge: MergeResult,
    partitions: Partitions,
    after: Callable[[], object] | None = None,
) -> WriteCounts:
    """Overwrite the partitions read by `merge_batch` with its result. For `after`, see `Table.replace`."""
    if not partitions:
        return WriteCounts()
    merge = merge.settled() if get_dependent_tables(table) else merge
    counts = WriteCounts(
        **table.replace(merge.joined, partitions, merge.copied, _COUNTED, after)
    )
    propagate_writes(table, merge.joined)
    log.info("wrote to %s: %s", table.spec.name, counts)
    return counts


def write_values(
    table: Table,
    merge: ValueMergeResult,
    partitions: Partitions,
    clock: datetime,
    after: Callable[[], object] | None = None,
) -> None:
    """Write a `merge_values` result, like `write_merge`. A bar's values are shuffled to their write task as one row."""
    unshuffled = merge.unfold(table.deal(merge.by_bar), clock).unionByName(merge.copied)
    table.replace(table.read([]), partitions, unshuffled, None, after)
    propagate_writes(table, merge.unfold(merge.by_bar, clock))
    log.info("wrote to %d partitions of %s", len(partitions), table.spec.name)


def upsert_latest(
    table: Table, rows: DataFrame, order: str, partitions: Partitions | None = None
) -> Partitions:
    """Keep the existing or new row with the greatest `order` for each key, and return the affected partitions.

    Deduplication may require a sort. If `partitions` includes the sizes of existing and new data, it is balanced by row count.
    """
    batch = rows.selectExpr(*table.spec.columns)
    if partitions is None and table.exists():
        partitions = table.partitions_of(batch)
    versions = table.read(partitions).unionByName(batch)
    if isinstance(partitions, Mapping):
        versions = table.share_out(versions, partitions)
    table.replace(latest_per_key(versions, table.spec.key, order), partitions)
    propagate_writes(table, table.read(partitions))
    return table.partitions() if partitions is None else partitions


def restate(
    table: Table, replacements: DataFrame, groups: DataFrame, partitions: Partitions
) -> None:
    """Overwrite all rows of `groups` with `replacements`. `groups` must lie in `partitions` and may have a `date` column."""
    unaffected = (
        table.scan(partitions)
        .join(groups, groups.columns, "left_anti")
        .selectExpr(*table.spec.columns)
    )
    table.replace(
        unaffected.unionByName(replacements.selectExpr(*table.spec.columns)), partitions
    )
