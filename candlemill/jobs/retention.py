"""Delete expired rows from the store."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from candlemill.functions.times import as_utc, timestamp_literal
from candlemill.jobs.latest import get_dependent_tables
from candlemill.jobs.writes import upsert_latest
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import (
    DAY_ENDS,
    MAIN_TABLES,
    OUTBOXES,
    QUARANTINE_TABLES,
    AUXILIARY_TABLES,
    TRIMMED_STATUSES,
    TableSpec,
)
from candlemill.session import run_concurrently
from candlemill.sources.partitions import Partition, to_epoch_day
from candlemill.sources.store import Store
from candlemill.sources.table import Table

RETENTION_DAYS = 30

log = logging.getLogger(__name__)


def _get_cutoff(clock: datetime, days: int) -> datetime:
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    return as_utc(clock) - timedelta(days=days)


def _partitions_before(table: Table, epoch_day: int) -> set[Partition]:
    return {
        partition
        for partition in table.partitions()
        if partition.day is not None and partition.day < epoch_day
    }


def delete_expired_rows(table: Table, cutoff: datetime) -> int:
    """Delete rows older than `cutoff` and return their count. The table's `dated_by` column must be a timestamp.

    Fully expired partitions are counted without reading any columns, then dropped. A partition on the cutoff
    date is rewritten only if it has expired rows, and its remaining rows are copied without a shuffle.
    """
    cutoff_day = to_epoch_day(as_utc(cutoff).date())
    is_expired = f"{table.spec.dated_by} < {timestamp_literal(cutoff)}"
    affected = _partitions_before(table, cutoff_day + 1)
    boundary = {partition for partition in affected if partition.day == cutoff_day}
    expired_rows = table.stored(affected - boundary).union(
        table.stored(boundary).filter(is_expired)
    )
    expired_by_partition = table.rows_by_partition(expired_rows)
    expired_count = sum(expired_by_partition.values())
    if partitions_to_rewrite := boundary & expired_by_partition.keys():
        retained_rows = table.read(partitions_to_rewrite).filter(f"NOT {is_expired}")
        table.replace(
            retained_rows.limit(0),
            affected - boundary | partitions_to_rewrite,
            retained_rows,
        )
    elif expired_count:
        table.drop(affected - boundary)
    for latest in get_dependent_tables(table):
        latest.replace(latest.read().filter(f"NOT {is_expired}"))
    log.info("dropped %d expired rows from %s", expired_count, table.spec.name)
    return expired_count


def apply_retention(
    store: Store, clock: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete rows more than `days` days old from both main tables, and report deleted and retained row counts."""
    cutoff = _get_cutoff(clock, days)

    def purge_table(spec: TableSpec) -> DataFrame:
        deleted_count = delete_expired_rows(store.table(spec), cutoff)
        return store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{deleted_count}L AS rows_deleted",
            "count(*) AS rows_kept",
            "min(ts) AS oldest_kept",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            store.spark, *(partial(purge_table, spec) for spec in MAIN_TABLES)
        ),
    )


def _drop_expired_partitions(table: Table, cutoff_date: date) -> None:
    spec = table.spec
    expired_partitions = _partitions_before(table, to_epoch_day(cutoff_date))
    if not expired_partitions:
        return
    if spec in DAY_ENDS.values():
        # Retain the latest expired day per series, since it holds a rule's state or an ongoing outage.
        table.replace(
            latest_per_key(table.read(expired_partitions), spec.key[:-1], "date"),
            expired_partitions,
        )
        return
    if spec in OUTBOXES:
        expired_messages = table.read(expired_partitions).selectExpr(
            "*", f"'{spec.name}' AS outbox"
        )
        upsert_latest(
            table.store.table(TRIMMED_STATUSES), expired_messages, "evaluated_at"
        )
    table.drop(expired_partitions)
    log.info(
        "dropped %d expired partitions from %s", len(expired_partitions), spec.name
    )


def trim_side_tables(
    store: Store,
    clock: datetime,
    days: int = RETENTION_DAYS,
    quarantine_days: int | None = None,
) -> None:
    """Drop date partitions that ended over `days` days ago from the quarantine, audit, outbox and streaming tables.

    `quarantine_days` overrides the retention period for quarantine tables. Each rule's latest expired message
    is saved first, so the rule keeps its status and dropped messages are not re-emitted. Streams cannot
    revise a day once it is dropped, so `days` must exceed the maximum delay of late-arriving data.
    """
    cutoff_date = _get_cutoff(clock, days).date()
    quarantine_cutoff = (
        cutoff_date
        if quarantine_days is None
        else _get_cutoff(clock, quarantine_days).date()
    )
    for spec in store.tables():
        if spec in AUXILIARY_TABLES:
            _drop_expired_partitions(
                store.table(spec),
                quarantine_cutoff if spec in QUARANTINE_TABLES else cutoff_date,
            )
