"""Maintain small tables of each series' latest rows, so latest-value reads and the market summary avoid history scans.

Once created, they are updated by every job that modifies `prices` or `indicators`. They are written after
the history table, from the rows the job wrote, so rerunning an interrupted job brings them back in sync.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from candlemill.operators.joins import cached_lookup
from candlemill.operators.merge import latest_per_key
from candlemill.operators.summary import summary_bars
from candlemill.schemas import (
    DEPENDENT_TABLES,
    LATEST_TABLES,
    SUMMARY_PRICES,
    TableSpec,
)
from candlemill.session import run_concurrently
from candlemill.sources.partitions import Partitions
from candlemill.sources.store import Store
from candlemill.sources.table import Table


def create_latest_tables(store: Store) -> None:
    """Build any missing latest-row tables from the full history."""

    def create_if_missing(history: TableSpec, follower: TableSpec) -> None:
        if not store.table(follower).exists():
            store.table(follower).replace(
                _select_latest_rows(follower, store.read(history), "ts")
            )

    tasks = (
        partial(create_if_missing, history, spec)
        for history, specs in DEPENDENT_TABLES.items()
        for spec in specs
    )
    run_concurrently(store.spark, *tasks)


def latest_rows(store: Store, spec: TableSpec) -> DataFrame:
    """Return the latest row per series of a main table, using a full scan only if its latest-row table is missing."""
    latest = store.table(LATEST_TABLES[spec])
    return (
        latest.read()
        if latest.exists()
        else _select_latest_rows(latest.spec, store.read(spec), "ts")
    )


def get_dependent_tables(history: Table) -> list[Table]:
    """Return the existing tables that must be kept in sync with `history`."""
    return [
        table
        for table in map(history.store.table, DEPENDENT_TABLES.get(history.spec, ()))
        if table.exists()
    ]


def propagate_writes(history: Table, written_rows: DataFrame) -> None:
    """Merge `written_rows`, as now stored in `history`, into its dependent tables."""
    if tables := get_dependent_tables(history):
        run_concurrently(
            history.spark,
            *(
                partial(_merge_latest_rows, table, table.read(), written_rows)
                for table in tables
            ),
        )


def propagate_restatement(indicators: Table, partitions: Partitions) -> None:
    """Update dependent tables from restated partitions, accounting for deleted rows.

    The full history is searched only for series whose latest row was deleted.
    """
    for latest in get_dependent_tables(indicators) if partitions else ():
        series_key = list(latest.spec.key)
        candidates = indicators.read(partitions)
        deleted_rows = indicators.within(latest.read(), partitions).join(
            candidates, list(indicators.spec.key), "left_anti"
        )
        with cached_lookup(deleted_rows.select(*series_key)) as stale_series:
            if not stale_series.isEmpty():
                candidates = candidates.unionByName(
                    indicators.read().join(stale_series, series_key, "left_semi")
                )
            _merge_latest_rows(
                latest,
                latest.read().join(stale_series, series_key, "left_anti"),
                candidates,
            )


def _select_latest_rows(follower: TableSpec, df: DataFrame, order_by: str) -> DataFrame:
    return (
        summary_bars(df, order_by)
        if follower == SUMMARY_PRICES
        else latest_per_key(df, follower.key, order_by)
    )


def _merge_latest_rows(follower: Table, known: DataFrame, stored: DataFrame) -> None:
    columns = follower.spec.columns
    combined = known.selectExpr(*columns, "false AS is_stored").union(
        stored.selectExpr(*columns, "true")
    )
    follower.replace(
        _select_latest_rows(follower.spec, combined, "struct(ts, is_stored)")
    )
