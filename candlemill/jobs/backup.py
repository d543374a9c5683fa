"""Back up and restore a store's main tables.

A backup is a data folder of plain Parquet that shares no files with its store. Control totals
are written last, so an interrupted backup has none and cannot be restored.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.jobs.latest import create_latest_tables
from candlemill.jobs.setup import import_tables
from candlemill.schemas import BACKUP_TOTALS, MAIN_TABLES, TableSpec
from candlemill.session import run_concurrently
from candlemill.sources.dataset import read_table
from candlemill.sources.store import Store


def back_up(store: Store, folder: str) -> None:
    """Write both main tables and their control totals to a folder with no existing backup. Pause loads until done."""

    def copy_table(spec: TableSpec) -> None:
        store.read(spec).write.parquet(f"{folder}/{spec.name}.parquet")

    run_concurrently(store.spark, *(partial(copy_table, spec) for spec in MAIN_TABLES))
    _compute_control_totals(store).write.parquet(
        f"{folder}/{BACKUP_TOTALS.name}.parquet"
    )


def restore(store: Store, folder: str) -> None:
    """Restore a backup into a new store, raising `ValueError` if the result does not match the control totals.

    An interrupted restore is safe to rerun.
    """
    try:
        expected = read_table(store.spark, folder, BACKUP_TOTALS)
        tables = {spec: read_table(store.spark, folder, spec) for spec in MAIN_TABLES}
    except AnalysisException as error:
        raise ValueError(f"the backup at {folder} is incomplete") from error
    import_tables(store, tables)
    unmatched = (
        _compute_control_totals(store)
        .unionByName(expected)
        .groupBy(*BACKUP_TOTALS.columns)
        .count()
        .filter("count != 2")
    )
    if mismatch := unmatched.selectExpr("table_name", "CAST(date AS STRING)").first():
        raise ValueError(
            f"the restored {mismatch.table_name} of {mismatch.date} do not match the backup's control totals"
        )
    create_latest_tables(store)


def _compute_control_totals(store: Store) -> DataFrame:
    """Compute the row count and checksum (sum of row hashes over all columns) for each table and day."""

    def compute_table_totals(spec: TableSpec) -> DataFrame:
        # xxhash64 ignores nulls, so include a null flag for each column.
        row_hash = (
            f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in spec.columns)})"
        )
        totals = (
            f"'{spec.name}' AS table_name",
            "count(*) AS rows",
            f"sum({row_hash}::DECIMAL(28,0)) AS checksum",
        )
        return store.scan(spec).groupBy("date").agg(*exprs(*totals))

    return reduce(DataFrame.unionByName, map(compute_table_totals, MAIN_TABLES))
