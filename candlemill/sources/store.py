"""The store: one directory and one Spark catalog database holding prices, indicators and all derived tables.

`partition_log` records the partition locations of every write. If the store is missing from the catalog,
as in any new session without a metastore, its tables are registered from that log. A log checkpoint
(see `Store.fold_log`) compacts the log into one file, so earlier entries no longer need to be read.
"""

from __future__ import annotations

import hashlib
import os
import threading
import time
import uuid
from collections.abc import Collection
from functools import reduce
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import literal, over
from candlemill.schemas import PARTITION_LOG, STORED_TABLES, TableSpec
from candlemill.session import new_scratch_path, apply_session_defaults
from candlemill.sources.partitions import Partition
from candlemill.sources.table import NO_SIDECAR_FILE_OPTIONS, Table

DEFAULT_NUM_SHARDS = 8

_LOG_CHECKPOINTS = f"{PARTITION_LOG.name}_folds"


class Store:
    """A set of tables stored under `location`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = (
            location.rstrip("/")
            if urlparse(location).scheme
            else os.path.abspath(location)
        )
        self._database = (
            f"candlemill_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._shards: int | None = None
        self._opening = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession, shards: int = DEFAULT_NUM_SHARDS) -> Store:
        """Create an empty store at a unique path in the session's shared directory, skipping the log lookup."""
        store = cls(spark, new_scratch_path(spark, "store"))
        apply_session_defaults(spark)
        store._create_database()
        store._publish_shards(shards)
        return store

    @property
    def database(self) -> str:
        """The name of the catalog database holding the store's tables."""
        self._open()
        return self._database

    def exists(self) -> bool:
        """Return whether anything has ever been written to the store."""
        is_registered = self.spark.catalog.databaseExists(self._database) and bool(
            self.tables()
        )
        return is_registered or self._since_last_fold() is not None

    def shards(self) -> int:
        """Return the number of symbol shards per day."""
        self._open()
        return self._shards

    def set_shards(self, shards: int) -> None:
        """Set the number of symbol shards per day. A late bar rewrites only its own shard of that day.

        Aim for a few gigabytes per shard per day. The count cannot change once the store has a table.
        """
        if shards < 1:
            raise ValueError(f"shards must be at least 1, not {shards}")
        if shards != self.shards():
            if self.tables():
                raise ValueError(
                    f"the store has {self.shards()} shards; import it into a new one to get {shards}"
                )
            entry = dict.fromkeys(PARTITION_LOG.columns) | {
                "moved_at": time.time_ns() // 1000,
                "shards": shards,
            }
            self.log(pa.Table.from_pylist([entry]))
            self._publish_shards(shards)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def tables(self) -> list[TableSpec]:
        """List the tables that have been written to."""
        names = {
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
            if row.namespace
        }
        return [spec for spec in STORED_TABLES if spec.name in names]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self.table(spec).read()

    def scan(self, spec: TableSpec, symbols: Collection[str] = ()) -> DataFrame:
        """Like `read`, but include the `date` column so that time filters can prune partitions.

        If `symbols` is given, shards that contain none of them are skipped.
        """
        table = self.table(spec)
        return table.scan(table.partitions_for(symbols) if symbols else None)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables that reflect its progress."""
        return f"{self.location}/stream_checkpoints/{stream_name}"

    def log(self, entries: pa.Table) -> None:
        """Append to `partition_log`. Each append gets its own directory because tables are written concurrently."""
        entries_df = self.spark.createDataFrame(entries, PARTITION_LOG.ddl)
        self._write_entries(
            entries_df,
            f"{PARTITION_LOG.name}/{_time_sortable_name()}-{uuid.uuid4().hex}",
        )

    def fold_log(self) -> None:
        """Compact the log into a checkpoint if it has new entries. Must not run while another job is writing."""
        if self._read_entries(_log_glob_after(self._last_fold())):
            checkpoint = _time_sortable_name()
            current_df = _with_replaced_at(self._since_last_fold()).filter(
                "replaced_at IS NULL"
            )
            ranked_df = current_df.selectExpr(
                "*", f"row_number() {over(['table_name'], 'moved_at DESC')} AS age"
            )
            self._write_entries(
                ranked_df.filter("folder IS NOT NULL OR age = 1"),
                f"{_LOG_CHECKPOINTS}/{checkpoint}",
            )

    def folders(self) -> DataFrame:
        """Return `partition_log` with each entry's full `path` and `replaced_at` time (null for current entries)."""
        return _with_replaced_at(self._whole_log().drop("entry").distinct()).selectExpr(
            "*", self._path
        )

    def folded_entries(self) -> DataFrame:
        """Return the `folder` and `path` of each log directory superseded by the latest checkpoint."""
        checkpoint = self._last_fold() or "t0"
        dir_name_expr = "substring_index(entry, '/', -1)"
        superseded_df = self._whole_log().filter(
            f"{checkpoint != 't0'} AND {dir_name_expr} < '{checkpoint}'"
        )
        replaced_at_expr = f"timestamp_micros({int(checkpoint[1:])}L) AS replaced_at"
        entries_df = superseded_df.selectExpr(
            f"'{PARTITION_LOG.name}' AS table_name", "entry AS folder", replaced_at_expr
        )
        return entries_df.distinct().selectExpr("*", self._path)

    @property
    def _path(self) -> str:
        return f"concat({literal(self.location)}, '/', folder) AS path"

    def _last_fold(self) -> str | None:
        checkpoints_df = self._read_entries(f"{_LOG_CHECKPOINTS}/*")
        return checkpoints_df and max(
            (path.split("/")[-2] for path in checkpoints_df.inputFiles()), default=None
        )

    def _since_last_fold(self) -> DataFrame | None:
        checkpoint = self._last_fold()
        return self._read_entries(
            _log_glob_after(checkpoint),
            *([f"{_LOG_CHECKPOINTS}/{checkpoint}"] if checkpoint else []),
        )

    def _whole_log(self) -> DataFrame:
        log_df = self._read_entries(_log_glob_after(None), f"{_LOG_CHECKPOINTS}/*")
        return log_df or self.spark.createDataFrame(
            [], f"{PARTITION_LOG.ddl}, entry STRING"
        )

    def _write_entries(self, entries_df: DataFrame, subdir: str) -> None:
        """Write log entries as a single file so that they become visible atomically."""
        writer = entries_df.selectExpr(*PARTITION_LOG.columns).coalesce(1).write
        writer.options(**NO_SIDECAR_FILE_OPTIONS).parquet(f"{self.location}/{subdir}")

    def _read_entries(self, *patterns: str) -> DataFrame | None:
        """Read log rows from directories matching `patterns`, adding each row's source directory as `entry`."""
        dfs = []
        entry_expr = (
            "regexp_extract(_metadata.file_path, '([^/]+/[^/]+)/[^/]+$') AS entry"
        )
        for pattern in patterns:
            try:
                df = self.spark.read.schema(PARTITION_LOG.ddl).parquet(
                    f"{self.location}/{pattern}"
                )
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
            else:
                dfs.append(df.selectExpr("*", entry_expr))
        return reduce(DataFrame.union, dfs) if dfs else None

    def _open(self) -> None:
        """Look up the store in the catalog or register it. The `settings` view is created last as a completion marker."""
        with self._opening:
            if self._shards is not None:
                return
            apply_session_defaults(self.spark)
            if self.spark.catalog.tableExists(f"{self._database}.settings"):
                self._shards = (
                    self.spark.table(f"{self._database}.settings").first().shards
                )
                return
            self._create_database()
            log_df = self._since_last_fold()
            current_entries = (
                _with_replaced_at(log_df)
                .filter("replaced_at IS NULL")
                .orderBy("moved_at")
                .collect()
                if log_df
                else []
            )
            self._shards = (
                current_entries[-1].shards if current_entries else DEFAULT_NUM_SHARDS
            )
            try:
                for spec in STORED_TABLES:
                    partition_dirs = {
                        Partition(row.day, row.part): row.folder
                        for row in current_entries
                        if row.table_name == spec.name
                    }
                    if partition_dirs:
                        self.table(spec).register(partition_dirs)
                self._publish_shards(self._shards)
            except BaseException:
                self._shards = None
                raise

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {literal(self.location)}"
        )

    def _publish_shards(self, shards: int) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._database}.settings (shards) AS VALUES ({shards})"
        )
        self._shards = shards


def _time_sortable_name() -> str:
    """Return a name that sorts chronologically and after any purely hexadecimal name."""
    return f"t{time.time_ns() // 1000:017d}"


def _log_glob_after(checkpoint: str | None) -> str:
    """Build a glob matching the log directories that sort after `checkpoint`, so that older ones are not opened."""
    if not checkpoint:
        return f"{PARTITION_LOG.name}/*"
    patterns = (
        f"{checkpoint[:i]}[{int(checkpoint[i]) + 1}-9]*"
        for i in range(1, len(checkpoint))
        if checkpoint[i] != "9"
    )
    return f"{PARTITION_LOG.name}/{{{','.join(patterns)}}}"


def _with_replaced_at(entries_df: DataFrame) -> DataFrame:
    return entries_df.selectExpr(
        "*", f"lead(moved_at) {over(PARTITION_LOG.key[:-1], 'moved_at')} AS replaced_at"
    )
