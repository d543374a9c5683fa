"""An external, partitioned table in the Spark catalog.

Overwriting a partition in place would delete existing files and lose rows if the job failed midway.
Instead, changed partitions are written to a new directory, and their catalog locations are then swapped
one partition at a time. Running queries and retried tasks can still read the previous files.
"""

from __future__ import annotations

import json
import math
import time
import uuid
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import exprs, literal
from candlemill.functions.times import HOUR, bucket_number
from candlemill.schemas import PARTITION_LOG, TableSpec
from candlemill.session import (
    checkpoint,
    is_local,
    run_concurrently,
    spread,
    get_effective_parallelism,
)
from candlemill.sources.partitions import (
    Partition,
    Partitions,
    day_clause,
    computed_partition_predicate,
    partition_predicate,
    partition_clause,
    partition_columns,
    partition_folders,
)

if TYPE_CHECKING:
    from candlemill.sources.store import Store

# By default, text formats write timestamps in local time and lose microsecond precision.
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
FORMAT_OPTIONS = {
    "parquet": {"parquet.page.verify-checksum.enabled": "true"},
    "json": _ISO_TIMESTAMP_OPTIONS,
    "csv": {**_ISO_TIMESTAMP_OPTIONS, "header": "true"},
}
# Hadoop may spawn a process for each local file it creates, so sidecar files double the cost of a small write.
# Parquet does not need them: its pages have checksums, and the catalog tracks which directories are complete.
NO_SIDECAR_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_MAX_CONCURRENT_STATEMENTS = 4
_SMALL_ROW_COUNT = 100_000
_FILES_PER_CORE = 4
_ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class Table:
    """A table in a store. Concurrent writers are not supported."""

    store: Store
    spec: TableSpec

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def name(self) -> str:
        """The qualified table name, for use with `spark.table` and SQL."""
        return f"{self.store.database}.{self.spec.name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def location(self) -> str:
        """Return the table's catalog location. For an unpartitioned table, it contains exactly the current rows."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )["location"]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def partitions(self, candidates: Partitions | None = None) -> set[Partition]:
        """Return the existing partitions, optionally limited to `candidates` without listing other dates."""
        if (candidates is not None and not candidates) or not self.exists():
            return set()
        if not self.spec.partition_types:
            return {Partition()}
        clauses = {f"PARTITION ({day_clause(day)})" for day, _ in candidates or ()}
        clauses = clauses if self.spec.dated_by and candidates is not None else [""]
        rows = self._run(
            [f"SHOW PARTITIONS {self.name} {clause}" for clause in clauses],
            with_rows=True,
        )
        existing = set(partition_folders(f"/{row.partition}/*" for row in rows))
        return existing if candidates is None else existing & set(candidates)

    def partitions_named(self, df: DataFrame) -> set[Partition]:
        """Return the partitions identified by the partition column values in `df`."""
        return set(self.rows_by_partition(df))

    def rows_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of `df` per partition, reading only the partition columns."""
        day = "unix_date(date)" if self.spec.dated_by else "int(NULL)"
        counts = (
            df.selectExpr(f"{day} AS day", f"{self.spec.split_by or 0} AS part")
            .groupBy("day", "part")
            .count()
        )
        return {Partition(day, part): count for day, part, count in counts.collect()}

    def partitions_for(self, symbols: Iterable[str]) -> set[Partition]:
        """Return the existing partitions that may contain any of the given symbols."""
        shards = {
            zlib.crc32(symbol.encode()) % self.store.shards() for symbol in symbols
        }
        return {
            p
            for p in self.partitions()
            if self.spec.split_by != "shard" or p.part in shards
        }

    def partitions_of(
        self, df: DataFrame, dated_by: str | None = None
    ) -> set[Partition]:
        """Return the target partitions for the rows of `df`, at most a few per calendar day.

        `dated_by` names a column of `df` to use instead of the table's time column.
        """
        if not self.spec.dated_by:
            return {Partition()}
        return {
            Partition(*row)
            for row in df.selectExpr(*self._numbers(dated_by)).distinct().collect()
        }

    def sizes_of(self, df: DataFrame, each: int = 1) -> dict[Partition, int]:
        """Return the row count per target partition, counting every input row as `each` stored rows."""
        partition_exprs = self._numbers() if self.spec.dated_by else ["int(NULL)"]
        counts = df.groupBy(*exprs(*partition_exprs)).count()
        return {Partition(*key): each * count for *key, count in counts.collect()}

    def settle(self, df: DataFrame) -> tuple[DataFrame, set[Partition]]:
        """Checkpoint `df` and return it with its target partitions, which are observed in the same job.

        Small results are coalesced to one Spark partition so that aggregating them needs no shuffle.
        """
        key_expr = f"struct({', '.join(self._numbers() if self.spec.dated_by else ['int(NULL)'])})"
        observation = Observation()
        result = checkpoint(
            df.observe(
                observation,
                *exprs(f"collect_set({key_expr}) AS places", "count(*) AS rows"),
            )
        )
        keys, count = map(observation.get.get, ("places", "rows"))
        return result.coalesce(1) if count <= _SMALL_ROW_COUNT else result, {
            Partition(*key) for key in keys
        }

    def within(self, df: DataFrame, partitions: Partitions) -> DataFrame:
        """Filter `df` to the rows that belong to the given partitions."""
        return (
            self._placed(df)
            .filter(computed_partition_predicate(self.spec, partitions))
            .select(*self.spec.columns)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for writing. Rows derived from it without another shuffle can be passed as `copied`."""
        partition_exprs = partition_columns(self.spec, self.store.shards())
        return self._dealt(
            df.withColumns(
                {name: F.expr(expr) for name, expr in partition_exprs.items()}
            )
        )

    def share_out(
        self, df: DataFrame, row_counts: Mapping[Partition, int]
    ) -> DataFrame:
        """Repartition `df` by key before a sort, sizing tasks from `row_counts`. Small inputs are left unchanged."""
        num_tasks = math.ceil(sum(row_counts.values()) / _ROWS_PER_TASK)
        return (
            df.repartition(
                max(num_tasks, get_effective_parallelism(df)), *self.spec.key
            )
            if num_tasks > 1
            else df
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the declared columns, optionally limited to the given partitions."""
        return self.stored(partitions).select(*self.spec.columns)

    def scan(self, partitions: Partitions | None = None) -> DataFrame:
        """Like `read`, but include the `date` partition column to allow partition pruning."""
        return self.stored(partitions).select(*self.spec.scanned_columns)

    def stored(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table with its catalog schema, including all partition columns."""
        if self.exists():
            df = self.spark.table(self.name)
        else:
            # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins with it.
            df = self.spark.read.schema(self.spec.stored_ddl).parquet().limit(0)
        return (
            df
            if partitions is None
            else df.filter(partition_predicate(self.spec, partitions))
        )

    def files(self, partitions: Partitions | None = None) -> DataFrame:
        """Return the path (`file`), size (`bytes`) and partition columns of each non-empty data file."""
        metadata_exprs = "_metadata.file_path AS file", "_metadata.file_size AS bytes"
        return (
            self.stored(partitions)
            .selectExpr(*self.spec.partition_types, *metadata_exprs)
            .distinct()
        )

    def append(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Append `df` as new files. Passing its target `partitions` avoids an extra pass over the data."""
        if not self.exists():
            self.replace(df)
            return
        targets = set(self.partitions_of(df) if partitions is None else partitions)
        self._move(
            {
                partition: self._new_folder()
                for partition in targets - self.partitions(targets)
            }
        )
        self._sorted(self._dealt(self._placed(df), targets)).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        copied: DataFrame | None = None,
        metrics: Mapping[str, str] | None = None,
        after: Callable[[], object] | None = None,
    ) -> dict[str, int]:
        """Overwrite the whole table, or the given partitions, with `df` and any `copied` rows.

        Copied rows are written without a shuffle, so they should come directly from the table's files.
        `metrics` maps names to numeric or boolean expressions over `df`. Their sums are returned along with
        the `copied` row count. Only the write tasks accumulate them, so retries do not double-count.

        If `partitions` comes from `sizes_of`, a large write is repartitioned by row count instead of byte size.
        The `after` callback runs concurrently with the write, which is committed only if the callback succeeds.
        """
        if partitions is not None and not partitions:
            return {}
        metric_exprs = {
            name: f"bigint({expression})"
            for name, expression in (metrics or {}).items()
        }
        output = self._placed(df, metric_exprs | {"copied": "0L"})
        output = (
            self._dealt_by_size(output, partitions)
            if isinstance(partitions, Mapping)
            else self._dealt(output)
        )
        if copied is not None:
            output = output.unionByName(
                self._placed(copied, {"copied": "1L"}), allowMissingColumns=True
            )
        observation = Observation()
        if metrics:
            sums = (
                F.expr(f"coalesce(sum(count_{name}), 0) AS {name}")
                for name in (*metric_exprs, "copied")
            )
            output = output.observe(observation, *sums)
        written = (
            run_concurrently(self.spark, partial(self._write, output), after)[0]
            if after
            else self._write(output)
        )
        if partitions is not None and (unexpected := written.keys() - set(partitions)):
            raise ValueError(
                f"rows for {self.spec.name} lie outside the partitions to replace, as in {unexpected.pop()}"
            )
        self._move(
            dict.fromkeys(self.partitions() if partitions is None else partitions)
            | written
        )
        return observation.get if metrics else {}

    def drop(self, partitions: Partitions) -> None:
        """Drop the given partitions as a metadata-only operation."""
        self._move(dict.fromkeys(partitions))

    def register(self, folders: Mapping[Partition, str | None]) -> None:
        """Register each partition's store-relative location in the catalog. Partitions without one are dropped."""

        def location_clause(folder: str) -> str:
            return f"LOCATION {literal(f'{self.store.location}/{folder}')}"

        spec = self.spec
        existing = self.partitions(
            [partition for partition, folder in folders.items() if folder]
        )
        if not self.exists():
            options = ", ".join(
                " ".join(map(literal, option))
                for option in FORMAT_OPTIONS[spec.file_format].items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.stored_ddl}) USING {spec.file_format} "
                + (f"OPTIONS ({options}) " if options else "")
                + (
                    f"PARTITIONED BY ({', '.join(spec.partition_types)}) "
                    if spec.partition_types
                    else ""
                )
                + location_clause(
                    spec.name if spec.partition_types else folders[Partition()]
                )
            )
        moved, added, dropped = [], [], []
        for partition, folder in folders.items():
            clause = partition_clause(spec, partition)
            if partition in existing:
                moved.append(f"{clause} SET {location_clause(folder)}")
            elif clause and folder:
                added.append(f"{clause} {location_clause(folder)}")
            elif clause:
                dropped.append(clause)
        self._run([f"ALTER TABLE {self.name} {change}" for change in moved])
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(added)}")
        if dropped:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(dropped)}"
            )

    def _run(self, statements: Sequence[str], with_rows: bool = False) -> list[Row]:
        """Run SQL statements, concurrently if many: each covers one date or partition and blocks on the metastore."""

        def run_serially(batch: Sequence[str]) -> list[Row]:
            results = [self.spark.sql(statement) for statement in batch]
            return [row for result in results if with_rows for row in result.collect()]

        if len(statements) <= _MAX_CONCURRENT_STATEMENTS:
            return run_serially(statements)
        workers = (
            partial(run_serially, statements[i::_MAX_CONCURRENT_STATEMENTS])
            for i in range(_MAX_CONCURRENT_STATEMENTS)
        )
        return [row for rows in run_concurrently(self.spark, *workers) for row in rows]

    def _move(self, folders: Mapping[Partition, str | None]) -> None:
        if folders or not self.exists():
            # A log entry without a folder records that the table exists even though it is empty.
            to_log = folders or {Partition(): None}
            commit = {
                "table_name": self.spec.name,
                "moved_at": time.time_ns() // 1000,
                "shards": self.store.shards(),
            }
            entries = [
                {**commit, **partition._asdict(), "folder": folder}
                for partition, folder in to_log.items()
            ]
            self.store.log(pa.Table.from_pylist(entries).select(PARTITION_LOG.columns))
            self.register(folders)

    def _numbers(self, dated_by: str | None = None) -> list[str]:
        """Return the SQL expressions that compute a row's `Partition` fields."""
        date_expr, *part_exprs = partition_columns(
            self.spec, self.store.shards(), dated_by
        ).values()
        return [
            f"unix_date({date_expr})",
            *(f"coalesce({expr}, 0)" for expr in part_exprs),
        ]

    def _new_folder(self) -> str:
        # The underscore hides these files from direct reads of the table directory, which would include stale rows.
        return f"{self.spec.name}/_files/{uuid.uuid4().hex}"

    def _placed(
        self, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Cast `df` to the table schema, adding the partition columns and a `count_<name>` column per metric."""
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.spec.types.items()
        )
        typed = df.selectExpr(
            *casts,
            *(f"{expr} AS count_{name}" for name, expr in (metrics or {}).items()),
        )
        partition_exprs = (
            f"{expr if name == 'date' else f'coalesce({expr}, 0)'} AS {name}"
            for name, expr in partition_columns(self.spec, self.store.shards()).items()
            if name not in self.spec.columns
        )
        return typed.selectExpr("*", *partition_exprs)

    def _dealt(self, df: DataFrame, targets: Partitions = ()) -> DataFrame:
        """Rebalance `df` for writing, splitting large partitions across tasks and keeping small ones in one file.

        Rebalancing only splits at millions of rows, so when `targets` lists just a few partitions, rows are
        salted by the leading key column. Spark coalesces the salted partitions again if they are small.
        In local mode, file creation costs more than writing the data, so it is spread across all cores.
        """
        partition_cols = list(self.spec.partition_types) if self.spec.dated_by else []
        if partition_cols and is_local(self.spark):
            return spread(df, partition_cols)
        cores = self.spark.sparkContext.defaultParallelism
        num_salts = (
            min(cores, _FILES_PER_CORE * cores // len(targets))
            if partition_cols and targets
            else 1
        )
        if num_salts < 2:
            return df.hint("rebalance", *partition_cols)
        salted = df.selectExpr(
            "*", f"pmod(xxhash64({self.spec.key[0]}), {num_salts}) AS lane"
        )
        return salted.hint("rebalance", *partition_cols, "lane").drop("lane")

    def _dealt_by_size(
        self, df: DataFrame, row_counts: Mapping[Partition, int]
    ) -> DataFrame:
        """Repartition `df` by row count when it is too large to sort in a single wave of tasks.

        Rebalancing uses shuffle bytes, but a row takes ten times as much space in the writer's sort. Large
        partitions are salted by series and hour, which keeps adjacent rows in the same file.
        """
        spec = self.spec
        num_tasks = math.ceil(sum(row_counts.values()) / _ROWS_PER_TASK)
        if num_tasks <= self.spark.sparkContext.defaultParallelism or not spec.dated_by:
            return self._dealt(df)
        salt_key = ", ".join(
            bucket_number(name, HOUR) if spec.types[name] == "TIMESTAMP" else name
            for name in spec.key
        )
        num_salts = math.ceil(max(row_counts.values()) / _ROWS_PER_TASK)
        return df.repartition(
            num_tasks,
            *spec.partition_types,
            F.expr(f"pmod(xxhash64({salt_key}), {num_salts})"),
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort by key within partitions so that single-symbol reads can skip most of each file."""
        projected = df.selectExpr(*self.spec.stored_types)
        return projected.sortWithinPartitions(
            *self.spec.partition_types, *self.spec.key
        )

    def _write(self, df: DataFrame) -> dict[Partition, str]:
        """Write `df` to a new directory and return each partition's store-relative location."""
        spec, folder = self.spec, self._new_folder()
        target = f"{self.store.location}/{folder}"
        writer = self._sorted(df).write.options(**FORMAT_OPTIONS[spec.file_format])
        if spec.file_format == "parquet":
            writer = writer.options(**NO_SIDECAR_FILE_OPTIONS)
        writer.save(target, spec.file_format, partitionBy=list(spec.partition_types))
        if not spec.partition_types:
            return {Partition(): folder}
        files = self.spark.read.load(
            target, spec.file_format, spec.stored_ddl, recursiveFileLookup=True
        ).inputFiles()
        return {
            partition: f"{folder}/{subfolder}"
            for partition, subfolder in partition_folders(files).items()
        }
