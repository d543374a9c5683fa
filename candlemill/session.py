"""Spark session setup, the shared working directory, and helpers for running actions."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and cleanup, never results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job or stream runs more distinct plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Also applied to caller-provided sessions; see `apply_session_defaults`.
SCALE_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default Spark runs one listing task per path, up to 10,000, and the task overhead far exceeds the listing cost.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **SCALE_DEFAULTS}
# In local mode the data is small and on local disk: use small partitions and list directories on the driver.
LOCAL_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "512k",
    **LOCAL_LISTING,
}

_COALESCE_CACHED_PARTITIONS_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.RLock()


def build_session(
    app_name: str = "candlemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL defaults apply only to keys not set by `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        SQL_DEFAULTS | (LOCAL_DEFAULTS if is_local(spark) else {})
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the defaults that joins and stored tables rely on, without overriding explicit settings."""
    for key, value in (
        SCALE_DEFAULTS | (LOCAL_LISTING if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    When it is unset, only a session on a single machine falls back to a temporary folder of its
    own making, which lasts until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="candlemill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating lineage in a way that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    apply_session_defaults(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet for compression and column pruning.

    Upstream shuffle files are cleaned up immediately, so a long job retains only one step's shuffle data.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, prefix)
    apply_session_defaults(spark)
    with setting(spark, _SHUFFLE_FILE_CLEANUP_KEY, "true"):
        rows.write.parquet(staging_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the block."""
    with _setting_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    # By default even a small cached DataFrame keeps all shuffle partitions, and every action runs a task for each.
    with setting(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_KEY, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count of the DataFrame's session, which scales with cluster size."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def get_effective_parallelism(rows: DataFrame) -> int:
    """Return `get_shuffle_partitions`, capped at two per core in local mode, where more bring no benefit."""
    num_partitions = get_shuffle_partitions(rows)
    if is_local(rows.sparkSession):
        return min(
            num_partitions, 2 * rows.sparkSession.sparkContext.defaultParallelism
        )
    return num_partitions


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` at full parallelism ahead of compute-intensive work.

    Otherwise AQE coalesces partitions by size, and bars compress to only a few bytes each.
    """
    return rows.repartition(get_effective_parallelism(rows), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Each wrapper has its own copy of the local properties, where Spark tracks the thread's active query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
