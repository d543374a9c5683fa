"""Scratch stores for named queries that write data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.setup import import_tables, estimate_shard_count
from candlemill.schemas import TableSpec
from candlemill.sources.dataset import read_table
from candlemill.sources.store import Store


def new_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared directory."""
    return Store.scratch(spark)


def create_sized_store(bars: DataFrame) -> Store:
    """Create an empty store sized for `bars`. It will not grow beyond that size, so no spare shards are needed."""
    return Store.scratch(bars.sparkSession, estimate_shard_count(bars, at_least=2))


def store_with_copies(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Store:
    """Copy the given tables from `data_dir` into a new store whose shard count is based on the first table."""
    sources = {spec: read_table(spark, data_dir, spec) for spec in specs}
    store = create_sized_store(sources[specs[0]])
    import_tables(store, sources)
    return store
