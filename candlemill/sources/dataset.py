"""Readers for a data directory with one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return read_files(spark, f"{data_dir}/{spec.name}.parquet", spec)


def read_files(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet file or directory at `path` using the table's declared schema."""
    return spark.read.schema(spec.ddl).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream a table from `data_dir`. Its files are unordered, so all available files form one micro-batch."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return spark.readStream.schema(spec.ddl).parquet(
        f"{data_dir}/{{{spec.name}.parquet}}"
    )


def stream_files(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A backlog is split into micro-batches."""
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
