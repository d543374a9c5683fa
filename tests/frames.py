"""Helpers for building small DataFrames and collecting results. All symbols and prices in the tests are synthetic."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.schemas import (
    ALERT_RULES,
    INDICATORS,
    PRICES,
    RAW_BARS,
    WATCHLIST,
    TableSpec,
)
from candlemill.sources.partitions import Partition, to_epoch_day
from candlemill.sources.store import DEFAULT_NUM_SHARDS, Store

NOON = datetime(2024, 1, 2, 12, 0, tzinfo=UTC)


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from noon on the test trading day."""
    return NOON + timedelta(minutes=minutes, **kwargs)


def money(number: float | str) -> Decimal:
    return Decimal(str(number))


def make_arrow_table(ddl: str, records: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or sequences, null-filling missing fields and casting decimal columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        dict(record if isinstance(record, Mapping) else zip(schema.names, record))
        for record in records
    ]
    for field in schema:
        if pa.types.is_decimal(field.type):
            for record in row_dicts:
                if record.get(field.name) is not None:
                    record[field.name] = round(
                        money(record[field.name]), field.type.scale
                    )
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, schema: TableSpec | str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            schema.ddl if isinstance(schema, TableSpec) else schema, records
        )
    )


def bar(symbol: str, ts: datetime, close: float, **overrides) -> dict:
    return {
        "symbol": symbol,
        "ts": ts,
        "o": close,
        "h": close,
        "l": close,
        "c": close,
        "v": 100,
        **overrides,
    }


def series(
    closes: Iterable[float],
    symbol: str = "AAA",
    start: datetime = NOON,
    step_s: float = 60,
) -> list[dict]:
    """Build evenly spaced bars with the given closing prices."""
    return [
        bar(symbol, start + timedelta(seconds=step_s * index), close)
        for index, close in enumerate(closes)
    ]


def prices(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, PRICES, bars)


def indicators(spark: SparkSession, *records: Sequence) -> DataFrame:
    return make_df(spark, INDICATORS, records)


def watchlist(spark: SparkSession, *symbols: str | None) -> DataFrame:
    return make_df(spark, WATCHLIST, [(1, symbol) for symbol in symbols])


def make_fetch_rows(fetch_id: int, bars: Iterable[Mapping]) -> list[dict]:
    """Convert bars to raw vendor rows for one fetch. Row IDs increase across and within fetches."""
    return [
        {
            "row_id": fetch_id * 10_000 + index,
            "fetch_id": fetch_id,
            "fetched_at": at(hours=6, seconds=fetch_id),
            "symbol": row["symbol"],
            "bar_time": f"{row['ts']:%Y-%m-%d %H:%M:%S}",
            **{
                name: row[name[0]]
                for name in ("open", "high", "low", "close", "volume")
            },
        }
        for index, row in enumerate(bars)
    ]


def batch(batch_no: int, bars: Iterable[Mapping]) -> list[dict]:
    """Convert bars to delivery records for one feed batch. Delivery IDs increase across and within batches."""
    return [
        {**row, "batch_no": batch_no, "delivery_id": batch_no * 10_000 + index}
        for index, row in enumerate(bars)
    ]


def vendor_rows(spark: SparkSession, *fetches: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, RAW_BARS, [row for fetch in fetches for row in fetch])


def rules(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one alert rule per set of column overrides. The default is "AAA above 260 in the last ten minutes"."""
    defaults = {
        "title": "high",
        "symbol": "AAA",
        "lookback_s": 600,
        "op": "gt",
        "threshold": 260.0,
        "is_paused": False,
    }
    return make_df(
        spark,
        ALERT_RULES,
        [{"rule_id": f"r{n}", **defaults, **rule} for n, rule in enumerate(overrides)],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    return [value for (value,) in rows(df.orderBy(order_by), name)]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_decimal(data_type):
        return pa.float64()
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def to_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert to pandas with decimals as floats and timestamps in UTC, sorted by `order_by`."""
    table = df.toArrow()
    normalized_schema = pa.schema(
        [(field.name, _normalize_type(field.type)) for field in table.schema]
    )
    return (
        table.cast(normalized_schema)
        .to_pandas()
        .sort_values(list(order_by), ignore_index=True)
    )


def get_shard_partition(symbol: str, ts: datetime) -> Partition:
    return Partition(
        to_epoch_day(ts.date()), zlib.crc32(symbol.encode()) % DEFAULT_NUM_SHARDS
    )


def get_input_files(df: DataFrame) -> list[Path]:
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid Parquet so that any read fails."""
    for file in files:
        file.write_bytes(b"no longer Parquet")


def reopen_store(store: Store) -> Store:
    """Simulate a fresh catalog by reopening the store through a symlink that this session has never seen."""
    symlink = Path(f"{store.location}-{uuid.uuid4().hex}")
    symlink.symlink_to(store.location)
    return Store(store.spark, str(symlink))


def count_rows_on_disk(store: Store, *specs: TableSpec) -> int:
    """Count the rows in all of the tables' Parquet files, including superseded rows."""
    files = (
        file
        for spec in specs
        for file in Path(store.location, spec.name).rglob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)
