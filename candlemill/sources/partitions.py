"""Partitioning of stored tables: by UTC date, then by symbol shard or hour."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np

from candlemill.functions.times import HOUR, bucket_number, utc_date
from candlemill.schemas import TableSpec

HOURS_PER_DAY = 24

# Larger than any day or part, so it is both the multiplier for packing the two into one integer and the null-day sentinel.
_OUT_OF_RANGE_DAY = 2**31
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONED_FILE = re.compile(r"/(date=([^/]+)(?:/\w+=(\d+))?|whole=0)/[^/]+$")


class Partition(NamedTuple):
    """An epoch `day` and its subpartition `part`. The day is `None` for null timestamps and undated tables."""

    day: int | None = None
    part: int = 0


Partitions = Collection[Partition]


def to_epoch_day(day: date | str) -> int:
    """Convert to an epoch day, which unlike a Python date can represent vendor placeholders outside years 1-9999."""
    return int(np.datetime64(day, "D").astype(int))


def expand_hourly_partitions(
    partitions: Partitions, before: int = 0, after: int = 0
) -> set[Partition]:
    """Expand each hourly partition to include the preceding `before` hours and the following `after` hours."""
    epoch_hours = {
        day * HOURS_PER_DAY + hour + offset
        for day, hour in partitions
        for offset in range(-before, after + 1)
    }
    return {Partition(*divmod(epoch_hour, HOURS_PER_DAY)) for epoch_hour in epoch_hours}


def partition_columns(
    spec: TableSpec, shards: int, time_col: str | None = None
) -> dict[str, str]:
    """Return the SQL expression for each partition column. `time_col` overrides `spec.dated_by`."""
    time_col = time_col or spec.dated_by
    expressions = {
        "date": "date" if time_col == "date" else utc_date(time_col),
        "shard": f"CAST(crc32(CAST(coalesce(symbol, '') AS BINARY)) % {shards} AS INT)",
        "hour": f"CAST(pmod({bucket_number(time_col, HOUR)}, {HOURS_PER_DAY}) AS INT)",
        "whole": "0",
    }
    return {name: expressions[name] for name in spec.partition_types}


def partition_predicate(spec: TableSpec, partitions: Partitions) -> str:
    """Build a predicate matching `partitions` that can be pushed down to the metastore."""
    if not spec.dated_by or not partitions:
        return "true" if partitions else "false"
    days_by_part = defaultdict(list)
    for day, part in partitions:
        days_by_part[part].append(day)

    def build_predicate(part: int, days: list[int | None]) -> str:
        dates = ", ".join(_date_literal(day) for day in days if day is not None)
        date_predicate = " OR ".join(
            [f"date IN ({dates})"] * bool(dates) + ["date IS NULL"] * (None in days)
        )
        return (
            f"({date_predicate}) AND {spec.split_by} = {part}"
            if spec.split_by
            else date_predicate
        )

    return " OR ".join(
        build_predicate(part, days) for part, days in days_by_part.items()
    )


def computed_partition_predicate(spec: TableSpec, partitions: Partitions) -> str:
    """Like `partition_predicate`, but for computed partition columns: one IN lookup instead of a condition per part."""
    if not spec.dated_by or not spec.split_by or not partitions:
        return partition_predicate(spec, partitions)
    packed_keys = ", ".join(
        f"{(_OUT_OF_RANGE_DAY if day is None else day) * _OUT_OF_RANGE_DAY + part}L"
        for day, part in partitions
    )
    return f"coalesce(unix_date(date), {_OUT_OF_RANGE_DAY}L) * {_OUT_OF_RANGE_DAY}L + {spec.split_by} IN ({packed_keys})"


def partition_clause(spec: TableSpec, partition: Partition) -> str:
    """Build the `PARTITION` clause for an `ALTER TABLE` statement."""
    day, part = partition
    values = (
        day_clause(day) if name == "date" else f"{name} = {part}"
        for name in spec.partition_types
    )
    return f"PARTITION ({', '.join(values)})" if spec.partition_types else ""


def day_clause(day: int | None) -> str:
    """Build the partial partition spec shared by all partitions of `day`."""
    return f"date = {_date_literal(day)}"


def partition_folders(file_paths: Iterable[str]) -> dict[Partition, str]:
    """Parse Spark output file paths into a mapping from partition to subdirectory."""
    parsed_paths = {
        _PARTITIONED_FILE.search(unquote(path)).groups() for path in file_paths
    }
    return {
        Partition(
            None if day in (None, _NULL_PARTITION) else to_epoch_day(day),
            int(part or 0),
        ): subdir
        for subdir, day, part in parsed_paths
    }


def _date_literal(day: int | None) -> str:
    return "NULL" if day is None else f"DATE '{np.datetime64(day, 'D')}'"
