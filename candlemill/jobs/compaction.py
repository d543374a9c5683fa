"""Compact small files and the partition log, and list folders that no table references anymore."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import exprs, literal
from candlemill.functions.times import timestamp_literal
from candlemill.operators.joins import broadcast_if_small
from candlemill.schemas import MAIN_TABLES, TableSpec
from candlemill.session import run_concurrently, spread
from candlemill.sources.store import Store
from candlemill.sources.table import Table

TARGET_FILE_BYTES = 256 * 2**20

log = logging.getLogger(__name__)


def compact_store(
    store: Store,
    tables: Sequence[TableSpec] = MAIN_TABLES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Compact the tables and the partition log, and return the number of rewritten partitions per table.

    The data is unchanged. Each partition switches to its new files atomically, so an interruption neither
    loses nor duplicates rows, and a rerun finishes the rest. Pause the store's other writers while this runs.
    """
    if target_bytes < 1 or not tables:
        raise ValueError("name at least one table, and a target of at least one byte")
    rewritten = run_concurrently(
        store.spark,
        *(partial(compact, store.table(spec), target_bytes) for spec in tables),
    )
    store.fold_log()
    return {spec.name: count for spec, count in zip(tables, rewritten)}


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions that have more files than their size requires, and return the number rewritten.

    Compacted data compresses better, so a rewritten partition may fit into even fewer files. Such
    partitions are compacted again immediately, which makes a subsequent compaction a no-op.
    """
    spec = table.spec
    rewritten = set()
    candidates = None
    partition_expr = f"struct({', '.join(spec.partition_types) or 0}) AS partition"
    while table.exists():
        file_counts = (
            table.files(candidates)
            .groupBy(expr(partition_expr))
            .agg(
                *exprs(
                    "count(*) AS files", f"ceil(sum(bytes) / {target_bytes}) AS pieces"
                )
            )
        )
        fragmented = broadcast_if_small(file_counts.filter("files > pieces"))
        if not (candidates := table.partitions_named(fragmented.select("partition.*"))):
            break
        df = (
            table.stored(candidates)
            .selectExpr("*", partition_expr)
            .join(fragmented, "partition")
        )
        bucketed = df.selectExpr(
            "*", f"pmod(xxhash64({', '.join(spec.key)}), pieces) AS piece"
        )
        table.replace(
            table.read([]), candidates, spread(bucketed, ["partition", "piece"])
        )
        rewritten |= candidates
    log.info("compacted %d partitions of %s", len(rewritten), spec.name)
    return len(rewritten)


def superseded(store: Store, cutoff: datetime) -> DataFrame:
    """Return the `table_name`, `path` and `replaced_at` of each folder replaced at or before `cutoff`.

    A write is logged before the catalog is updated and may be interrupted in between, so a folder is listed
    only if the log marks it as replaced and no catalog table references it. Nothing is deleted.
    """

    def get_active_locations(table: Table) -> DataFrame:
        if table.spec.partition_types:
            return table.files().selectExpr(
                "regexp_replace(file, '/[^/]*$', '') AS place"
            )
        return store.spark.sql(f"SELECT {literal(table.location())} AS place")

    logged = (
        store.folders()
        .select("table_name", "folder", "path", "replaced_at")
        .unionByName(store.folded_entries())
    )
    replaced = logged.filter(
        f"path IS NOT NULL AND replaced_at <= {timestamp_literal(cutoff)}"
    )
    if locations := [
        get_active_locations(store.table(spec)) for spec in store.tables()
    ]:
        active = reduce(DataFrame.union, locations).selectExpr(
            "regexp_extract(place, '.*/([^/]+/_files/.*)') AS folder"
        )
        # Paths and URIs escape special characters in partition values differently, so strip those before comparing.
        join_key_expr = "regexp_replace(folder, '%(25)*[0-9A-F]{2}|[+]', '') AS plain"
        replaced = replaced.selectExpr("*", join_key_expr).join(
            active.selectExpr(join_key_expr), "plain", "left_anti"
        )
    return replaced.select("table_name", "path", "replaced_at")
