"""Recurring maintenance job: load all pending fetches as if applied sequentially, then apply retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from candlemill.functions.numbers import fits_indicator_type
from candlemill.functions.sql import exprs
from candlemill.functions.times import timestamp_literal
from candlemill.jobs.loading import quarantine_oversized, quarantine_vendor_rows
from candlemill.jobs.retention import RETENTION_DAYS, apply_retention
from candlemill.jobs.writes import upsert_rows
from candlemill.operators.bloom import bloom_split_by_minute
from candlemill.operators.indicators import (
    STANDARD_INDICATORS,
    compute_session_indicators,
    stack_indicators,
)
from candlemill.operators.joins import broadcast_if_small, join_by_bar
from candlemill.operators.merge import absent_rows
from candlemill.operators.normalize import deduplicate_bars, normalize_indicator_values
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    FETCH_VERSIONS,
    INDICATORS,
    LOADED_FETCHES,
    PRICES,
)
from candlemill.session import cached, checkpoint, run_concurrently
from candlemill.sources.store import Store

_VERSIONS = [name for name in FETCH_VERSIONS.columns if name not in BAR_KEY]


def _get_latest_versions(bars: DataFrame) -> DataFrame:
    """Return each bar's values and indicators, each from the latest fetch that provides it, with those fetch IDs."""
    indicator_versions = compute_session_indicators(
        bars, within=["fetch_id"]
    ).selectExpr(
        *BAR_KEY,
        *STANDARD_INDICATORS.series,
        *(
            f"IF({fits_indicator_type(name)}, fetch_id, NULL) AS {name}_fetch"
            for name in STANDARD_INDICATORS.series
        ),
    )
    bar_versions = bars.selectExpr(*BAR_KEY, *BAR_VALUES, "fetch_id AS bar_fetch")
    agg_exprs = [f"max_by({name}, bar_fetch) AS {name}" for name in BAR_VALUES]
    agg_exprs += [
        f"max_by({name}, {name}_fetch) AS {name}" for name in STANDARD_INDICATORS.series
    ]
    combined = bar_versions.unionByName(indicator_versions, allowMissingColumns=True)
    return combined.groupBy(*BAR_KEY).agg(
        *exprs(*agg_exprs), *(F.max(name).alias(name) for name in _VERSIONS)
    )


def load_fetches(store: Store, vendor_rows: DataFrame, clock: datetime) -> None:
    """Upsert prices and indicators as if these and all previously loaded fetches were applied in `fetch_id` order.

    Indicators are computed per fetch from that fetch's own bars. A later fetch overwrites only the keys
    it produces, so every key ends up with the value from the latest fetch that provides it. `fetch_versions`
    tracks that fetch and is written first, so a late-arriving fetch never overwrites a newer one.
    """
    versions_table = store.table(FETCH_VERSIONS)
    with cached(deduplicate_bars(vendor_rows, within=["fetch_id"])) as bars:
        partitions = versions_table.partitions_of(bars)
        existing = bloom_split_by_minute(
            versions_table.read(partitions), bars, ["symbol"]
        )
        known_versions = existing.may_name.selectExpr(
            *BAR_KEY, f"struct({', '.join(_VERSIONS)}) AS known"
        )
        incoming, _ = run_concurrently(
            store.spark,
            lambda: checkpoint(join_by_bar(_get_latest_versions(bars), known_versions)),
            lambda: quarantine_oversized(
                store, bars, STANDARD_INDICATORS, clock, within=["fetch_id"]
            ),
        )
        all_versions = existing.may_name.unionByName(
            incoming.select(*FETCH_VERSIONS.columns)
        )
        latest_versions = all_versions.groupBy(*BAR_KEY).agg(
            *(F.max(name).alias(name) for name in _VERSIONS)
        )
        versions_table.replace(latest_versions, partitions, existing.others)

    def is_latest(name: str) -> str:
        return f"{name}_fetch >= coalesce(known.{name}_fetch, {name}_fetch)"

    values = incoming.selectExpr(
        *BAR_KEY,
        *(
            f"IF({is_latest(name)}, {name}, NULL) AS {name}"
            for name in STANDARD_INDICATORS.series
        ),
    )
    run_concurrently(
        store.spark,
        lambda: upsert_rows(
            store.table(PRICES), incoming.filter(is_latest("bar")), clock, partitions
        ),
        lambda: upsert_rows(
            store.table(INDICATORS),
            normalize_indicator_values(stack_indicators(values)),
            clock,
            partitions,
        ),
    )


def run_maintenance(
    store: Store,
    vendor_rows: DataFrame,
    clock: datetime,
    days: int = RETENTION_DAYS,
    since: datetime | None = None,
) -> DataFrame:
    """Load fetches not yet recorded in `loaded_fetches`, apply retention, and return the retention report.

    A fetch that has gained rows is reloaded. Progress is recorded only after both tables are written.
    Pass `since` to avoid scanning a large vendor archive: only rows fetched at or after it are considered.
    """
    progress_table = store.table(LOADED_FETCHES)
    if since is not None:
        vendor_rows = vendor_rows.filter(f"fetched_at >= {timestamp_literal(since)}")
    fetch_counts = vendor_rows.groupBy("fetch_id").agg(expr("count(*) AS vendor_rows"))
    pending_fetches = broadcast_if_small(
        absent_rows(progress_table.read(), fetch_counts, LOADED_FETCHES.key)
    )
    min_id, max_id = pending_fetches.selectExpr(
        "min(fetch_id)", "max(fetch_id)"
    ).first()
    if min_id is not None:
        batch = vendor_rows.filter(col("fetch_id").between(min_id, max_id)).join(
            pending_fetches, "fetch_id", "left_semi"
        )
        run_concurrently(
            store.spark,
            lambda: load_fetches(store, batch, clock),
            lambda: quarantine_vendor_rows(store, batch),
        )
        progress_table.append(
            pending_fetches.selectExpr("*", f"{timestamp_literal(clock)} AS loaded_at")
        )
    return apply_retention(store, clock, days)
