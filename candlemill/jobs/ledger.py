"""Load a feed's numbered batches sequentially and record each load's counts in a ledger.

The counts compare a batch with the store's previous state, so they cannot be recomputed once a table has been
written. They are derived from the merge and staged in `pending_ledger` until both table writes complete.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.sql import exprs
from candlemill.functions.times import timestamp_literal
from candlemill.jobs.loading import ComputedIndicators
from candlemill.jobs.writes import insert_absent, write_merge, write_values
from candlemill.operators.bloom import bloom_split_by_key
from candlemill.operators.history import distinct_symbol_dates, with_date
from candlemill.operators.indicators import STANDARD_INDICATORS, IndicatorSet
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.merge import MergeResult, merge_batch, latest_per_key
from candlemill.operators.value_merge import ValueMergeResult, merge_values
from candlemill.schemas import (
    BAR_KEY,
    INDICATORS,
    LOAD_LEDGER,
    PENDING_LEDGER,
    PRICES,
    SESSION_KEY,
)
from candlemill.session import run_concurrently, new_scratch_path
from candlemill.sources.partitions import Partition
from candlemill.sources.store import Store


def load_batch(
    store: Store,
    deliveries: DataFrame,
    clock: datetime,
    indicator_set: IndicatorSet = STANDARD_INDICATORS,
) -> None:
    """Upsert one feed batch into `prices` and update `indicators` for the affected days.

    Bars are deduplicated by keeping the highest `delivery_id`. One row per symbol is written to `load_ledger`.
    Batches already in the ledger are skipped. An interrupted batch must be retried before any other is loaded.
    """
    batch_no, max_batch_no = deliveries.selectExpr(
        "min(batch_no)", "max(batch_no)"
    ).first()
    if batch_no != max_batch_no:
        raise ValueError(
            f"a load takes one batch, but got those from {batch_no} to {max_batch_no}"
        )
    if batch_no is not None:
        _apply_batch(store, deliveries, batch_no, clock, indicator_set)


def load_feed(
    store: Store,
    feed: DataFrame,
    clock: datetime,
    indicator_set: IndicatorSet = STANDARD_INDICATORS,
) -> None:
    """Load each batch in ascending order, as in `load_batch`. The feed is read once and partitioned by batch."""
    staging_path = new_scratch_path(store.spark, "feed")
    feed.write.partitionBy("batch_no").parquet(staging_path)
    batches = store.spark.read.schema(feed.schema).parquet(staging_path)
    for (batch_no,) in (
        batches.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
    ):
        _apply_batch(
            store,
            batches.filter(col("batch_no") == batch_no),
            batch_no,
            clock,
            indicator_set,
        )


def _apply_batch(
    store: Store,
    deliveries: DataFrame,
    batch_no: int,
    clock: datetime,
    indicator_set: IndicatorSet,
) -> None:
    prices, indicators, ledger, pending = map(
        store.table, (PRICES, INDICATORS, LOAD_LEDGER, PENDING_LEDGER)
    )
    (interrupted_batch, is_recorded), (bars, partitions) = run_concurrently(
        store.spark,
        lambda: _get_batch_progress(store, batch_no),
        lambda: prices.settle(
            latest_per_key(deliveries, BAR_KEY, "delivery_id", count_as="deliveries")
        ),
    )
    if is_recorded and interrupted_batch != batch_no:
        return
    if interrupted_batch not in (None, batch_no):
        raise ValueError(
            f"the load of batch {interrupted_batch} was stopped; load it again before batch {batch_no}"
        )

    price_merge, symbol_dates = run_concurrently(
        store.spark,
        lambda: merge_batch(prices.read(partitions), bars, BAR_KEY, clock).settled(),
        lambda: broadcast_if_small(distinct_symbol_dates(bars)),
    )
    computed = ComputedIndicators.of(
        _get_full_day_bars(price_merge, symbol_dates), indicator_set
    )
    indicator_merge = merge_values(
        indicators.scan(partitions), computed.by_bar, symbol_dates, indicator_set
    )

    def stage_counts() -> None:
        if interrupted_batch is None:
            pending.replace(
                _build_ledger_entries(price_merge, indicator_merge, batch_no, clock)
            )

    write_prices = partial(
        write_merge, prices, price_merge, partitions, after=stage_counts
    )
    run_concurrently(
        store.spark,
        lambda: write_values(
            indicators, indicator_merge, partitions, clock, after=write_prices
        ),
        lambda: computed.quarantine(store, clock),
    )
    insert_absent(ledger, pending.read(), [Partition()], among=f"batch_no = {batch_no}")


def _get_batch_progress(store: Store, batch_no: int) -> tuple[int | None, bool]:
    """Return the number of the interrupted batch, if any, and whether the ledger has rows for `batch_no`."""
    pending_batch, expected_rows = (
        store.read(PENDING_LEDGER).selectExpr("max(batch_no)", "count(*)").first()
    )
    ledger_rows = store.read(LOAD_LEDGER).filter(
        col("batch_no").isin(batch_no, pending_batch)
    )
    row_counts = dict(ledger_rows.groupBy("batch_no").count().collect())
    return (
        pending_batch if row_counts.get(pending_batch, 0) < expected_rows else None
    ), batch_no in row_counts


def _get_full_day_bars(merge: MergeResult, symbol_dates: DataFrame) -> DataFrame:
    """Return all post-merge bars for each symbol and date in `symbol_dates`."""
    copied_bars = bloom_split_by_key(
        with_date(merge.copied), symbol_dates, SESSION_KEY
    ).may_name
    candidates = copied_bars.unionByName(
        with_date(merge.joined).select(*copied_bars.columns)
    )
    return candidates.join(symbol_dates, list(SESSION_KEY), "left_semi")


def _build_ledger_entries(
    price_merge: MergeResult,
    indicator_merge: ValueMergeResult,
    batch_no: int,
    clock: datetime,
) -> DataFrame:
    actions = price_merge.written.selectExpr(
        "symbol", "deliveries", "action AS on_price"
    ).unionByName(indicator_merge.counts(), allowMissingColumns=True)
    count_exprs = exprs(
        "sum(deliveries) AS deliveries",
        *(
            f"count_if(on_price = '{action}') AS prices_{action}"
            for action in ("inserted", "revised", "rewritten")
        ),
        "coalesce(sum(inserted), 0) AS indicators_inserted",
        "coalesce(sum(updated), 0) AS indicators_updated",
    )
    by_symbol = actions.groupBy("symbol").agg(*count_exprs)
    return by_symbol.selectExpr(
        "*", f"{batch_no} AS batch_no", f"{timestamp_literal(clock)} AS loaded_at"
    )
