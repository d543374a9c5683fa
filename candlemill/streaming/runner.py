"""Helpers for starting `foreachBatch` streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.session import apply_session_defaults
from candlemill.sources.store import Store

log = logging.getLogger(__name__)


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval, such as "5 minutes". If omitted, the query processes all available
    data and stops. The checkpoint is saved in the store under `name`, so a restart resumes from it.
    An interrupted batch is reprocessed.
    """
    return start_numbered_stream(
        store, name, stream_df, lambda batch_df, _: process_batch(batch_df), every
    )


def start_numbered_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but `process_batch` also receives the batch ID, which is stable across retries."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streams run in a cloned session where AQE may be disabled. The union rebinds the batch to the original session.
        process_batch(
            store.spark.read.schema(batch_df.schema).parquet().limit(0).union(batch_df),
            batch_id,
        )
        log.info("stream %s has taken in batch %d", name, batch_id)

    apply_session_defaults(store.spark)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.start(checkpointLocation=store.stream_checkpoint(name))
