"""Join the stream of bars with the stream of their indicator values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.writes import upsert_latest
from candlemill.operators.joins import join_by_bar
from candlemill.schemas import BARS_WITH_INDICATORS, JOIN_BARS, JOIN_VALUES
from candlemill.session import run_concurrently
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_stream


def start_bars_with_indicators(
    store: Store, bars: DataFrame, indicators: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `bars_with_indicators` as a left join of bars with their indicator values.

    Either side can arrive arbitrarily late, and a bar's unmatched row must be retracted once a value
    arrives. Spark's built-in stream-stream join supports neither, so both sides are persisted in tables.
    """
    combined = bars.selectExpr(*JOIN_BARS.columns, "true AS is_bar").unionByName(
        indicators.selectExpr(*JOIN_VALUES.columns, "false AS is_bar"),
        allowMissingColumns=True,
    )

    def process_batch(batch: DataFrame) -> None:
        left = store.table(JOIN_BARS)
        right = store.table(JOIN_VALUES)
        bar_partitions, indicator_partitions = run_concurrently(
            store.spark,
            lambda: upsert_latest(
                left, batch.filter("is_bar"), "struct(updated_at, c, v)"
            ),
            lambda: upsert_latest(
                right, batch.filter("NOT is_bar"), "struct(updated_at, value)"
            ),
        )
        affected = {*bar_partitions, *indicator_partitions}
        store.table(BARS_WITH_INDICATORS).replace(
            join_by_bar(left.read(affected), right.read(affected)), affected
        )

    return start_stream(
        store, BARS_WITH_INDICATORS.name, combined, process_batch, every
    )
