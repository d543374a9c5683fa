"""Compute finalized alerts and indicator values from a live feed that delivers bars in numbered batches.

Unlike the other streams, these accept data only within an allowed lateness and use Spark's state store.
The watermark (`horizon`) is the latest bar time seen so far minus that lateness. Minutes before the
watermark are final, so output rows are never retracted. Bars that arrive behind it are quarantined.

Each trigger must process one feed batch, so set `maxFilesPerTrigger` to the number of files per batch.
Batches that arrive in the same trigger are treated as one, with the highest of their batch numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.functions.numbers import fits_indicator_type
from candlemill.functions.sql import exprs
from candlemill.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    from_micros,
    timestamp_literal,
    shift,
)
from candlemill.jobs.alerting import DEFAULT_RECEIVER
from candlemill.jobs.loading import ComputedIndicators
from candlemill.jobs.writes import insert_absent
from candlemill.operators import alerts
from candlemill.operators.alerts import (
    PRICE_SERIES_KEY,
    STANDARD_LOOKBACK_S,
    STANDARD_THRESHOLD,
)
from candlemill.operators.exchanges import UTC_DAYS, ExchangeZones
from candlemill.operators.indicators import STANDARD_INDICATORS, IndicatorSet
from candlemill.operators.joins import salted_join
from candlemill.schemas import (
    FINAL_INDICATORS,
    LATE_BARS,
    LATE_SESSION_BARS,
    LATE_TIMELINE_BARS,
    LATE_WINDOW_BARS,
    LIVE_OUTBOX,
    LIVE_TIMELINE,
    LIVE_WINDOWS,
    TableSpec,
)
from candlemill.session import (
    checkpoint,
    run_concurrently,
    setting,
    spread,
    get_effective_parallelism,
)
from candlemill.sources.store import Store
from candlemill.sources.table import Table
from candlemill.streaming.horizon import (
    WatermarkAdvance,
    validate_lateness,
    explode_report_points,
    build_series_reports,
    drop_superseded_deliveries,
)
from candlemill.streaming.runner import start_stream
from candlemill.streaming.sessions import explode_report_values, build_session_reports

DEFAULT_LATENESS_S = 10 * MINUTE

# Sentinel lookback (`reach`) for symbols without rules: their bars advance the watermark but are never evaluated.
_UNWATCHED = -1


def start_live_notifications(
    store: Store,
    deliveries: DataFrame,
    rules: DataFrame,
    lateness_s: int = DEFAULT_LATENESS_S,
    receiver: str = DEFAULT_RECEIVER,
    every: str | None = None,
) -> StreamingQuery:
    """Append a message to `live_outbox` whenever a price rule fires or resolves in a finalized minute.

    A rule's status is derived from the last finalized bar of its series, so no per-rule state is needed
    and a hot symbol's rules can be evaluated across many tasks. The rules must not change for the lifetime
    of the stream. Late deliveries are written to `late_bars`.
    """
    rules = checkpoint(alerts.filter_price_rules(alerts.filter_active_rules(rules)))
    lookbacks = alerts.with_capped_lookback(rules).select("symbol", "reach").distinct()
    series = (
        drop_superseded_deliveries(deliveries, ["symbol"])
        .join(lookbacks, "symbol", "left")
        .fillna({"reach": _UNWATCHED})
    )

    def build_messages(reports: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        points = explode_report_points(reports).selectExpr(
            "*", f"timestamp_seconds(minute * {MINUTE}) AS evaluated_at"
        )
        steps = points.where(f"unix_micros(evaluated_at) >= {advance.since}L")
        return alerts.format_alert_messages(
            alerts.status_changes_from_steps(rules, steps, PRICE_SERIES_KEY), receiver
        )

    return _start_finalizing_stream(
        store,
        LIVE_OUTBOX,
        LATE_BARS,
        deliveries,
        series,
        build_messages,
        lateness_s,
        every,
    )


def start_live_timeline(
    store: Store,
    deliveries: DataFrame,
    rules: DataFrame,
    lateness_s: int = DEFAULT_LATENESS_S,
    every: str | None = None,
) -> StreamingQuery:
    """Append the state of every active price rule in each finalized minute to `live_timeline`.

    Each row covers consecutive minutes with the same value. Rules on an idle or unknown symbol get 'no_data' as
    the watermark advances, without waiting for its next bar. Late deliveries are written to `late_timeline_bars`.
    """
    rules = checkpoint(
        alerts.filter_price_rules(alerts.filter_active_rules(rules)).drop(
            "title", "summary"
        )
    )

    def evaluate_rules(reports: DataFrame, advance: WatermarkAdvance) -> DataFrame:
        symbol_reports = (
            rules.select("symbol").distinct().join(reports, "symbol", "left")
        )
        intervals = explode_report_points(
            salted_join(rules, symbol_reports, PRICE_SERIES_KEY, "rule_id")
        ).selectExpr(
            "*",
            f"greatest(minute, {advance.minutes.start}L) AS first_minute",
            f"least(next_minute, {advance.minutes.stop}L) - 1 AS last_minute",
        )
        return alerts.evaluate_intervals(intervals)

    series = drop_superseded_deliveries(deliveries, ["symbol"]).withColumn(
        "reach", lit(MINUTE)
    )
    return _start_finalizing_stream(
        store,
        LIVE_TIMELINE,
        LATE_TIMELINE_BARS,
        deliveries,
        series,
        evaluate_rules,
        lateness_s,
        every,
        _insert_expanded,
    )


def start_live_windows(
    store: Store,
    deliveries: DataFrame,
    threshold: float = STANDARD_THRESHOLD,
    lookback_s: int = STANDARD_LOOKBACK_S,
    lateness_s: int = DEFAULT_LATENESS_S,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate one 'above' rule for every symbol and minute with data, and append final results to `live_windows`.

    This uses a sliding window with Spark's watermark, which is truncated to milliseconds. A late delivery
    still counts toward any of its windows that are open, and is also written to `late_window_bars`.
    """
    if lookback_s < MINUTE:
        raise ValueError(
            f"windows slide by a minute, so lookback_s must be at least {MINUTE}, not {lookback_s}"
        )
    watermarked = deliveries.withWatermark(
        "ts", f"{validate_lateness(lateness_s)} seconds"
    )
    # The extra microsecond makes the end of the lookback inclusive.
    window = F.window(
        "ts",
        f"{lookback_s} seconds 1 microsecond",
        "1 minute",
        f"{-lookback_s % MINUTE} seconds",
    )
    # Repartition first: a task sorts one copy of each delivery per window, too much for the single task reading a file.
    repartitioned = spread(
        watermarked.selectExpr("*", f"{bucket_number('ts', HOUR)} AS hour"),
        ["symbol", "hour"],
    )
    closed_windows = repartitioned.groupBy("symbol", window).agg(
        *exprs(
            "count(*) AS deliveries",
            "max_by(c, struct(ts, batch_no, delivery_id)) AS last_close",
        )
    )
    evaluations = closed_windows.selectExpr(
        "* EXCEPT (window)",
        f"{shift('window.start', lookback_s)} AS evaluated_at",
        alerts.window_state_expr(threshold),
    )

    def emit_watermark(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        for _ in pdf_iter:
            yield pd.DataFrame({"horizon": [1000 * state.getCurrentWatermarkMs()]})

    # pandas cannot represent timestamps outside these years.
    in_bounds = watermarked.where("year(ts) BETWEEN 1678 AND 2261")
    buckets = in_bounds.selectExpr(
        "ts", f"pmod(delivery_id, {get_effective_parallelism(watermarked)}) AS lane"
    ).groupBy("lane")
    watermarks = buckets.applyInPandasWithState(
        emit_watermark,
        "horizon BIGINT",
        "unused INT",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def write_batch(
        windows: DataFrame, watermarks: DataFrame, arrived: DataFrame
    ) -> None:
        (watermark,) = watermarks.selectExpr("nullif(max(horizon), 0)").first()
        (earliest_micros,) = windows.selectExpr(
            "coalesce(unix_micros(min(evaluated_at)), 0)"
        ).first()
        is_recent = f"evaluated_at >= timestamp_micros({earliest_micros}L)"
        run_concurrently(
            store.spark,
            lambda: insert_absent(store.table(LIVE_WINDOWS), windows, among=is_recent),
            lambda: _quarantine_late_bars(store, LATE_WINDOW_BARS, arrived, watermark),
        )

    # Otherwise Spark filters late rows by the previous trigger's watermark, making results depend on idle triggers.
    with setting(
        store.spark, "spark.sql.streaming.statefulOperator.allowMultiple", "false"
    ):
        return _start_combined_stream(
            store,
            LIVE_WINDOWS.name,
            [evaluations, watermarks, deliveries],
            write_batch,
            every,
        )


def start_live_indicators(
    store: Store,
    deliveries: DataFrame,
    zones: ExchangeZones = UTC_DAYS,
    wanted: IndicatorSet = STANDARD_INDICATORS,
    lateness_s: int = DEFAULT_LATENESS_S,
    every: str | None = None,
) -> StreamingQuery:
    """Append each finalized bar's indicator values to `final_indicators`, computed per exchange-local day.

    The results match `calculate_indicators` over the on-time bars, but each value is computed and written only
    once, so the cost per trigger does not grow during the day. `final_at` is the watermark that finalized a value.
    `zones` and `wanted` must not change for the lifetime of the stream. Late deliveries are written to
    `late_session_bars`, and values that overflow the storage type to `rejected_values`.
    """

    def write_batch(reports: DataFrame, arrived: DataFrame) -> None:
        all_storable_expr = f"bool_and(symbol IS NOT NULL AND forall(values, value -> {fits_indicator_type('value')}))"
        watermark, value_count, all_storable = reports.selectExpr(
            "max(horizon)", "sum(array_size(times))", all_storable_expr
        ).first()
        writes = [
            partial(_quarantine_late_bars, store, LATE_SESSION_BARS, arrived, watermark)
        ]
        if value_count:
            indicators = ComputedIndicators(
                explode_report_values(reports), all_storable
            )
            final_at = from_micros(watermark)
            finalized = indicators.storable.withColumn(
                "final_at", expr(timestamp_literal(final_at))
            )
            writes += [
                partial(
                    _insert_expanded,
                    store.table(FINAL_INDICATORS),
                    finalized,
                    f"final_at = {timestamp_literal(final_at)}",
                ),
                partial(indicators.quarantine, store, final_at),
            ]
        run_concurrently(store.spark, *writes)

    reports = build_session_reports(deliveries, zones, wanted, lateness_s)
    return _start_combined_stream(
        store, FINAL_INDICATORS.name, [reports, deliveries], write_batch, every
    )


def _insert_expanded(table: Table, rows: DataFrame, among: str) -> None:
    """Run `insert_absent` on many rows exploded from a few reports. Exploding twice is cheaper than materializing."""
    table.create()
    insert_absent(table, rows, table.partitions_of(rows), among)


def _quarantine_late_bars(
    store: Store, spec: TableSpec, arrived: DataFrame, horizon: int | None
) -> None:
    insert_absent(
        store.table(spec), arrived.where(unix_micros("ts") < lit(horizon)).distinct()
    )


def _start_finalizing_stream(
    store: Store,
    output_spec: TableSpec,
    late_spec: TableSpec,
    deliveries: DataFrame,
    series: DataFrame,
    build_results: Callable[[DataFrame, WatermarkAdvance], DataFrame],
    lateness_s: int,
    every: str | None,
    insert: Callable[..., object] = insert_absent,
) -> StreamingQuery:
    """Each time the watermark advances, apply `build_results` to the `series` reports and insert its output."""

    def write_batch(reports: DataFrame, arrived: DataFrame) -> None:
        def insert_results() -> None:
            if advance.since < advance.horizon:
                results = build_results(reports, advance).withColumn(
                    "batch_no", lit(advance.batch_no)
                )
                insert(
                    store.table(output_spec),
                    results,
                    among=f"batch_no = {advance.batch_no}",
                )

        if advance := WatermarkAdvance.of(reports):
            run_concurrently(
                store.spark,
                insert_results,
                lambda: _quarantine_late_bars(
                    store, late_spec, arrived, advance.horizon
                ),
            )

    reports = build_series_reports(series, lateness_s)
    return _start_combined_stream(
        store, output_spec.name, [reports, deliveries], write_batch, every
    )


def _start_combined_stream(
    store: Store,
    name: str,
    branches: list[DataFrame],
    write_batch: Callable[..., None],
    every: str | None,
) -> StreamingQuery:
    """Run the branches of one feed as a single query, so that they share triggers, watermark and progress."""
    branch_cols = [f"branch_{index}" for index in range(len(branches))]
    combined, *others = (
        branch.select(struct("*").alias(column))
        for branch, column in zip(branches, branch_cols)
    )
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame) -> None:
        # Checkpoint the micro-batch, otherwise every action on it would rerun the state update.
        checkpointed = checkpoint(batch_df)
        write_batch(
            *(
                checkpointed.where(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in branch_cols
            )
        )

    with setting(
        store.spark,
        "spark.sql.shuffle.partitions",
        str(get_effective_parallelism(combined)),
    ):
        return start_stream(store, name, combined, process_batch, every)
