"""Ingest vendor rows and vendor files into the prices and indicators tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.functions.times import as_utc, timestamp_literal
from candlemill.jobs.landing import register_new_files, deduplicate_lines
from candlemill.jobs.loading import (
    ComputedIndicators,
    quarantine_lines,
    quarantine_vendor_rows,
)
from candlemill.jobs.writes import restate, upsert_rows
from candlemill.operators.filters import filter_watched, watched_symbols
from candlemill.operators.history import distinct_symbol_dates
from candlemill.operators.indicators import STANDARD_INDICATORS, IndicatorSet
from candlemill.operators.joins import cached_lookup
from candlemill.operators.normalize import deduplicate_bars
from candlemill.operators.reports import fetch_outcomes, run_report
from candlemill.schemas import (
    FETCH_OUTCOMES,
    INDICATORS,
    INGEST_COUNTS,
    PRICES,
    SESSION_KEY,
)
from candlemill.session import cached, run_concurrently
from candlemill.sources.partitions import Partition, Partitions, to_epoch_day
from candlemill.sources.store import Store
from candlemill.sources.vendor_files import (
    filter_by_symbol_and_period,
    parse_landed_files,
    read_landing,
    read_listed_files,
)


def _get_run_partitions(clock: datetime) -> Partitions:
    return [Partition(to_epoch_day(as_utc(clock).date()))]


def _read_ingest_counts(store: Store, clock: datetime) -> DataFrame:
    return (
        store.table(INGEST_COUNTS)
        .read(_get_run_partitions(clock))
        .filter(f"run_at = {timestamp_literal(clock)}")
    )


def _record_counts(
    store: Store,
    watchlist: DataFrame,
    bars: DataFrame,
    values: DataFrame,
    clock: datetime,
) -> None:
    """Write each watched symbol's counts to `ingest_counts`, replacing any from an earlier attempt of this run."""
    count_rows = (
        watched_symbols(watchlist)
        .selectExpr("symbol", "0L AS prices", "0L AS indicators")
        .unionByName(
            bars.selectExpr("symbol", "deliveries AS prices", "0L AS indicators")
        )
        .unionByName(values.selectExpr("symbol", "0L AS prices", "1L AS indicators"))
    )
    counts = count_rows.groupBy("symbol").agg(
        *exprs(
            f"{timestamp_literal(clock)} AS run_at",
            "sum(prices) AS prices",
            "sum(indicators) AS indicators",
        )
    )
    table = store.table(INGEST_COUNTS)
    partitions = _get_run_partitions(clock)
    table.replace(
        table.read(partitions)
        .filter(f"run_at != {timestamp_literal(clock)}")
        .unionByName(counts),
        partitions,
    )


def _load_indicators(
    store: Store,
    computed: ComputedIndicators,
    bars: DataFrame,
    watchlist: DataFrame,
    partitions: Partitions,
    clock: datetime,
) -> None:
    """Upsert valid indicator values, quarantine those that overflow, and record the price and indicator counts."""
    valid_values = computed.storable
    run_concurrently(
        store.spark,
        lambda: upsert_rows(store.table(INDICATORS), valid_values, clock, partitions),
        lambda: computed.quarantine(store, clock),
        lambda: _record_counts(store, watchlist, bars, valid_values, clock),
    )


def ingest(
    store: Store,
    vendor_rows: DataFrame,
    watchlist: DataFrame,
    clock: datetime,
    indicator_set: IndicatorSet = STANDARD_INDICATORS,
) -> DataFrame:
    """Load the vendor rows of all watched symbols and return the price and indicator counts per symbol.

    A vendor call returns the full day to date, so indicators are computed from this batch's bars only.
    The two table writes are independent, and a rerun completes whichever is missing.
    """

    def load() -> None:
        prices = store.table(PRICES)
        bars, partitions = prices.settle(
            filter_watched(deduplicate_bars(vendor_rows), watchlist)
        )
        run_concurrently(
            store.spark,
            lambda: upsert_rows(prices, bars, clock, partitions),
            lambda: _load_indicators(
                store,
                ComputedIndicators.of(bars, indicator_set),
                bars,
                watchlist,
                partitions,
                clock,
            ),
        )

    run_concurrently(
        store.spark, load, lambda: quarantine_vendor_rows(store, vendor_rows)
    )
    return _read_ingest_counts(store, clock)


def load_vendor_files(
    store: Store,
    landing_dir: str,
    clock: datetime,
    landings: DataFrame | None = None,
    symbol: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Load a landing directory into `prices` and `indicators`, and return both counts per symbol.

    See `read_landing` for the directory and the other arguments. A file may contain a partial day, so indicators
    are recomputed from all stored bars of each affected day. A rerun completes an interrupted load.
    If `symbol` or `period` is given, the file catalogue is used to prune the files to read.
    """
    prices = store.table(PRICES)
    if symbol or period:
        entries = filter_by_symbol_and_period(
            register_new_files(store, landing_dir).withColumnRenamed("last_ts", "ts"),
            clock,
            symbol,
            period,
        )
        requested_lines = filter_by_symbol_and_period(
            parse_landed_files(read_listed_files(entries), landings),
            clock,
            symbol,
            period,
        )
    else:
        requested_lines = read_landing(store.spark, landing_dir, clock, landings)
    with cached(requested_lines) as lines:
        bars, partitions = prices.settle(deduplicate_lines(lines))
        run_concurrently(
            store.spark,
            lambda: upsert_rows(prices, bars, clock, partitions),
            lambda: quarantine_lines(store, lines),
        )
    with cached_lookup(distinct_symbol_dates(bars)) as symbol_dates:
        computed = ComputedIndicators.of(
            prices.scan(partitions).join(symbol_dates, list(SESSION_KEY), "left_semi"),
            STANDARD_INDICATORS,
        )
    _load_indicators(store, computed, bars, bars, partitions, clock)
    return _read_ingest_counts(store, clock)


def report_runs(store: Store, fetches: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """Write each fetch's outcome and error to `fetch_outcomes`, and return the run report for the affected days."""
    outcomes = store.table(FETCH_OUTCOMES)
    partitions = outcomes.partitions_of(fetches)
    restate(
        outcomes,
        fetch_outcomes(fetches, vendor_rows),
        fetches.select("fetch_id"),
        partitions,
    )
    return run_report(outcomes.read(partitions))
