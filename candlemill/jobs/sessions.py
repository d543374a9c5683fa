"""Keep stored indicators consistent with a full recomputation over each trading session's stored bars.

Tables are partitioned by UTC date, while sessions follow the exchange's time zone, so a single
late-arriving bar can restate indicators in two date partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.jobs.latest import propagate_restatement
from candlemill.jobs.loading import quarantine_values, quarantine_vendor_rows
from candlemill.jobs.writes import WriteCounts, upsert_rows
from candlemill.operators.bloom import bloom_split_by_key
from candlemill.operators.exchanges import UTC_DAYS, ExchangeZones
from candlemill.operators.indicators import (
    STANDARD_INDICATORS,
    IndicatorSet,
    compute_session_indicators,
    stack_indicators,
)
from candlemill.operators.joins import cached_lookup
from candlemill.operators.merge import upsert
from candlemill.operators.normalize import deduplicate_bars, normalize_indicator_values
from candlemill.schemas import INDICATOR_KEY, INDICATORS, PRICES, SESSION_KEY
from candlemill.session import cached, run_concurrently
from candlemill.sources.store import Store


def restate_sessions(
    store: Store,
    bars: DataFrame,
    clock: datetime,
    zones: ExchangeZones = UTC_DAYS,
    indicator_set: IndicatorSet = STANDARD_INDICATORS,
) -> None:
    """Recompute and replace the series in `indicator_set` for each session in `bars`, using all its stored bars.

    A revised bar changes every later average in its session and can make a value undefined, so stored values
    missing from the recomputation are deleted. Recomputed values keep their original `created_at`.
    """
    prices = store.table(PRICES)
    indicators = store.table(INDICATORS)
    is_stale = f"symbol = day_symbol AND {zones.local_date} = day AND action = 'untouched' AND {indicator_set.condition}"
    with cached_lookup(zones.sessions_of(bars)) as sessions:
        partitions = prices.partitions_of(zones.utc_days(sessions), dated_by="date")
        session_bars = zones.dated(prices.read(partitions)).join(
            sessions, list(SESSION_KEY), "left_semi"
        )
        existing = bloom_split_by_key(
            zones.dated(indicators.read(partitions)), sessions, SESSION_KEY
        )
        with cached(
            compute_session_indicators(session_bars, indicator_set, zones=zones)
        ) as by_bar:
            values = stack_indicators(by_bar, indicator_set)
            merged = upsert(
                existing.may_name.drop("date"),
                normalize_indicator_values(values),
                INDICATOR_KEY,
                clock,
            )
            current_values = merged.join(
                sessions.toDF("day_symbol", "day"), expr(is_stale), "left_anti"
            )
            partition_sizes = dict.fromkeys(partitions, 0) | indicators.sizes_of(
                by_bar, each=len(indicator_set.series)
            )
            run_concurrently(
                store.spark,
                lambda: indicators.replace(
                    current_values, partition_sizes, existing.others
                ),
                lambda: quarantine_values(store, values, clock),
            )
    propagate_restatement(indicators, partitions)


def load_sessions(
    store: Store,
    vendor_rows: DataFrame,
    clock: datetime,
    zones: ExchangeZones,
    indicator_set: IndicatorSet = STANDARD_INDICATORS,
) -> WriteCounts:
    """Upsert vendor rows into `prices` and restate each session that received a valid bar, even an unchanged one.

    Use the same `zones` for the lifetime of a store, or restate all its bars when the zones change. A rerun
    completes an interrupted load.
    """

    def load() -> WriteCounts:
        bars, partitions = store.table(PRICES).settle(deduplicate_bars(vendor_rows))
        counts = upsert_rows(store.table(PRICES), bars, clock, partitions)
        restate_sessions(store, bars, clock, zones, indicator_set)
        return counts

    return run_concurrently(
        store.spark, load, lambda: quarantine_vendor_rows(store, vendor_rows)
    )[0]
