"""Data quality checks on stored data: invalid bars, gaps, outages, revisions and indicator mismatches."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, width_bucket

from candlemill.functions.numbers import round_indicator
from candlemill.functions.sql import CUMULATIVE_FRAME, exprs, over
from candlemill.functions.times import (
    MINUTE,
    bucket_number,
    bucket_start,
    micros_between,
    shift,
    utc_date,
)
from candlemill.operators.history import (
    build_validity_intervals,
    with_date,
    with_lag_lead,
)
from candlemill.operators.indicators import (
    STANDARD_INDICATORS,
    IndicatorSet,
    compute_close_deltas,
    latest_value_aggregates,
    with_indicators,
)
from candlemill.operators.joins import prepare_for_skew_join
from candlemill.operators.runs import with_run_number
from candlemill.schemas import BAR_KEY, BAR_VALUES, SESSION_KEY
from candlemill.session import get_shuffle_partitions, staged

OUTAGE_SECONDS = 600

_BAR_SLICE_KEY = (*BAR_KEY, "slice")

# Conditions that flag bars which conform to the schema but are not valid market data.
QUALITY_CHECKS = {
    "bad_range": "least(o, c) < l OR greatest(o, c) > h",
    "bad_price": "least(o, h, l, c) <= 0",
    "bad_volume": "v < 0",
    "off_minute": f"ts != {bucket_start('ts', MINUTE)}",
}


def quality_report(bars: DataFrame) -> DataFrame:
    """Count bars per symbol and day: in total, failing each of the `QUALITY_CHECKS`, and failing any."""
    failure_counts = [
        f"count_if({condition}) AS {check_name}"
        for check_name, condition in QUALITY_CHECKS.items()
    ]
    any_failure_count = f"count_if({' OR '.join(QUALITY_CHECKS.values())}) AS flawed"
    return (
        with_date(bars)
        .groupBy(*SESSION_KEY)
        .agg(*exprs("count(*) AS bars", *failure_counts, any_failure_count))
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Return each range of missing minutes between consecutive bars of the same symbol and day."""
    minutes = with_date(bars).selectExpr(
        *SESSION_KEY, f"{bucket_number('ts', MINUTE)} AS minute"
    )
    lagged = minutes.selectExpr(
        "symbol", "minute", f"lag(minute) {over(SESSION_KEY, 'minute')} AS earlier"
    )
    return lagged.filter("minute - earlier > 1").selectExpr(
        "symbol",
        f"timestamp_seconds((earlier + 1) * {MINUTE}) AS gap_start",
        f"timestamp_seconds((minute - 1) * {MINUTE}) AS gap_end",
        "minute - earlier - 1 AS missing_minutes",
    )


def fill_minute_grid(bars: DataFrame) -> DataFrame:
    """Return one row per minute from a day's first bar to its last. Gaps get a forward-filled close and zero volume."""
    by_day = with_date(bars).repartition(*SESSION_KEY)
    minutes = by_day.groupBy(
        *SESSION_KEY, expr(f"{bucket_number('ts', MINUTE)} AS minute")
    ).agg(*exprs("max_by(c, ts) AS c", "sum(v) AS v"))
    with_gaps = minutes.selectExpr(
        "*",
        f"coalesce(lead(minute) {over(SESSION_KEY, 'minute')} - minute - 1, 0) AS gap",
    )
    return with_gaps.selectExpr("*", "explode(sequence(0, gap)) AS age").selectExpr(
        "symbol",
        f"timestamp_seconds((minute + age) * {MINUTE}) AS ts",
        "c",
        "IF(age = 0, v, 0) AS v",
        "age > 0 AS is_filled",
    )


def _filter_long_gaps(
    gaps: DataFrame, end_column: str, threshold_seconds: int
) -> DataFrame:
    gap_micros = micros_between("last_bar_ts", end_column)
    return gaps.filter(f"{gap_micros} > {threshold_seconds} * 1000000L").selectExpr(
        "symbol",
        "last_bar_ts",
        "resumed_ts",
        f"{gap_micros} div 1000000 AS silent_seconds",
    )


def outage_boundary_candidates(
    bars: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Return each symbol's first and last `ts` per `threshold_seconds` bucket. Only these can start or end an outage."""
    bucket_bounds = bars.groupBy(
        "symbol", expr(bucket_number("ts", threshold_seconds))
    ).agg(expr("array(min(ts), max(ts)) AS ends"))
    return bucket_bounds.selectExpr("symbol", "explode(array_distinct(ends)) AS ts")


def find_closed_outages(
    bars: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a symbol's bars, including nights and weekends."""
    lagged = with_lag_lead(with_date(bars.select(*BAR_KEY)), ["symbol"], before=["ts"])
    gaps = lagged.selectExpr("symbol", "previous_ts AS last_bar_ts", "ts AS resumed_ts")
    return _filter_long_gaps(gaps, "resumed_ts", threshold_seconds)


def find_open_outages(
    bars: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find symbols whose latest bar lags the market's by more than `threshold_seconds`. `resumed_ts` is null."""
    latest = bars.groupBy("symbol").agg(
        *exprs("max(ts) AS last_bar_ts", "CAST(NULL AS TIMESTAMP) AS resumed_ts")
    )
    return _filter_long_gaps(
        latest.withColumn("market_ts", latest.selectExpr("max(last_bar_ts)").scalar()),
        "market_ts",
        threshold_seconds,
    )


def _with_version_number(runs: DataFrame) -> DataFrame:
    """Convert per-slice run numbers to per-bar version numbers. A run that spans slices keeps the same version."""
    values_struct = f"struct({', '.join(BAR_VALUES)})"
    slices = runs.groupBy(*_BAR_SLICE_KEY).agg(
        *exprs(
            "count(*) AS runs",
            f"min_by({values_struct}, run) AS opening",
            f"max_by({values_struct}, run) AS closing",
        )
    )
    flagged = slices.selectExpr(
        "*", f"opening <=> lag(closing) {over(BAR_KEY, 'slice')} AS continues"
    )
    cumulative_versions = (
        f"sum(runs - CAST(continues AS INT)) {over(BAR_KEY, 'slice', CUMULATIVE_FRAME)}"
    )
    offsets = flagged.selectExpr(
        *_BAR_SLICE_KEY, f"{cumulative_versions} - runs AS earlier"
    )
    return runs.join(offsets.hint("merge"), list(_BAR_SLICE_KEY)).selectExpr(
        "*", "earlier + run AS own_version"
    )


def build_revision_history(
    deliveries: DataFrame, row_ids: DataFrame | None = None
) -> DataFrame:
    """Build the version history of every bar from normalized rows with `row_id` and `fetched_at`.

    A version is a run of consecutive deliveries with equal values, so reverting to earlier values starts
    a new one. Runs are detected within slices of the ID range and merged using one summary row per slice,
    which avoids skew when a bar is redelivered or revised indefinitely. `row_ids` is an optional cheaper
    source for that range, such as the unparsed rows.
    """
    id_source = deliveries if row_ids is None else row_ids
    bounds = (
        id_source.selectExpr(f"{agg_func}(row_id)").scalar()
        for agg_func in ("min", "max")
    )
    sliced = deliveries.withColumn(
        "slice", width_bucket("row_id", *bounds, get_shuffle_partitions(deliveries))
    )
    runs = (
        with_run_number(
            sliced.fillna({"slice": 0}), _BAR_SLICE_KEY, "row_id", BAR_VALUES
        )
        .groupBy(*_BAR_SLICE_KEY, "run", *BAR_VALUES)
        .agg(
            *exprs(
                "min(row_id) AS row_id",
                "min_by(fetched_at, row_id) AS since",
                "count(*) AS deliveries",
            )
        )
    )
    # Also assign each run to the previous version, to supply that version's `valid_to`.
    exploded_runs = _with_version_number(staged(runs, "bar-runs")).selectExpr(
        "*", "explode(sequence(greatest(own_version - 1, 1), own_version)) AS version"
    )
    versions = exploded_runs.groupBy(*BAR_KEY, "version").agg(
        *exprs(
            *(f"min_by({name}, row_id) AS {name}" for name in BAR_VALUES),
            "sum(deliveries) FILTER (WHERE own_version = version) AS deliveries",
            "min_by(since, row_id) AS valid_from",
            "min_by(since, row_id) FILTER (WHERE own_version > version) AS valid_to",
        )
    )
    return versions.withColumn("version", col("version").cast("int"))


def trades_with_prior_bar(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each distinct trade to its symbol's last completed bar, with the price difference from that close.

    Trades are bursty, so this avoids sorting them. Bar validity intervals are computed once per symbol
    and minute with trades, and each trade joins only the few intervals that overlap its minute.
    """
    trades = ticks.selectExpr(
        "tick_id", "upper(symbol) AS symbol", "ts", "price"
    ).distinct()
    probes = trades.selectExpr(
        "*",
        f"{shift('ts', -MINUTE)} AS probe",
        f"{bucket_start('probe', MINUTE)} AS minute",
    )
    minutes = (
        probes.filter("symbol IS NOT NULL")
        .selectExpr("symbol", "minute AS slot")
        .distinct()
    )
    bar_intervals = build_validity_intervals(
        minutes, bars.select(*BAR_KEY, "c"), ["symbol"], MINUTE
    )
    join_condition = expr(
        "symbol = bar_symbol AND minute = slot AND probe >= since AND probe < until"
    )
    return probes.join(
        prepare_for_skew_join(bar_intervals.withColumnRenamed("symbol", "bar_symbol")),
        join_condition,
        "left",
    ).selectExpr(
        *trades.columns,
        "point_ts AS bar_ts",
        "point_c AS bar_close",
        "price - point_c AS difference",
    )


def reconcile_indicators(
    bars: DataFrame, indicators: DataFrame, wanted: IndicatorSet = STANDARD_INDICATORS
) -> DataFrame:
    """Compare stored indicators with recomputed values, per symbol, day and series.

    Keys are `matched`, `missing` from the store or `surplus` in it; `orphans` are surplus keys without a
    bar. Both sides are joined in wide format (one row per bar), which shuffles far less than one row per value.
    """
    expected = with_indicators(
        compute_close_deltas(bars), SESSION_KEY, wanted
    ).selectExpr(
        *BAR_KEY,
        "true AS has_bar",
        *(
            f"IF(group_bars >= {max(period, wanted.min_bars)}, {round_indicator(name)}, NULL) AS expected_{name}"
            for name, (_, period) in wanted.series.items()
        ),
    )
    stored = (
        indicators.filter(wanted.condition)
        .groupBy(*BAR_KEY)
        .agg(*exprs(*latest_value_aggregates(wanted)))
    )
    stack_args = ", ".join(
        f"'{indicator_type}', {period}, expected_{name}, {name}"
        for name, (indicator_type, period) in wanted.series.items()
    )
    unpivoted = expected.join(stored, list(BAR_KEY), "full").selectExpr(
        "symbol",
        f"{utc_date('ts')} AS date",
        "has_bar",
        f"stack({len(wanted.series)}, {stack_args}) AS (indicator_type, period, expected, stored)",
    )
    populated = unpivoted.filter("expected IS NOT NULL OR stored IS NOT NULL")
    return populated.groupBy(*SESSION_KEY, "indicator_type", "period").agg(
        *exprs(
            "count(expected, stored) AS matched",
            "count_if(stored IS NULL) AS missing",
            "count_if(expected IS NULL) AS surplus",
            "count_if(has_bar IS NULL) AS orphans",
            "max(abs(expected - stored)) AS max_difference",
        )
    )
