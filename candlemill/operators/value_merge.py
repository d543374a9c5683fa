"""Upsert full days of computed indicators at a cost that scales with the number of bars, not series.

Indicators are stored in long format, one row per value. The stored values are pivoted to one row per bar
and joined with that bar's computed row. The result is only unpivoted in the tasks that write it.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.functions.numbers import fits_indicator_type, round_indicator
from candlemill.functions.sql import exprs
from candlemill.functions.times import timestamp_literal
from candlemill.operators.bloom import bloom_split_by_key
from candlemill.operators.indicators import IndicatorSet, is_series
from candlemill.schemas import BAR_KEY, INDICATOR_KEY, INDICATORS, SESSION_KEY
from candlemill.session import checkpoint

_HAS_KEY = "symbol IS NOT NULL AND ts IS NOT NULL"
_STORED_VALUE_COLUMNS = ("value", "created_at", "updated_at")


class ValueMergeResult(NamedTuple):
    """New and stored values of the `wanted` series in wide format (`by_bar`), plus pass-through rows (`copied`)."""

    by_bar: DataFrame
    copied: DataFrame
    wanted: IndicatorSet

    def counts(self) -> DataFrame:
        """Return the `symbol` and the `inserted` and `updated` row counts for each bar with an upserted value."""
        inserted = " + ".join(
            f"int({name} IS NOT NULL AND {name}_rows IS NULL)"
            for name in self.wanted.series
        )
        updated = " + ".join(
            f"IF({name} IS NULL, 0, coalesce({name}_rows, 0))"
            for name in self.wanted.series
        )
        counts = self.by_bar.selectExpr(
            "symbol", f"{inserted} AS inserted", f"{updated} AS updated"
        )
        return counts.filter("inserted + updated > 0")

    def unfold(self, wide_df: DataFrame, run_time: datetime) -> DataFrame:
        """Unpivot `wide_df` to the storage format without a shuffle, setting audit timestamps as `upsert` does."""
        series = self.wanted.series
        stack_args = ", ".join(
            f"'{indicator_type}', {period}, {name}, {name}_rows, "
            + ", ".join(f"{name}_{column}" for column in _STORED_VALUE_COLUMNS)
            for name, (indicator_type, period) in series.items()
        )
        stack_expr = f"stack({len(series)}, {stack_args}) AS (indicator_type, period, new, copies, {', '.join(_STORED_VALUE_COLUMNS)})"
        repeat_count = "int(coalesce(copies, int(new IS NOT NULL)))"
        long_df = wide_df.selectExpr(*BAR_KEY, stack_expr).selectExpr(
            "*", f"explode(array_repeat(0, {repeat_count}))"
        )
        return long_df.selectExpr(
            *INDICATOR_KEY,
            "coalesce(new, value) AS value",
            f"IF(copies IS NULL, {timestamp_literal(run_time)}, created_at) AS created_at",
            f"IF(new IS NULL, updated_at, {timestamp_literal(run_time)}) AS updated_at",
        )


def merge_values(
    stored: DataFrame,
    computed: DataFrame,
    sessions: DataFrame,
    indicator_set: IndicatorSet,
) -> ValueMergeResult:
    """Join the `compute_session_indicators` output for `sessions` with `stored`, which must include `date`.

    The join is checkpointed eagerly, so it can be reread after the table changes. A stored value is kept
    if the new one is undefined or overflows the column type. Stored rows sharing a key must be exact duplicates.
    """
    series = indicator_set.series
    bloom_split = bloom_split_by_key(
        stored, sessions, SESSION_KEY, among=f"{_HAS_KEY} AND {indicator_set.condition}"
    )
    when_clauses = " ".join(
        f"WHEN {is_series(*spec)} THEN {index}"
        for index, spec in enumerate(series.values())
    )
    pivot_aggs = []
    for index, name in enumerate(series):
        pivot_aggs.append(f"sum(IF(place = {index}, 1, NULL)) AS {name}_rows")
        pivot_aggs += [
            f"max(IF(place = {index}, {column}, NULL)) AS {name}_{column}"
            for column in _STORED_VALUE_COLUMNS
        ]
    existing = (
        bloom_split.may_name.selectExpr("*", f"CASE {when_clauses} END AS place")
        .groupBy(*BAR_KEY)
        .agg(*exprs(*pivot_aggs))
    )
    rounded_exprs = (
        f"IF({fits_indicator_type(name)}, {round_indicator(name)}, NULL) AS {name}"
        for name in series
    )
    updates = computed.filter(_HAS_KEY).selectExpr(*BAR_KEY, *rounded_exprs)
    joined = checkpoint(existing.join(updates, list(BAR_KEY), "full"))
    return ValueMergeResult(
        joined, bloom_split.others.select(*INDICATORS.columns), indicator_set
    )
