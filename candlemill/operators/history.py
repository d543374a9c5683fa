"""Skew-resistant window operations over the full history of a series.

A window partitioned only by symbol would send all rows of a hot symbol to a single task. These
functions also partition their windows by day, and carry state across days through a summary
with one row per day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    over,
)
from candlemill.functions.times import bucket_start, shift, utc_date
from candlemill.schemas import SESSION_KEY
from candlemill.session import spread

CHUNK_ROWS = 32_768

# SQL templates that combine the aggregate of preceding partitions with the running aggregate of the current one.
_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def with_date(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Set `date` to the UTC date of `time_col`."""
    return df.withColumn("date", expr(utc_date(time_col)))


def distinct_symbol_dates(df: DataFrame) -> DataFrame:
    """Return the distinct `symbol` and UTC `date` pairs."""
    return with_date(df).select(*SESSION_KEY).distinct()


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    value_exprs: Mapping[str, str],
    order: Sequence[str] = ("ts",),
    part: str = "date",
    backwards: bool = False,
) -> DataFrame:
    """Add the running 'max', 'min' or 'sum' of each named expression in `value_exprs`.

    The aggregate covers the series up to and including the current row, or from that row onward if
    `backwards`; `whole_<name>` covers the entire series. The `part` column partitions the series and
    must be non-decreasing with respect to `order`.
    """
    direction = "DESC" if backwards else "ASC"
    preceding_window, series_window = (
        over(keys, f"{part} {direction}", frame)
        for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    partition_window = over(
        [*keys, part],
        ", ".join(f"{column} {direction}" for column in order),
        CUMULATIVE_FRAME,
    )
    agg_exprs = [
        f"{agg_func}({value}) AS {name}" for name, value in value_exprs.items()
    ]
    partition_aggs = df.groupBy(*keys, part).agg(*exprs(*agg_exprs))
    carryover = partition_aggs.selectExpr(
        *keys,
        part,
        *(
            f"{agg_func}({name}) {preceding_window} AS carried_{name}"
            for name in value_exprs
        ),
        *(
            f"{agg_func}({name}) {series_window} AS whole_{name}"
            for name in value_exprs
        ),
    )
    running_exprs = [
        _COMBINE_TEMPLATES[agg_func].format(
            f"{agg_func}({value}) {partition_window}", f"carried_{name}"
        )
        + f" AS {name}"
        for name, value in value_exprs.items()
    ]
    return df.join(carryover, [*keys, part]).selectExpr(
        *df.columns, *running_exprs, *(f"whole_{name}" for name in value_exprs)
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    last_per: str | None = None,
) -> DataFrame:
    """Apply `lag` and `lead` across days, adding `previous_x` for each column x in `before` and `next_x` for `after`.

    `df` must have `date` and a `ts` that is unique within a series, and the shifted columns must be
    non-null. `last_per` names an intraday time bucket for which only the last row is kept; the
    `after` columns must then be constant within each bucket.
    """
    offset_specs = [
        (f"previous_{column}", column, "lag", "max_by") for column in before
    ]
    offset_specs += [(f"next_{column}", column, "lead", "min_by") for column in after]
    day_keys = [*keys, "date"]
    boundary_values = (
        df.groupBy(*day_keys)
        .agg(
            *exprs(
                *(
                    f"{agg_func}({column}, ts) AS {name}"
                    for name, column, _, agg_func in offset_specs
                )
            )
        )
        .selectExpr(
            *day_keys,
            *(
                f"{offset_func}({name}) {over(keys, 'date')} AS edge_{name}"
                for name, _, offset_func, _ in offset_specs
            ),
        )
    )
    joined = spread(df, day_keys).join(boundary_values, day_keys)
    if last_per:
        is_last = f"NOT {last_per} <=> lead({last_per}) {over(day_keys)} AS is_last"
        joined = joined.selectExpr("*", is_last).filter("is_last")
    offset_exprs = [
        f"coalesce({offset_func}({column}) {over(day_keys)}, edge_{name}) AS {name}"
        for name, column, offset_func, _ in offset_specs
    ]
    return joined.selectExpr(*df.columns, *offset_exprs)


def asof_join(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each probe row to the latest point in its series with `ts` at or before `time_col`, regardless of age.

    Each non-key column x of the point is added as `point_x`, or null if there is no match. Both
    sides are unioned into one sorted timeline, so a probe is only ever paired with its own match,
    and days without probes are never sorted. Keys, timestamps and points must not contain nulls.
    """
    point_columns = {
        f"point_{name}": name for name in points.columns if name not in keys
    }
    alias_exprs = [f"{name} AS {alias}" for alias, name in point_columns.items()]
    point_events = points.selectExpr(
        *keys, "ts AS moment", "false AS is_probe", *alias_exprs
    )
    probe_events = probes.selectExpr("*", f"{time_col} AS moment", "true AS is_probe")
    timeline = with_date(
        probe_events.unionByName(point_events, allowMissingColumns=True), "moment"
    )

    day_keys = [*keys, "date"]
    prior_days_window = over(keys, "date", PRECEDING_FRAME)
    intraday_window = over(day_keys, "moment, is_probe", CUMULATIVE_FRAME)
    daily_latest = timeline.groupBy(*day_keys).agg(
        *exprs(
            "bool_or(is_probe) AS has_probes",
            *(f"max_by({name}, point_ts) AS last_{name}" for name in point_columns),
        )
    )
    carryover = daily_latest.selectExpr(
        *day_keys,
        "has_probes",
        *(
            f"last(last_{name}) IGNORE NULLS {prior_days_window} AS carried_{name}"
            for name in point_columns
        ),
    )
    matched = timeline.join(carryover.filter("has_probes"), day_keys).selectExpr(
        *probes.columns,
        "is_probe",
        *(
            f"coalesce(last({name}) IGNORE NULLS {intraday_window}, carried_{name}) AS {name}"
            for name in point_columns
        ),
    )
    return matched.filter("is_probe").drop("is_probe")


def build_validity_intervals(
    slots: DataFrame, points: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Split time slots into the half-open intervals [`since`, `until`) during which each point is valid.

    `slots` holds distinct keys and a `slot`, the start of a bucket of the given length. Point columns
    are added as in `asof_join`. Any number of probe rows can then look up their point with an
    equi-join on the slot, without being sorted themselves.
    """
    initial_points = asof_join(slots, points, keys, "slot").selectExpr(
        "*", "slot AS since"
    )
    alias_exprs = [
        f"{name} AS point_{name}" for name in points.columns if name not in keys
    ]
    updates = points.selectExpr(
        *keys, *alias_exprs, f"{bucket_start('ts', seconds)} AS slot", "ts AS since"
    )
    slot_keys = [*keys, "slot"]
    intervals = initial_points.unionByName(updates.filter("since > slot")).selectExpr(
        "*",
        f"coalesce(lead(since) {over(slot_keys, 'since')}, {shift('slot', seconds)}) AS until",
        f"first(since) {over(slot_keys, 'since', CUMULATIVE_FRAME)} = slot AS is_asked",
    )
    return intervals.filter("is_asked").drop("is_asked")


def split_history(
    df: DataFrame, keys: Sequence[str], warm_up_rows: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Split each series into chunks of whole days that can be processed independently.

    Each `chunk` holds about `chunk_rows` rows of its own, plus copies of at least the preceding
    `warm_up_rows` rows, flagged with `is_warm_up`. `history_rows` is the row count of the whole series.
    """
    chunk_size = max(chunk_rows, warm_up_rows)
    dated_df = with_date(df)
    daily_counts = dated_df.groupBy(*keys, "date").agg(expr("count(*) AS day_rows"))
    day_offsets = daily_counts.selectExpr(
        "*",
        f"sum(day_rows) {over(keys, 'date', CUMULATIVE_FRAME)} AS day_end",
        f"sum(day_rows) {over(keys, 'date', UNBOUNDED_FRAME)} AS history_rows",
    ).selectExpr("*", f"(day_end - day_rows) div {chunk_size} AS own_chunk")
    chunk_ids_expr = f"array(own_chunk, day_end div {chunk_size}, (day_end + {warm_up_rows - 1}) div {chunk_size})"
    chunks = day_offsets.selectExpr(
        "*", f"explode(array_distinct({chunk_ids_expr})) AS chunk"
    ).selectExpr(
        *keys, "date", "history_rows", "chunk", "chunk > own_chunk AS is_warm_up"
    )
    return dated_df.join(chunks, [*keys, "date"])
