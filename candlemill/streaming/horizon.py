"""Buffer a live feed's bars in Spark's state store until the watermark has passed their minute.

The watermark (`horizon` in reports) is the maximum event time of all previous triggers minus the allowed
lateness. Each series' state holds its last finalised bar and one bar per pending minute, so it does not
grow with history or duplicate deliveries. An event-time timeout fires for each series whenever the
watermark advances, so its minutes are finalised even if it receives no new data.

Superseded deliveries are dropped map-side, so a high-volume symbol sends few rows per minute to its state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.functions.numbers import cents
from candlemill.functions.times import MINUTE
from candlemill.schemas import PRICE

# Timestamps are in microseconds since the Unix epoch.
NO_HORIZON, _NEVER = -(2**62), 2**62
_MINUTE_MICROS = MINUTE * 1_000_000
_MAX_EVENT_TIME = (2**63 - 1) // 1000
_THINNED_AT_ONCE = 2**18

DELIVERY_COLUMNS = ["micros", "batch_no", "delivery_id", "cents"]
_STATE_SCHEMA = "decided_until BIGINT, first_ts BIGINT, last_batch INT, bars BINARY"
_REPORT_SCHEMA = (
    "symbol STRING, reach INT, decided_until BIGINT, horizon BIGINT, first_ts BIGINT, last_batch INT, "
    "times ARRAY<BIGINT>, cents ARRAY<BIGINT>"
)


class WatermarkAdvance(NamedTuple):
    """A watermark advance from `since` to `horizon`, caused by batch `batch_no` of a feed starting at `first_ts`."""

    batch_no: int
    since: int
    horizon: int
    first_ts: int

    @classmethod
    def of(cls, reports: DataFrame) -> WatermarkAdvance | None:
        """Aggregate one trigger's `build_series_reports` output, or return None if it is empty."""
        summary = reports.selectExpr(
            "max(last_batch)", "min(decided_until)", "max(horizon)", "min(first_ts)"
        ).first()
        return None if None in summary else cls(*summary)

    @property
    def minutes(self) -> range:
        """The epoch minutes finalised by this advance, excluding any before the start of the feed."""
        return range(
            -(-max(self.since, self.first_ts) // _MINUTE_MICROS),
            -(-self.horizon // _MINUTE_MICROS),
        )


def validate_lateness(lateness_s: int) -> int:
    """Return the allowed lateness, raising ValueError if it is negative."""
    if lateness_s < 0:
        raise ValueError(f"lateness_s must not be negative, but is {lateness_s}")
    return lateness_s


def drop_superseded_deliveries(
    deliveries: DataFrame, keys: Sequence[str], slot_micros: int = _MINUTE_MICROS
) -> DataFrame:
    """Drop incomplete deliveries and those superseded within a task, returning `keys` and `DELIVERY_COLUMNS`.

    For each key, batch and end-inclusive time slot, only the last delivery of the latest bar can affect the result.
    Streams have no partial aggregation before keyed state, so this acts as a map-side combiner with bounded memory.
    """

    def keep_latest_per_slot(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        ordered = pa.Table.from_batches(chunks).sort_by(
            [(name, "ascending") for name in DELIVERY_COLUMNS]
        )
        with_slot = ordered.append_column(
            "slot", [-(-ordered["micros"].to_numpy() // slot_micros)]
        )
        groups = with_slot.append_column("place", [np.arange(len(ordered))]).group_by(
            [*keys, "batch_no", "slot"]
        )
        return ordered.take(
            groups.aggregate([("place", "max")])["place_max"]
        ).to_batches()

    def deduplicate_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in filter(len, chunks):
            buffer.append(chunk)
            if sum(map(len, buffer)) >= _THINNED_AT_ONCE:
                buffer = keep_latest_per_slot(buffer)
                if sum(map(len, buffer)) > _THINNED_AT_ONCE // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from keep_latest_per_slot(buffer)

    encoded = deliveries.selectExpr(
        "*", "unix_micros(ts) AS micros", f"{cents('c')} AS cents"
    )
    complete = encoded.dropna(subset=DELIVERY_COLUMNS).select(*keys, *DELIVERY_COLUMNS)
    return complete.mapInArrow(deduplicate_partition, complete.schema)


def group_with_watermark(
    deliveries: DataFrame, keys: Sequence[str], lateness_s: int
) -> GroupedData:
    """Group the output of `drop_superseded_deliveries` by `keys`, with a microsecond-precision watermark."""
    # Spark tracks watermarks in milliseconds, so each microsecond of bar time is encoded as one millisecond.
    # It also drops rows exactly on the watermark, so one copy of a row advances it and a null-time copy is kept.
    event_time = f"timestamp_millis(least(greatest(micros, 0), {_MAX_EVENT_TIME}L))"
    return (
        deliveries.selectExpr(
            *keys,
            *DELIVERY_COLUMNS,
            f"explode(array({event_time}, NULL)) AS event_time",
        )
        .withWatermark("event_time", f"{1000 * validate_lateness(lateness_s)} seconds")
        .where("event_time IS NULL")
        .groupBy(*keys)
    )


def build_series_reports(deliveries: DataFrame, lateness_s: int) -> DataFrame:
    """Emit one report per `symbol` and `reach` (lookback in seconds) whenever the group receives data or times out.

    `deliveries` is a stream from `drop_superseded_deliveries` with a `reach` column. A report contains the series'
    last previously finalised bar, followed by the latest bar within the lookback of each newly finalised minute.
    The last delivery of each bar is used; incomplete deliveries and those behind the watermark are ignored.
    Bars before 1970 do not set the watermark, and it never advances past the year 2262.
    """

    def ceil_to_minute(bars: np.ndarray) -> np.ndarray:
        return -(-bars[:, 0] // _MINUTE_MICROS) * _MINUTE_MICROS

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() or NO_HORIZON
        previous_watermark, first_ts, last_batch, bar_bytes = state.getOption or (
            watermark,
            _NEVER,
            -(2**31),
            b"",
        )
        bars = np.frombuffer(bar_bytes, np.int64).reshape(-1, len(DELIVERY_COLUMNS))
        is_final = ceil_to_minute(bars) < watermark
        final_bars = bars[
            is_final & (ceil_to_minute(bars) - bars[:, 0] <= int(key[1]) * 1_000_000)
        ]
        report = (
            *key,
            previous_watermark,
            watermark,
            first_ts,
            last_batch,
            final_bars[:, 0],
            final_bars[:, -1],
        )

        bars = np.concatenate([final_bars[-1:], bars[~is_final]])
        for incoming in (
            chunk[DELIVERY_COLUMNS].to_numpy(np.int64) for chunk in chunks if len(chunk)
        ):
            last_batch = max(last_batch, int(incoming[:, 1].max()))
            first_ts = (
                min(first_ts, int(incoming[:, 0].min()))
                if watermark == NO_HORIZON
                else first_ts
            )
            bars = np.concatenate([bars, incoming[incoming[:, 0] >= watermark]])
            bars = bars[np.lexsort(bars.T[::-1])]
            bars = bars[np.diff(ceil_to_minute(bars), append=_NEVER) > 0]
        state.update((watermark, first_ts, last_batch, bars.tobytes()))
        state.setTimeoutTimestamp(max(watermark, 1))
        yield pd.DataFrame(
            [report], columns=[field.split()[0] for field in _REPORT_SCHEMA.split(", ")]
        )

    by_series = group_with_watermark(deliveries, ["symbol", "reach"], lateness_s)
    return by_series.applyInPandasWithState(
        update_state,
        _REPORT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def explode_report_points(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per bar, plus a null-valued row for the time before its first bar.

    Each row has the bar's `ts`, `value` and `minute` (rounded up), along with `previous_value` and `next_minute`.
    """

    def value_at(index: str) -> str:
        return f"CAST(get(cents, {index}) * 0.01 AS {PRICE})"

    def minute_at(index: str) -> str:
        return f"(get(times, {index}) + pmod(-get(times, {index}), {_MINUTE_MICROS})) div {_MINUTE_MICROS}"

    return reports.selectExpr(
        "*", "explode(sequence(-1, coalesce(array_size(times), 0) - 1)) AS place"
    ).selectExpr(
        "* EXCEPT (times, cents, place)",
        "timestamp_micros(get(times, place)) AS ts",
        f"{value_at('place')} AS value",
        f"{value_at('place - 1')} AS previous_value",
        f"{minute_at('place')} AS minute",
        f"{minute_at('place + 1')} AS next_minute",
    )
