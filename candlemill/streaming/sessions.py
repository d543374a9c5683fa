"""Compute each trading session's indicators incrementally using Spark's state store.

A session's state holds the pending bars that the watermark has not passed, the last few finalized bars,
and the EMA values just before those. Later values depend on nothing else, so stored bars are never reread.
An event-time timeout fires when the watermark passes the oldest pending bar, and evicts the state once the
day is over. State is keyed by symbol and local date, so a hot symbol's backlog is split into one task per day.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.operators.exchanges import ExchangeZones
from candlemill.operators.indicators import IndicatorSet
from candlemill.operators.smoothing import ema_decay
from candlemill.streaming.horizon import (
    DELIVERY_COLUMNS,
    NO_HORIZON,
    drop_superseded_deliveries,
    group_with_watermark,
)

_GROUP_KEYS = ("symbol", "session_end")
_STATE_SCHEMA = "forgotten BIGINT, means BINARY, recent BINARY, waiting BINARY"
_REPORT_SCHEMA = "symbol STRING, horizon BIGINT, indicator_type STRING, period INT, times ARRAY<BIGINT>, values ARRAY<DOUBLE>"


class SessionState(NamedTuple):
    """Incremental indicator state for one trading session.

    `recent` holds the latest finalized bars as (time, close in cents) rows, and `forgotten` counts the bars
    evicted before them. `means` has one entry per series: for an EMA, its value at the last evicted bar.
    """

    forgotten: int
    means: np.ndarray
    recent: np.ndarray

    @classmethod
    def at_open(cls, indicator_set: IndicatorSet) -> SessionState:
        """Return the initial state of a session with no finalized bars."""
        return cls(0, np.zeros(len(indicator_set.series)), np.empty((0, 2), np.int64))

    def advance(
        self, new_bars: np.ndarray, indicator_set: IndicatorSet
    ) -> tuple[SessionState, list[tuple]]:
        """Apply newly finalized bars. Return the updated state and (type, period, new times, new values) per series.

        Once a session has enough bars for a series, the values of its earlier bars are backfilled.
        """
        if not len(new_bars):
            return self, [
                (*series, new_bars[:, 0], np.empty(0))
                for series in indicator_set.series.values()
            ]
        bars = np.concatenate([self.recent, new_bars])
        closes = pd.Series(bars[:, 1], dtype=float)
        min_bars = indicator_set.min_bars
        num_to_evict = max(
            len(bars)
            - max(min_bars, *(period for _, period in indicator_set.series.values())),
            0,
        )
        means, updates = self.means.copy(), []
        for index, (indicator_type, period) in enumerate(indicator_set.series.values()):
            values = (
                self._ema(closes, period, means[index])
                if indicator_type == "ema"
                else _compute_rolling_indicator(closes, indicator_type, period)
            )
            if num_to_evict:
                means[index] = values[num_to_evict - 1]
            num_required = max(min_bars, period) - self.forgotten
            first_new = (
                len(self.recent)
                if len(self.recent) >= num_required
                else 0 if len(bars) >= num_required else len(bars)
            )
            emit_indices = first_new + np.flatnonzero(np.isfinite(values[first_new:]))
            updates.append(
                (indicator_type, period, bars[emit_indices, 0], values[emit_indices])
            )
        return (
            SessionState(self.forgotten + num_to_evict, means, bars[num_to_evict:]),
            updates,
        )

    def _ema(self, closes: pd.Series, period: int, previous_ema: float) -> np.ndarray:
        """Compute the EMA of `closes` and blend in `previous_ema` by the remaining weight of the evicted bars."""
        local_ema = (closes / 100).ewm(span=period).mean().to_numpy()
        decay = ema_decay(period)
        decay_factors = decay ** np.arange(1, len(local_ema) + 1)
        evicted_decay = decay**self.forgotten
        return local_ema + (previous_ema - local_ema) * decay_factors * (
            1 - evicted_decay
        ) / (1 - decay_factors * evicted_decay)


def _compute_rolling_indicator(
    closes: pd.Series, indicator_type: str, period: int
) -> np.ndarray:
    """Compute SMA or RSI from closes in cents, which keeps the sums exact. Undefined values are NaN."""
    if indicator_type == "sma":
        return (closes.rolling(period).sum() / (100 * period)).to_numpy()
    deltas = closes.diff().fillna(0)
    return (
        100
        * deltas.clip(lower=0).rolling(period).sum()
        / deltas.abs().rolling(period).sum()
    ).to_numpy()


def build_session_reports(
    deliveries: DataFrame,
    zones: ExchangeZones,
    indicator_set: IndicatorSet,
    lateness_s: int,
) -> DataFrame:
    """Emit one report per series whenever a session receives a delivery or has a bar to finalize.

    A report contains the watermark (`horizon`) and any newly finalized values. Only the latest delivery
    of each bar is used. Incomplete deliveries and those behind the watermark are ignored.
    """

    def update_session(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        symbol = key[0]
        session_end = int(key[1])
        watermark = state.getCurrentWatermarkMs() or NO_HORIZON
        session_state = SessionState.at_open(indicator_set)
        pending = _unpack_array(b"", len(DELIVERY_COLUMNS))
        if state.exists:
            num_evicted, means_bytes, recent_bytes, pending_bytes = state.get
            session_state = SessionState(
                num_evicted, np.frombuffer(means_bytes), _unpack_array(recent_bytes, 2)
            )
            pending = _unpack_array(pending_bytes, len(DELIVERY_COLUMNS))
        finalized, pending = np.split(
            pending, [np.searchsorted(pending[:, 0], watermark)]
        )
        session_state, updates = session_state.advance(
            finalized[:, [0, -1]], indicator_set
        )

        for incoming in (
            pdf[DELIVERY_COLUMNS].to_numpy(np.int64) for pdf in pdf_iter if len(pdf)
        ):
            pending = np.concatenate([pending, incoming[incoming[:, 0] >= watermark]])
            pending = pending[np.lexsort(pending.T[::-1])]
            pending = pending[np.diff(pending[:, 0], append=NO_HORIZON) != 0]
        if len(pending) or watermark < session_end:
            state.update(
                (
                    session_state.forgotten,
                    session_state.means.tobytes(),
                    session_state.recent.tobytes(),
                    pending.tobytes(),
                )
            )
            state.setTimeoutTimestamp(
                max(int(pending[0, 0]) if len(pending) else session_end - 1, 1)
            )
        else:
            state.remove()
        columns = [field.split()[0] for field in _REPORT_SCHEMA.split(", ")]
        yield pd.DataFrame(
            [(symbol, watermark, *update) for update in updates], columns=columns
        )

    sessions = zones.dated(deliveries).selectExpr(
        "*", f"unix_micros({zones.midnight(1)}) AS session_end"
    )
    by_session = group_with_watermark(
        drop_superseded_deliveries(sessions, _GROUP_KEYS, slot_micros=1),
        _GROUP_KEYS,
        lateness_s,
    )
    return by_session.applyInPandasWithState(
        update_session,
        _REPORT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def explode_report_values(reports: DataFrame) -> DataFrame:
    """Explode the output of `build_session_reports` into indicator rows in the storage format, without rounding."""
    points = reports.selectExpr(
        "*", "inline(arrays_zip(times, values)) AS (micros, value)"
    )
    return points.selectExpr(
        "symbol", "timestamp_micros(micros) AS ts", "indicator_type", "value", "period"
    )


def _unpack_array(buffer: bytes, num_columns: int) -> np.ndarray:
    return np.frombuffer(buffer, np.int64).reshape(-1, num_columns)
