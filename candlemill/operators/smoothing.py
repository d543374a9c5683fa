"""Exponential smoothing implemented with window sums.

The sum of `x[k] * d^(i-k)` over all rows k up to i equals `d^i` times the running sum of
`x[k] * d^-k`. That scale factor overflows after a few thousand rows, so longer groups are split into
blocks and the factor is reset in each. Every block is prefixed with replicated warm-up rows that cover
the decay horizon. A day of minute bars usually fits in one block and needs no replication.

The input comes from `indicators.compute_close_deltas`: `position` is the zero-based row index within
each group and is always less than `group_bars`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from candlemill.functions.numbers import double
from candlemill.functions.sql import CUMULATIVE_FRAME, over

# e^600 leaves enough headroom to multiply by any price and sum a block without overflowing a double.
_MAX_EXPONENT = 600
# Far below double precision, even if the old value is the maximum price and the new one is a cent.
_NEGLIGIBLE_WEIGHT = 1e-28
# A slow decay shares the smaller blocks of a fast one only if its horizon spans at most this many blocks.
_MAX_BLOCKS_BACK = 3

# Maps each output column name to (SQL expression to sum, decay factor).
DecayedSumSpecs = Mapping[str, tuple[str, float]]


def ema_decay(period: int) -> float:
    """Return the EMA decay factor: the weight of a row relative to the next row."""
    return (period - 1) / (period + 1)


def decay_horizon_rows(decay: float) -> int:
    """Return the number of rows after which a value's weight is negligible."""
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay)) if decay else 1


def _max_block_rows(decay: float) -> int:
    return int(_MAX_EXPONENT / -math.log(decay))


def _group_by_block_size(specs: DecayedSumSpecs) -> Iterator[DecayedSumSpecs]:
    """Split the specs into as few batches as possible, each sharing one block size and therefore one sort."""
    while specs:
        max_horizon = _MAX_BLOCKS_BACK * min(
            _max_block_rows(decay) for _, decay in specs.values()
        )
        batch = {
            name: (expr, decay)
            for name, (expr, decay) in specs.items()
            if decay_horizon_rows(decay) <= max_horizon
        }
        yield batch
        specs = {name: specs[name] for name in specs if name not in batch}


def _with_block_sums(
    df: DataFrame, keys: Sequence[str], specs: DecayedSumSpecs
) -> DataFrame:
    decays = [decay for _, decay in specs.values()]
    block_size = _max_block_rows(min(decays))
    horizon = decay_horizon_rows(max(decays))
    last_block = f"least(position + {horizon}L, group_bars - 1) div {block_size}"
    replicated = df.selectExpr(
        "*", f"explode(sequence(position div {block_size}, {last_block})) AS block"
    )

    offset = f"(position - block * {block_size})"
    block_window = over([*keys, "block"], "position", CUMULATIVE_FRAME)
    scale_exprs = [
        f"pow({double(decay)}, -{offset}) AS scale_{name}"
        for name, (_, decay) in specs.items()
    ]
    sum_exprs = [
        f"sum(({expr}) * scale_{name}) {block_window} AS scaled_{name}"
        for name, (expr, _) in specs.items()
    ]
    scaled_sums = (
        replicated.selectExpr("*", *scale_exprs)
        .selectExpr("*", *sum_exprs)
        .filter(f"{offset} >= 0")
    )
    return scaled_sums.selectExpr(
        *df.columns, *(f"scaled_{name} / scale_{name} AS {name}" for name in specs)
    )


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], specs: DecayedSumSpecs
) -> DataFrame:
    """For each `name: (expr, decay)`, add a running sum per group that weights the value k rows back by decay^k."""
    zero_decay_exprs = [
        f"CAST({expr} AS DOUBLE) AS {name}"
        for name, (expr, decay) in specs.items()
        if decay == 0
    ]
    df = df.selectExpr("*", *zero_decay_exprs)
    for batch in _group_by_block_size(
        {name: (expr, decay) for name, (expr, decay) in specs.items() if decay > 0}
    ):
        df = _with_block_sums(df, keys, batch)
    return df


def with_ema(
    df: DataFrame, keys: Sequence[str], value_expr: str, periods: Mapping[str, int]
) -> DataFrame:
    """For each `name: period`, add the exponential moving average of `value_expr`.

    Uses the adjusted EMA, a weighted mean of all values up to the current row, so early results are
    not biased towards the first value.
    """
    decays = {name: ema_decay(period) for name, period in periods.items()}
    decayed_sums = with_decayed_sums(
        df, keys, {name: (value_expr, decay) for name, decay in decays.items()}
    )
    ema_exprs = [
        f"{name} / ((1 - pow({double(decay)}, position + 1)) / {double(1 - decay)}) AS {name}"
        for name, decay in decays.items()
    ]
    return decayed_sums.selectExpr(*df.columns, *ema_exprs)
