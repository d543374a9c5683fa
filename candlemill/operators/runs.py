"""Identify runs of consecutive rows with equal values in given columns (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.sql import CUMULATIVE_FRAME, over


def with_run_number(
    df: DataFrame,
    partition_keys: Sequence[str],
    order: str,
    state_columns: Sequence[str],
) -> DataFrame:
    """Add `run`, which starts at 1 in each partition and increments whenever any of `state_columns` changes."""
    state_struct = f"struct({', '.join(state_columns)})"
    flagged = df.selectExpr(
        "*",
        f"NOT {state_struct} <=> lag({state_struct}) {over(partition_keys, order)} AS starts_run",
    )
    return flagged.selectExpr(
        *df.columns,
        f"sum(CAST(starts_run AS INT)) {over(partition_keys, order, CUMULATIVE_FRAME)} AS run",
    )
