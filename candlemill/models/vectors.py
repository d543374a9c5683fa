"""Sparse vectors of each symbol's daily returns, for trading calendars of any length."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.operators.returns import clipped_daily_returns, collect_return_series


class SparseEntries(NamedTuple):
    """A batch of vectors in coordinate (COO) format: the symbol's `row`, the `day` and the return value `move`."""

    row: np.ndarray
    day: np.ndarray
    move: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> SparseEntries:
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        days, returns = vectors.flatten()
        return cls(
            *(
                column.to_numpy()
                for column in (
                    pc.list_parent_indices(days),
                    days.flatten(),
                    returns.flatten(),
                )
            )
        )

    def dense(self, num_rows: int, days: np.ndarray) -> np.ndarray:
        """Return a dense matrix over `days`, which must be sorted and include every day in its range with a return."""
        matrix = np.zeros((num_rows, len(days)))
        in_range = (days[0] <= self.day) & (self.day <= days[-1])
        matrix[self.row[in_range], np.searchsorted(days, self.day[in_range])] = (
            self.move[in_range]
        )
        return matrix


def build_return_vectors(bars: DataFrame) -> DataFrame:
    """Build one sparse `vector` per symbol with returns, holding sorted epoch `days` and their returns in `moves`."""
    vector_expr = "struct(transform(map_keys(returns), date -> unix_date(date)) AS days, map_values(returns) AS moves)"
    return collect_return_series(clipped_daily_returns(bars)).selectExpr(
        "symbol",
        f"{vector_expr} AS vector",
        "aggregate(map_values(returns), 0D, (total, x) -> total + x * x) AS energy",
    )


def collect_trading_days(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted epoch days on which any symbol has a return."""
    return np.sort(
        vectors.selectExpr("explode(vector.days) AS day")
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )
