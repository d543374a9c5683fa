"""Market beta and first principal component loadings of each symbol's daily returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.numbers import correlation, double, has_multiple_values
from candlemill.functions.sql import exprs
from candlemill.models.vectors import (
    SparseEntries,
    collect_trading_days,
    build_return_vectors,
)
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.returns import MIN_DAYS, clipped_daily_returns
from candlemill.session import checkpoint

# Block Lanczos settings: the vectors refined per iteration, and the basis size that triggers a restart from them.
_BLOCK, _MOST_VECTORS = 32, 256
_TOLERANCE = 1e-12


def market_beta(bars: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily returns on the mean return of all symbols.

    `alpha` and `beta` are null if the market return is constant; `r_squared` is null if either return is.
    """
    returns = checkpoint(clipped_daily_returns(bars))
    # A decimal mean is independent of summation order, so a constant market return stays exactly constant.
    market = returns.groupBy("date").agg(
        expr("CAST(avg(CAST(day_return AS DECIMAL(24,22))) AS DOUBLE) AS market")
    )
    regressions = (
        returns.join(broadcast_if_small(market), "date")
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS days",
                f"IF({has_multiple_values('market')}, regr_intercept(day_return, market), NULL) AS alpha",
                f"IF({has_multiple_values('market')}, regr_slope(day_return, market), NULL) AS beta",
                f"pow({correlation('day_return', 'market')}, 2) AS r_squared",
            )
        )
    )
    return regressions.filter(f"days >= {min_days}")


def _multiply_by_gram_matrix(
    vectors: DataFrame, trading_days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ block` in one pass over the symbols-by-dates matrix A, without materializing `A.T @ A`."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(block.shape)
        for batch in batches:
            row_idx, days, returns = SparseEntries.of(batch["vector"])
            day_idx = np.searchsorted(trading_days, days)
            for col_idx, column in enumerate(block.T):
                scores = np.bincount(row_idx, returns * column[day_idx])
                partial_sum[:, col_idx] += np.bincount(
                    day_idx, returns * scores[row_idx], len(trading_days)
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "part": partial_sum.ravel()}
        )

    product = (
        vectors.mapInArrow(compute_partial_product, "cell BIGINT, part DOUBLE")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    return product.sort_by("cell")[1].to_numpy().reshape(block.shape)


def _leading_eigenvector(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Find the leading eigenvector by block Lanczos iteration, extending the basis with residuals until convergence."""
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(size, min(size, 2 * _BLOCK)))
    ).Q
    image = matmul(basis)
    while True:
        eigenvalues, eigenvectors = (
            arr[..., ::-1][..., :_BLOCK] for arr in np.linalg.eigh(basis.T @ image)
        )
        ritz_vectors = basis @ eigenvectors
        ritz_image = image @ eigenvectors
        residuals = ritz_image - ritz_vectors * eigenvalues
        if (
            np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigenvalues[0]
            or basis.shape[1] == size
        ):
            return ritz_vectors[:, 0]
        if basis.shape[1] >= _MOST_VECTORS:
            basis, image = ritz_vectors, ritz_image
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis, image = np.hstack([basis, new_vectors]), np.hstack(
            [image, matmul(new_vectors)]
        )


def market_factor(bars: DataFrame) -> DataFrame:
    """Compute each symbol's `loading` on the first (uncentred) principal component of daily returns.

    The loadings are the leading left singular vector of the symbols-by-dates matrix. Spark multiplies
    that matrix by a small block of date-indexed vectors until one converges to the factor's daily returns,
    then projects every symbol onto it. Only those vectors are collected to the driver, never the matrix.
    """
    vectors = checkpoint(build_return_vectors(bars))
    total_energy = vectors.selectExpr("sum(energy)").first()[0]
    if not total_energy:
        return vectors.selectExpr(
            "symbol", "0D AS loading", "0D AS explained_share"
        ).filter("false")
    trading_days = collect_trading_days(vectors)
    factor = _leading_eigenvector(
        lambda block: _multiply_by_gram_matrix(vectors, trading_days, block),
        len(trading_days),
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, days, returns = SparseEntries.of(batch["vector"])
            scores = np.bincount(
                row_idx, returns * factor[np.searchsorted(trading_days, days)]
            )
            yield pa.record_batch({"symbol": batch["symbol"], "score": scores})

    scored = vectors.mapInArrow(project, "symbol STRING, score DOUBLE")
    score_sum, explained_energy = scored.selectExpr(
        "sum(score)", "sum(score * score)"
    ).first()
    return scored.selectExpr(
        "symbol",
        f"score / {double(np.copysign(explained_energy**0.5, score_sum))} AS loading",
        f"{double(explained_energy / total_energy)} AS explained_share",
    )
