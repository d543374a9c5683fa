"""Approximate nearest neighbour search over each symbol's daily returns.

Each symbol is assigned to the cell of its nearest pivot, and a query probes only the cells of its
nearest few pivots. Pivots are compared on a fixed-width sketch; candidates are compared on their
full sparse vectors. The number of cells to probe depends on the data, so it is calibrated to reach
the target recall against the exact neighbours of a sample of symbols. If returns are uncorrelated,
most cells have to be probed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, explode, expr, lit, pandas_udf

from candlemill.functions.sql import over
from candlemill.models.vectors import (
    SparseEntries,
    collect_trading_days,
    build_return_vectors,
)
from candlemill.operators.returns import MIN_DAYS
from candlemill.session import checkpoint

# There are 4 * sqrt(n) pivots of this many floats: 8 MB for a million symbols, 260 MB for a billion.
SKETCH_WIDTH = 512
CALIBRATION_SYMBOLS = 500
# A task compares about TILE_ROWS queries with TILE_ROWS candidates, over TILE_DATES dates at a time.
TILE_ROWS, TILE_DATES = 2000, 1024

log = logging.getLogger(__name__)


def _unit_vectors(bars: DataFrame) -> DataFrame:
    valid_vectors = build_return_vectors(bars).where(
        f"size(vector.days) >= {MIN_DAYS} AND energy > 0"
    )
    return valid_vectors.selectExpr(
        "symbol",
        "struct(vector.days, transform(vector.moves, x -> x / sqrt(energy)) AS moves) AS vector",
    )


def _with_sketch(vectors: DataFrame) -> DataFrame:
    """Add a count `sketch` that maps dates to buckets with random signs. Lossless for up to `SKETCH_WIDTH` dates."""
    trading_days = collect_trading_days(vectors)
    rng = np.random.default_rng(0)
    width = min(len(trading_days), SKETCH_WIDTH)
    buckets = rng.permutation(len(trading_days)) % width
    signs = rng.choice([-1, 1], len(trading_days))

    def append_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, days, returns = SparseEntries.of(batch["vector"])
            day_idx = np.searchsorted(trading_days, days)
            bucket_sums = np.bincount(
                row_idx * width + buckets[day_idx],
                returns * signs[day_idx],
                len(batch) * width,
            )
            yield batch.append_column(
                "sketch",
                pa.array(list(bucket_sums.astype(np.float32).reshape(-1, width))),
            )

    return vectors.mapInArrow(
        append_sketch, f"{vectors.schema.toDDL()}, sketch ARRAY<FLOAT>"
    )


def _nearest_cells(vectors: DataFrame, pivots: np.ndarray, count: int) -> Column:
    """Return the indices of the `count` pivots nearest to `sketch`."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivots(batch: pd.Series) -> pd.Series:
        blocks = np.array_split(np.stack(batch), math.ceil(len(batch) / 500))
        ranked = (
            np.argsort(-(block @ broadcast_pivots.value.T), axis=1, kind="stable")[
                :, :count
            ]
            for block in blocks
        )
        return pd.Series(
            [cells for block in ranked for cells in block.astype(np.int32)]
        )

    return pandas_udf(find_nearest_pivots, "ARRAY<INT>")("sketch")


def _top_k_in_tile(
    queries: SparseEntries, candidates: SparseEntries, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosine similarities of each query's `count` nearest candidates."""
    shape = (queries.row[-1] + 1, candidates.row[-1] + 1)
    days = np.union1d(queries.day, candidates.day)

    def iter_dense_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(days), TILE_DATES):
            block_days = days[start : start + TILE_DATES]
            yield queries.dense(shape[0], block_days), candidates.dense(
                shape[1], block_days
            )

    count = min(count, shape[1])
    top_k = np.argpartition(
        -sum(left @ right.T for left, right in iter_dense_blocks()), count - 1, axis=1
    )[:, :count]
    # Sum strictly in date order so that a cosine does not depend on which other symbols share the tile.
    cosines = np.zeros(top_k.shape)
    for left, right in iter_dense_blocks():
        for rank, candidate_idx in enumerate(top_k.T):
            cosines[:, rank] = np.column_stack(
                [cosines[:, rank], left * right[candidate_idx]]
            ).cumsum(axis=1)[:, -1]
    return top_k, cosines.clip(-1, 1)


def _search_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Find each query's `count` nearest neighbours among the candidates in the cells it probes.

    Large cells are split into tiles on both sides, so no task holds more than one tile in memory.
    """

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        top_k = np.empty((0, 0), int)
        cosines = np.empty(0)
        if query_tile.num_rows and candidate_tile.num_rows:
            # Fetch one extra neighbour because a symbol may match itself.
            top_k, cosines = _top_k_in_tile(
                SparseEntries.of(query_tile["vector"]),
                SparseEntries.of(candidate_tile["candidate"]),
                count + 1,
            )
        tile_matches = {
            "symbol": query_tile["symbol"].take(
                np.arange(len(top_k)).repeat(top_k.shape[1])
            ),
            "neighbour": candidate_tile["neighbour"].take(top_k.ravel()),
            "similarity": cosines.ravel(),
        }
        return pa.table(tile_matches)

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            expr(f"ceil(count(*) / {tile_rows}) AS {side}_tiles")
        )

    # Small enough to broadcast: at most one row per pivot.
    tile_counts = broadcast(
        count_tiles(queries, "seeker").join(count_tiles(candidates, "member"), "cell")
    )

    def group_by_tile(
        df: DataFrame, side: str, other_side: str, *columns: str
    ) -> GroupedData:
        tiled = df.join(tile_counts, "cell").selectExpr(
            *columns,
            "cell AS tile_cell",
            f"pmod(xxhash64(symbol), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        return tiled.groupBy("tile_cell", "seeker_tile", "member_tile")

    query_tiles = group_by_tile(queries, "seeker", "member", "symbol", "vector")
    candidate_tiles = group_by_tile(
        candidates, "member", "seeker", "symbol AS neighbour", "vector AS candidate"
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "symbol STRING, neighbour STRING, similarity DOUBLE"
    )
    position_expr = (
        f"row_number() {over(['symbol'], 'similarity DESC, neighbour')} AS position"
    )
    ranked = matches.where("symbol != neighbour").selectExpr(
        "symbol", "neighbour", position_expr, "similarity"
    )
    return ranked.where(f"position <= {count}")


def _calibrate_probe_count(
    sample: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach the target `recall` on the sampled symbols."""
    exact_neighbours = _search_neighbours(
        sample.selectExpr("*", "0 AS cell"),
        candidates.withColumn("cell", lit(0)),
        count,
        TILE_ROWS,
    )
    neighbour_cells = exact_neighbours.join(
        candidates.selectExpr("symbol AS neighbour", "cell"), "neighbour"
    ).join(sample, "symbol")
    matches = neighbour_cells.select("sketch", "cell").toArrow().to_pandas()
    pivot_scores = (pivots @ sketch for sketch in matches["sketch"])
    probe_counts = [
        (scores >= scores[cell]).sum()
        for scores, cell in zip(pivot_scores, matches["cell"])
    ]
    return int(np.quantile(probe_counts, recall, method="higher"))


def similar_symbols(
    bars: DataFrame,
    count: int = 5,
    recall: float = 0.97,
    tile_rows: int = TILE_ROWS,
    calibration_symbols: int = CALIBRATION_SYMBOLS,
) -> DataFrame:
    """Return up to `count` neighbours per symbol with their exact cosine `similarity`, at roughly the given `recall`.

    Recall is measured on a sample of `calibration_symbols` symbols, each searched by brute force.
    """
    vectors = checkpoint(_unit_vectors(bars))
    num_symbols = vectors.count()
    if num_symbols < 2:
        return vectors.selectExpr(
            "symbol", "symbol AS neighbour", "0 AS position", "0D AS similarity"
        ).where("false")
    vectors = checkpoint(_with_sketch(vectors))

    # Duplicate vectors have the same similarity to every query, so only a few of each are needed.
    numbered = vectors.withColumn(
        "copy", expr(f"row_number() {over(['vector'], 'symbol')}")
    )
    pivot_sample = (
        numbered.where("copy = 1")
        .orderBy(expr("xxhash64(symbol, 'pivot')"))
        .limit(4 * math.isqrt(num_symbols))
    )
    pivots = np.stack(pivot_sample.select("sketch").toArrow().to_pandas()["sketch"])

    candidates = numbered.where(f"copy <= {count + 1}").drop("copy")
    indexed_candidates = checkpoint(
        candidates.withColumn("cell", _nearest_cells(vectors, pivots, 1)[0])
    )
    calibration_sample = vectors.orderBy(expr("xxhash64(symbol, 'calibration')")).limit(
        calibration_symbols
    )
    num_probes = _calibrate_probe_count(
        calibration_sample, indexed_candidates, pivots, count, recall
    )
    log.info(
        "each of %d symbols visits %d of %d cells", num_symbols, num_probes, len(pivots)
    )
    queries = vectors.withColumn(
        "cell", explode(_nearest_cells(vectors, pivots, num_probes))
    )
    return _search_neighbours(queries, indexed_candidates, count, tile_rows)
