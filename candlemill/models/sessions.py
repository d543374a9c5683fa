"""Clustering of trading sessions by intraday volume profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from candlemill.functions.sql import UNBOUNDED_FRAME, exprs, over
from candlemill.operators.history import with_date
from candlemill.schemas import SESSION_KEY
from candlemill.session import checkpoint

SHARES = ("share_1", "share_2", "share_3", "share_4")


def volume_profiles(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute the share of volume in each quarter of a session's bars, skipping short and zero-volume sessions."""
    bar_index = f"(row_number() {over(SESSION_KEY)} - 1L)"
    bar_count = f"count(*) {over(SESSION_KEY, frame=UNBOUNDED_FRAME)}"
    with_quarter = with_date(bars.filter("v >= 0")).selectExpr(
        *SESSION_KEY,
        "CAST(v AS DECIMAL(19,0)) AS v",
        f"{len(SHARES)} * {bar_index} div {bar_count} AS quarter",
    )
    share_exprs = [
        f"try_divide(CAST(sum(IF(quarter = {index}, v, 0)) AS DOUBLE), sum(v)) AS {name}"
        for index, name in enumerate(SHARES)
    ]
    profiles = with_quarter.groupBy(*SESSION_KEY).agg(
        *exprs(*share_exprs, f"count(*) >= {min_bars} AND sum(v) > 0 AS is_usable")
    )
    return profiles.filter("is_usable").drop("is_usable")


def cluster_sessions(bars: DataFrame, clusters: int = 4, seed: int = 1) -> DataFrame:
    """Return `volume_profiles` with a k-means `cluster` label for each session."""
    profiles = checkpoint(volume_profiles(bars))
    # k-means requires at least two distinct points.
    if len(profiles.select(*SHARES).distinct().take(2)) < 2:
        return profiles.selectExpr("*", "0 AS cluster")
    features = profiles.withColumn("features", array_to_vector(array(*SHARES)))
    model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster"
    ).fit(features)
    return model.transform(features).drop("features")
