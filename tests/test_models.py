"""Compare model outputs with brute-force NumPy references, and forecasts with baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from candlemill.models import forecasts, market, neighbours, outliers, sessions
from candlemill.operators import joins
from candlemill.plans import learning
from candlemill.plans.clocks import TRAINING_END
from tests.frames import NOON, at, bar, prices, rows, series, to_pandas


@pytest.fixture(scope="module")
def bars(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/prices.parquet")


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/prices.parquet")


def dated(prices_df) -> pd.DataFrame:
    pdf = to_pandas(prices_df, "symbol", "ts")
    return pdf.assign(date=pdf["ts"].dt.date, cents=(pdf["c"] * 100).round())


def build_returns_matrix(prices_df) -> pd.DataFrame:
    closes = dated(prices_df.where("c > 0")).groupby(["symbol", "date"])["cents"].last()
    return (
        (closes / closes.groupby("symbol").shift() - 1)
        .dropna()
        .clip(-0.1, 0.1)
        .unstack()
    )


def make_daily_bars(spark, closes_by_symbol: dict):
    histories = [
        series(closes, symbol, step_s=86_400)
        for symbol, closes in closes_by_symbol.items()
    ]
    return prices(spark, [row for history in histories for row in history])


def assert_leading_vector(result: pd.DataFrame, prices_df) -> None:
    matrix = build_returns_matrix(prices_df).fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix.to_numpy(), full_matrices=False
    )
    assert list(result["symbol"]) == list(matrix.index)
    np.testing.assert_allclose(
        result["loading"],
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_market_factor_matches_leading_singular_vector(spark, data_dir, bars):
    assert_leading_vector(
        to_pandas(learning.market_factor(spark, data_dir), "symbol"), bars
    )


def test_empty_or_flat_market_has_no_factor_or_neighbours(spark):
    for prices_df in (
        prices(spark, []),
        make_daily_bars(spark, {"AAA": [5] * 12, "BBB": [7] * 12}),
    ):
        assert rows(market.market_factor(prices_df)) == []
        assert rows(neighbours.similar_symbols(prices_df)) == []


def test_beta_is_null_for_constant_market_returns_regardless_of_symbol_count(spark):
    doubling = make_daily_bars(
        spark,
        {
            f"S{days}": [2**day for day in range(days)]
            for days in (3, 5, 6, 8, 9, 10, 13)
        },
    )
    assert rows(market.market_beta(doubling)) == [("S13", 12, None, None, None)]


def assert_good_neighbours(result: pd.DataFrame, prices_df) -> None:
    matrix = build_returns_matrix(prices_df)
    matrix = matrix[(matrix.count(axis=1) >= 10) & matrix.fillna(0).any(axis=1)].fillna(
        0
    )
    unit_vectors = matrix.to_numpy() / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    symbol_idx, neighbour_idx = (
        matrix.index.get_indexer(result[name]) for name in ("symbol", "neighbour")
    )

    assert list(result["position"]) == [1, 2, 3, 4, 5] * len(matrix)
    assert not result.duplicated(["symbol", "neighbour"]).any()
    assert result.equals(
        result.sort_values(
            ["symbol", "similarity", "neighbour"], ascending=[True, False, True]
        )
    )
    np.testing.assert_allclose(
        result["similarity"], cosines[symbol_idx, neighbour_idx], atol=1e-12
    )
    assert (
        cosines[symbol_idx, neighbour_idx] >= np.sort(cosines)[symbol_idx, -5] - 1e-12
    ).mean() >= 0.9


def test_similar_symbols(spark, data_dir, bars):
    assert_good_neighbours(
        to_pandas(
            learning.approx_similar_symbols(spark, data_dir), "symbol", "position"
        ),
        bars,
    )


def test_finds_neighbours_in_noise_with_many_duplicate_series(spark):
    closes = 100 * (1 + np.random.default_rng(1).normal(0, 0.02, (1500, 25))).cumprod(
        axis=1
    )
    closes[:500] = closes[0]
    noise = make_daily_bars(
        spark, {f"S{i}": history for i, history in enumerate(closes)}
    )
    assert_good_neighbours(
        to_pandas(
            neighbours.similar_symbols(noise, tile_rows=300), "symbol", "position"
        ),
        noise,
    )


def test_market_factor_and_neighbours_handle_long_histories(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.01, (24, 5001)) + rng.normal(0, 0.004, (4, 5001)).repeat(
        6, axis=0
    )
    histories = {
        f"S{i}": closes for i, closes in enumerate(100 * (1 + returns).cumprod(axis=1))
    }
    prices_df = make_daily_bars(spark, histories).where(
        "xxhash64(symbol, ts) % 10 != 0"
    )
    assert_leading_vector(
        to_pandas(market.market_factor(prices_df), "symbol"), prices_df
    )
    assert_good_neighbours(
        to_pandas(neighbours.similar_symbols(prices_df), "symbol", "position"),
        prices_df,
    )


def test_market_factor_converges_without_dominant_component(spark):
    closes = 100 * (1 + np.random.default_rng(3).normal(0, 0.02, (300, 400))).cumprod(
        axis=1
    )
    noise = make_daily_bars(
        spark, {f"S{i}": history for i, history in enumerate(closes)}
    )
    assert_leading_vector(to_pandas(market.market_factor(noise), "symbol"), noise)


def test_volume_profiles_handle_daily_volume_exceeding_int64(spark):
    high_volume_df = prices(spark, [row | {"v": 2**62} for row in series([1] * 20)])
    assert rows(sessions.cluster_sessions(high_volume_df), *sessions.SHARES) == [
        (0.25,) * 4
    ]


def test_neighbours_are_independent_of_tile_size(sample):
    untiled, tiled = (
        rows(neighbours.similar_symbols(sample, tile_rows=size)) for size in (1000, 2)
    )
    assert sorted(untiled) == sorted(tiled)


def reference_sigma_clip(returns: np.ndarray, deviations: float) -> tuple:
    inliers, passes = returns, 0
    while passes < 10 and len(set(inliers)) > 1:
        is_inlier = abs(inliers - inliers.mean()) <= deviations * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers, passes = inliers[is_inlier], passes + 1
    return (
        len(inliers),
        len(returns) - len(inliers),
        passes,
        pytest.approx(inliers.std(ddof=1), rel=1e-9, abs=1e-15),
    )


def expected_clipping(prices_df, deviations: float = 4) -> list[tuple]:
    pdf = dated(prices_df.where("c > 0"))
    returns = np.log(
        pdf["cents"] / pdf.groupby(["symbol", "date"])["cents"].shift()
    ).dropna()
    by_symbol = returns.groupby(pdf["symbol"])
    return [
        (symbol, *reference_sigma_clip(group.to_numpy(), deviations))
        for symbol, group in by_symbol
        if len(group) >= 2
    ]


def test_outlier_clipping_matches_reference(spark, data_dir, bars):
    assert sorted(
        rows(learning.clip_return_outliers(spark, data_dir))
    ) == expected_clipping(bars)


def test_clipping_stops_after_ten_passes_and_works_without_broadcast(
    sample, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result = sorted(rows(outliers.clip_return_outliers(sample, deviations=2)))
    assert result == expected_clipping(sample, deviations=2)
    assert max(row[3] for row in result) == 10


def test_injected_anomalies_are_flagged_for_review(spark):
    # The corrupted bars are synthetic test data.
    rng = np.random.default_rng(1)
    day_bars = series(100 + rng.normal(0, 0.05, 400).cumsum())
    for row in day_bars:
        row |= {
            "h": row["c"] + rng.uniform(0, 0.1),
            "l": row["c"] - rng.uniform(0, 0.1),
        }
        row["v"] = int(rng.lognormal(7, 0.5))
    day_bars[50]["c"] *= 10
    day_bars[150]["l"] = 0
    day_bars[250]["v"] = 10**10
    scored = outliers.score_unusual_bars(
        prices(
            spark, day_bars + series([3] * 30 + [3.01], "FLAT") + series([0], "ZERO")
        )
    )
    flagged = scored.where("needs_review")
    assert sorted(rows(flagged, "ts", "cause")) == [
        (at(50), "move"),
        (at(150), "range"),
        (at(250), "volume"),
    ]


def test_every_bar_gets_a_finite_score(spark, data_dir, bars):
    result = to_pandas(learning.score_unusual_bars(spark, data_dir), "symbol", "ts")
    assert result[["symbol", "ts"]].equals(dated(bars)[["symbol", "ts"]])
    assert np.isfinite(result["score"]).all()
    assert 0 < result["needs_review"].mean() < 0.05


def test_sessions_form_compact_clusters_by_volume_profile(spark, sample_dir, sample):
    volumes = [
        day["v"].to_numpy()
        for _, day in dated(sample.where("v >= 0")).groupby(["symbol", "date"])
    ]
    expected = [
        np.bincount(4 * np.arange(len(v)) // len(v), v) / v.sum()
        for v in volumes
        if len(v) >= 20 and v.sum()
    ]
    result = to_pandas(learning.cluster_sessions(spark, sample_dir), "symbol", "date")
    shares = result[list(sessions.SHARES)]
    np.testing.assert_allclose(shares, expected)

    centroids = shares.groupby(result["cluster"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.95
    assert (
        distances[result.index, result["cluster"]].sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_profiles_than_clusters(spark):
    assert rows(sessions.cluster_sessions(prices(spark, series([1] * 19)))) == []
    same_profile_df = prices(spark, series([1] * 20) + series([2] * 20, "BBB"))
    assert rows(sessions.cluster_sessions(same_profile_df), "cluster") == [(0,), (0,)]


def test_next_move_prediction_beats_base_rate_baseline(spark, sample_dir, sample):
    pdf = dated(sample)
    next_change = pdf.groupby(["symbol", "date"])["cents"].shift(-1) - pdf["cents"]
    examples = pdf.assign(went_up=next_change > 0)[next_change.fillna(0) != 0]
    is_training = examples["ts"] < TRAINING_END
    result = to_pandas(learning.predict_next_move(spark, sample_dir), "symbol", "ts")
    held_out = examples.loc[~is_training, ["symbol", "ts", "went_up"]].reset_index(
        drop=True
    )

    assert result.drop(columns="p_up").equals(held_out)
    assert result["p_up"].between(0, 1).all()
    baseline_brier_score = (
        (examples.loc[is_training, "went_up"].mean() - result["went_up"]) ** 2
    ).mean()
    assert (
        (result["p_up"] - result["went_up"]) ** 2
    ).mean() <= 0.99 * baseline_brier_score


def test_volume_forecast_beats_persistence_baseline(spark, sample_dir, sample):
    pdf = dated(sample.where("v >= 0"))
    by_day = pdf.groupby(["symbol", "date"])
    scored = pdf.assign(previous=np.log1p(by_day["v"].shift()))[
        (by_day.cumcount() >= 5) & (pdf["ts"] >= TRAINING_END)
    ]
    result = to_pandas(learning.forecast_volume(spark, sample_dir), "symbol", "ts")

    np.testing.assert_allclose(result["log_volume"], np.log1p(scored["v"]))
    baseline_mse = ((scored["previous"] - np.log1p(scored["v"])) ** 2).mean()
    assert (
        (result["forecast"] - result["log_volume"]) ** 2
    ).mean() <= 0.8 * baseline_mse


@pytest.mark.parametrize(
    ("forecast", "name"),
    [(forecasts.predict_next_move, "p_up"), (forecasts.forecast_volume, "forecast")],
)
def test_forecasts_have_no_lookahead_bias(sample, forecast, name):
    truncated_df = sample.where(
        col("ts") < TRAINING_END + pd.Timedelta(days=1, hours=16)
    )
    full_result, truncated_result = (
        to_pandas(forecast(df, TRAINING_END), "ts") for df in (sample, truncated_df)
    )
    joined = truncated_result.merge(full_result, on=["symbol", "ts"])
    assert len(joined) == len(truncated_result) > 500
    np.testing.assert_allclose(joined[f"{name}_x"], joined[f"{name}_y"], rtol=1e-9)


def test_forecasts_with_empty_training_set(spark):
    df = prices(
        spark, [bar("AAA", at(minute), minute, v=minute) for minute in range(6)]
    )
    assert set(rows(forecasts.predict_next_move(df, NOON), "went_up", "p_up")) == {
        (True, 0.5)
    }
    assert rows(forecasts.forecast_volume(df, NOON), "log_volume", "forecast") == [
        pytest.approx(np.log([6, 5]))
    ]


def test_forecasts_with_constant_training_labels(spark):
    df = prices(spark, series(range(8), start=at(days=-1)) + series(range(8)))
    assert set(rows(forecasts.predict_next_move(df, NOON), "p_up")) == {(1.0,)}
    assert (
        rows(forecasts.forecast_volume(df, NOON), "forecast")
        == [pytest.approx((np.log(101),))] * 3
    )


def test_next_move_prediction_works_after_spark_session_uses_observation(spark):
    spark.range(3).observe(Observation(), count("*")).collect()
    alternating_closes = [10, 11] * 15
    df = prices(
        spark,
        series(alternating_closes, start=at(days=-1)) + series(alternating_closes),
    )
    predictions = rows(forecasts.predict_next_move(df, NOON), "went_up", "p_up")
    assert len(predictions) == 29
    assert all(
        0 <= p_up <= 1 and (p_up > 0.5) == went_up for went_up, p_up in predictions
    )
