"""Model tests: recovery of known structure in synthetic data, and absence of data leakage."""

import numpy as np
import pytest

from ratehouse.models import (
    baskets,
    behaviours,
    factors,
    forecast,
    large_moves,
    similarity,
)
from ratehouse.operators import series
from tests import brute_force
from tests.building import day, make_star, collect_sorted


def build_star_schema_with_returns(spark, returns: dict[str, np.ndarray]):
    """Build a star schema of USD-based rates that start at 1 on day 0 and follow the given log returns."""
    rates = {
        code: np.exp(np.cumsum([0, *log_returns])).tolist()
        for code, log_returns in returns.items()
    }
    return make_star(
        spark,
        [
            (day_number, "USD", code, rate)
            for code in rates
            for day_number, rate in enumerate(rates[code])
        ],
    )


def test_forecast_learns_momentum(spark):
    returns = np.random.default_rng(1).normal(0, 0.005, (300, 20))
    for i in range(1, len(returns)):
        returns[i] += 0.4 * returns[i - 1]
    star = build_star_schema_with_returns(
        spark, {f"C{n}": column for n, column in enumerate(returns.T)}
    )
    assert forecast.train(forecast.examples(star)).coefficients[0] == pytest.approx(
        0.4, abs=0.04
    )


@pytest.mark.parametrize(
    ("model", "column"), [(forecast, "forecast_rate"), (large_moves, "probability")]
)
def test_predictions_have_no_lookahead_bias(spark, model, column):
    original_returns = np.random.default_rng(2).normal(0, 0.01, 60)
    altered_returns = np.concatenate(
        [original_returns[:49], original_returns[49:] * -5]
    )
    example_dfs = [
        model.examples(build_star_schema_with_returns(spark, {"EUR": returns}))
        for returns in (original_returns, altered_returns)
    ]
    fitted_model = model.train(example_dfs[0].where(f"date <= DATE '{day(40)}'"))
    original_predictions, altered_predictions = (
        collect_sorted(model.predict(fitted_model, df), "date", column)
        for df in example_dfs
    )
    assert original_predictions[:50] == altered_predictions[:50]
    assert original_predictions[50] != altered_predictions[50]


def test_evaluation_metrics_match_expected_values(spark):
    forecasts_df = spark.sql(
        "FROM VALUES (1D, exp(0.02)), (1D, 5D) AS t(actual_rate, forecast_rate)"
    )
    assert forecast.loss(forecasts_df) == pytest.approx(0.06)
    predictions_df = spark.sql(
        "FROM VALUES (true, 0.9D), (true, 0.5D), (false, 0.5D), (false, 0.1D) AS t(is_large, probability)"
    )
    assert large_moves.area_under_roc(predictions_df) == pytest.approx(0.875)


def test_recovers_known_basket_weights(spark):
    eur_returns, gbp_returns, jpy_returns = np.random.default_rng(3).normal(
        0, 0.01, (3, 60)
    )
    pegged_returns = 0.6 * eur_returns + 0.3 * jpy_returns
    pegged_returns[30] = 2.3
    star = build_star_schema_with_returns(
        spark,
        {
            "USD": eur_returns * 0,
            "EUR": eur_returns,
            "GBP": gbp_returns,
            "JPY": jpy_returns,
            "ZED": pegged_returns,
        },
    )
    (actual,) = collect_sorted(
        baskets.basket_weights(star),
        "shared_days",
        "usd_weight",
        "eur_weight",
        "gbp_weight",
        "jpy_weight",
    )
    assert actual == pytest.approx((59, 0, 0.6, 0, 0.3), abs=1e-5)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_each_distinct_profile_gets_a_cluster_even_when_rare(spark, distinct):
    profiles_df = spark.range(500).selectExpr(
        "id",
        f"pow(10, least(id, {distinct - 1})) AS drift",
        "0.1D AS mean_move",
        "0D AS flat_share",
    )
    clusters = behaviours.cluster_profiles(profiles_df)
    assignments = collect_sorted(
        clusters.members.select("cluster_id", "drift").distinct()
    )
    assert [cluster_id for cluster_id, _ in assignments] == list(range(distinct))
    np.testing.assert_allclose(
        collect_sorted(clusters.centres),
        [(*assignment, 0.1, 0) for assignment in assignments],
        atol=1e-9,
    )


@pytest.mark.parametrize("rank", [0, 2])
def test_reconstructs_low_rank_matrix_from_fewer_factors(spark, rank):
    rng = np.random.default_rng(4)
    matrix = rng.normal(0, 0.005, (150, rank)) @ rng.normal(size=(rank, 9))
    model = factors.fit_factors(
        build_star_schema_with_returns(
            spark, {f"C{n}": column for n, column in enumerate(matrix.T)}
        )
    )
    scores = np.array(
        [row[2] for row in collect_sorted(model.scores, "date", "factor", "score")]
    ).reshape(150, rank)
    loadings = np.array(
        [
            row[2]
            for row in collect_sorted(
                model.loadings, "factor", "currency_id", "loading"
            )
        ]
    ).reshape(rank, 9)
    np.testing.assert_allclose(scores @ loadings, matrix, atol=1e-12)


def test_hashing_finds_similar_pairs_when_month_exceeds_block_size(spark):
    rng = np.random.default_rng(5)
    returns = np.tile(rng.normal(0, 0.01, (400, 25)), (2, 1)) + rng.normal(
        0, 0.003, (800, 25)
    )
    star = build_star_schema_with_returns(
        spark, {f"C{n:03}": row for n, row in enumerate(returns)}
    )
    returns_pdf = (
        series.compute_log_returns(series.get_points(star))
        .withColumnRenamed("log_return", "move")
        .toPandas()
    )
    brute_force.assert_close_matches(
        similarity.most_similar(star, block_size=32).toPandas(), returns_pdf
    )
