from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from tastegrid.operators import ranking
from tastegrid.operators.bootstrap import bootstrap_mean_interval
from tastegrid.operators.cold_start import drop_unscored, fill_unscored, policy_errors
from tastegrid.operators.errors import regression_metrics
from tastegrid.sources.views import local_table
from tests.odd_tables import NAN
from tests.support import get_physical_plan, rows

SCORED_BY_USER = {
    1: [(1, 5.0, 4.5), (2, 3.0, 3.5), (3, 1.0, 2.0)],
    2: [(1, 1.0, 4.0), (2, 3.0, 3.0), (3, 5.0, 2.0)],
    3: [(4, 4.0, 3.0)],
    4: [(1, 4.5, 4.0), (2, 2.0, 2.5), (5, 0.5, NAN)],
    5: [(1, 3.5, NAN)],
    10: [(2, 2.0, 3.0), (3, 4.0, 3.0), (6, 3.0, 1.0)],
}


@pytest.fixture
def scored(spark):
    records = [
        (user, *entry) for user, entries in SCORED_BY_USER.items() for entry in entries
    ]
    return local_table(
        spark, records, "user_id INT, movie_id INT, rating DOUBLE, prediction FLOAT"
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("drop", {1: 1, 2: 0.729466, 3: 1, 4: 1, 10: 0.873916}),
        ("first", {1: 1, 2: 0.729466, 3: 1, 4: 0.721771, 5: 1, 10: 0.873916}),
    ],
)
def test_ndcg_for_perfect_reversed_tied_and_unscored_rankings(scored, policy, expected):
    ndcg_df = ranking.ndcg_per_user(scored, [policy])
    assert get_physical_plan(ndcg_df).count("Exchange") == 1
    assert dict(rows(ndcg_df.select("user_id", "ndcg"))) == pytest.approx(
        expected, abs=1e-6
    )


def test_ndcg_at_k_truncates_predicted_and_ideal_rankings_independently(scored):
    reversed_ndcg_df = ranking.ndcg_at_k(scored, [1, 50]).filter("user_id = 2")
    assert dict(rows(reversed_ndcg_df.select("k", "ndcg"))) == pytest.approx(
        {1: 1 / 5, 50: 0.729466}, abs=1e-6
    )


def test_user_ranking_breaks_ties_by_movie_id_and_excludes_unknown_movies(
    spark, scored
):
    movies_df = local_table(
        spark,
        [(3, "A", None), (2, "B", "Drama")],
        "movie_id INT, title STRING, genres STRING",
    )
    ranked_df = ranking.user_ranked_movies(scored, movies_df, 10)
    assert rows(ranked_df.select("position", "movie_id", "title")) == [
        (1, 2, "B"),
        (2, 3, "A"),
    ]
    assert spark.table("movies").count() == 2
    assert ranking.user_ranked_movies(scored, movies_df, 404).isEmpty()


def test_regression_metrics_match_mllib(scored):
    actual = regression_metrics(scored).first()
    expected = [
        RegressionEvaluator(labelCol="rating", metricName=name).evaluate(
            drop_unscored(scored)
        )
        for name in ("rmse", "mse", "mae", "r2", "var")
    ]
    assert list(actual) == pytest.approx([12, *expected])


def test_rmse_for_each_cold_start_policy(scored):
    rmse_by_policy = dict(
        rows(policy_errors(scored, fill_value=41.5 / 14).select("policy", "rmse"))
    )
    assert rmse_by_policy == pytest.approx(
        {"keep": None, "fill": 1.543644, "drop": 1.5}, abs=1e-6
    )
    assert (
        dict(rows(policy_errors(scored, fill_value=None).select("policy", "rmse")))[
            "fill"
        ]
        is None
    )
    assert (
        dict(rows(policy_errors(drop_unscored(scored), 1.0).select("policy", "rmse")))[
            "keep"
        ]
        == 1.5
    )


def test_fill_unscored_imputes_only_predictions(spark):
    nulls_df = local_table(
        spark, [(None, None, None)], "user_id INT, rating DOUBLE, prediction FLOAT"
    )
    assert rows(fill_unscored(nulls_df, 3.1)) == [(None, None, 3.1, True)]


def test_rejects_invalid_policies_and_cutoffs(scored):
    with pytest.raises(ValueError, match="policies"):
        ranking.ndcg_per_user(scored, ["last"])
    with pytest.raises(ValueError, match="cut-offs"):
        ranking.ndcg_at_k(scored, [0])


def test_bootstrap_interval_matches_normal_approximation_regardless_of_partitioning(
    spark,
):
    values = np.random.default_rng(0).beta(8, 1, 1500)
    ndcg_df = local_table(
        spark, [*enumerate(values, -5), (9999, None)], "user_id BIGINT, ndcg DOUBLE"
    )
    interval = bootstrap_mean_interval(ndcg_df, "ndcg", stratum_users=400).first()
    std_error = values.std(ddof=1) / np.sqrt(len(values))
    assert interval[:3] == pytest.approx((1500, values.mean(), std_error))
    assert interval[3:] == pytest.approx(
        values.mean() + np.array([-1.96, 1.96]) * std_error, abs=0.4 * std_error
    )
    assert bootstrap_mean_interval(
        ndcg_df.repartition(3), "ndcg", stratum_users=400
    ).first() == pytest.approx(interval)


@pytest.mark.parametrize(("users", "mean"), [([], None), ([(1, 0.5)], 0.5)])
def test_bootstrap_interval_is_null_with_fewer_than_two_users(spark, users, mean):
    ndcg_df = local_table(spark, users, "user_id BIGINT, ndcg DOUBLE")
    assert rows(bootstrap_mean_interval(ndcg_df, "ndcg")) == [
        (len(users), mean, None, None, None)
    ]
