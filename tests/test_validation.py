"""Tests for ALS validation and tuning. The baseline model tests check the same code for exact matches against SQL."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tastegrid.jobs import baselines, training
from tastegrid.models.als import Als
from tastegrid.models.baseline import Baseline
from tastegrid.models.factors import FactorModel
from tastegrid.models.trials import Trial, Trials
from tastegrid.operators.matrix import RatingColumns, valid_ratings
from tastegrid.operators.splits import HOLDOUT_WEIGHTS, split_number
from tastegrid.plans import validation
from tastegrid.sources.tables import read_table
from tastegrid.sources.views import local_table
from tests.support import (
    assert_same_rows,
    data_dir,
    draw,
    query,
    rows,
    read_output_table,
    read_valid_ratings,
    vectors,
)


def test_training_error_matches_saved_predictions(spark, tmp_path):
    folder = data_dir("sf0.001")
    report = training.als_training_error(spark, folder, str(tmp_path)).first()
    errors = np.array(
        [
            row.rating - row.prediction
            for row in read_output_table(spark, tmp_path, "scored").collect()
        ]
    )
    rating_std = np.std([rating for _, _, rating in read_valid_ratings(folder)])
    assert report[:2] == pytest.approx((len(read_valid_ratings(folder)), rating_std))
    assert report[2:] == pytest.approx(
        (np.sqrt(np.mean(errors**2)), np.abs(errors).mean())
    )
    assert report.rmse < 0.75 * rating_std


def test_holdout_ratings_do_not_leak_into_predictions(ratings, odd_dir, tmp_path):
    is_holdout = split_number(HOLDOUT_WEIGHTS) == 1
    modified_df = valid_ratings(ratings).withColumn(
        "rating", when(is_holdout, 0.5).otherwise(col("rating"))
    )
    before_df, after_df = (
        validation.holdout_predictions(df, str(tmp_path))
        for df in (ratings, modified_df)
    )
    assert_same_rows(before_df.drop("rating"), after_df.drop("rating"))
    sql = f"SELECT * EXCLUDE prediction, prediction IS NULL AS is_cold FROM ({baselines.BASELINE_PREDICTIONS_SQL})"
    assert_same_rows(before_df.drop("prediction"), query(odd_dir, sql))


def test_holdout_user_list_is_sorted_by_prediction(spark, tmp_path):
    folder = data_dir("sf0.001")
    ranked_rows = training.holdout_user_list(spark, folder, str(tmp_path)).collect()
    model = FactorModel.load(spark, f"{tmp_path}/model")
    user_vector = vectors(model.users)[10]
    movie_factors = vectors(model.movies)
    titles = {
        entry["movie_id"]: entry["title"]
        for entry in query(folder, "FROM movies").to_pylist()
    }
    expected = sorted(
        (-user_vector @ movie_factors[movie], movie, -rating)
        for user, movie, rating in read_valid_ratings(folder)
        if user == 10
        and draw(42, user, movie) >= 0.8
        and movie in movie_factors
        and movie in titles
    )
    assert [
        (row.position, row.movie_id, row.rating, row.title) for row in ranked_rows
    ] == [
        (position, movie, -rating, titles[movie])
        for position, (_, movie, rating) in enumerate(expected, 1)
    ]
    assert [-row.prediction for row in ranked_rows] == pytest.approx(
        [entry[0] for entry in expected]
    )
    assert ranked_rows


@pytest.mark.parametrize(
    ("job", "same_splits"),
    [
        (training.holdout_evaluation, baselines.HOLDOUT_EVALUATION_BASELINE_SQL),
        (training.repeated_holdout, baselines.REPEATED_HOLDOUT_BASELINE_SQL),
        (training.kfold_evaluation, baselines.KFOLD_EVALUATION_BASELINE_SQL),
    ],
    ids=["holdout", "repeated", "kfold"],
)
def test_model_outperforms_mean_baseline_on_every_split(spark, job, same_splits):
    report = job(spark, data_dir("sf0.01")).toArrow()
    exact_match_cols = [
        name for name in report.column_names if name not in ("rmse", "mean_rmse")
    ]
    assert_same_rows(
        report.select(exact_match_cols),
        query(data_dir("sf0.01"), same_splits).select(exact_match_cols),
    )
    for row in report.to_pylist():
        assert (
            row["rmse"] is None
            if row.get("policy") == "keep"
            else 0.5 < row["rmse"] < 0.9 * row["baseline_rmse"]
        )


def test_more_training_data_increases_coverage_and_reduces_rmse(spark):
    curve = sorted(training.learning_curve(spark, data_dir("sf0.01")).collect())
    draws = np.array(
        [
            draw(42, user, movie)
            for user, movie, _ in read_valid_ratings(data_dir("sf0.01"))
        ]
    )
    assert [step[:2] for step in curve] == [
        (percent, (draws < percent / 100).sum()) for percent in (20, 40, 60, 80)
    ]
    assert curve[0].n_scored < curve[-1].n_scored < (draws >= 0.8).sum()
    assert curve[-1].rmse < min(curve[0].rmse, 0.9 * curve[-1].baseline_rmse)


def test_training_loss_is_non_increasing(spark, odd_dir):
    steps = sorted(training.als_convergence(spark, odd_dir).collect())
    assert [step[0] for step in steps] == [1, 2, 5, 10, 20]
    n_train = sum(
        draw(42, user, movie) < 0.8 for user, movie, _ in read_valid_ratings(odd_dir)
    )
    assert {step.n_train for step in steps} == {n_train}
    assert (np.diff([step.loss for step in steps]) < 1e-6).all()
    assert steps[-1].train_rmse < steps[-1].test_rmse < steps[0].test_rmse


def test_fold_rmse_matches_between_single_and_batched_trials(ratings):
    all_trials = validation.fold_trials(valid_ratings(ratings), [3], seed=1)
    variants = [
        Als(rank=1, user_blocks=2),
        Als(reg_param=0.05, user_blocks=2),
        Als(rank=12, user_blocks=2),
    ]
    batched_df = validation.trial_errors(all_trials, variants[0], "rmse", variants)
    single_df = validation.trial_errors(
        Trials(all_trials.rows, all_trials.trials[2:]), Als(reg_param=0.05), "rmse"
    )
    assert batched_df.filter("trial = 2 AND variant = 1").first().rmse == pytest.approx(
        single_df.first().rmse, abs=1e-6
    )


def test_batched_models_converge_to_independent_optima(spark):
    """For a matrix with constant rating r, the optimal prediction is r - reg_param."""
    records = [
        (user, movie, rating)
        for user in range(5)
        for movie in range(4)
        for rating in (2.0, 3.0)
    ]
    ratings_df = local_table(
        spark, records, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    trials = Trials(
        ratings_df,
        [Trial({}, col("rating") == rating, lit(True)) for rating in (2, 4, 3)],
    )
    predictions = (
        Als()
        .predict_trials(trials, [Als(rank=2, reg_param=1), Als(rank=3, reg_param=1.5)])
        .collect()
    )
    assert len(predictions) == 4 * len(records)
    for row in predictions:
        assert row.prediction == pytest.approx(
            (2, 4, 3)[row.trial] - (1, 1.5)[row.variant], abs=1e-3
        )
        assert row.squared_lengths == pytest.approx(2 * row.prediction, abs=1e-2)


@pytest.mark.parametrize(
    "evaluate", [validation.kfold_evaluation, validation.repeated_holdout]
)
def test_folds_columns_metric_and_seed_are_configurable(ratings, evaluate):
    options = {"k": 2, "predictor": Baseline(), "metric": "mae", "seed": 5}
    result_df = evaluate(
        ratings.toDF("u", "m", "stars", "t"),
        columns=RatingColumns("u", "m", "stars"),
        **options,
    )
    assert result_df.columns[-3:] == ["baseline_mae", "mae", "mean_mae"]
    assert_same_rows(result_df, evaluate(ratings, **options))
    with pytest.raises(ValueError, match="at least 2"):
        evaluate(ratings, k=1)


def test_default_grid_search_selects_best_params_despite_cold_start_rows(
    spark, tmp_path
):
    folder = data_dir("sf0.001")
    results = sorted(training.grid_search(spark, folder, str(tmp_path)).collect())
    assert [row[:2] for row in results] == [
        (rank, reg_param) for rank in (1, 5, 10) for reg_param in (0.05, 0.1, 0.5)
    ]
    n_scorable = query(
        folder,
        f"SELECT sum(n_scored) FROM ({baselines.BASELINE_GRID_SEARCH_SQL}) WHERE damping = 1",
    )
    assert {row.n_scored for row in results} == {n_scorable[0][0].as_py()}
    assert [row.avg_rmse for row in results] == pytest.approx(
        [np.mean(row.fold_rmse) for row in results]
    )
    (best,) = (row for row in results if row.is_best)
    assert best.avg_rmse == min(row.avg_rmse for row in results) < results[0].avg_rmse

    best_model = FactorModel.load(spark, f"{tmp_path}/model")
    assert (
        best_model.settings.rank,
        best_model.settings.reg_param,
        best_model.settings.iterations,
    ) == (*best[:2], 20)
    assert best_model.n_ratings == sum(
        draw(42, user, movie) < 0.9 for user, movie, _ in read_valid_ratings(folder)
    )
