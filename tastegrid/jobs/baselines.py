"""Jobs for the bias baseline. They use the same splits as the factor model, so metrics are directly comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import fragments as sql
from tastegrid.models import baseline
from tastegrid.models.baseline import Baseline
from tastegrid.operators.matrix import STANDARD_COLUMNS, valid_ratings
from tastegrid.operators.splits import HOLDOUT_WEIGHTS, split_by_weights
from tastegrid.plans import study, validation
from tastegrid.plans.tuning import BASELINE_SEARCH, TuningSplit
from tastegrid.sources.tables import read_table
from tastegrid.workspace import output_folder


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return STANDARD_COLUMNS.select(
        valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings in the 20% holdout set from the global mean and damped user and movie biases."""
    train_df, test_df = split_by_weights(
        _read_valid_ratings(spark, data_dir), HOLDOUT_WEIGHTS
    )
    return Baseline().fit(train_df).score(test_df)


_HOLDOUT = sql.baseline_scores(f"{sql.draw()} < 0.8", f"{sql.draw()} >= 0.8")
BASELINE_PREDICTIONS_SQL = (
    f"WITH {sql.VALID} SELECT user_id, movie_id, rating, prediction FROM {_HOLDOUT}"
)


def training_error_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the baseline's training error."""
    ratings = read_table(spark, data_dir, "ratings")
    return validation.training_error(
        ratings, output_folder(spark, output_dir), Baseline()
    )


TRAINING_ERROR_BASELINE_SQL = f"""
    WITH {sql.VALID}
    SELECT count(*) AS n_scored, {sql.rmse("mean")} AS baseline_rmse, {sql.rmse()} AS rmse,
           avg(abs(rating - prediction)) AS mae
    FROM {sql.baseline_scores("true", "true")}
"""


def holdout_evaluation_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's error on the 20% holdout set under each cold-start policy."""
    return validation.holdout_evaluation(
        read_table(spark, data_dir, "ratings"), Baseline()
    )


HOLDOUT_EVALUATION_BASELINE_SQL = f"""
    WITH {sql.VALID},
    totals AS (
        SELECT (SELECT count(*) FROM valid) - count(*) AS n_train, count(*) AS n_test,
               count(*) - count(prediction) AS n_cold, (SELECT avg(rating) FROM valid) AS fill_value,
               {sql.rmse("mean + 0 * prediction")} AS baseline_rmse, {sql.rmse()} AS dropped,
               {sql.rmse("coalesce(prediction, (SELECT avg(rating) FROM valid))")} AS filled
        FROM {_HOLDOUT}
    )
    SELECT unnest(['keep', 'fill', 'drop']) AS policy, n_train, n_test, n_cold, fill_value, baseline_rmse,
           unnest([CASE WHEN n_cold = 0 THEN dropped END, filled, dropped]) AS rmse
    FROM totals
"""


def repeated_holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's per-run and mean error over four independent 75/25 train/test splits."""
    return validation.repeated_holdout(
        read_table(spark, data_dir, "ratings"), predictor=Baseline()
    )


_RUNS = " UNION ALL ".join(
    sql.baseline_trial(
        f"{sql.draw(42 + run)} < 0.75", f"{sql.draw(42 + run)} >= 0.75", run=run
    )
    for run in range(1, 5)
)
REPEATED_HOLDOUT_BASELINE_SQL = (
    f"WITH {sql.VALID} SELECT *, avg(rmse) OVER () AS mean_rmse FROM ({_RUNS})"
)


def kfold_evaluation_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline with 4-fold and 10-fold cross-validation."""
    return validation.kfold_evaluation(
        read_table(spark, data_dir, "ratings"), predictor=Baseline()
    )


_FOLDS = " UNION ALL ".join(
    sql.baseline_trial(
        f"floor({k} * {sql.draw()}) <> {fold}",
        f"floor({k} * {sql.draw()}) = {fold}",
        k=k,
        fold=fold,
    )
    for k in (4, 10)
    for fold in range(k)
)
KFOLD_EVALUATION_BASELINE_SQL = f"""
    WITH {sql.VALID} SELECT *, avg(rmse) OVER (PARTITION BY k) AS mean_rmse FROM ({_FOLDS})
"""


def baseline_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the baseline's damping using the same cross-validation folds as the factor model."""
    return (
        TuningSplit.of(_read_valid_ratings(spark, data_dir))
        .scores(BASELINE_SEARCH)
        .by_fold()
    )


BASELINE_GRID_SEARCH_SQL = f"WITH {sql.VALID} SELECT * FROM {sql.BASELINE_GRID}"


def tuned_validation_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the baseline on 90% of the ratings, then report error and ranking metrics on the 10% holdout set."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return study.tuned_validation(
        ratings, movies, output_folder(spark, output_dir), BASELINE_SEARCH
    )


TUNED_VALIDATION_BASELINE_SQL = f"WITH {sql.VALID} SELECT * FROM {sql.TUNED_BASELINE}"


def alternating_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and movie biases with ten iterations of alternating updates."""
    return baseline.alternating_offsets(read_table(spark, data_dir, "ratings"))


_ITERATIONS = ", ".join(f"""
    movies_{step} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n, sum(deviation - shift) / (count(*) + 5) AS shift
        FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
    ),
    users_{step} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(deviation - shift) / (count(*) + 5) AS shift
        FROM centred JOIN movies_{step} USING (movie_id) GROUP BY user_id
    )""" for step in range(1, 11))
ALTERNATING_OFFSETS_SQL = f"""
    WITH {sql.VALID}, centred AS (SELECT *, rating - avg(rating) OVER () AS deviation FROM valid),
    users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM valid), {_ITERATIONS}
    SELECT side, id, n AS n_ratings, shift + (SELECT avg(rating) FROM valid) AS adjusted_mean
    FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10) AS offsets(side, id, n, shift)
"""
