"""Jobs that train, validate and tune the matrix factorization model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.ratings import nan_to_null
from tastegrid.models.als import Als
from tastegrid.models.factors import FactorModel, with_cold_start_flag
from tastegrid.operators.changes import distinct_rate_events
from tastegrid.operators.matrix import PAIR_KEYS, highest_ratings
from tastegrid.plans import backtest, study, tuning, validation
from tastegrid.plans.serving import ensure_model
from tastegrid.sources.store import publish
from tastegrid.sources.tables import read_table
from tastegrid.workspace import checkpoint, output_folder


def als_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = Als.rank,
    iterations: int = Als.iterations,
    reg_param: float = Als.reg_param,
    seed: int = Als.seed,
) -> DataFrame:
    """Train on all valid ratings, save the ``model``, and return its user and movie factor vectors."""
    model = Als(rank, iterations, reg_param, seed).fit(
        read_table(spark, data_dir, "ratings")
    )
    return model.save(f"{output_folder(spark, output_dir)}/model").vectors()


def als_nonnegative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ``model`` with nonnegative factors, which can be interpreted as additive preferences."""
    model = Als(nonnegative=True).fit(read_table(spark, data_dir, "ratings"))
    return model.save(f"{output_folder(spark, output_dir)}/model").vectors()


def als_implicit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an implicit-feedback ``model``, using rated pairs as positives and ratings as confidence."""
    model = Als(implicit=True).fit(
        checkpoint(highest_ratings(read_table(spark, data_dir, "ratings")))
    )
    return (
        model.save(f"{output_folder(spark, output_dir)}/model")
        .vectors()
        .withColumnRenamed("n_ratings", "n_pairs")
    )


def als_training_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the model's training error, which is an optimistic estimate of its test error."""
    return validation.training_error(
        read_table(spark, data_dir, "ratings"), output_folder(spark, output_dir)
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the ratings and predict the rest, flagging cold-start rows."""
    return validation.holdout_predictions(
        read_table(spark, data_dir, "ratings"), output_folder(spark, output_dir)
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings and report the holdout error under each cold-start strategy."""
    return validation.holdout_evaluation(read_table(spark, data_dir, "ratings"))


def holdout_user_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = study.EXAMPLE_USER,
) -> DataFrame:
    """Train on 80% of the ratings and list one user's held-out movies with titles, highest prediction first."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return validation.holdout_user_list(
        ratings, movies, user_id, output_folder(spark, output_dir)
    )


def repeated_holdout(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    metric: str = "rmse",
    rank: int = Als.rank,
) -> DataFrame:
    """Average the error over k independent splits, each holding out 1/k of the ratings, to reduce variance."""
    return validation.repeated_holdout(
        read_table(spark, data_dir, "ratings"), k, Als(rank), metric=metric
    )


def kfold_evaluation(
    spark: SparkSession,
    data_dir: str,
    k: Sequence[int] = (4, 10),
    metric: str = "rmse",
    rank: int = Als.rank,
) -> DataFrame:
    """Run k-fold cross-validation for each fold count in ``k``."""
    return validation.kfold_evaluation(
        read_table(spark, data_dir, "ratings"), k, Als(rank), metric=metric
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout error and coverage as the training set grows from 20% to 80% of the ratings."""
    return validation.learning_curve(read_table(spark, data_dir, "ratings"))


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss and holdout error after 1 to 20 iterations, to help choose the iteration count."""
    return validation.convergence(read_table(spark, data_dir, "ratings"))


def yearly_backtest(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Backtest on each of the last three years up to the ISO date ``as_of``, training only on earlier years."""
    as_of_date = date.fromisoformat(as_of) if as_of else None
    return backtest.yearly_backtest(
        read_table(spark, data_dir, "ratings"), as_of=as_of_date
    )


def catalogue_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit and implicit models by hit rate@10 on held-out liked movies, ranking the full catalogue."""
    return backtest.catalogue_hit_rates(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = tuning.ALS_SEARCH.values["rank"],
    reg_params: Sequence[float] = tuning.ALS_SEARCH.values["reg_param"],
    n_folds: int = tuning.ALS_SEARCH.n_folds,
    metric: str = tuning.ALS_SEARCH.metric,
) -> DataFrame:
    """Cross-validate and report each combination of rank and regularization, then refit and save the best model."""
    search = tuning.GridSearch(
        tuning.ALS_SEARCH.base,
        {"rank": ranks, "reg_param": reg_params},
        n_folds,
        metric,
    )
    return tuning.tune(
        read_table(spark, data_dir, "ratings"), output_folder(spark, output_dir), search
    )


def tuned_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = study.EXAMPLE_USER,
    unscored: str = "drop",
) -> DataFrame:
    """Tune on 90% of the ratings, then report prediction error and ranking quality on the held-out 10%."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return study.tuned_validation(
        ratings,
        movies,
        output_folder(spark, output_dir),
        user_id=user_id,
        unscored=unscored,
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved ``model`` and write its predictions for the pairs in ``scored_ratings`` to ``scored``.

    If the output folder has no model, one is trained and saved first.
    """
    folder = output_folder(spark, output_dir)
    model = FactorModel.load(
        spark, ensure_model(read_table(spark, data_dir, "ratings"), f"{folder}/model")
    )
    pairs = read_table(spark, data_dir, "scored_ratings").select(
        *PAIR_KEYS, nan_to_null("rating")
    )
    return publish(with_cold_start_flag(model.score(pairs)), f"{folder}/scored")


def fold_in_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold new users from the rating events into a new version of the ``model``, without retraining it.

    If the output folder has no model, one is trained and saved first.
    """
    model_path = ensure_model(
        read_table(spark, data_dir, "ratings"),
        f"{output_folder(spark, output_dir)}/model",
    )
    return FactorModel.fold_in(
        model_path, distinct_rate_events(read_table(spark, data_dir, "rating_events"))
    )
