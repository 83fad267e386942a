"""Predictor evaluation: training error, holdout error and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from tastegrid.functions.hashing import DEFAULT_SEED, pair_unit_hash
from tastegrid.functions.metrics import mae, get_metric, mse, rmse
from tastegrid.functions.ratings import is_valid_rating
from tastegrid.models.als import DEFAULT_ALS, Als
from tastegrid.models.factors import with_cold_start_flag
from tastegrid.models.trials import Model, Predictor, Trial, Trials
from tastegrid.operators.cold_start import policy_errors
from tastegrid.operators.matrix import STANDARD_COLUMNS, RatingColumns, valid_ratings
from tastegrid.operators.profiling import mean_rating
from tastegrid.operators.quality import checked_ratings, standardize_ratings
from tastegrid.operators.ranking import user_ranked_movies
from tastegrid.operators.sizing import union_all
from tastegrid.operators.splits import (
    HOLDOUT_WEIGHTS,
    fold_number,
    require_multiple_folds,
    split_number,
)
from tastegrid.sources.store import publish
from tastegrid.sources.views import local_table


def training_error(
    ratings: DataFrame,
    output_dir: str,
    predictor: Predictor = DEFAULT_ALS,
    columns: RatingColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Fit on all valid ratings, write them with their predictions to ``scored``, and return the training error.

    In-sample error is an optimistic estimate. ``baseline_rmse`` is the error of predicting the mean.
    """
    standardized = standardize_ratings(ratings, columns)
    model = predictor.fit(standardized)
    scored = publish(model.score(valid_ratings(standardized)), f"{output_dir}/scored")
    return scored.agg(
        count("prediction").alias("n_scored"),
        rmse(lit(model.mean_rating)).alias("baseline_rmse"),
        rmse(col("prediction")).alias("rmse"),
        mae(col("prediction")).alias("mae"),
    )


def _fit_holdout(
    ratings: DataFrame,
    predictor: Predictor,
    weights: Sequence[float],
    seed: int,
    columns: RatingColumns,
) -> tuple[Model, DataFrame]:
    """Fit on the training split and return the model and the valid held-out rows.

    All invalid rows are passed to the predictor, which reports them.
    """
    standardized = standardize_ratings(ratings, columns)
    is_test = is_valid_rating() & (split_number(weights, seed) > 0)
    return predictor.fit(
        standardized.filter(~is_test.eqNullSafe(True))
    ), standardized.filter(is_test)


def holdout_predictions(
    ratings: DataFrame,
    output_dir: str,
    predictor: Predictor = DEFAULT_ALS,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    columns: RatingColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Save a ``model`` fitted on the training split, and write the held-out rows with predictions to ``scored``."""
    model, test = _fit_holdout(ratings, predictor, weights, seed, columns)
    return publish(
        with_cold_start_flag(model.save(f"{output_dir}/model").score(test)),
        f"{output_dir}/scored",
    )


def holdout_user_list(
    ratings: DataFrame,
    movies: DataFrame,
    user_id: int,
    output_dir: str,
    predictor: Predictor = DEFAULT_ALS,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    columns: RatingColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Save a ``model`` fitted on the training split, and rank one user's held-out movies by prediction."""
    model, test = _fit_holdout(ratings, predictor, weights, seed, columns)
    scored = model.save(f"{output_dir}/model").score(test)
    return user_ranked_movies(scored, movies, user_id, scored_view="held_out_scores")


def holdout_evaluation(
    ratings: DataFrame,
    predictor: Predictor = DEFAULT_ALS,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    fill_value: float | None = None,
    columns: RatingColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return a model's holdout error under each cold-start policy: keep, fill or drop unscored rows.

    Missing predictions are filled with ``fill_value``, which defaults to the mean of all valid ratings.
    """
    model, test = _fit_holdout(ratings, predictor, weights, seed, columns)
    if fill_value is None:
        fill_value = (
            mean_rating(valid_ratings(standardize_ratings(ratings, columns)))
            .first()
            .mean_rating
        )
    baseline_prediction = when(col("prediction").isNotNull(), model.mean_rating)
    errors = policy_errors(
        model.score(test),
        fill_value,
        count("*").alias("n_test"),
        rmse(baseline_prediction).alias("baseline_rmse"),
    )
    return errors.select(
        "policy",
        lit(model.n_ratings).cast("long").alias("n_train"),
        "n_test",
        col("n_unscored").alias("n_cold"),
        lit(fill_value).cast("double").alias("fill_value"),
        "baseline_rmse",
        "rmse",
    )


def trial_errors(
    trials: Trials,
    predictor: Predictor,
    metric: str,
    variants: Sequence[Predictor] = (),
) -> DataFrame:
    """Return ``n_scored`` and the baseline and model metrics per ``trial`` and ``variant`` with scored test rows."""
    metric_spec = get_metric(metric)
    return (
        predictor.predict_trials(trials, variants)
        .groupBy("trial", "variant")
        .agg(
            count("*").alias("n_scored"),
            metric_spec.of(trials.train_mean()).alias(f"baseline_{metric_spec.name}"),
            metric_spec.of(col("prediction")).alias(metric_spec.name),
        )
    )


def evaluate_trials(
    trials: Trials, predictor: Predictor, metric: str = "rmse"
) -> DataFrame:
    """Return one row per trial with its labels, ``n_train``, ``n_scored``, and the baseline and model metrics.

    The baseline predicts the training mean. Test rows that the trial's model cannot score are dropped; if none
    remain, the metrics are null.
    """
    label_names = list(trials.trials[0].labels)
    trial_metadata = local_table(
        trials.rows.sparkSession,
        [
            (index, *trial.labels.values(), trials.n_train[index])
            for index, trial in enumerate(trials.trials)
        ],
        ", ".join(
            ["trial INT", *(f"{name} BIGINT" for name in [*label_names, "n_train"])]
        ),
    )
    errors = trial_metadata.join(
        trial_errors(trials, predictor, metric), "trial", "left"
    )
    return errors.fillna(0, ["n_scored"]).drop("trial", "variant")


def _with_mean(errors: DataFrame, metric: str) -> DataFrame:
    """Add the unweighted mean of the metric across the trials for each ``k``."""
    metric_name = get_metric(metric).name
    return errors.withColumn(
        f"mean_{metric_name}", avg(metric_name).over(Window.partitionBy("k"))
    )


def fold_trials(ratings: DataFrame, k_values: Sequence[int], seed: int) -> Trials:
    """Build one trial per held-out fold for each k, labelled with ``k`` and ``fold``."""
    df = ratings.withColumns({f"fold_of_{k}": fold_number(k, seed) for k in k_values})
    test_filters = {
        (k, fold): col(f"fold_of_{k}") == fold for k in k_values for fold in range(k)
    }
    return Trials(
        df,
        [
            Trial({"k": k, "fold": fold}, ~is_test, is_test)
            for (k, fold), is_test in test_filters.items()
        ],
    )


def kfold_evaluation(
    ratings: DataFrame,
    k: int | Sequence[int] = (4, 10),
    predictor: Predictor = DEFAULT_ALS,
    columns: RatingColumns = STANDARD_COLUMNS,
    metric: str = "rmse",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation for one or more values of ``k``. Every rating is held out once per ``k``."""
    trials = fold_trials(
        checked_ratings(ratings, columns), [k] if isinstance(k, int) else k, seed
    )
    return _with_mean(evaluate_trials(trials, predictor, metric), metric)


def repeated_holdout(
    ratings: DataFrame,
    k: int = 4,
    predictor: Predictor = DEFAULT_ALS,
    columns: RatingColumns = STANDARD_COLUMNS,
    metric: str = "rmse",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate on ``k`` independent splits that each hold out ``1/k`` of the ratings. Run i uses ``seed + i``."""
    require_multiple_folds(k)
    runs = range(1, k + 1)
    df = checked_ratings(ratings, columns).withColumns(
        {f"held_out_{run}": split_number([k - 1, 1], seed + run) == 1 for run in runs}
    )
    test_filters = {run: col(f"held_out_{run}") for run in runs}
    trials = Trials(
        df,
        [
            Trial({"k": k, "run": run}, ~is_test, is_test)
            for run, is_test in test_filters.items()
        ],
    )
    return _with_mean(evaluate_trials(trials, predictor, metric), metric).drop("k")


def learning_curve(
    ratings: DataFrame,
    train_percents: Sequence[int] = (20, 40, 60, 80),
    predictor: Predictor = DEFAULT_ALS,
    metric: str = "rmse",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return error and coverage for nested training sets. Rows outside the largest set form the shared test set."""
    if not train_percents or not all(0 < percent < 100 for percent in train_percents):
        raise ValueError(
            f"training shares must lie strictly between 0 and 100 percent, got {train_percents}"
        )
    # Tag each row with the smallest training percentage that includes it. Unlike the random draw, this compresses
    # well in storage and shuffles.
    min_pct = coalesce(
        *(
            when(col("draw") < percent / 100, percent)
            for percent in sorted(train_percents)
        )
    )
    df = (
        checked_ratings(ratings)
        .withColumn("draw", pair_unit_hash(seed))
        .withColumn("from_pct", min_pct)
        .drop("draw")
    )
    is_test = col("from_pct").isNull()
    trials = [
        Trial({"train_pct": percent}, col("from_pct") <= percent, is_test)
        for percent in train_percents
    ]
    return evaluate_trials(Trials(df, trials), predictor, metric)


def convergence(
    ratings: DataFrame,
    iteration_counts: Sequence[int] = (1, 2, 5, 10, 20),
    als: Als = DEFAULT_ALS,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the loss per training row, the training error and the holdout error at each iteration count.

    All results come from snapshots of a single training run.
    """
    df = checked_ratings(ratings).withColumn(
        "is_training", split_number(weights, seed) == 0
    )
    is_training = col("is_training")
    trials = Trials(df, [Trial({}, is_training, tests=lit(True))])
    snapshots = als.predict_on_the_way(trials, iteration_counts)

    def col_when(condition: Column, name: str) -> Column:
        return when(condition, col(name))

    penalty = als.reg_param * avg(col_when(is_training, "squared_lengths"))
    return (
        union_all(
            scored.withColumn("n_rounds", lit(n_iter).cast("long"))
            for n_iter, scored in snapshots.items()
        )
        .groupBy("n_rounds")
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(~is_training).alias("n_scored"),
            (mse(col_when(is_training, "prediction")) + penalty).alias("loss"),
            rmse(col_when(is_training, "prediction")).alias("train_rmse"),
            rmse(col_when(~is_training, "prediction")).alias("test_rmse"),
        )
    )
