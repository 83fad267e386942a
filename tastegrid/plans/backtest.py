"""Recommender evaluations that are stricter than measuring error on a random split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from tastegrid.functions.dates import epoch_date
from tastegrid.functions.hashing import DEFAULT_SEED
from tastegrid.functions.ratings import is_liked
from tastegrid.models.als import DEFAULT_ALS, Als
from tastegrid.models.recommend import recommend_unseen
from tastegrid.models.trials import Predictor, Trial, Trials
from tastegrid.operators.matrix import PAIR_KEYS, highest_ratings, valid_ratings
from tastegrid.operators.sizing import union_all
from tastegrid.operators.splits import HOLDOUT_WEIGHTS, split_by_weights
from tastegrid.operators.users import eligible_users
from tastegrid.plans.validation import evaluate_trials
from tastegrid.workspace import checkpoint

CANDIDATE_MODELS = {"explicit": DEFAULT_ALS, "implicit": Als(implicit=True)}


def yearly_backtest(
    ratings: DataFrame,
    n_years: int = 3,
    predictor: Predictor = DEFAULT_ALS,
    metric: str = "rmse",
    as_of: date | None = None,
) -> DataFrame:
    """For each of the last ``n_years`` UTC years with ratings, train on all earlier years and test on that year.

    A random split leaks future ratings into the training set. This time-based split estimates the error and
    coverage to expect in production. Ratings without a known timestamp are excluded, as are those dated after
    ``as_of`` (default: today); ``n_after`` counts the latter.
    """
    rating_date = epoch_date("rated_epoch")
    is_after_cutoff = rating_date > lit(as_of or datetime.now(UTC).date())
    n_after = lit(valid_ratings(ratings).filter(is_after_cutoff).count()).cast("long")
    history = (
        valid_ratings(ratings)
        .filter(~is_after_cutoff)
        .select(*PAIR_KEYS, "rating", F.year(rating_date).alias("year"))
    )
    year_counts = (
        history.groupBy("year").count().orderBy(desc("year")).limit(n_years).collect()
    )
    if not year_counts:
        raise ValueError("there are no valid ratings with a known time")
    trials = [
        Trial({"year": year, "n_test": n}, col("year") < year, col("year") == year)
        for year, n in year_counts
    ]
    return evaluate_trials(Trials(history, trials), predictor, metric).withColumn(
        "n_after", n_after
    )


def list_hit_metrics(recommendations: DataFrame, liked_pairs: DataFrame) -> DataFrame:
    """Return one row of hit metrics for top-N recommendations against distinct liked user-movie pairs.

    ``hit_rate`` is the fraction of users with at least one liked movie recommended, and ``recall`` is the mean
    per-user recall. Both include every user in ``liked_pairs``, even those without recommendations.
    """
    per_user = (
        liked_pairs.select(PAIR_KEYS)
        .join(recommendations, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(count("*").alias("n_liked"), count("position").alias("n_hits"))
    )
    return per_user.agg(
        count("*").alias("n_users"),
        avg((col("n_hits") > 0).cast("double")).alias("hit_rate"),
        avg(col("n_hits") / col("n_liked")).alias("recall"),
    )


def catalogue_hit_rates(
    ratings: DataFrame,
    movies: DataFrame,
    candidate_models: Mapping[str, Als] = CANDIDATE_MODELS,
    n: int = 10,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute :func:`list_hit_metrics` per ``model`` for its full-catalogue top ``n`` against held-out liked movies.

    NDCG only ranks movies that a user is known to have rated; this measures whether the model would retrieve them.
    Only users with enough training history to be served by a model are counted.
    """
    training, test = map(
        checkpoint, split_by_weights(highest_ratings(ratings), weights, seed)
    )
    eligible_likes = test.filter(is_liked()).join(
        eligible_users(training), "user_id", "left_semi"
    )
    liked_pairs = checkpoint(eligible_likes.join(movies, "movie_id", "left_semi"))

    def evaluate_model(name: str, als: Als) -> DataFrame:
        top_n = recommend_unseen(
            als.fit(training),
            training,
            movies,
            n,
            users=liked_pairs.select("user_id").distinct(),
        )
        return list_hit_metrics(top_n, liked_pairs).select(
            lit(name).alias("model"), "*"
        )

    return union_all(
        evaluate_model(name, als) for name, als in candidate_models.items()
    )
