"""Jobs that evaluate a recommender's served predictions against subsequent ratings. No models are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.ratings import nan_to_null
from tastegrid.jobs import fragments as sql
from tastegrid.operators import cold_start, errors, ranking
from tastegrid.operators.bootstrap import bootstrap_mean_interval
from tastegrid.operators.matrix import PAIR_KEYS
from tastegrid.operators.profiling import mean_rating
from tastegrid.plans.study import EXAMPLE_USER
from tastegrid.sources.tables import read_table


def _read_scored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_ratings").select(ranking.SCORED_COLUMNS)


def _compute_global_mean(spark: SparkSession, data_dir: str) -> float | None:
    return mean_rating(read_table(spark, data_dir, "ratings")).first().mean_rating


def drop_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the scored rows that have both a rating and a prediction."""
    return cold_start.drop_unscored(_read_scored_ratings(spark, data_dir))


DROP_UNSCORED_SQL = (
    f"WITH {sql.SCORED} SELECT user_id, movie_id, rating, prediction FROM scored"
)


def fill_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing predictions with the global mean rating."""
    return cold_start.fill_unscored(
        _read_scored_ratings(spark, data_dir), _compute_global_mean(spark, data_dir)
    )


FILL_UNSCORED_SQL = f"""
    SELECT user_id, movie_id, rating, coalesce(served, {sql.MEAN_RATING}) AS prediction, served IS NULL AS was_filled
    FROM (SELECT *, {sql.nan_to_null("prediction::DOUBLE")} AS served FROM scored_ratings)
"""


def cold_start_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE when missing predictions are kept, imputed with the global mean, or dropped."""
    return cold_start.policy_errors(
        _read_scored_ratings(spark, data_dir), _compute_global_mean(spark, data_dir)
    )


COLD_START_POLICIES_SQL = f"""
    WITH rated AS (
        SELECT rating, {sql.nan_to_null("prediction::DOUBLE")} AS served, coalesce(served, {sql.MEAN_RATING}) AS filled
        FROM scored_ratings WHERE NOT isnan(rating)
    )
    SELECT policy, n, (SELECT count(*) - count(served) FROM rated) AS n_unscored, rmse
    FROM (
        SELECT 'drop' AS policy, count(served) AS n, {sql.rmse("served")} AS rmse FROM rated
        UNION ALL SELECT 'keep', count(*), CASE WHEN count(served) = count(*) THEN {sql.rmse("served")} END FROM rated
        UNION ALL SELECT 'fill', count(*), CASE WHEN count(filled) = count(*) THEN {sql.rmse("filled")} END FROM rated
    )
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE, MAE, R-squared and explained variance for the predicted ratings."""
    return errors.regression_metrics(_read_scored_ratings(spark, data_dir))


REGRESSION_METRICS_SQL = f"""
    WITH {sql.SCORED}
    SELECT count(*) AS n, {sql.rmse()} AS rmse, avg(pow(rating - prediction::DOUBLE, 2)) AS mse,
           avg(abs(rating - prediction::DOUBLE)) AS mae, 1 - mse / nullif(var_pop(rating), 0) AS r2,
           avg(pow(prediction::DOUBLE - (SELECT avg(rating) FROM scored), 2)) AS explained_var
    FROM scored
"""


def error_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and error by the number of movies a user has rated, to help set the cold-start threshold."""
    return errors.error_by_history_size(
        _read_scored_ratings(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


ERROR_BY_HISTORY_SIZE_SQL = f"""
    WITH {sql.VALID}, histories AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM valid GROUP BY user_id),
    rated AS (SELECT *, {sql.nan_to_null("prediction::DOUBLE")} AS served FROM scored_ratings WHERE NOT isnan(rating))
    SELECT CASE WHEN n >= 100 THEN 100 WHEN n >= 20 THEN 20 WHEN n >= 5 THEN 5 WHEN n >= 1 THEN 1 ELSE 0 END::BIGINT
               AS min_history,
           count(DISTINCT user_id) AS n_users, count(*) AS n_rows, count(served) AS n_scored,
           {sql.rmse("served")} AS rmse, avg(abs(rating - served)) AS mae
    FROM rated LEFT JOIN histories USING (user_id) GROUP BY min_history
"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie titles and genres onto the scored rows, replacing NaN with null."""
    scored = _read_scored_ratings(spark, data_dir).select(
        *PAIR_KEYS, nan_to_null("rating"), nan_to_null("prediction")
    )
    return ranking.attach_titles(scored, read_table(spark, data_dir, "movies"))


ATTACH_TITLES_SQL = f"""
    SELECT user_id, movie_id, {sql.nan_to_null("rating")} AS rating,
           {sql.nan_to_null("prediction")} AS prediction, title, genres
    FROM scored_ratings JOIN movies USING (movie_id)
"""


def sort_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all scored rows by descending prediction and assign row numbers."""
    return ranking.sort_by_prediction(_read_scored_ratings(spark, data_dir))


SORT_BY_PREDICTION_SQL = f"""
    WITH {sql.SCORED}
    SELECT row_number() OVER (ORDER BY prediction DESC, user_id, movie_id, rating DESC) AS position,
           user_id, movie_id, rating, prediction
    FROM scored ORDER BY position
"""


def user_ranked_movies(
    spark: SparkSession, data_dir: str, user_id: int = EXAMPLE_USER
) -> DataFrame:
    """List one user's scored movies with titles by descending prediction, using SQL on named views."""
    scored = read_table(spark, data_dir, "scored_ratings")
    movies = read_table(spark, data_dir, "movies")
    return ranking.user_ranked_movies(scored, movies, user_id)


USER_RANKED_MOVIES_SQL = f"""
    WITH {sql.SCORED}
    SELECT {sql.position()} AS position, user_id, movie_id, rating, prediction, title, genres
    FROM scored JOIN movies USING (movie_id) WHERE user_id = 10 ORDER BY position
"""


def rank_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-user predicted rank, ideal rank and discounted gain to each scored row."""
    return ranking.rank_within_user(_read_scored_ratings(spark, data_dir))


RANK_WITHIN_USER_SQL = f"""
    WITH {sql.SCORED}
    SELECT user_id, position, movie_id, rating, prediction,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, position) AS ideal_position,
           rating / log2(position + 1) AS discounted_gain
    FROM (SELECT *, {sql.position()} AS position FROM scored)
"""


def ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG per user under both policies for unscored rows: dropped or ranked first."""
    return ranking.ndcg_per_user(
        _read_scored_ratings(spark, data_dir), ranking.UNSCORED_POLICIES
    )


NDCG_PER_USER_SQL = f"""
    WITH {sql.SCORED},
    listed AS (
        SELECT 'drop' AS policy, user_id, movie_id, rating, prediction FROM scored
        UNION ALL
        SELECT 'first', user_id, movie_id, rating, coalesce(prediction, 'NaN') FROM scored_ratings
        WHERE NOT isnan(rating)
    )
    SELECT * FROM {sql.ndcg("listed", keys="policy, user_id")}
"""


def ndcg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, minimum and maximum NDCG across users, under both policies for unscored rows."""
    return ranking.ndcg_summary(
        ndcg_per_user(spark, data_dir), ranking.UNSCORED_POLICIES
    )


NDCG_SUMMARY_SQL = f"""
    SELECT policy, count(ndcg) AS n_users, avg(ndcg) AS mean_ndcg, min(ndcg) AS min_ndcg, max(ndcg) AS max_ndcg
    FROM (SELECT unnest(['drop', 'first']) AS policy) LEFT JOIN ({NDCG_PER_USER_SQL}) USING (policy) GROUP BY policy
"""


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@5 and NDCG@10 for each user."""
    return ranking.ndcg_at_k(_read_scored_ratings(spark, data_dir))


NDCG_AT_K_SQL = f"""
    SELECT user_id, k::BIGINT AS k, count(*) AS n_items, sum(discounted_gain) FILTER (position <= k) AS dcg,
           sum(rating / log2(ideal_position + 1)) FILTER (ideal_position <= k) AS idcg, dcg / nullif(idcg, 0) AS ndcg
    FROM (SELECT *, unnest([5, 10]) AS k FROM ({RANK_WITHIN_USER_SQL})) GROUP BY user_id, k
"""


def ndcg_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for mean NDCG over users, to distinguish real improvements from noise."""
    return bootstrap_mean_interval(
        ranking.ndcg_per_user(_read_scored_ratings(spark, data_dir)), "ndcg"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two recommenders on the same rows by RMSE and per-user NDCG."""
    return ranking.compare_models(read_table(spark, data_dir, "scored_ratings"))


COMPARE_MODELS_SQL = f"""
    WITH {sql.SCORED}, shared AS (SELECT * FROM scored WHERE NOT isnan(rival_prediction))
    SELECT (SELECT count(*) FROM shared) AS n_rows, (SELECT {sql.rmse()} FROM shared) AS rmse,
           (SELECT {sql.rmse("rival_prediction")} FROM shared) AS rival_rmse,
           count(ours.ndcg) AS n_users, avg(ours.ndcg) AS mean_ndcg, avg(rival.ndcg) AS rival_mean_ndcg,
           count(*) FILTER (ours.ndcg - rival.ndcg > 1e-9) AS n_wins,
           count(*) FILTER (rival.ndcg - ours.ndcg > 1e-9) AS n_losses, n_users - n_wins - n_losses AS n_ties
    FROM {sql.ndcg("shared")} AS ours JOIN {sql.ndcg("shared", "rival_prediction")} AS rival USING (user_id)
"""


def top_k_hit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10, recall@10 and average precision per user, treating liked movies as relevant."""
    return ranking.hit_metrics(_read_scored_ratings(spark, data_dir))


TOP_K_HIT_METRICS_SQL = f"""
    SELECT user_id, count(*) AS n_liked, count(*) FILTER (position <= 10) AS n_hits,
           n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
           coalesce(sum(nth_liked / position) FILTER (position <= 10), 0) / least(n_liked, 10) AS average_precision
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY position) AS nth_liked
          FROM ({RANK_WITHIN_USER_SQL}) WHERE rating > 4)
    GROUP BY user_id
"""


def top_list_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's top-10 appearances and distinct raters, to assess coverage and popularity bias."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return ranking.list_exposure(_read_scored_ratings(spark, data_dir), ratings, movies)


TOP_LIST_EXPOSURE_SQL = f"""
    WITH {sql.VALID},
    lists AS (
        SELECT movie_id, row_number() OVER (PARTITION BY user_id ORDER BY max(prediction) DESC, movie_id) AS position
        FROM scored_ratings JOIN movies USING (movie_id) WHERE NOT isnan(prediction)
        GROUP BY user_id, movie_id QUALIFY position <= 10
    ),
    raters AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM valid GROUP BY movie_id)
    SELECT movie_id, count(position) AS n_lists, avg(position) AS mean_position, coalesce(max(n), 0) AS n_raters
    FROM movies LEFT JOIN lists USING (movie_id) LEFT JOIN raters USING (movie_id) GROUP BY movie_id
"""
