"""Streaming jobs that process all available input and return the table they maintain.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import fragments as sql
from tastegrid.plans.serving import ensure_model
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.streaming import feed, scoring
from tastegrid.workspace import output_folder


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current rating for each user-movie pair, handling updates, deletes and late events."""
    events = stream_table(spark, data_dir, "rating_events")
    return feed.current_ratings(events, output_folder(spark, output_dir)).result()


STREAM_CURRENT_RATINGS_SQL = f"""
    WITH {sql.LATEST_EVENTS}
    SELECT user_id, movie_id, rating, make_timestamp(epoch_us(event_time)) AS event_time, event_id
    FROM last_events WHERE kind = 'rate'
"""


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running rating counts and means for each movie."""
    events = stream_table(spark, data_dir, "rating_events")
    return feed.movie_stats(events, output_folder(spark, output_dir)).result()


STREAM_MOVIE_STATS_SQL = f"""
    WITH {sql.RATE_EVENTS}
    SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating > 4) AS n_liked, avg(rating) AS mean_rating,
           make_timestamp(epoch_us(max(event_time))) AS last_rated_at
    FROM rate_events GROUP BY movie_id
"""


def stream_daily_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily top ten movies by rating count, updating earlier days when late events arrive."""
    events = stream_table(spark, data_dir, "rating_events")
    movies = read_table(spark, data_dir, "movies")
    return feed.daily_top_movies(
        events, movies, output_folder(spark, output_dir)
    ).result()


STREAM_DAILY_TOP_MOVIES_SQL = f"""
    WITH {sql.RATE_EVENTS}
    SELECT event_day, row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, movie_id) AS position,
           movie_id, title, count(*) AS n_ratings
    FROM (SELECT *, {sql.utc_date("event_time")} AS event_day FROM rate_events) JOIN movies USING (movie_id)
    GROUP BY event_day, movie_id, title QUALIFY position <= 10
"""


def stream_user_eligibility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect when a user rates a fifth movie and becomes eligible for model recommendations."""
    events = stream_table(spark, data_dir, "rating_events")
    ratings = read_table(spark, data_dir, "ratings")
    return feed.user_eligibility(
        events, ratings, output_folder(spark, output_dir)
    ).result()


STREAM_USER_ELIGIBILITY_SQL = f"""
    WITH {sql.PAIRS}, {sql.RATE_EVENTS},
    new_movies AS (
        SELECT user_id, movie_id, min(event_time) AS first_rated_at
        FROM rate_events ANTI JOIN pairs USING (user_id, movie_id) GROUP BY ALL
    ),
    per_user AS (
        SELECT user_id, (SELECT count(*) FROM pairs WHERE pairs.user_id = new_movies.user_id) AS n_before,
               count(*) AS n_new, list(first_rated_at ORDER BY first_rated_at) AS times
        FROM new_movies GROUP BY user_id
    )
    SELECT user_id, n_before, n_new, make_timestamp(epoch_us(times[5 - n_before])) AS eligible_at
    FROM per_user WHERE n_before < 5 AND n_before + n_new >= 5
"""


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a deployed model's daily prediction error and unscored request count."""
    scored = stream_table(spark, data_dir, "scored_ratings")
    return scoring.error_monitor(scored, output_folder(spark, output_dir)).result()


STREAM_ERROR_MONITOR_SQL = f"""
    SELECT score_day, count(*) AS n_rows, count(*) - count(served) AS n_unscored, count(rating - served) AS n_evaluated,
           {sql.rmse("served")} AS rmse, avg(abs(rating - served)) AS mae
    FROM (SELECT {sql.utc_date("scored_at")} AS score_day, {sql.nan_to_null("rating")} AS rating,
                 {sql.nan_to_null("prediction::DOUBLE")} AS served
          FROM scored_ratings)
    GROUP BY score_day
"""


def stream_score_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with the saved ``model``, falling back to its mean rating for unseen users and movies.

    If the output folder has no model, one is trained and saved first.
    """
    folder = output_folder(spark, output_dir)
    model_path = ensure_model(read_table(spark, data_dir, "ratings"), f"{folder}/model")
    return scoring.score_events(
        stream_table(spark, data_dir, "rating_events"), model_path, folder
    ).result()
