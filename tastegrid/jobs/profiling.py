"""Jobs that profile the ratings matrix: its size, shape and long-tail distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import fragments as sql
from tastegrid.operators import graph, indexing, profiling, sketches, users
from tastegrid.sources.store import publish
from tastegrid.sources.tables import read_table
from tastegrid.workspace import output_folder


def ratings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, users, movies and liked movies, and compute the mean rating, in a single scan.

    To run several reports without rereading the data, wrap them in :func:`tastegrid.sources.views.cached`.
    """
    return profiling.overview(read_table(spark, data_dir, "ratings"))


RATINGS_OVERVIEW_SQL = """
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT movie_id) FILTER (rating > 4 AND NOT isnan(rating)) AS n_liked_movies,
           avg(rating) FILTER (NOT isnan(rating)) AS mean_rating
    FROM ratings
"""


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each ratings column."""
    return profiling.describe_columns(read_table(spark, data_dir, "ratings"))


DESCRIBE_RATINGS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM ratings) WHERE NOT isnan(x)
    """ for name in ("user_id", "movie_id", "rating", "rated_epoch"))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie, ordered by movie id."""
    return profiling.movie_rating_counts(
        read_table(spark, data_dir, "ratings")
    ).orderBy("movie_id")


MOVIE_RATING_COUNTS_SQL = """
    SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id ORDER BY movie_id NULLS FIRST
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten catalogue movies by rating count."""
    return profiling.most_rated_movies(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


MOST_RATED_MOVIES_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id) AS position, movie_id, title, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY position <= 10
"""


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the user-by-movie matrix using SQL on the ``ratings`` view."""
    return profiling.matrix_density(read_table(spark, data_dir, "ratings"))


MATRIX_DENSITY_SQL = """
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
           n_users * n_movies AS matrix_size, 100 * n_ratings / nullif(matrix_size, 0) AS density_pct
    FROM ratings
"""


def matrix_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per tile of 1000 by 1000 ids and per rating value, for plotting the matrix."""
    return profiling.matrix_tiles(read_table(spark, data_dir, "ratings"))


MATRIX_TILES_SQL = """
    SELECT user_id // 1000 - (user_id % 1000 < 0)::INT AS user_bin,
           movie_id // 1000 - (movie_id % 1000 < 0)::INT AS movie_bin, rating, count(*) AS n
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating) GROUP BY ALL
"""


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of user ids and movie ids that have no ratings."""
    return indexing.id_gaps(read_table(spark, data_dir, "ratings"))


ID_GAPS_SQL = f"""
    WITH ids AS (SELECT DISTINCT side, id FROM {sql.unpivot_sides("ratings")} WHERE id IS NOT NULL),
    steps AS (SELECT *, lead(id) OVER (PARTITION BY side ORDER BY id) AS next_id FROM ids)
    SELECT side, id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS n_missing
    FROM steps WHERE next_id - id > 1
"""


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users eligible for model recommendations: those with at least five rated movies."""
    return users.eligible_users(read_table(spark, data_dir, "ratings"))


ELIGIBLE_USERS_SQL = f"""
    WITH {sql.VALID}
    SELECT user_id, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings
    FROM valid GROUP BY user_id HAVING n_movies >= 5
"""


def positive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose minimum rating is at least four stars."""
    return users.positive_users(read_table(spark, data_dir, "ratings"))


POSITIVE_USERS_SQL = f"""
    WITH {sql.VALID}
    SELECT user_id, count(*) AS n_ratings, min(rating) AS min_rating, avg(rating) AS mean_rating
    FROM valid GROUP BY user_id HAVING min_rating >= 4
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie, rating and user counts and the mean rating for each genre."""
    return profiling.genre_rating_stats(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


GENRE_RATING_STATS_SQL = f"""
    WITH {sql.VALID},
    labels AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    SELECT genre, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS n_rated_movies, count(rating) AS n_ratings,
           count(*) FILTER (rating > 4) AS n_liked, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM labels LEFT JOIN valid USING (movie_id) WHERE genre <> '' GROUP BY genre
"""


def density_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matrix size and density per genre, to show which genres have enough overlap for training."""
    counts = genre_rating_stats(spark, data_dir).select(
        "genre", "n_users", "n_rated_movies", "n_ratings"
    )
    return profiling.with_density(
        counts.withColumnRenamed("n_rated_movies", "n_movies")
    )


DENSITY_COLUMNS_SQL = f"""
    SELECT genre, n_users, n_rated_movies AS n_movies, n_ratings, n_users * n_rated_movies AS matrix_size,
           100 * n_ratings / nullif(matrix_size, 0) AS density_pct
    FROM ({GENRE_RATING_STATS_SQL})
"""


def popularity_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare movie cohorts by year of first rating, to check for age bias in popularity."""
    return profiling.popularity_by_cohort(read_table(spark, data_dir, "ratings"))


POPULARITY_BY_COHORT_SQL = f"""
    WITH {sql.VALID},
    per_movie AS (
        SELECT min(rated_epoch) FILTER (rated_epoch BETWEEN 0 AND 253402300799) AS first_epoch, count(*) AS n
        FROM valid GROUP BY movie_id
    )
    SELECT year(make_timestamp(first_epoch * 1000000)) AS first_year, count(*) AS n_movies,
           sum(n)::BIGINT AS n_ratings, median(n)::DOUBLE AS median_ratings, max(n) AS max_ratings
    FROM per_movie WHERE first_epoch IS NOT NULL GROUP BY first_year
"""


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the matrix's user count, movie count and density as of each month."""
    return sketches.matrix_growth(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    return sketches.activity_quantiles(read_table(spark, data_dir, "ratings"))


def rating_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the users and movies in the rating graph's k-core (k=5), and write its ratings to ``core_ratings``."""
    core = graph.dense_core(read_table(spark, data_dir, "ratings"))
    publish(core.ratings, f"{output_folder(spark, output_dir)}/core_ratings")
    return core.members


RATING_CORE_SQL = f"""
    WITH RECURSIVE {sql.PAIRS},
    trimmed AS (
        SELECT user_id, movie_id, 0 AS step, -1::BIGINT AS size_before FROM pairs
        UNION ALL
        SELECT user_id, movie_id, step + 1, count(*) OVER () FROM trimmed
        QUALIFY count(*) OVER () <> size_before
            AND count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY movie_id) >= 5
    ),
    core AS (SELECT * FROM trimmed QUALIFY count(*) OVER (PARTITION BY step) = size_before)
    SELECT * FROM (SELECT side, id, count(*) AS n_core FROM {sql.unpivot_sides("core")} GROUP BY ALL)
    JOIN (SELECT side, id, count(*) AS n_all FROM {sql.unpivot_sides("pairs")} GROUP BY ALL) USING (side, id)
"""


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph."""
    return graph.connected_components(read_table(spark, data_dir, "ratings"))
