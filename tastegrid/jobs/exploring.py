"""Exploratory jobs on the ratings: projections, filters, distinct keys and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tastegrid.jobs import fragments as sql
from tastegrid.operators import matrix, profiling
from tastegrid.operators.numbering import sort_with_salt
from tastegrid.plans.study import EXAMPLE_USER
from tastegrid.sources import views
from tastegrid.sources.csv_files import RATINGS_CSV
from tastegrid.sources.store import publish
from tastegrid.sources.tables import read_table
from tastegrid.workspace import output_folder


def cache_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache the ratings to write the ``overview``, ``columns`` and ``movie_counts`` tables from a single read.

    Returns the unchanged ratings after the cache has been released.
    """
    output_path = output_folder(spark, output_dir)
    with views.cached(read_table(spark, data_dir, "ratings")) as ratings:
        publish(profiling.overview(ratings), f"{output_path}/overview")
        publish(profiling.describe_columns(ratings), f"{output_path}/columns")
        publish(profiling.movie_rating_counts(ratings), f"{output_path}/movie_counts")
    return ratings


CACHE_TABLE_SQL = "SELECT * FROM ratings"


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ratings and movies tables as SQL views and report each view's row count."""
    views.register_views(
        {name: read_table(spark, data_dir, name) for name in ("ratings", "movies")}
    )
    return spark.sql(REGISTER_VIEWS_SQL)


REGISTER_VIEWS_SQL = """
    SELECT 'ratings' AS view_name, count(*) AS n_rows FROM ratings
    UNION ALL SELECT 'movies', count(*) FROM movies
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad-hoc SQL query that counts ratings and distinct movies per rating value, for catalogued movies."""
    tables = {name: read_table(spark, data_dir, name) for name in ("ratings", "movies")}
    query = """
        SELECT rating, sum(n) AS n_ratings, count(*) AS n_movies
        FROM ( /* one row per rating level and movie */
            SELECT r.rating, count(*) AS n
            FROM ratings r JOIN movies m ON r.movie_id == m.movie_id
            WHERE r.rating BETWEEN :lowest AND :highest
            GROUP BY r.rating, r.movie_id
        )
        GROUP BY rating
    """
    return views.run_sql(spark, query, tables, lowest=0.5, highest=5.0)


SQL_QUERY_SQL = """
    SELECT rating, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
    FROM ratings JOIN movies USING (movie_id) WHERE rating BETWEEN 0.5 AND 5 GROUP BY rating
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, movie and rating columns required for training."""
    return matrix.STANDARD_COLUMNS.select(read_table(spark, data_dir, "ratings"))


PROJECT_COLUMNS_SQL = "SELECT user_id, movie_id, rating FROM ratings"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ratings columns to their CSV header names for export."""
    return RATINGS_CSV.with_header_names(read_table(spark, data_dir, "ratings"))


RENAME_COLUMNS_SQL = """
    SELECT user_id AS "userId", movie_id AS "movieId", rating, rated_epoch AS "timestamp" FROM ratings
"""


def ratings_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ratings strictly above 4, which indicate that the user liked the movie."""
    return matrix.ratings_above(read_table(spark, data_dir, "ratings"))


RATINGS_ABOVE_SQL = "SELECT * FROM ratings WHERE rating > 4 AND NOT isnan(rating)"


def user_rows(
    spark: SparkSession, data_dir: str, user_id: int = EXAMPLE_USER
) -> DataFrame:
    """Look up one user's rating history."""
    return matrix.user_rows(read_table(spark, data_dir, "ratings"), user_id)


USER_ROWS_SQL = "SELECT * FROM ratings WHERE user_id = 10"


def sort_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all ratings by movie ID."""
    return sort_with_salt(read_table(spark, data_dir, "ratings"), ["movie_id"])


SORT_BY_ITEM_SQL = "SELECT * FROM ratings ORDER BY movie_id NULLS FIRST"


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the ratings table, including duplicates."""
    return read_table(spark, data_dir, "ratings").agg(count("*").alias("n_ratings"))


RATING_COUNT_SQL = "SELECT count(*) AS n_ratings FROM ratings"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct user and movie IDs in the ratings."""
    return matrix.id_counts(read_table(spark, data_dir, "ratings")).select("side", "id")


DISTINCT_KEYS_SQL = (
    f"SELECT DISTINCT side, id FROM {sql.unpivot_sides('ratings')} WHERE id IS NOT NULL"
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users and movies."""
    return profiling.overview(read_table(spark, data_dir, "ratings")).select(
        "n_users", "n_movies"
    )


DISTINCT_COUNTS_SQL = "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM ratings"


def liked_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that at least one user rated above 4."""
    return ratings_above(spark, data_dir).agg(
        count_distinct("movie_id").alias("n_liked_movies")
    )


LIKED_ITEM_COUNT_SQL = (
    f"SELECT count(DISTINCT movie_id) AS n_liked_movies FROM ({RATINGS_ABOVE_SQL})"
)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rating, the usual fallback for a missing prediction."""
    return profiling.mean_rating(read_table(spark, data_dir, "ratings"))


GLOBAL_MEAN_SQL = f"SELECT {sql.MEAN_RATING} AS mean_rating"
