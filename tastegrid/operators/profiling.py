"""Descriptive statistics of the ratings matrix, its users and its movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    median,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import NumericType

from tastegrid.functions.arithmetic import floor_divide
from tastegrid.functions.dates import epoch_date
from tastegrid.functions.ratings import (
    LIKE_THRESHOLD,
    parse_genres,
    has_both_ids,
    is_liked,
    is_number,
    nan_to_null,
)
from tastegrid.operators.matrix import unpivot_by_side, valid_ratings
from tastegrid.sources.views import run_sql

_MATRIX_COUNTS_SQL = """
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings
    FROM IDENTIFIER(:view)
"""


def overview(ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Compute one summary row in a single scan: ``(n_ratings, n_users, n_movies, n_liked_movies, mean_rating)``."""
    per_id = (
        unpivot_by_side(ratings.withColumn("rating", nan_to_null("rating")), "rating")
        .groupBy("side", "id")
        .agg(
            count("*").alias("n_rows"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("total"),
            F.max("rating").alias("highest"),
        )
    )
    is_movie = col("side") == "movie"
    has_id = col("id").isNotNull()

    def sum_over_movies(name: str) -> Column:
        return F.sum(when(is_movie, col(name)))

    return per_id.agg(
        coalesce(sum_over_movies("n_rows"), lit(0)).alias("n_ratings"),
        count_if(has_id & ~is_movie).alias("n_users"),
        count_if(has_id & is_movie).alias("n_movies"),
        count_if(has_id & is_movie & (col("highest") > like_threshold)).alias(
            "n_liked_movies"
        ),
        try_divide(sum_over_movies("total"), sum_over_movies("n_rated")).alias(
            "mean_rating"
        ),
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min and max of numeric columns as numbers, treating NaN as null."""
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

    def build_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("stddev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    numeric_df = df.select(
        [nan_to_null(name).cast("double").alias(name) for name in columns]
    )
    return numeric_df.agg(array(*map(build_stats, columns)).alias("columns")).select(
        inline("columns")
    )


def mean_rating(ratings: DataFrame) -> DataFrame:
    """Return one row with the ``mean_rating`` of all numeric ratings, including those outside the rating scale."""
    return ratings.filter(is_number("rating")).agg(avg("rating").alias("mean_rating"))


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, n_ratings)``, counting all rows, including invalid ones."""
    return ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return ``(position, movie_id, title, n_ratings)`` for the top ``n`` catalogued movies by row count."""
    top = (
        movie_rating_counts(ratings)
        .join(movies, "movie_id")
        .orderBy(desc("n_ratings"), "movie_id")
        .limit(n)
    )
    entry = struct((-col("n_ratings")).alias("order"), "movie_id", "title", "n_ratings")
    sorted_entries = top.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_entries.select(posexplode("entries").alias("place", "entry")).select(
        (col("place") + 1).cast("long").alias("position"),
        "entry.movie_id",
        "entry.title",
        "entry.n_ratings",
    )


def with_density(counts: DataFrame) -> DataFrame:
    """Add ``matrix_size`` and ``density_pct`` to a DataFrame with ``n_users``, ``n_movies`` and ``n_ratings``."""
    size = col("n_users") * col("n_movies")
    return counts.withColumns(
        {"matrix_size": size, "density_pct": try_divide(100.0 * col("n_ratings"), size)}
    )


def matrix_density(ratings: DataFrame, view: str = "ratings") -> DataFrame:
    """Register ``ratings`` as a view and query it to compute the matrix size and density."""
    return with_density(
        run_sql(ratings.sparkSession, _MATRIX_COUNTS_SQL, {view: ratings}, view=view)
    )


def matrix_tiles(
    ratings: DataFrame, user_width: int = 1000, movie_width: int = 1000
) -> DataFrame:
    """Bin the matrix by user and movie id for plotting, returning ``(user_bin, movie_bin, rating, n)``."""
    if min(user_width, movie_width) < 1:
        raise ValueError("a tile must be at least one id wide")
    return (
        ratings.filter(has_both_ids() & is_number("rating"))
        .groupBy(
            floor_divide(col("user_id"), user_width).alias("user_bin"),
            floor_divide(col("movie_id"), movie_width).alias("movie_bin"),
            "rating",
        )
        .agg(count("*").alias("n"))
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie, rating, like and user counts and the mean rating for each genre in the catalogue."""
    valid_df = valid_ratings(ratings)
    genres = movies.select("movie_id", explode(parse_genres()).alias("genre"))
    per_movie = valid_df.groupBy("movie_id").agg(
        count("*").alias("n"),
        count_if(is_liked()).alias("liked"),
        F.sum("rating").alias("total"),
    )
    totals = (
        genres.join(per_movie, "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            count("n").alias("n_rated_movies"),
            F.sum("n").alias("n_ratings"),
            F.sum("liked").alias("n_liked"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
        )
    )
    user_counts = (
        valid_df.join(genres, "movie_id")
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    count_cols = ["n_movies", "n_rated_movies", "n_ratings", "n_liked", "n_users"]
    return (
        totals.join(user_counts, "genre", "left")
        .fillna(0, count_cols)
        .select("genre", *count_cols, "mean_rating")
    )


def popularity_by_cohort(ratings: DataFrame) -> DataFrame:
    """Group movies by the year of their first rating and summarise their rating counts.

    The exact median stores one counter per distinct count, which is fewer than sqrt(2n) counters for n ratings.
    """
    per_movie = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            year(F.min(epoch_date("rated_epoch"))).cast("long").alias("first_year"),
            count("*").alias("n"),
        )
    )
    return (
        per_movie.filter(col("first_year").isNotNull())
        .groupBy("first_year")
        .agg(
            count("*").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            median("n").alias("median_ratings"),
            F.max("n").alias("max_ratings"),
        )
    )
