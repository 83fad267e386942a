"""Views of a ratings table as a sparse user-by-movie matrix.

Throughout the library, ratings have the columns ``user_id``, ``movie_id`` and ``rating``. Tables that contain
both users and movies have a ``side`` column ('user' or 'movie') and an ``id`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tastegrid.functions.ratings import LIKE_THRESHOLD, is_liked, is_valid_rating

SIDES = ("user", "movie")
PAIR_KEYS = ["user_id", "movie_id"]


@dataclass(frozen=True)
class RatingColumns:
    """The names of the user, movie and rating columns in a source table."""

    user: str = "user_id"
    movie: str = "movie_id"
    rating: str = "rating"

    def select(self, df: DataFrame) -> DataFrame:
        """Select the three columns and rename them to the library's standard names."""
        return df.select(self.user, self.movie, self.rating).toDF(*PAIR_KEYS, "rating")


STANDARD_COLUMNS = RatingColumns()


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with both ids and a rating on the rating scale, keeping duplicates."""
    return ratings.filter(is_valid_rating())


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a valid rating."""
    return valid_ratings(ratings).select(PAIR_KEYS).distinct()


def highest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate valid ratings by user-movie pair, keeping the highest rating."""
    return (
        valid_ratings(ratings).groupBy(PAIR_KEYS).agg(F.max("rating").alias("rating"))
    )


def ratings_above(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return rows with a rating strictly above ``threshold``, without further validation or deduplication."""
    return ratings.filter(is_liked(threshold))


def user_rows(df: DataFrame, user_id: int) -> DataFrame:
    """Return the rows for the given user."""
    return df.filter(col("user_id") == user_id)


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, n_raters)``, counting the distinct users with a valid rating for each movie."""
    return rated_pairs(ratings).groupBy("movie_id").agg(count("*").alias("n_raters"))


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return ``(*keys, n, total)`` with the count and sum of ratings per group."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def unpivot_by_side(ratings: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row into two ``(*keep_cols, side, id)`` rows, so users and movies can be aggregated in one pass."""
    id_cols = [col(f"{side}_id").alias(side) for side in SIDES]
    return ratings.select(*keep_cols, *id_cols).unpivot(
        list(keep_cols), list(SIDES), "side", "id"
    )


def select_side(df: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    """Select the users or movies from a ``(side, id)`` table, renaming ``id`` to ``user_id`` or ``movie_id``."""
    return df.filter(col("side") == side).select(
        col("id").alias(f"{side}_id"), *columns
    )


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables into one ``(side, id, ...)`` table. Their non-id columns must match."""
    tagged = [
        df.withColumnRenamed(f"{side}_id", "id").select(lit(side).alias("side"), "*")
        for side, df in zip(SIDES, (users, movies), strict=True)
    ]
    return tagged[0].unionByName(tagged[1])


def id_counts(ratings: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Return ``(side, id, <count_col>)`` with the row count for each non-null id."""
    return (
        unpivot_by_side(ratings)
        .filter(col("id").isNotNull())
        .groupBy("side", "id")
        .agg(count("*").alias(count_col))
    )
