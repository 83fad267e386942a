"""Rating scale constants and predicates for valid, liked and scored rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, col, isnan, split, when

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0
# Minimum number of distinct movies a user must have rated for the model's recommendations to be considered reliable.
MIN_HISTORY = 5

VALIDATION_STATUSES = (
    "missing_user",
    "missing_movie",
    "missing_rating",
    "off_scale",
    "valid",
)


def is_number(col_name: str) -> Column:
    """Check that the column is neither null nor NaN."""
    return col(col_name).isNotNull() & ~isnan(col_name)


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return when(~isnan(col_name), col(col_name)).alias(col_name)


def has_both_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_rating_in_range() -> Column:
    """Check that the rating is within the valid range. Evaluates to null for a null rating."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check that the row is valid for training: both IDs are present and the rating is in range."""
    return has_both_ids() & is_rating_in_range()


def is_liked(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check that the rating is strictly above ``threshold``. Excludes NaN, which Spark orders above every number."""
    return (col("rating") > threshold) & ~isnan("rating")


def verdict() -> Column:
    """Return the first status in ``VALIDATION_STATUSES`` that applies to the row."""
    return (
        when(col("user_id").isNull(), "missing_user")
        .when(col("movie_id").isNull(), "missing_movie")
        .when(~is_number("rating"), "missing_rating")
        .when(~is_rating_in_range(), "off_scale")
        .otherwise("valid")
    )


def is_rate_event() -> Column:
    """Check whether a stream event sets a valid rating."""
    return (col("kind") == "rate") & is_valid_rating()


def is_delete_event() -> Column:
    """Check whether a stream event deletes a rating."""
    return (col("kind") == "delete") & has_both_ids()


def parse_genres(col_name: str = "genres") -> Column:
    """Split a ``|``-delimited string into distinct non-empty genres, preserving case and whitespace."""
    return array_distinct(array_remove(split(col_name, r"\|"), ""))
