"""Data quality checks to run on ratings before training."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import IntegralType, NumericType

from tastegrid.functions.ratings import VALIDATION_STATUSES, verdict
from tastegrid.operators.matrix import STANDARD_COLUMNS, RatingColumns, valid_ratings
from tastegrid.operators.reports import with_every_label
from tastegrid.operators.sizing import GROUPING_ROWS, compute_num_tasks

log = logging.getLogger(__name__)


def require_rating_columns(
    ratings: DataFrame, columns: RatingColumns = STANDARD_COLUMNS
) -> None:
    """Raise ``ValueError`` if a column is missing and ``TypeError`` if one has the wrong type."""
    missing = [
        name
        for name in (columns.user, columns.movie, columns.rating)
        if name not in ratings.columns
    ]
    if missing:
        raise ValueError(
            f"ratings lack the columns {missing}; they have {ratings.columns}"
        )
    for name in (columns.user, columns.movie):
        actual_type = ratings.schema[name].dataType
        if not isinstance(actual_type, IntegralType):
            raise TypeError(
                f"{name} must hold integers, not {actual_type.simpleString()}; "
                "tastegrid.operators.indexing.value_dictionary turns other keys into integers"
            )
    actual_type = ratings.schema[columns.rating].dataType
    if not isinstance(actual_type, NumericType):
        raise TypeError(
            f"{columns.rating} must hold numbers, not {actual_type.simpleString()}"
        )


def standardize_ratings(
    ratings: DataFrame, columns: RatingColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Check the three columns and return them as ``(user_id BIGINT, movie_id BIGINT, rating DOUBLE)``."""
    require_rating_columns(ratings, columns)
    return columns.select(ratings).selectExpr(
        "bigint(user_id) AS user_id",
        "bigint(movie_id) AS movie_id",
        "double(rating) AS rating",
    )


def report_invalid_rows(counts: Mapping[str, int]) -> dict[str, int]:
    """Log and return invalid row counts by validation status. Raise ``ValueError`` if no rows are valid."""
    invalid_counts = {
        status: n for status, n in sorted(counts.items()) if status != "valid"
    }
    if not counts.get("valid"):
        raise ValueError(
            f"there are no valid ratings to train on; rows left out: {invalid_counts}"
        )
    if invalid_counts:
        log.warning(
            "using %d valid ratings; rows left out: %s", counts["valid"], invalid_counts
        )
    return invalid_counts


def checked_ratings(
    ratings: DataFrame, columns: RatingColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Run :func:`standardize_ratings` and :func:`report_invalid_rows`, then return the valid rows."""
    standardized = standardize_ratings(ratings, columns)
    report_invalid_rows(dict(standardized.groupBy(verdict()).count().collect()))
    return valid_ratings(standardized)


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Return the invalid rows with their validation status in ``verdict``."""
    return ratings.withColumn("verdict", verdict()).filter(col("verdict") != "valid")


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows, duplicates, and rows with uncatalogued movies or int32-overflowing ids, per validation status."""

    def overflows_int32(name: str) -> Column:
        return ~col(name).between(-(2**31), 2**31 - 1)

    def sum_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col(name)))

    # Repartition first: nearly all rows are distinct, so map-side aggregation would hold a whole input partition
    # in memory.
    n_tasks = compute_num_tasks(ratings.sparkSession, ratings.count(), GROUPING_ROWS)
    repartitioned = ratings.repartition(n_tasks, *ratings.drop("rating").columns)
    distinct_rows = repartitioned.groupBy(ratings.columns).agg(
        count("*").alias("copies")
    )
    per_movie = distinct_rows.groupBy(verdict().alias("verdict"), "movie_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        sum_where(
            overflows_int32("user_id") | overflows_int32("movie_id"), "copies"
        ).alias("n_wide_ids"),
    )
    catalogue = movies.select("movie_id", lit(True).alias("catalogued"))
    report = (
        per_movie.join(catalogue, "movie_id", "left")
        .groupBy("verdict")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_repeats").alias("n_repeats"),
            sum_where(
                col("movie_id").isNotNull() & col("catalogued").isNull(), "n_rows"
            ).alias("n_uncatalogued"),
            F.sum("n_wide_ids").alias("n_wide_ids"),
        )
    )
    return with_every_label(report, "verdict", VALIDATION_STATUSES, report.columns[1:])
