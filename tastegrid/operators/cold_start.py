"""Cold-start handling for rows that cannot be scored because their user or movie was not seen in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tastegrid.functions.metrics import rmse
from tastegrid.functions.ratings import is_number, nan_to_null
from tastegrid.operators.matrix import SIDES, id_counts, select_side
from tastegrid.operators.reports import with_every_label
from tastegrid.workspace import checkpoint

COLD_START_CAUSES = ("none", "user", "movie", "both")


def drop_unscored(predictions: DataFrame) -> DataFrame:
    """Keep rows whose rating and prediction are both numbers. Other columns are not checked."""
    return predictions.filter(is_number("rating") & is_number("prediction"))


def _fill_prediction(fill_value: float | None) -> Column:
    return coalesce(
        nan_to_null("prediction").cast("double"), lit(fill_value).cast("double")
    )


def fill_unscored(predictions: DataFrame, fill_value: float | None) -> DataFrame:
    """Replace null and NaN predictions with ``fill_value`` and flag those rows in ``was_filled``."""
    return predictions.withColumns(
        {
            "was_filled": ~is_number("prediction"),
            "prediction": _fill_prediction(fill_value),
        }
    )


def policy_errors(
    predictions: DataFrame, fill_value: float | None, *extra_aggs: Column
) -> DataFrame:
    """Compute ``(policy, n, n_unscored, rmse)`` for the keep, fill and drop cold-start policies in a single scan.

    RMSE is null if any unscored row is kept. ``extra_aggs`` are additional aggregates repeated in every output row.
    """
    totals = predictions.filter(is_number("rating")).agg(
        count("*").alias("n_rated"),
        count_if(~is_number("prediction")).alias("n_unscored"),
        rmse(nan_to_null("prediction")).alias("dropped"),
        rmse(_fill_prediction(fill_value)).alias("filled"),
        struct(*extra_aggs).alias("shared"),
    )
    keep_rmse = when(col("n_unscored") == 0, col("dropped"))
    policies = {
        "keep": (col("n_rated"), keep_rmse),
        "fill": (col("n_rated"), keep_rmse if fill_value is None else col("filled")),
        "drop": (col("n_rated") - col("n_unscored"), col("dropped")),
    }
    policy_rows = [
        struct(
            lit(policy).alias("policy"), n.alias("n"), "n_unscored", error.alias("rmse")
        )
        for policy, (n, error) in policies.items()
    ]
    return totals.select(inline(array(*policy_rows)), "shared.*")


def cold_start_causes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarise test rows by which id is missing from the training set: user, movie, both or none."""
    train_counts = checkpoint(id_counts(train))
    for side in SIDES:
        test = test.join(
            select_side(train_counts, side, col("n_rows").alias(f"{side}_rows")),
            f"{side}_id",
            "left",
        )
    new_user = col("user_rows").isNull()
    new_movie = col("movie_rows").isNull()
    cause = (
        when(new_user & new_movie, "both")
        .when(new_user, "user")
        .when(new_movie, "movie")
        .otherwise("none")
    )
    report = test.groupBy(cause.alias("cause")).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
    )
    return with_every_label(
        report, "cause", COLD_START_CAUSES, ["n_rows", "n_users", "n_movies"]
    )
