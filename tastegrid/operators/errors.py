"""Model-agnostic error metrics for rating predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tastegrid.functions.dates import utc_date
from tastegrid.functions.metrics import METRICS, mae, rmse
from tastegrid.functions.ratings import is_number, nan_to_null
from tastegrid.operators.cold_start import drop_unscored
from tastegrid.operators.users import history_sizes


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count of scored rows and every regression metric computed over them."""
    metric_cols = [
        metric.of(col("prediction")).alias(metric.name) for metric in METRICS
    ]
    return drop_unscored(predictions).agg(count("*").alias("n"), *metric_cols)


def error_by_history_size(
    predictions: DataFrame, ratings: DataFrame, bins: Sequence[int] = (1, 5, 20, 100)
) -> DataFrame:
    """Compute coverage and error by the user's rated movie count. ``bins`` are lower bounds; 0 is always included."""
    history_bin = greatest(
        lit(0),
        *(when(col("n_movies") >= lower_bound, lower_bound) for lower_bound in bins),
    )
    error = col("rating") - nan_to_null("prediction").cast("double")
    user_errors = (
        predictions.filter(is_number("rating"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_rows"),
            count(error).alias("n_scored"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
        )
    )
    return (
        user_errors.join(history_sizes(ratings), "user_id", "left")
        .groupBy(history_bin.cast("long").alias("min_history"))
        .agg(
            count("*").alias("n_users"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_scored").alias("n_scored"),
            sqrt(try_divide(F.sum("squared"), F.sum("n_scored"))).alias("rmse"),
            try_divide(F.sum("absolute"), F.sum("n_scored")).alias("mae"),
        )
    )


def daily_errors(predictions: DataFrame) -> DataFrame:
    """Compute request counts, unscored counts and error per UTC day of ``scored_at``. Supports batch and streaming."""
    valid_prediction = when(
        is_number("rating") & is_number("prediction"), col("prediction")
    )
    return predictions.groupBy(utc_date("scored_at").alias("score_day")).agg(
        count("*").alias("n_rows"),
        count_if(~is_number("prediction")).alias("n_unscored"),
        count(valid_prediction).alias("n_evaluated"),
        rmse(valid_prediction).alias("rmse"),
        mae(valid_prediction).alias("mae"),
    )
