"""Approximate statistics using fixed-memory sketches that can be merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    trunc,
)

from tastegrid.functions.dates import epoch_date
from tastegrid.operators.matrix import id_counts, valid_ratings


def matrix_growth(ratings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the cumulative matrix size and density at the end of each month that has ratings.

    Each month is aggregated into two HyperLogLog sketches, with a standard error of 0.8% at 14 bits. The running
    union then processes one row per calendar month, regardless of the number of ratings.
    """
    monthly_sketches = (
        valid_ratings(ratings)
        .withColumn("month_start", trunc(epoch_date("rated_epoch"), "month"))
        .filter(col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", precision_bits).alias("users"),
            hll_sketch_agg("movie_id", precision_bits).alias("movies"),
        )
    )
    running_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = monthly_sketches.select(
        "month_start",
        F.sum("n").over(running_window).alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("users").over(running_window)).alias(
            "approx_users"
        ),
        hll_sketch_estimate(hll_union_agg("movies").over(running_window)).alias(
            "approx_movies"
        ),
    )
    matrix_size = col("approx_users").cast("double") * col("approx_movies")
    return growth.withColumn(
        "approx_density_pct", 100.0 * col("n_ratings") / matrix_size
    )


def activity_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie, with a rank error of 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_side = (
        id_counts(valid_ratings(ratings))
        .groupBy("side")
        .agg(
            count("*").alias("n_ids"),
            F.max("n_rows").alias("max_activity"),
            percentile_approx("n_rows", fractions, accuracy).alias("quantiles"),
        )
    )
    percentile = lit(list(percentiles))[col("place")].cast("long").alias("pct")
    exploded = per_side.select("*", posexplode("quantiles").alias("place", "activity"))
    return exploded.select("side", percentile, "n_ids", "max_activity", "activity")
