"""Reproducible splits, folds and samples.

A row's assignment depends only on the seed and its ids, so it is deterministic across clusters and task retries.
Duplicate ratings of a user-movie pair never leak from a training set into its test set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from tastegrid.functions.hashing import DEFAULT_SEED, pair_unit_hash, unit_hash
from tastegrid.operators.matrix import unpivot_by_side
from tastegrid.operators.reports import with_every_label

HOLDOUT_WEIGHTS = (0.8, 0.2)
TUNING_WEIGHTS = (90, 10)


def require_multiple_folds(k: int) -> None:
    """Raise ``ValueError`` for fewer than two folds or runs, which would leave no training data."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")


def split_number(weights: Sequence[float], seed: int = DEFAULT_SEED) -> Column:
    """Return each row's zero-based split index. Weights need not sum to 1."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            f"weights must be finite, not negative and not all zero, got {list(weights)}"
        )
    *boundaries, total = accumulate(weights)
    pair_hash = pair_unit_hash(seed)
    return sum(
        ((pair_hash >= boundary / total).cast("long") for boundary in boundaries),
        lit(0).cast("long"),
    )


def split_by_weights(
    ratings: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED
) -> list[DataFrame]:
    """Split ``ratings`` into one DataFrame per weight, assigning each row to exactly one split."""
    split_index = split_number(weights, seed)
    return [ratings.filter(split_index == index) for index in range(len(weights))]


def fold_number(k: int, seed: int = DEFAULT_SEED) -> Column:
    """Return each row's zero-based fold index for ``k`` folds of roughly equal size."""
    require_multiple_folds(k)
    return floor(pair_unit_hash(seed) * k)


def sample_users(
    ratings: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``fraction`` of the users and return all their rows. A larger fraction gives a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return ratings.filter(
        col("user_id").isNotNull() & (unit_hash(seed, "user_id") < fraction)
    )


@dataclass(frozen=True)
class Folds:
    """Training and test sets for k-fold cross-validation."""

    ratings: DataFrame
    k: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_multiple_folds(self.k)

    def test(self, fold: int) -> DataFrame:
        """Return the rows in ``fold``, preserving the input schema."""
        return self.ratings.filter(self._is_in(fold))

    def training(self, fold: int) -> DataFrame:
        """Return the rows of all other folds in a single scan, preserving the input schema."""
        return self.ratings.filter(~self._is_in(fold))

    def _is_in(self, fold: int) -> Column:
        if not 0 <= fold < self.k:
            raise ValueError(f"fold must lie between 0 and {self.k - 1}, got {fold}")
        return fold_number(self.k, self.seed) == fold

    def coverage(self) -> DataFrame:
        """Return per-fold train and test sizes, plus the training set's user count, movie count and mean rating.

        An id is missing from a training set only if all its rows are in the held-out fold, so it is enough to
        track each id's minimum and maximum fold.
        """
        with_fold = self.ratings.withColumn("own", fold_number(self.k, self.seed))
        exploded_folds = explode(sequence(lit(0).cast("long"), lit(self.k - 1))).alias(
            "fold"
        )

        is_train = col("own") != col("fold")
        sizes = (
            with_fold.groupBy("own")
            .agg(count("*").alias("n"), F.sum("rating").alias("total"))
            .select("*", exploded_folds)
            .groupBy("fold")
            .agg(
                F.sum(when(~is_train, col("n"))).alias("n_test"),
                F.sum(when(is_train, col("n"))).alias("n_train"),
                F.sum(when(is_train, col("total"))).alias("train_total"),
            )
        )
        train_id_counts = (
            unpivot_by_side(with_fold, "own")
            .groupBy("side", "id")
            .agg(when(F.min("own") == F.max("own"), F.min("own")).alias("only_fold"))
            .groupBy("side", "only_fold")
            .count()
            .select("*", exploded_folds)
            .filter(~col("only_fold").eqNullSafe(col("fold")))
            .groupBy("fold")
            .agg(
                F.sum(when(col("side") == "user", col("count"))).alias("n_train_users"),
                F.sum(when(col("side") == "movie", col("count"))).alias(
                    "n_train_movies"
                ),
            )
        )
        count_cols = ["n_test", "n_train", "n_train_users", "n_train_movies"]
        train_mean = try_divide("train_total", "n_train").alias("train_mean")
        report = sizes.join(train_id_counts, "fold", "left").select(
            "fold", *count_cols, train_mean
        )
        return with_every_label(report, "fold", range(self.k), count_cols)
