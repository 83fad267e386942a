"""Baseline for evaluating learned models: predicts the global mean rating plus a user offset and a movie offset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from tastegrid.models.storage import SavedModel, save_model
from tastegrid.models.trials import Trials, explode_variants
from tastegrid.operators.matrix import (
    PAIR_KEYS,
    SIDES,
    union_sides,
    unpivot_by_side,
    select_side,
    rating_totals,
    valid_ratings,
)
from tastegrid.operators.quality import require_rating_columns
from tastegrid.operators.sizing import (
    GROUPING_ROWS,
    broadcast_if_small,
    compute_num_tasks,
)
from tastegrid.operators.skew import with_group_aggregate
from tastegrid.sources.views import cached
from tastegrid.workspace import checkpoint

DAMPING = 5

_KIND = "offsets"


def _offset(totals: Column, mean: Column, damping: Column | float) -> Column:
    return (totals["total"] - totals["n"] * mean) / (totals["n"] + damping)


@dataclass(frozen=True)
class BaselineModel:
    """A fitted baseline: the global mean (None if there were no training rows) and ``offsets (side, id, offset)``."""

    offsets: DataFrame
    damping: float
    n_ratings: int
    mean_rating: float | None

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` to each row; null if the user or the movie is unknown."""
        input_cols = [name for name in pairs.columns if name != "prediction"]
        for side in SIDES:
            offsets = select_side(
                self.offsets, side, col("offset").alias(f"{side}_offset")
            )
            pairs = pairs.join(offsets, f"{side}_id", "left")
        prediction = lit(self.mean_rating) + col("user_offset") + col("movie_offset")
        return pairs.select(*input_cols, prediction.alias("prediction"))

    def save(self, path: str, label: str | None = None) -> BaselineModel:
        """Save a new model version at ``path`` and return a model backed by the saved table."""
        metadata = {
            "damping": self.damping,
            "n_ratings": self.n_ratings,
            "mean_rating": self.mean_rating,
        }
        return replace(
            self, **save_model(path, _KIND, metadata, label, offsets=self.offsets)
        )


@dataclass(frozen=True)
class Baseline:
    """Estimator for damped user and movie offsets (biases).

    Each offset is the sum of deviations from the global mean divided by ``n + damping``, which shrinks it towards
    zero when there are few ratings.
    """

    may_vary: ClassVar[tuple[str, ...]] = ("damping",)

    damping: float = DAMPING

    def __post_init__(self) -> None:
        if not self.damping >= 0:
            raise ValueError(f"damping must not be negative, got {self.damping}")

    def fit(self, ratings: DataFrame) -> BaselineModel:
        """Fit the global mean and offsets on the valid rows of ``ratings`` in a single pass."""
        require_rating_columns(ratings)
        totals = checkpoint(
            rating_totals(
                unpivot_by_side(valid_ratings(ratings), "rating"), "side", "id"
            )
        )
        global_stats = totals.filter(col("side") == "movie").agg(
            F.sum("n"), try_divide(F.sum("total"), F.sum("n"))
        )
        n_ratings, mean = global_stats.first()
        offset = _offset(struct("n", "total"), lit(mean), self.damping)
        offsets = totals.select("side", "id", offset.alias("offset"))
        return BaselineModel(offsets, self.damping, n_ratings or 0, mean)

    def load(self, spark: SparkSession, path: str) -> BaselineModel:
        """Load the latest model version from ``path``."""
        saved = SavedModel.newest(spark, path)
        metadata = saved.description(_KIND)
        return BaselineModel(saved.table("offsets").read(), **metadata)

    def predict_trials(
        self, trials: Trials, variants: Sequence[Baseline] = ()
    ) -> DataFrame:
        """Return test rows with a ``prediction`` per ``variant``, dropping the cold-start rows of each ``trial``."""

        def select_trial_totals(tests: DataFrame, side: str) -> DataFrame:
            trial_totals = struct(
                *(col(side)[name][col("trial")].alias(name) for name in ("n", "total"))
            )
            return tests.withColumn(side, trial_totals).filter(col(side)["n"] > 0)

        totals = trials.training_totals()
        n_tasks = compute_num_tasks(
            trials.rows.sparkSession, trials.n_rows, GROUPING_ROWS
        )
        tests = select_trial_totals(
            trials.test(
                with_group_aggregate(
                    trials.rows, "user_id", totals.alias("user"), n_tasks
                )
            ),
            "user",
        )
        movies = checkpoint(trials.rows.groupBy("movie_id").agg(totals.alias("movie")))
        movies = broadcast_if_small(
            movies, movies.count(), row_bytes=96 + 16 * len(trials)
        )
        tests = select_trial_totals(tests.join(movies, "movie_id"), "movie")
        variants = variants or [self]
        mean = trials.train_mean()
        damping = lit([float(variant.damping) for variant in variants])[col("variant")]
        prediction = (
            mean
            + _offset(col("user"), mean, damping)
            + _offset(col("movie"), mean, damping)
        )
        return explode_variants(tests, variants).withColumn("prediction", prediction)


def alternating_offsets(
    ratings: DataFrame, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return ``(side, id, n_ratings, adjusted_mean)``: movie means adjusted for user bias, and vice versa.

    Alternates between solving movie and user offsets, starting with movies. Ratings are partitioned by user once, so
    as long as the movie offsets can be broadcast, each iteration shuffles only per-movie partial aggregates.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    totals = checkpoint(rating_totals(valid_ratings(ratings), *PAIR_KEYS))
    n_pairs, mean_rating = totals.agg(
        count("*"), try_divide(F.sum("total"), F.sum("n"))
    ).first()
    mean = lit(mean_rating).cast("double")

    def solve_offsets(df: DataFrame, key: str) -> DataFrame:
        residual = F.sum(col("total") - col("n") * (mean + col("offset")))
        return df.groupBy(key).agg(
            F.sum("n").alias("n_ratings"),
            (residual / (F.sum("n") + damping)).alias("offset"),
        )

    with cached(
        totals.repartition(compute_num_tasks(totals.sparkSession, n_pairs), "user_id")
    ) as pairs:
        movies = checkpoint(
            solve_offsets(pairs.withColumn("offset", lit(0.0)), "movie_id")
        )
        n_movies = movies.count()
        for iteration in range(1, iterations + 1):
            users = solve_offsets(
                pairs.join(
                    broadcast_if_small(movies, n_movies, row_bytes=32), "movie_id"
                ),
                "user_id",
            )
            if iteration < iterations:
                movies = checkpoint(
                    solve_offsets(
                        pairs.join(users.hint("shuffle_hash"), "user_id"), "movie_id"
                    )
                )
        offsets = union_sides(checkpoint(users), movies)
    return offsets.select(
        "side", "id", "n_ratings", (mean + col("offset")).alias("adjusted_mean")
    )
