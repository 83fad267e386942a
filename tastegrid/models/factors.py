"""Fitted matrix factorization model that predicts a rating as the dot product of a user vector and a movie vector."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from tastegrid.functions.arithmetic import dot
from tastegrid.models.least_squares import solve_vectors
from tastegrid.models.settings import AlsSettings
from tastegrid.models.storage import SavedModel, save_model
from tastegrid.operators.matrix import (
    PAIR_KEYS,
    union_sides,
    rating_totals,
    valid_ratings,
)
from tastegrid.operators.sizing import broadcast_if_small
from tastegrid.operators.skew import skew_aware_left_join
from tastegrid.workspace import checkpoint

_MODEL_KIND = "factors"


@dataclass(frozen=True)
class FactorModel:
    """User and movie vectors keyed by their original IDs, with training metadata.

    Attributes:
        users: ``(user_id, n_ratings, features)``.
        movies: ``(movie_id, n_ratings, features)``.
        left_out: The number of rows excluded from training, by rejection reason.
    """

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings
    n_ratings: int
    n_movies: int
    mean_rating: float
    left_out: dict[str, int]

    def vectors(self) -> DataFrame:
        """Return ``(side, id, n_ratings, features)`` for all users and movies."""
        return union_sides(self.users, self.movies)

    def _movie_lookup(self) -> DataFrame:
        return broadcast_if_small(
            self.movies.select("movie_id", "features"),
            self.n_movies,
            self.settings.vector_bytes,
        )

    def score(self, pairs: DataFrame, spare_hot_keys: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` to each row; null if the user or the movie is unknown.

        Set ``spare_hot_keys`` to use skew-aware joins when adaptive query execution is disabled. Detecting the hot
        keys costs two passes over ``pairs``.
        """
        input_cols = [name for name in pairs.columns if name != "prediction"]
        for side, vectors in (
            ("user", self.users.select("user_id", "features")),
            ("movie", self._movie_lookup()),
        ):
            lookup = vectors.withColumnRenamed("features", f"{side}_vector")
            join_key = f"{side}_id"
            pairs = (
                skew_aware_left_join(pairs, lookup, join_key)
                if spare_hot_keys
                else pairs.join(lookup, join_key, "left")
            )
        return pairs.select(
            *input_cols,
            dot("user_vector", "movie_vector", self.settings.rank).alias("prediction"),
        )

    def ratings_of_new_users(self, ratings: DataFrame) -> DataFrame:
        """Return the valid ratings whose movie is in the model but whose user is not."""
        known_movie_ratings = valid_ratings(ratings).join(
            self._movie_lookup(), "movie_id", "left_semi"
        )
        return known_movie_ratings.join(self.users, "user_id", "left_anti")

    def fit_users(self, ratings: DataFrame) -> DataFrame:
        """Fit user vectors with the movie vectors held fixed and return ``(user_id, n_ratings, features)``."""
        pairs = rating_totals(valid_ratings(ratings), *PAIR_KEYS)
        return solve_vectors(pairs, self._movie_lookup(), "user_id", self.settings)

    def with_refitted_users(self, ratings: DataFrame) -> FactorModel:
        """Return a model with the same movie vectors and a refitted vector for every user in ``ratings``.

        Users who rated none of the model's movies fall back to the mean of the fitted user vectors.
        """
        fitted = checkpoint(self.fit_users(ratings))
        mean_vector = (
            fitted.agg(*(avg(col("features")[i]) for i in range(self.settings.rank)))
            .fillna(0)
            .first()
        )
        all_users = (
            valid_ratings(ratings)
            .select("user_id")
            .distinct()
            .join(fitted, "user_id", "left")
        )
        features = coalesce("features", lit(list(mean_vector)).cast("array<float>"))
        return replace(
            self,
            users=all_users.fillna(0, ["n_ratings"]).withColumn("features", features),
        )

    def save(self, path: str, label: str | None = None) -> FactorModel:
        """Save a new model version at ``path`` and return a model backed by the saved tables."""
        metadata = {
            "settings": asdict(self.settings),
            "n_ratings": self.n_ratings,
            "n_movies": self.n_movies,
            "mean_rating": self.mean_rating,
            "left_out": self.left_out,
        }
        return replace(
            self,
            **save_model(
                path, _MODEL_KIND, metadata, label, users=self.users, movies=self.movies
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model version from ``path``."""
        return cls.from_saved(SavedModel.newest(spark, path))

    @classmethod
    def from_saved(cls, saved: SavedModel) -> FactorModel:
        """Load a specific model version."""
        metadata = saved.description(_MODEL_KIND)
        settings = AlsSettings(**metadata.pop("settings"))
        return cls(
            saved.table("users").read(),
            saved.table("movies").read(),
            settings,
            **metadata,
        )

    @classmethod
    def fold_in(cls, path: str, ratings: DataFrame) -> DataFrame:
        """Fit vectors for new users and save them in a new model version, leaving existing vectors unchanged.

        Returns ``(user_id, n_ratings, mean_rating, features)`` for the added users. Idempotent: a rerun adds none.
        """
        saved = SavedModel.newest(ratings.sparkSession, path)
        model = cls.from_saved(saved)
        new_user_ratings = checkpoint(
            model.ratings_of_new_users(ratings).select(*PAIR_KEYS, "rating")
        )
        vectors = checkpoint(model.fit_users(new_user_ratings))
        if vectors.count():
            replace(model, users=model.users.unionByName(vectors)).save(
                path, saved.label
            )
        means = new_user_ratings.groupBy("user_id").agg(
            avg("rating").alias("mean_rating")
        )
        return vectors.join(means, "user_id").select(
            "user_id", "n_ratings", "mean_rating", "features"
        )


def with_cold_start_flag(scored: DataFrame) -> DataFrame:
    """Insert an ``is_cold`` column before ``prediction`` in a model's output, true where the prediction is null."""
    return scored.select(
        *scored.columns[:-1], col("prediction").isNull().alias("is_cold"), "prediction"
    )
