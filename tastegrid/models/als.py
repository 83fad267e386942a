"""Collaborative filtering with alternating least squares (ALS).

The loss is the sum of squared errors plus, for each factor vector, ``reg_param`` times its rating count times its
squared L2 norm (Zhou, Wilkinson, Schreiber and Pan, 2008). :mod:`tastegrid.models.alternation` is the default solver
for all data sizes. MLlib's solver is opt-in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.functions.ratings import verdict
from tastegrid.models.alternation import factorise
from tastegrid.models.factors import FactorModel
from tastegrid.models.settings import AlsSettings
from tastegrid.models.trial_scores import score_trials
from tastegrid.models.trials import Trials
from tastegrid.operators.indexing import encode_ids, id_dictionary
from tastegrid.operators.matrix import (
    SIDES,
    STANDARD_COLUMNS,
    RatingColumns,
    union_sides,
    select_side,
    rating_totals,
    valid_ratings,
)
from tastegrid.operators.quality import report_invalid_rows, standardize_ratings
from tastegrid.operators.sizing import compute_num_blocks
from tastegrid.workspace import checkpoint, checkpoint_as_parquet

_MLLIB_BLOCKS = 10


@dataclass(frozen=True)
class Als(AlsSettings):
    """ALS estimator for the factor model. See :class:`AlsSettings` for its parameters."""

    may_vary: ClassVar[tuple[str, ...]] = ("rank", "reg_param")

    def fit(
        self,
        ratings: DataFrame,
        columns: RatingColumns = STANDARD_COLUMNS,
        mllib: bool = False,
    ) -> FactorModel:
        """Fit a model to the valid ratings and log the number of dropped rows. Ids may be any 64-bit integers.

        With ``mllib``, the MLlib solver minimizes the same loss using its own initialization. It keeps all ratings
        of a movie in one task and supports at most 2^31 users.
        """
        df = standardize_ratings(ratings, columns)
        stats = {
            row.verdict: row
            for row in rating_totals(
                df.withColumn("verdict", verdict()), "verdict"
            ).collect()
        }
        dropped = report_invalid_rows({name: row.n for name, row in stats.items()})
        _, n_ratings, rating_sum = stats["valid"]
        if mllib:
            factors = self._fit_by_mllib(valid_ratings(df), n_ratings)
        else:
            train_df = valid_ratings(df).withColumn("trains", lit([True]))
            (factors,) = factorise(
                train_df, n_ratings, 1, [self], [self.iterations]
            ).values()
        users, movies = (
            select_side(factors, side, "n_ratings", "features") for side in SIDES
        )
        return FactorModel(
            users,
            movies,
            self,
            n_ratings,
            movies.count(),
            rating_sum / n_ratings,
            dropped,
        )

    def _fit_by_mllib(self, ratings: DataFrame, n_ratings: int) -> DataFrame:
        id_mapping = checkpoint(
            id_dictionary(ratings).withColumnRenamed("n_rows", "n_ratings")
        )
        n_blocks = max(_MLLIB_BLOCKS, compute_num_blocks(n_ratings, self.block_rows))
        model = ALS(
            userCol="user_idx",
            itemCol="movie_idx",
            rank=self.rank,
            maxIter=self.iterations,
            regParam=self.reg_param,
            seed=self.seed,
            implicitPrefs=self.implicit,
            alpha=self.alpha,
            nonnegative=self.nonnegative,
            numUserBlocks=self.user_blocks or n_blocks,
            numItemBlocks=self.movie_blocks or n_blocks,
            checkpointInterval=self.checkpoint_interval,
            intermediateStorageLevel=self.storage_level,
            finalStorageLevel=self.storage_level,
        ).fit(checkpoint(encode_ids(ratings, id_mapping)))
        factors = union_sides(model.userFactors, model.itemFactors).withColumnRenamed(
            "id", "idx"
        )
        return checkpoint_as_parquet(factors.join(id_mapping, ["side", "idx"]))

    def load(self, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model saved at ``path``."""
        return FactorModel.load(spark, path)

    def predict_trials(self, trials: Trials, variants: Sequence[Als] = ()) -> DataFrame:
        """Return the test rows that each ``trial`` can score, with a ``prediction`` for each ``variant``.

        Each row also has ``squared_lengths``, the summed squared norms of its two factor vectors, to compute the loss.
        """
        return self.predict_on_the_way(trials, [self.iterations], variants)[
            self.iterations
        ]

    def predict_on_the_way(
        self,
        trials: Trials,
        snapshot_iters: Sequence[int],
        variants: Sequence[Als] = (),
    ) -> dict[int, DataFrame]:
        """Return :meth:`predict_trials` output for each iteration count in ``snapshot_iters``, training only once."""
        if not any(trials.n_train):
            raise ValueError("there are no valid ratings to train on in any trial")
        if not snapshot_iters or min(snapshot_iters) < 1:
            raise ValueError(
                f"every stop must be at least 1, got {list(snapshot_iters)}"
            )
        variants = variants or [self]
        snapshots = factorise(
            trials.training(), trials.n_rows, len(trials), variants, snapshot_iters
        )
        test_df = trials.test()
        return {
            step: score_trials(test_df, factors, len(trials), len(variants))
            for step, factors in snapshots.items()
        }


DEFAULT_ALS = Als()
