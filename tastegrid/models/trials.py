"""Multiple train/test splits over a single ratings DataFrame.

Cross-validation, repeated holdout and learning curves all fit one new model per split. Instead of looping
over the splits, a predictor receives all training sets as one DataFrame with a ``trial`` column. The ratings
are then read and hashed once, and all models are trained together in the same Spark stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, struct, when

from tastegrid.operators.matrix import PAIR_KEYS
from tastegrid.workspace import checkpoint


@dataclass(frozen=True)
class Trial:
    """A train/test split, defined by its report labels (such as the fold) and its train and test predicates."""

    labels: dict[str, int]
    trains: Column
    tests: Column


class Trials:
    """Valid ratings and the trials to run on them, indexed from 0.

    Attributes:
        rows: The ratings, including any extra columns used by the trial predicates.
        n_rows: The total row count.
        n_train: The training row count per trial.
        train_means: The mean training rating per trial, or None if the training set is empty.
    """

    def __init__(self, rows: DataFrame, trials: Sequence[Trial]) -> None:
        self.rows = checkpoint(rows)
        self.trials = list(trials)
        train_ratings = [when(trial.trains, col("rating")) for trial in trials]
        totals = self.rows.agg(
            count("*"),
            array(*map(count, train_ratings)),
            array(*map(avg, train_ratings)),
        )
        self.n_rows, self.n_train, self.train_means = totals.first()

    def __len__(self) -> int:
        return len(self.trials)

    def training(self) -> DataFrame:
        """Return ``(user_id, movie_id, rating, trains)`` for rows in any training set, with one flag per trial."""
        train_flags = array(*(trial.trains.eqNullSafe(True) for trial in self.trials))
        return self.rows.select(
            *PAIR_KEYS, "rating", train_flags.alias("trains")
        ).filter("array_max(trains)")

    def training_totals(self) -> Column:
        """Build an aggregate of per-trial arrays: the count ``n`` and sum ``total`` of a group's training ratings."""
        ratings = [when(trial.trains, col("rating")) for trial in self.trials]
        return struct(
            array(*map(count, ratings)).alias("n"),
            array(*map(F.sum, ratings)).alias("total"),
        )

    def test(self, df: DataFrame | None = None) -> DataFrame:
        """Return each row once per ``trial`` that tests on it. ``df`` may be ``self.rows`` with extra columns."""
        trial_ids = array(
            *(when(trial.tests, trial_id) for trial_id, trial in enumerate(self.trials))
        )
        df = self.rows if df is None else df
        return df.withColumn("trial", explode(trial_ids)).filter(
            col("trial").isNotNull()
        )

    def train_mean(self) -> Column:
        """Return the mean training rating for each row's ``trial``."""
        return array(*(lit(mean).cast("double") for mean in self.train_means))[
            col("trial")
        ]


def explode_variants(df: DataFrame, variants: Sequence[Predictor]) -> DataFrame:
    """Replicate each row once per variant, adding a zero-based ``variant`` index."""
    return df.withColumn("variant", explode(lit(list(range(len(variants))))))


class Model(Protocol):
    """A fitted predictor."""

    mean_rating: float
    n_ratings: int

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null for users or movies unknown to the model."""

    def save(self, path: str, label: str | None = None) -> Self:
        """Save the model as the latest version at ``path`` and return the reloaded model."""


class Predictor(Protocol):
    """A rating prediction algorithm, defined as a frozen dataclass of its hyperparameters.

    Variants that differ only in the parameters listed in ``may_vary`` can share a single fit.
    """

    may_vary: ClassVar[tuple[str, ...]]

    def fit(self, ratings: DataFrame) -> Model:
        """Fit a model on the valid rows of ``ratings``."""

    def load(self, spark: SparkSession, path: str) -> Model:
        """Load the latest model saved at ``path``."""

    def predict_trials(
        self, trials: Trials, variants: Sequence[Self] = ()
    ) -> DataFrame:
        """Return the test rows that each ``trial`` can score, with a ``prediction`` per ``variant``.

        If ``variants`` is empty, this predictor is the only variant.
        """
