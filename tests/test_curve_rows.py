"""Tests for the columns that a learning curve adds to each rating. All ratings are synthetic."""

from __future__ import annotations

from tastegrid.functions.hashing import pair_unit_hash
from tastegrid.plans import validation


def test_rows_store_split_bucket_instead_of_raw_hash(spark, monkeypatch):
    ratings = spark.range(400).selectExpr(
        "id DIV 20 AS user_id", "id % 23 AS movie_id", "1.0D + id % 5 AS rating"
    )
    hashes = [value for (value,) in ratings.select(pair_unit_hash()).collect()]
    monkeypatch.setattr(validation, "evaluate_trials", lambda trials, *_: trials)
    trials = validation.learning_curve(ratings, (60, 20))
    assert trials.n_train == [
        sum(value < fraction for value in hashes) for fraction in (0.6, 0.2)
    ]
    assert trials.test().count() == 2 * sum(value >= 0.6 for value in hashes)
    assert trials.rows.drop(*ratings.columns).distinct().count() == 3
