from __future__ import annotations

from bisect import bisect_right

import pytest

from tastegrid.operators.sizing import union_all
from tastegrid.operators.splits import (
    Folds,
    fold_number,
    sample_users,
    split_by_weights,
    split_number,
)
from tests.support import assert_same_rows, draw, rows


def test_split_and_fold_assignments_depend_only_on_ids_and_seed(ratings):
    assigned_df = ratings.repartition(5).select(
        "user_id", "movie_id", split_number([2, 0, 1, 1], 7), fold_number(6, 7)
    )
    for user, movie, split, fold in rows(assigned_df):
        assert split == bisect_right([0.5, 0.5, 0.75], draw(7, user, movie))
        assert fold == int(6 * draw(7, user, movie))


def test_splits_contain_every_row_exactly_once(ratings):
    assert_same_rows(union_all(split_by_weights(ratings, [5, 3, 2])), ratings)


def test_training_set_is_union_of_other_folds(ratings):
    folds = Folds(ratings, k=3)
    assert folds.training(1).schema == folds.test(1).schema == ratings.schema
    assert_same_rows(folds.training(1), folds.test(0).union(folds.test(2)))


def test_smaller_user_sample_is_subset_of_larger_sample(ratings):
    small, large = (
        {user for (user,) in rows(sample_users(ratings, frac, 3).select("user_id"))}
        for frac in (0.2, 1)
    )
    assert small == {user for user in large if draw(3, user) < 0.2}
    assert None not in large


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -0.1], [1, float("nan")], [1, float("inf")]]
)
def test_rejects_invalid_split_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        split_number(weights)


def test_rejects_invalid_folds_and_sample_fractions(ratings):
    with pytest.raises(ValueError, match="at least 2"):
        fold_number(1)
    with pytest.raises(ValueError, match="between 0 and 2"):
        Folds(ratings, k=3).test(3)
    with pytest.raises(ValueError, match="fraction"):
        sample_users(ratings, 1.5)
