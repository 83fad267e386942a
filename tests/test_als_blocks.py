"""Tests that ALS task data and message counts stay bounded as ratings grow. All ratings are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastegrid.models import alternation
from tastegrid.models.als import Als
from tastegrid.workspace import checkpoint
from tests.support import vectors

N_RATINGS = 12_000


@pytest.fixture
def dense(spark):
    return spark.range(N_RATINGS).selectExpr(
        "id DIV 20 AS user_id", "id % 53 AS movie_id", "1.0D + id % 5 AS rating"
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames checkpointed during a fit: packed ratings first, then replies from movie blocks."""
    checkpoints = []
    monkeypatch.setattr(
        alternation,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    return checkpoints


def test_multiple_packs_produce_one_message_and_same_model(dense, stored):
    multi_pack_factors = vectors(
        Als(rank=2, iterations=1, block_rows=2_000).fit(dense).users
    )
    assert stored[-1].filter("tile >= 0").count() == 1
    for user, vector in vectors(Als(rank=2, iterations=1).fit(dense).users).items():
        np.testing.assert_allclose(multi_pack_factors[user], vector, atol=1e-4)


def test_large_block_is_decoded_in_bounded_batches(dense, monkeypatch):
    original_sums = alternation._SideRatings.sums

    def checked_sums(side, *args):
        assert side.n_ratings.sum() < 4_500
        return original_sums(side, *args)

    monkeypatch.setattr(alternation._SideRatings, "sums", checked_sums)
    model = Als(rank=2, iterations=1, user_blocks=1, block_rows=3_000).fit(dense)
    assert model.movies.agg(F.sum("n_ratings")).first()[0] == N_RATINGS


def test_tiles_are_ordered_by_descending_rank_and_preserve_variant_ids(dense, stored):
    variants = [Als(rank=2), Als(rank=1), Als(rank=3)]
    factors_df = alternation.factorise(
        dense.withColumn("trains", lit([True])), N_RATINGS, 1, variants, [1]
    )[1]
    replies = stored[-1].filter("tile >= 0").orderBy("tile").toArrow()
    assert [
        factors.shape[1]
        for _, (_, factors, _) in alternation._deserialize_messages(replies)
    ] == [3, 2, 1]
    assert {
        (row.variant, np.count_nonzero(row.features)) for row in factors_df.collect()
    } == {(0, 2), (1, 1), (2, 3)}


def test_confidence_weights_need_no_extra_storage(dense, stored):
    Als(rank=2, iterations=1, implicit=True).fit(dense)
    assert stored[0].toArrow().nbytes < 5 * N_RATINGS


def test_user_factor_output_per_task_is_bounded(dense, monkeypatch):
    original_solve_users = alternation._Exchange.solve_users

    def checked_solve_users(exchange, *args):
        result = original_solve_users(exchange, *args)
        assert result.num_rows < 300
        return result

    expected = vectors(Als(rank=2, iterations=1).fit(dense).users)
    monkeypatch.setattr(
        alternation,
        "_Exchange",
        type("Checked", (alternation._Exchange,), {"solve_users": checked_solve_users}),
    )
    users = Als(rank=2, iterations=1, block_rows=600).fit(dense).users
    assert users.count() == len(vectors(users)) == len(expected) == 600
    for user, vector in vectors(users).items():
        np.testing.assert_allclose(vector, expected[user], atol=1e-4)


def test_single_user_is_emitted_once_when_most_packs_are_empty(dense):
    model = Als(rank=2, iterations=1, block_rows=600).fit(
        dense.withColumn("user_id", lit(7))
    )
    assert [(row.user_id, row.n_ratings) for row in model.users.collect()] == [
        (7, N_RATINGS)
    ]
