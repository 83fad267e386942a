"""Tests for shuffles in genre-based recommendations. All ratings and movies are synthetic."""

from __future__ import annotations

import pytest
from tastegrid.operators import content
from tastegrid.operators.tiles import map_tiles
from tastegrid.sources.views import local_table
from tastegrid.workspace import checkpoint
from tests.support import get_physical_plan, query, rows


@pytest.fixture
def checkpointed_plans(monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        content,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


def test_rating_rows_are_shuffled_once(ratings, movies, checkpointed_plans):
    content.genre_recommendations(ratings, movies)
    assert "".join(checkpointed_plans).count("Exchange hashpartitioning") == 1


def test_tiles_receive_one_profile_and_history_per_user_with_positive_ratings(
    spark, monkeypatch
):
    def counting_map_tiles(*args, **inputs):
        row_counts.extend(inputs[name].count() for name in ("profiles", "seen"))
        return map_tiles(*args, **inputs)

    row_counts = []
    monkeypatch.setattr(content, "map_tiles", counting_map_tiles)
    ratings = spark.range(200).selectExpr(
        "id % 10 AS user_id", "id DIV 10 AS movie_id", "4.0D + id % 2 AS rating"
    )
    content.genre_recommendations(
        ratings, spark.range(30).selectExpr("id AS movie_id", "'Drama|War' AS genres")
    )
    assert row_counts == [5, 5]


def test_handles_nulls_duplicate_ratings_and_duplicate_movies(spark):
    rating_rows = [
        (1, 1, 5.0),
        (1, 1, 2.0),
        (1, 2, 4.5),
        (2, 3, 5.0),
        (2, 3, 5.0),
        (3, 4, 5.0),
        (3, 5, 5.0),
        (3, 9, 5.0),
    ]
    rating_rows += [(None, 1, 5.0), (2, None, 5.0), (2, 2, None)]
    ratings = local_table(
        spark, rating_rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    movie_rows = [(1, "A"), (1, "A"), (2, "B"), (3, "A|"), (4, None), (5, "|")]
    actual = content.genre_recommendations(
        ratings, local_table(spark, movie_rows, "movie_id BIGINT, genres STRING")
    )
    # Both rows for movie 1 contribute to the profile, but rating it excludes only one, and its rater is counted once.
    score = pytest.approx(2 / 5**0.5)
    assert sorted(rows(actual)) == [
        (1, 1, 1, score, 1),
        (1, 2, 3, score, 1),
        (2, 1, 1, 1.0, 1),
        (2, 2, 1, 1.0, 1),
    ]
