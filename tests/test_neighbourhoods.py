"""Tests that check movie similarity, user similarity and genre recommendations against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tastegrid.operators.content import genre_recommendations
from tastegrid.operators.splits import HOLDOUT_WEIGHTS, split_by_weights
from tastegrid.operators.tiles import TileSize
from tastegrid.sources.tables import read_table
from tastegrid.sources.views import local_table
from tests.support import assert_same_rows, read_user_histories, query, rows

TINY_TILES = TileSize(vectors=20, entries=80)


def test_genre_recommendations_match_brute_force_with_sharded_catalogue(
    ratings, movies, odd_dir
):
    genres = {
        row.movie_id: set((row.genres or "").split("|")) - {""}
        for row in movies.collect()
    }
    rater_counts = Counter(
        movie for history in read_user_histories(odd_dir).values() for movie in history
    )
    expected = []
    for user, history in sorted(read_user_histories(odd_dir).items()):
        profile = Counter(
            genre
            for movie, rating in history.items()
            if rating > 4
            for genre in genres.get(movie, ())
        )
        scores = {
            movie: sum(profile[genre] for genre in labels)
            / np.linalg.norm(list(profile.values()))
            / len(labels) ** 0.5
            for movie, labels in genres.items()
            if movie not in history and labels & set(profile)
        }
        top_k = sorted(
            (-round(score, 9), -rater_counts[movie], movie)
            for movie, score in scores.items()
        )[:10]
        expected += [
            (user, rank, movie, scores[movie], rater_counts[movie])
            for rank, (*_, movie) in enumerate(top_k, 1)
        ]
    actual = genre_recommendations(ratings, movies, tile=TINY_TILES)
    assert_same_rows(actual, local_table(ratings.sparkSession, expected, actual.schema))


def user_cosines(input_dir):
    eligible_users = {
        user: history
        for user, history in read_user_histories(input_dir).items()
        if len(history) >= 5
    }
    norms = {
        user: np.linalg.norm(list(history.values()))
        for user, history in eligible_users.items()
    }
    cosines = defaultdict(dict)
    for (a, ratings_a), (b, ratings_b) in combinations(eligible_users.items(), 2):
        if dot_product := sum(
            ratings_a[movie] * ratings_b[movie]
            for movie in ratings_a.keys() & ratings_b.keys()
        ):
            cosines[a][b] = cosines[b][a] = dot_product / norms[a] / norms[b]
    return cosines


def assert_finds_overlaps(actual, movies_by_user):
    eligible_users = sorted(
        (user, set(movies))
        for user, movies in movies_by_user.items()
        if len(movies) >= 5
    )
    expected = {
        (
            a,
            b,
            len(movies_a & movies_b),
            len(movies_a & movies_b) / len(movies_a | movies_b),
        )
        for (a, movies_a), (b, movies_b) in combinations(eligible_users, 2)
        if 2 * len(movies_a & movies_b) >= len(movies_a | movies_b)
    }
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
