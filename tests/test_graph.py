from __future__ import annotations

import random
from collections import Counter

import pytest

from tastegrid.jobs import profiling
from tastegrid.operators import graph
from tastegrid.operators.graph import connected_components, dense_core
from tastegrid.sources.views import local_table
from tests.support import rows, read_output_table, read_valid_ratings


def make_ratings(spark, edges):
    return local_table(
        spark,
        [(*edge, 3.0) for edge in edges],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE",
    )


def reference_components(edges):
    components = []
    for user, movie in edges:
        edge = {("user", user), ("movie", movie)}
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    for component in components:
        sizes, min_user_id = Counter(side for side, _ in component), min(
            node for side, node in component if side == "user"
        )
        yield from (
            (*member, min_user_id, sizes["user"], sizes["movie"])
            for member in component
        )


def test_components_match_reference_on_edge_case_data(spark, odd_dir):
    expected = sorted(
        reference_components(row[:2] for row in read_valid_ratings(odd_dir))
    )
    assert sorted(rows(profiling.rating_components(spark, odd_dir))) == expected
    assert {row[2] for row in expected} == {-3, 900}


def test_components_merge_long_paths_across_tiles(spark):
    movies = random.Random(0).sample(range(400), 400)
    edges = [
        (user, movies[user + offset])
        for user in range(399)
        for offset in (0, 1)
        if user != 250
    ]
    actual = connected_components(make_ratings(spark, edges), tile_links=60)
    assert sorted(rows(actual)) == sorted(reference_components(edges))


def test_dense_core_prunes_entire_dangling_path(spark):
    core_edges = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    path_edges = [(user, movie) for user in (2, 3, 4) for movie in (user - 1, user)]
    core = dense_core(make_ratings(spark, 2 * (core_edges + path_edges)), min_pairs=2)
    assert sorted(rows(core.members)) == [
        ("movie", 0, 2, 2),
        ("movie", 1, 2, 3),
        ("user", 0, 2, 2),
        ("user", 1, 2, 2),
    ]


@pytest.mark.parametrize(
    ("length", "tile_links", "most_passes"), [(2_000, 10_000, 1), (6, 4, 12)]
)
def test_dense_core_prunes_long_path_within_and_across_tiles(
    spark, monkeypatch, length, tile_links, most_passes
):
    passes, find_pruned_nodes = [], graph._fallen
    monkeypatch.setattr(
        graph, "_fallen", lambda *args: passes.append(1) or find_pruned_nodes(*args)
    )
    core_edges = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    path_edges = [
        (user, movie) for user in range(2, length) for movie in (user - 1, user)
    ]
    core = dense_core(make_ratings(spark, core_edges + path_edges), 2, tile_links)
    assert sorted(row[:2] for row in rows(core.ratings)) == core_edges
    assert len(passes) <= most_passes


def test_rating_core_writes_only_core_ratings(spark, odd_dir, tmp_path):
    members = {
        row[:2] for row in rows(profiling.rating_core(spark, odd_dir, str(tmp_path)))
    }
    expected = [
        row
        for row in read_valid_ratings(odd_dir)
        if {("user", row[0]), ("movie", row[1])} <= members
    ]
    assert (
        sorted(
            row[:3] for row in rows(read_output_table(spark, tmp_path, "core_ratings"))
        )
        == sorted(expected)
        != []
    )
