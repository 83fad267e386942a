"""Algorithms on the bipartite user-movie rating graph."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tastegrid.functions.hashing import hash_bucket
from tastegrid.functions.ratings import MIN_HISTORY
from tastegrid.operators.components import TILE_LINKS, label_components
from tastegrid.operators.matrix import (
    PAIR_KEYS,
    SIDES,
    union_sides,
    id_counts,
    select_side,
    rated_pairs,
    valid_ratings,
)
from tastegrid.operators.sizing import compute_num_blocks, broadcast_if_small
from tastegrid.operators.tiles import map_tiles
from tastegrid.workspace import checkpoint, checkpoint_as_parquet

# In-tile pruning covers movies with a degree up to this multiple of the minimum. Others are left to later iterations.
_FRAGILE_FACTOR = 10


class Core(NamedTuple):
    """The ``members`` of a k-core as ``(side, id, n_core, n_all)``, and the valid ``ratings`` between them."""

    members: DataFrame
    ratings: DataFrame


def _prune_within_tile(pairs: pa.Table, min_pairs: int) -> Iterator[list[np.ndarray]]:
    """Yield the users and movies whose degree is below ``min_pairs`` after cascading removals within this tile."""
    degrees, neighbours = {}, defaultdict(list)
    for user, movie, user_deg, movie_deg in zip(
        *pairs.select([*PAIR_KEYS, *SIDES]).to_pydict().values(), strict=True
    ):
        degrees["user", user], degrees["movie", movie] = user_deg, movie_deg
        neighbours["user", user].append(("movie", movie))
        neighbours["movie", movie].append(("user", user))
    pruned = [node for node, degree in degrees.items() if degree < min_pairs]
    for node in pruned:
        for neighbour in neighbours[node]:
            degrees[neighbour] -= 1
            if degrees[neighbour] == min_pairs - 1:
                pruned.append(neighbour)
    if pruned:
        yield [np.array(column) for column in zip(*pruned, strict=True)]


def _fallen(
    edges: DataFrame, degrees: DataFrame, min_pairs: int, tile_links: int
) -> DataFrame:
    """Return ``(side, id)`` for nodes below ``min_pairs``, including removals cascading through low-degree movies."""
    low_degree_movies = select_side(degrees, "movie", "n_core").filter(
        col("n_core") <= _FRAGILE_FACTOR * min_pairs
    )
    n_tiles = compute_num_blocks(
        low_degree_movies.agg(F.sum("n_core")).first()[0] or 0, tile_links
    )
    user_degrees = select_side(degrees, "user", col("n_core").alias("user"))
    pairs = edges.join(low_degree_movies.toDF("movie_id", "movie"), "movie_id").join(
        user_degrees, "user_id"
    )
    tiles = pairs.withColumn("tile", hash_bucket("movie_id", n_tiles))
    pruned = map_tiles(
        partial(_prune_within_tile, min_pairs=min_pairs),
        "side STRING, id BIGINT",
        n_tiles,
        pairs=tiles,
    )
    return checkpoint_as_parquet(
        degrees.filter(col("n_core") < min_pairs).select("side", "id").union(pruned)
    )


def dense_core(
    ratings: DataFrame, min_pairs: int = MIN_HISTORY, tile_links: int = TILE_LINKS
) -> Core:
    """Compute the k-core: the largest subgraph in which every user and movie has at least ``min_pairs`` edges.

    Nodes below the minimum degree are pruned until convergence, with no iteration limit, and each iteration processes
    only the remaining edges. A long cascade of removals must pass through movies near the threshold. These have few
    edges, so each iteration runs such cascades to completion within tiles of about ``tile_links`` edges.
    """
    edges = checkpoint_as_parquet(rated_pairs(ratings))
    degrees = initial_degrees = checkpoint_as_parquet(id_counts(edges, "n_core"))
    while degrees.filter(col("n_core") < min_pairs).count():
        pruned = _fallen(edges, degrees, min_pairs, tile_links)
        for side in SIDES:
            edges = edges.join(select_side(pruned, side), f"{side}_id", "left_anti")
        edges = checkpoint_as_parquet(edges)
        degrees = checkpoint_as_parquet(id_counts(edges, "n_core"))

    core_ratings = valid_ratings(ratings)
    for side in SIDES:
        core_ratings = core_ratings.join(
            select_side(degrees, side), f"{side}_id", "left_semi"
        )
    members = degrees.join(
        initial_degrees.withColumnRenamed("n_core", "n_all"), ["side", "id"]
    )
    return Core(members, core_ratings.select(ratings.columns))


def connected_components(ratings: DataFrame, tile_links: int = TILE_LINKS) -> DataFrame:
    """Return ``(side, id, component, n_users, n_movies)``, identifying each component by its lowest user id.

    Each user is first contracted into one of their rated movies, so the iterations run on a movie-only graph.
    """
    edges = valid_ratings(ratings)
    anchors = checkpoint(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("movie_id"))
    )
    movie_edges = edges.select("user_id", col("movie_id").alias("a")).join(
        anchors.toDF("user_id", "b"), "user_id"
    )
    component_labels = label_components(movie_edges, tile_links).toDF(
        "movie_id", "label"
    )
    rated_movies = (
        edges.select("movie_id").distinct().join(component_labels, "movie_id", "left")
    )
    labels = checkpoint(rated_movies.withColumn("label", coalesce("label", "movie_id")))

    anchor_stats = anchors.groupBy("movie_id").agg(
        F.min("user_id").alias("lowest_user"), count("*").alias("n")
    )
    component_stats = checkpoint(
        labels.join(anchor_stats, "movie_id", "left")
        .groupBy("label")
        .agg(
            F.min("lowest_user").alias("component"),
            F.sum("n").alias("n_users"),
            count("*").alias("n_movies"),
        )
    )
    movies = checkpoint(labels.join(component_stats, "label").drop("label"))
    users = anchors.join(
        broadcast_if_small(movies, movies.count(), row_bytes=48), "movie_id"
    ).drop("movie_id")
    return union_sides(users, movies)
