"""Batch scoring of multiple factor models, each on the test rows of its own trial.

Two consecutive joins would shuffle every test row once per variant, with a vector attached. Instead, each test row is
shuffled once, without vectors, to the tile that holds its user and movie vectors for all variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastegrid.operators.batches import to_matrix, columns, matching_ranges
from tastegrid.operators.matrix import PAIR_KEYS, SIDES, select_side
from tastegrid.operators.sizing import compute_num_blocks, compute_num_tasks
from tastegrid.operators.tiles import DEFAULT_TILE, Grid, TileSize, stream_tiles


def _stack_by_variant(
    vectors: pa.Table, key: str, n_variants: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs and their vectors, stacked into one matrix per variant."""
    # Deduplicate by sorting, since a hash table of the IDs would use more memory than their vectors.
    ids = np.sort(vectors[key])
    ids = ids[np.append(True, ids[1:] != ids[:-1])]
    matrices = np.empty((n_variants, len(ids), len(vectors["features"][0])), np.float32)
    for batch in filter(len, vectors.to_batches()):
        variants, batch_ids = columns(batch, "variant", key)
        matrices[variants, np.searchsorted(ids, batch_ids)] = to_matrix(
            batch["features"]
        )
    return ids, matrices


def _score_tile(
    users: pa.Table, movies: pa.Table, tests: Iterator[pa.RecordBatch], n_variants: int
) -> Iterator[list[np.ndarray | pa.Array]]:
    if not (users.num_rows and movies.num_rows):
        return
    user_ids, user_vectors = _stack_by_variant(users, "user_id", n_variants)
    movie_ids, movie_vectors = _stack_by_variant(movies, "movie_id", n_variants)
    for batch in tests:
        (user_indices, has_user), (movie_indices, has_movie) = map(
            matching_ranges, (user_ids, movie_ids), columns(batch, *PAIR_KEYS)
        )
        matched = np.flatnonzero(has_user & has_movie)
        matched_batch = batch.take(matched)
        user_indices = user_indices[matched]
        movie_indices = movie_indices[matched]
        for variant in range(n_variants):
            u = user_vectors[variant, user_indices].astype(float)
            m = movie_vectors[variant, movie_indices].astype(float)
            yield [
                *matched_batch.columns,
                np.full(len(matched), variant),
                np.vecdot(u, m),
                np.vecdot(u, u) + np.vecdot(m, m),
            ]


def score_trials(
    tests: DataFrame,
    vectors: DataFrame,
    n_trials: int,
    n_variants: int,
    tile_size: TileSize = DEFAULT_TILE,
) -> DataFrame:
    """Score each row of ``tests`` once per ``variant``, adding ``prediction`` and ``squared_lengths``.

    Rows whose user or movie has no vector in their ``trial`` are dropped.
    ``vectors (trial, variant, side, id, features)`` must contain the same IDs for all variants of a trial.
    """
    counts = (
        vectors.filter(col("variant") == 0).groupBy("side", "trial").count().collect()
    )
    max_counts = [
        max((n for row_side, _, n in counts if row_side == side), default=0)
        for side in SIDES
    ]
    grid = Grid(*(compute_num_blocks(n, tile_size.vectors) for n in max_counts))
    n_tasks = compute_num_tasks(
        tests.sparkSession, sum(max_counts) * n_trials * n_variants, tile_size.vectors
    )

    def offset_tiles_by_trial(df: DataFrame) -> DataFrame:
        return df.withColumn("tile", col("trial") * grid.n_tiles + col("tile"))

    users, movies = (
        select_side(vectors, side, "trial", "variant", "features") for side in SIDES
    )
    tests = tests.withColumns({key: col(key).cast("long") for key in PAIR_KEYS})
    fields = [f"`{name}` {dtype}" for name, dtype in tests.dtypes]
    return stream_tiles(
        partial(_score_tile, n_variants=n_variants),
        ", ".join([*fields, "variant INT, prediction DOUBLE, squared_lengths DOUBLE"]),
        min(n_trials * grid.n_tiles, n_tasks),
        users=offset_tiles_by_trial(grid.by_row(users, "user_id")).drop("trial"),
        movies=offset_tiles_by_trial(grid.by_column(movies, "movie_id")).drop("trial"),
        tests=offset_tiles_by_trial(grid.by_cell(tests, *PAIR_KEYS)),
    )
