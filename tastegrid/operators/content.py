"""Content-based recommendations that use only genres, so they also cover unrated movies.

Movies with the same set of genres form a genre group and get the same score. There are far fewer groups than
movies, so users are scored against groups, and only the most-rated movies in their top groups become candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    octet_length,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tastegrid.functions.arithmetic import TIE_DECIMALS, score_desc
from tastegrid.functions.hashing import hash_bucket
from tastegrid.functions.ratings import parse_genres, is_liked
from tastegrid.operators.batches import (
    columns,
    concatenated_ranges,
    first_n_per_group,
    lookup_indices,
    key_range_slice,
)
from tastegrid.operators.matrix import PAIR_KEYS, highest_ratings
from tastegrid.operators.numbering import require_positive_length, top_per_group
from tastegrid.operators.sizing import (
    GROUPING_ROWS,
    compute_num_blocks,
    broadcast_if_small,
    row_counts,
    compute_num_tasks,
)
from tastegrid.operators.tiles import DEFAULT_TILE, Grid, TileSize, map_tiles
from tastegrid.operators.users import without_hot_repeats
from tastegrid.workspace import checkpoint

# Users are scored in batches of about this many (user, genre group) cells.
_STEP_CELLS = 500_000
# A task that aggregates user histories holds its rows in two hash tables and a sort buffer.
_GATHERED_ROWS = GROUPING_ROWS // 2


class _GenreGroups:
    """A tile's movies, grouped by genre set and sorted by descending rater count within each group."""

    def __init__(self, movies: pa.Table) -> None:
        movies = movies.sort_by(
            [
                ("genres", "ascending"),
                ("n_raters", "descending"),
                ("movie_id", "ascending"),
            ]
        )
        self.movie_ids, self.n_raters = columns(movies, "movie_id", "n_raters")
        groups = movies["genres"].combine_chunks().dictionary_encode()
        self.shelf_of = groups.indices.to_numpy()
        _, self.starts, self.sizes = np.unique(
            self.shelf_of, return_index=True, return_counts=True
        )

        genre_lists = pc.split_pattern(groups.dictionary, "|")
        encoded = pc.list_flatten(genre_lists).dictionary_encode()
        self.genres = encoded.dictionary
        # One unit vector per group. The extra last row represents genres that do not occur in this tile.
        self.vectors = np.zeros((len(self.genres) + 1, len(self.sizes)))
        self.vectors[encoded.indices, pc.list_parent_indices(genre_lists)] = 1
        self.vectors /= np.linalg.norm(self.vectors, axis=0)

    def best_unseen(
        self, user_vectors: np.ndarray, seen_users: np.ndarray, seen: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (user index, rank, movie index, score) for the top ``n`` unseen movies per ``user_vectors`` row."""
        scores = user_vectors @ self.vectors
        n_seen = np.zeros(scores.shape, np.int32)
        np.add.at(n_seen, (seen_users, self.shelf_of[seen]), 1)
        scores[n_seen == self.sizes] = 0

        cutoff = self._nth_best_score(scores, n_seen, n) - 2 * 10.0**-TIE_DECIMALS
        user_idx, group_idx = np.nonzero(scores > np.maximum(cutoff, 0))
        n_candidates = np.minimum(
            self.sizes[group_idx], n + n_seen[user_idx, group_idx]
        )
        user_idx = np.repeat(user_idx, n_candidates)
        movie_idx = concatenated_ranges(self.starts[group_idx], n_candidates)
        is_unseen = ~np.isin(
            movie_idx * len(user_vectors) + user_idx,
            seen * len(user_vectors) + seen_users,
        )
        user_idx = user_idx[is_unseen]
        movie_idx = movie_idx[is_unseen]

        candidate_scores = np.minimum(scores[user_idx, self.shelf_of[movie_idx]], 1)
        sort_keys = [
            -candidate_scores.round(TIE_DECIMALS),
            -self.n_raters[movie_idx],
            self.movie_ids[movie_idx],
        ]
        top_idx, ranks = first_n_per_group(user_idx, sort_keys, n)
        return user_idx[top_idx], ranks, movie_idx[top_idx], candidate_scores[top_idx]

    def _nth_best_score(
        self, scores: np.ndarray, n_seen: np.ndarray, n: int
    ) -> np.ndarray:
        """Return, per user, the score at which their top groups cumulatively contain ``n`` unseen movies."""
        user_idx = np.arange(len(scores))[:, None]
        k = min(n, len(self.sizes))
        top_groups = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_groups = top_groups[
            user_idx, np.argsort(-scores[user_idx, top_groups], axis=1)
        ]
        cumulative_unseen = np.cumsum(
            self.sizes[top_groups] - n_seen[user_idx, top_groups], axis=1
        )
        cutoff_idx = np.minimum(
            (cumulative_unseen < n).sum(axis=1, keepdims=True), k - 1
        )
        return scores[user_idx, top_groups[user_idx, cutoff_idx]]


def _build_genre_profiles(
    user_idx: np.ndarray, liked: pa.ChunkedArray, n_users: int, genres: pa.Array
) -> np.ndarray:
    """Build a unit vector per user from their ``liked`` genres. The extra last element is for unknown genres."""
    genre_lists = pc.split_pattern(liked.combine_chunks(), "|")
    encoded = pc.list_flatten(genre_lists).dictionary_encode()
    flat_idx = (
        user_idx[pc.list_parent_indices(genre_lists)] * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    flat_idx, n_liked = np.unique(flat_idx, return_counts=True)
    rows, genre_codes = np.divmod(flat_idx, len(encoded.dictionary))
    cols = lookup_indices(encoded.dictionary, genres)[genre_codes]
    user_vectors = np.zeros((n_users, len(genres) + 1))
    user_vectors[rows, cols] = n_liked / np.sqrt(np.bincount(rows, n_liked**2))[rows]
    return user_vectors


def _score_content_tile(
    profiles: pa.Table, movies: pa.Table, seen: pa.Table, n: int
) -> Iterator[list[np.ndarray]]:
    if not profiles.num_rows or not movies.num_rows:
        return
    groups = _GenreGroups(movies)
    profiles = profiles.sort_by("user_id")
    user_ids, profile_users = np.unique(
        profiles["user_id"].to_numpy(), return_inverse=True
    )
    seen = seen.filter(lookup_indices(seen["user_id"], user_ids) >= 0).sort_by(
        "user_id"
    )
    seen_users = np.repeat(
        lookup_indices(seen["user_id"], user_ids), pc.list_value_length(seen["seen"])
    )
    seen_movies = lookup_indices(pc.list_flatten(seen["seen"]), groups.movie_ids)

    step = max(1, _STEP_CELLS // max(groups.vectors.shape))
    for start in range(0, len(user_ids), step):
        liked = key_range_slice(profile_users, start, start + step)
        rated = key_range_slice(seen_users, start, start + step)
        n_users = min(step, len(user_ids) - start)
        vectors = _build_genre_profiles(
            profile_users[liked] - start,
            profiles["genres"][liked],
            n_users,
            groups.genres,
        )
        user_idx, ranks, movie_idx, scores = groups.best_unseen(
            vectors, seen_users[rated] - start, seen_movies[rated], n
        )
        yield [
            user_ids[start + user_idx],
            ranks,
            groups.movie_ids[movie_idx],
            scores,
            groups.n_raters[movie_idx],
        ]


def _build_user_histories(
    ratings: DataFrame, movie_genres: DataFrame, n_movies: int, n_columns: int
) -> DataFrame:
    """Build ``(user_id, seen, genres)`` per user and grid column: rated movie ids and the genres of liked movies.

    Deduplication and aggregation share a single shuffle by user, unless the catalogue is too large to broadcast.
    """
    genre_bytes = movie_genres.agg(ceil(avg(octet_length("genres")))).first()[0] or 0
    valid, n_ratings = without_hot_repeats(ratings)
    movie_ids = broadcast_if_small(
        movie_genres.select("movie_id"), n_movies, row_bytes=16
    )
    n_tasks = compute_num_tasks(ratings.sparkSession, n_ratings, _GATHERED_ROWS)
    ratings_by_user = valid.join(movie_ids, "movie_id", "left_semi").repartition(
        n_tasks, "user_id"
    )
    liked_genres = sort_array(collect_list(when(is_liked(), col("genres"))))
    return (
        highest_ratings(ratings_by_user)
        .join(
            broadcast_if_small(movie_genres, n_movies, row_bytes=40 + genre_bytes),
            "movie_id",
        )
        .groupBy("user_id", hash_bucket("movie_id", n_columns))
        .agg(
            sort_array(collect_set("movie_id")).alias("seen"),
            array_join(liked_genres, "|").alias("genres"),
        )
        .select("user_id", "seen", "genres")
    )


def genre_recommendations(
    ratings: DataFrame, movies: DataFrame, n: int = 10, tile: TileSize = DEFAULT_TILE
) -> DataFrame:
    """Return ``(user_id, position, movie_id, score, n_raters)`` for each user's top ``n`` unseen movies by genre.

    A user's profile counts their liked movies per genre, and the score is its cosine similarity to a movie's genres.
    Ties are broken by higher rater count, then by lower movie id.
    """
    require_positive_length(n)
    genres = array_join(sort_array(parse_genres()), "|").alias("genres")
    movie_genres = movies.select("movie_id", genres).filter(col("genres") != "")
    (n_movies,) = row_counts(movies)
    histories = checkpoint(
        _build_user_histories(
            ratings, movie_genres, n_movies, compute_num_blocks(n_movies, tile.vectors)
        )
    )
    rater_counts = (
        histories.select(explode("seen").alias("movie_id")).groupBy("movie_id").count()
    )
    candidates = movie_genres.join(rater_counts, "movie_id", "left").select(
        "movie_id", "genres", zeroifnull("count").alias("n_raters")
    )
    n_user_genres, n_pairs = (
        histories.agg(F.sum(size(parse_genres())), F.sum(size("seen")))
        .fillna(0)
        .first()
    )
    grid = Grid.covering(ratings.sparkSession, n_user_genres, n_movies, n_pairs, tile)
    profiles = histories.filter(col("genres") != "")
    # With a single grid column, each row is a full history, so users with no liked movies can skip the shuffle.
    required_histories = profiles if grid.columns == 1 else histories
    # All movies in a row hash to the same grid column, so any of them works as the partition key.
    seen = required_histories.select(
        "user_id", "seen", col("seen")[0].alias("movie_id")
    )
    recommendations = map_tiles(
        partial(_score_content_tile, n=n),
        "user_id BIGINT, position BIGINT, movie_id BIGINT, score DOUBLE, n_raters BIGINT",
        grid.n_tiles,
        profiles=grid.by_row(profiles.select("user_id", "genres"), "user_id"),
        movies=grid.by_column(candidates, "movie_id"),
        seen=grid.by_cell(seen, *PAIR_KEYS).drop("movie_id"),
    )
    if grid.columns == 1:
        return recommendations
    return top_per_group(
        recommendations,
        ["user_id"],
        [score_desc("score"), desc("n_raters"), "movie_id"],
        n,
    )
