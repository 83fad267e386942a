"""Alternating least squares (ALS), implemented as message passing between user blocks and movie blocks.

Ratings are partitioned into user blocks once and never reshuffled. In each iteration, every user block solves its user
vectors and sends one row of partial sums per movie to that movie's block, which aggregates them, solves the movie
vectors and sends them back. Nothing is broadcast or collected, and a movie costs one row per user block regardless of
skew. Initial vectors are hashed from the seed and user ID, so the block layout and the choice of models fitted
together affect only floating-point rounding.

A block's message volume scales with the catalogue size, however few ratings it holds, so blocks are few and large. Each
consists of small packs of users, compressed to about three bytes per rating, which a task decodes one at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, col, explode, floor, lit, when

from tastegrid.functions.hashing import hash_bucket
from tastegrid.models.least_squares import solve_sums, sum_layout, weight_and_target
from tastegrid.models.settings import AlsSettings
from tastegrid.operators.batches import (
    to_vectors,
    columns,
    release_unused_memory,
    iter_key_slices,
    mix64,
    freeze_gc,
)
from tastegrid.operators.matrix import PAIR_KEYS, rating_totals
from tastegrid.operators.sizing import compute_num_blocks, compute_num_tasks, union_all
from tastegrid.sources.views import cached
from tastegrid.workspace import checkpoint, checkpoint_as_parquet

_PACKS = "trial INT, pack INT, movies BINARY, entries BINARY"
_MESSAGES = "tile INT, sender INT, payload BINARY"
_VECTORS = "side STRING, model INT, id BIGINT, n_ratings BIGINT, features ARRAY<FLOAT>"
# Sentinel tile ID for the message in which a movie block outputs all its vectors.
_RESULT = -1
_PACK_CODEC = "zstd"

_MEMBERS_AT_ONCE = 4_096
_MOST_MOVIE_BLOCKS = 4_096
# Below this many ratings per block, the messaging overhead of another block outweighs the speedup.
_FEWEST_BLOCK_ROWS = 125_000
_PACK_ROWS = 500_000
_PACKS_PER_BLOCK = 48
# A pack's user vectors are larger than its ratings, so limit the number of packs each task outputs.
_PACKS_PER_RESULT = 6


class _SideRatings(NamedTuple):
    """A pack's ratings in CSR layout, grouped by user or by movie and sorted by ascending entry count.

    Group ``m`` spans the entries from ``bounds[m]`` to ``bounds[m + 1]``. ``partners`` holds indices into the opposite
    side, and ``goals`` holds dictionary codes: an entry has rating ``levels[code]`` and weight ``scales[code] ** 2``.
    """

    ids: np.ndarray
    n_ratings: np.ndarray
    bounds: np.ndarray
    partners: np.ndarray
    levels: np.ndarray
    goals: np.ndarray
    scales: np.ndarray

    def sums(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's slice and normal equation sums, given the opposite side's vectors.

        Groups with the same entry count are batched into one matrix multiplication.
        """
        width = vectors.shape[1] + 1
        padded = np.pad(vectors, [(0, 0), (0, 1)])
        flat_indices = np.ravel_multi_index(sum_layout(width - 1), (width, width))
        for chunk in _chunk_slices(len(self.ids)):
            bounds = self.bounds[chunk.start : chunk.stop + 1]
            systems = np.empty((len(bounds) - 1, width, width))
            for length, run in iter_key_slices(np.diff(bounds)):
                start, end = bounds[run.start], bounds[run.stop]
                rows = padded.take(self.partners[start:end], axis=0)
                rating_codes = self.goals[start:end]
                rows[:, -1] = self.levels.take(rating_codes)
                _scale_rows(rows, self.scales.take(rating_codes))
                histories = rows.reshape(-1, length, width)
                np.matmul(
                    histories.transpose(0, 2, 1),
                    histories[..., :-1],
                    out=systems[run, :, :-1],
                )
            yield chunk, systems.reshape(len(systems), -1).take(flat_indices, axis=1)


def _scale_rows(rows: np.ndarray, scales: np.ndarray) -> None:
    """Scale rows in place. Selecting only rows whose scale is not 1 copies them, so do that only when they are few."""
    scaled_indices = np.flatnonzero(scales != 1)
    selection = scaled_indices if 8 * len(scaled_indices) < len(rows) else slice(None)
    rows[selection] *= scales[selection, None]


def _encode_by_frequency(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``. Return the distinct values by ascending frequency, their counts and the codes."""
    encoded = pa.array(values).dictionary_encode()
    counts = np.bincount(encoded.indices)
    order = np.argsort(counts, kind="stable")
    codes = np.argsort(order).astype(np.min_scalar_type(len(order)))
    return encoded.dictionary.to_numpy()[order], counts[order], codes[encoded.indices]


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _encode_ratings(ratings: pa.Table) -> dict[str, bytes]:
    """Serialize a pack as ``movies`` (its movie IDs) and ``entries`` (grouped by user, downcast and compressed)."""
    user_ids, movie_ids, n, *coefficients = columns(
        ratings, *PAIR_KEYS, "n", "weight", "target"
    )
    (user_ids, lengths, user_codes), (movie_ids, _, movie_codes) = _encode_by_frequency(
        user_ids
    ), _encode_by_frequency(movie_ids)
    dictionary, _, rating_codes = _encode_by_frequency(
        np.column_stack(coefficients).view(np.int64).ravel()
    )
    counts = map(
        _downcast, (lengths, np.bincount(user_codes, n), np.bincount(movie_codes, n))
    )
    order = np.argsort(user_codes, kind="stable")
    entries = (
        user_ids,
        *counts,
        movie_codes[order],
        rating_codes[order],
        dictionary.view(np.float32).reshape(-1, 2).T,
    )
    return {
        "movies": movie_ids.tobytes(),
        "entries": pa.compress(pickle.dumps(entries), _PACK_CODEC, asbytes=True),
    }


def _decode_sides(
    movie_ids: np.ndarray, entries: pa.BinaryScalar
) -> tuple[_SideRatings, _SideRatings]:
    """Decode a pack into its ratings grouped by user and grouped by movie."""
    with pa.input_stream(entries.as_buffer(), compression=_PACK_CODEC) as stream:
        (
            user_ids,
            lengths,
            user_counts,
            movie_counts,
            movie_codes,
            rating_codes,
            (weights, targets),
        ) = pickle.loads(stream.read())

    def build_side(
        ids: np.ndarray,
        n: np.ndarray,
        lengths: np.ndarray,
        other_codes: np.ndarray,
        rating_codes: np.ndarray,
    ) -> _SideRatings:
        bounds = np.append(0, lengths.cumsum(dtype=np.int64))
        return _SideRatings(
            ids,
            n.astype(np.int64),
            bounds,
            other_codes,
            targets / weights,
            rating_codes,
            np.sqrt(weights),
        )

    order = np.argsort(movie_codes, kind="stable")
    user_codes = np.repeat(_downcast(np.arange(len(user_ids))), lengths)
    by_movie = build_side(
        movie_ids,
        movie_counts,
        np.bincount(movie_codes),
        user_codes.take(order),
        rating_codes.take(order),
    )
    return (
        build_side(user_ids, user_counts, lengths, movie_codes, rating_codes),
        by_movie,
    )


def _pack_ratings(ratings: pa.Table) -> pa.Table:
    """Encode a pack as one row per trial that has training ratings in it."""
    train_mask = (
        pc.list_flatten(ratings["trains"]).to_numpy().reshape(ratings.num_rows, -1)
    )
    trials = np.flatnonzero(train_mask.any(axis=0)).astype(np.int32)
    rows = ratings.drop_columns("trains")
    packs = pa.Table.from_pylist(
        [_encode_ratings(rows.filter(train_mask[:, trial])) for trial in trials]
    )
    return packs.add_column(0, "trial", [trials]).add_column(
        1, "pack", pa.repeat(ratings["pack"][0], len(trials))
    )


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _MEMBERS_AT_ONCE)
        for start in range(0, n_rows, _MEMBERS_AT_ONCE)
    ]


def _serialize_message(sender: int, tile: int, content: tuple) -> pa.RecordBatch:
    """Serialize a message as a single-row batch. Arrow wraps the payload zero-copy, so it is held in memory once."""
    data = pickle.dumps(content, protocol=5)
    payload = pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.py_buffer(np.int32([0, len(data)])), pa.py_buffer(data)],
    )
    return pa.record_batch(
        {"tile": np.int32([tile]), "sender": np.int32([sender]), "payload": payload}
    )


def _deserialize_messages(
    messages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple]]:
    for sender, payload in zip(
        messages["sender"].to_pylist(), messages["payload"], strict=True
    ):
        yield sender, pickle.loads(payload.as_buffer())


def _init_vectors(ids: np.ndarray, settings: AlsSettings) -> np.ndarray:
    id_hashes = mix64(mix64(ids.view(np.uint64)) + np.uint64(settings.seed % 2**64))
    return (
        mix64(id_hashes[:, None] + np.arange(settings.rank, dtype=np.uint64)) / 2.0**64
    )


class _MovieTotals:
    """Accumulator for a user block's per-movie sums, ordered by movie block so memory is freed as they are sent.

    Sums are computed and accumulated in float64 but sent as float32, like the stored vectors. Only movies that occur
    in multiple packs (``is_recurring``) need accumulation, so the long tail of other movies is buffered as float32.
    """

    def __init__(
        self, ids: np.ndarray, is_recurring: np.ndarray, rank: int, n_movie_blocks: int
    ) -> None:
        block_ids = (mix64(ids.view(np.uint64)) % n_movie_blocks).astype(np.int64)
        order = _downcast(np.argsort(block_ids, kind="stable"))
        self._shares = np.split(
            order, np.searchsorted(block_ids[order], np.arange(1, n_movie_blocks))
        )
        self._ids = ids
        self._recurs = is_recurring
        self._rows = np.empty_like(order)
        self._n_ratings = np.zeros(len(ids), np.int64)
        self._width = len(sum_layout(rank)[0])
        self._sums = {}
        for recurring, dtype in ((False, np.float32), (True, np.float64)):
            indices = order[is_recurring[order] == recurring]
            self._rows[indices], self._sums[recurring] = np.arange(
                len(indices)
            ), np.zeros((len(indices), self._width), dtype)

    def add(self, indices: np.ndarray, n_ratings: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate rating counts and sums for the movies at ``indices``, which must be unique."""
        self._n_ratings[indices] += n_ratings
        for recurring, buffer in self._sums.items():
            mask = self._recurs[indices] == recurring
            buffer[self._rows[indices[mask]]] += sums[mask]

    def pop(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Remove the last remaining movie block and return its indices, IDs, rating counts and sums."""
        indices = self._shares.pop()
        sums = np.empty((len(indices), self._width), np.float32)
        for recurring, buffer in self._sums.items():
            mask = self._recurs[indices] == recurring
            n_remaining = len(buffer) - np.count_nonzero(mask)
            sums[mask] = buffer[n_remaining:]
            # No view of the buffer outlives a call, so resizing in place is safe.
            buffer.resize((n_remaining, self._width), refcheck=False)
        return indices, self._ids[indices], self._n_ratings[indices], sums


@dataclass(frozen=True)
class _Exchange:
    """Block-level ALS updates.

    The tile IDs of model ``m`` start at ``m * n_blocks``, where ``m = variant * n_trials + trial``.
    """

    variants: Sequence[AlsSettings]
    n_trials: int
    n_user_blocks: int
    n_movie_blocks: int

    def vector_rows(
        self, side: str, model: int, ids: np.ndarray, n: np.ndarray, vectors: np.ndarray
    ) -> pa.RecordBatch:
        """Build a batch of output rows, zero-padding each vector to the maximum rank across variants."""
        padding = max(variant.rank for variant in self.variants) - vectors.shape[1]
        constants = {
            "side": pa.repeat(side, len(ids)),
            "model": np.full(len(ids), model, np.int32),
        }
        features = to_vectors(np.pad(vectors, [(0, 0), (0, padding)]))
        return pa.record_batch(
            {**constants, "id": ids, "n_ratings": n, "features": features}
        )

    def solve_users(
        self, block: pa.Table, replies: pa.Table | None, is_last: bool = False
    ) -> pa.Table:
        """Solve a block's user vectors, or initialize them if ``replies`` is None.

        Returns messages with per-movie partial sums, or the user vectors if ``is_last`` is set.
        A pack with null ``entries`` is processed by another task and only contributes its movie IDs.
        """
        freeze_gc()
        release_unused_memory()
        tile = block["tile"][0].as_py()
        model = tile // self.n_user_blocks
        settings = self.variants[model // self.n_trials]
        block = pa.concat_tables(
            block.slice(row, 1) for row in np.argsort(block["pack"].to_numpy())
        )
        pack_movie_ids = [
            np.frombuffer(movies.as_buffer(), np.int64) for movies in block["movies"]
        ]
        ids, n_packs = np.unique(np.concatenate(pack_movie_ids), return_counts=True)
        movie_vectors = np.empty((len(ids), settings.rank))
        movie_gram = 0
        for _, (indices, reply_vectors, partial_gram) in (
            () if replies is None else _deserialize_messages(replies)
        ):
            movie_vectors[indices], movie_gram = (
                reply_vectors,
                movie_gram + partial_gram,
            )

        totals = (
            None
            if is_last
            else _MovieTotals(ids, n_packs > 1, settings.rank, self.n_movie_blocks)
        )
        gram, output_batches = 0, []
        for movie_ids, entries in zip(pack_movie_ids, block["entries"], strict=True):
            if not entries.is_valid:
                continue
            (users, movies), indices = _decode_sides(
                movie_ids, entries
            ), np.searchsorted(ids, movie_ids)
            if replies is None:
                vectors = _init_vectors(users.ids, settings)
            else:
                vectors = np.empty((len(users.ids), settings.rank))
                for chunk, chunk_sums in users.sums(movie_vectors[indices]):
                    vectors[chunk] = solve_sums(
                        chunk_sums, users.n_ratings[chunk], movie_gram, settings
                    )
            if is_last:
                output_batches.append(
                    self.vector_rows("user", model, users.ids, users.n_ratings, vectors)
                )
                continue
            for chunk, chunk_sums in movies.sums(vectors):
                totals.add(indices[chunk], movies.n_ratings[chunk], chunk_sums)
            gram = gram + vectors.T @ vectors
            # Free this pack's memory before decoding the next one.
            del users, movies, vectors
        if is_last:
            return (
                pa.Table.from_batches(output_batches)
                if output_batches
                else pa.table({})
            )

        first_tile = model * self.n_movie_blocks
        messages = [
            _serialize_message(tile, first_tile + block_id, (*totals.pop(), gram))
            for block_id in reversed(range(self.n_movie_blocks))
        ]
        return pa.Table.from_batches(reversed(messages))

    def solve_movies(
        self, tile: int, batches: Iterable[pa.RecordBatch], hands_in: bool
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate a movie block's messages incrementally, solve its vectors and send each user block those it needs.

        If ``hands_in`` is set, also emit all the block's vectors to the ``_RESULT`` tile.
        """
        model = tile // self.n_movie_blocks
        settings = self.variants[model // self.n_trials]
        ids, n_ratings = np.zeros((2, 0), np.int64)
        sums = np.zeros((0, len(sum_layout(settings.rank)[0])))
        gram = 0
        requests = {}
        for sender, (
            sender_indices,
            movie_ids,
            partial_counts,
            partial_sums,
            partial_gram,
        ) in chain.from_iterable(map(_deserialize_messages, batches)):
            if len(new_ids := np.setdiff1d(movie_ids, ids, assume_unique=True)):
                positions = np.searchsorted(ids, new_ids)
                ids = np.insert(ids, positions, new_ids)
                n_ratings = np.insert(n_ratings, positions, 0)
                sums = np.insert(sums, positions, 0, 0)
            indices = np.searchsorted(ids, movie_ids)
            n_ratings[indices] += partial_counts
            sums[indices] += partial_sums
            gram, requests[sender] = gram + partial_gram, (sender_indices, movie_ids)
        vectors = np.empty((len(ids), settings.rank))
        for chunk in _chunk_slices(len(ids)):
            vectors[chunk] = solve_sums(sums[chunk], n_ratings[chunk], gram, settings)
        gram = vectors.T @ vectors
        for sender, (sender_indices, movie_ids) in requests.items():
            yield _serialize_message(
                tile,
                sender,
                (sender_indices, vectors[np.searchsorted(ids, movie_ids)], gram),
            )
        if hands_in:
            yield _serialize_message(tile, _RESULT, (model, ids, n_ratings, vectors))


def _movie_step(exchange: _Exchange, sums: GroupedData, hands_in: bool) -> DataFrame:
    def solve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        return exchange.solve_movies(
            first_batch["tile"][0].as_py(), chain([first_batch], batches), hands_in
        )

    return sums.applyInArrow(solve_block, _MESSAGES)


def _user_step(
    exchange: _Exchange, blocks: GroupedData, replies: GroupedData, is_last: bool
) -> DataFrame:
    def solve_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return exchange.solve_users(block, block_replies, is_last)

    return blocks.cogroup(replies).applyInArrow(
        solve_block, _VECTORS if is_last else _MESSAGES
    )


def _compute_user_vectors(
    exchange: _Exchange, packs: DataFrame, replies: GroupedData, n_packs: int
) -> DataFrame:
    def solve_pack_range(start: int) -> DataFrame:
        masked = packs.withColumn(
            "entries",
            when(col("pack").between(start, start + step - 1), col("entries")),
        )
        return _user_step(exchange, masked.groupBy("tile"), replies, is_last=True)

    step = _PACKS_PER_RESULT * exchange.n_user_blocks
    return union_all(map(solve_pack_range, range(0, n_packs, step)))


def _extract_movie_vectors(exchange: _Exchange, replies: DataFrame) -> DataFrame:
    def decode_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            exchange.vector_rows("movie", *result)
            for batch in batches
            for _, result in _deserialize_messages(batch)
        )

    return replies.filter(col("tile") == _RESULT).mapInArrow(decode_results, _VECTORS)


def _checkpoint_and_clean_up(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and remove its upstream shuffle files now, instead of waiting for driver garbage collection."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def factorise(
    ratings: DataFrame,
    n_ratings: int,
    n_trials: int,
    variants: Sequence[AlsSettings],
    snapshot_iterations: Sequence[int],
) -> dict[int, DataFrame]:
    """Run ALS and return ``(trial, variant, side, id, n_ratings, features)`` after each of ``snapshot_iterations``.

    One model is fitted per trial and variant, all in the same Spark stages. Variants may differ in rank and
    regularization. ``ratings (user_id, movie_id, rating, trains)`` holds at most ``n_ratings`` valid rows. ``trains``
    has one flag per trial indicating whether the row is in its training set, and at least one flag must be true.
    """
    spark = ratings.sparkSession
    settings = variants[0]
    n_models = n_trials * len(variants)
    parallelism = min(
        compute_num_blocks(spark.sparkContext.defaultParallelism, n_models),
        compute_num_blocks(n_ratings, _FEWEST_BLOCK_ROWS),
    )
    pack_rows = min(settings.block_rows, _PACK_ROWS)
    n_blocks = settings.user_blocks or parallelism * compute_num_blocks(
        n_ratings / parallelism, _PACKS_PER_BLOCK * pack_rows
    )
    n_packs = n_blocks * compute_num_blocks(n_ratings / n_blocks, pack_rows)
    n_movie_blocks = settings.movie_blocks or min(n_blocks, _MOST_MOVIE_BLOCKS)
    # Tasks launch in tile order. Schedule high-rank variants first so that short tasks fill the tail of each stage.
    variant_order = sorted(range(len(variants)), key=lambda i: -variants[i].rank)
    exchange = _Exchange(
        [variants[i].bare() for i in variant_order], n_trials, n_blocks, n_movie_blocks
    )
    n_tasks = min(
        n_models * n_blocks,
        compute_num_tasks(spark, n_ratings * n_models, settings.block_rows),
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, "tile").groupBy("tile")

    coefficients = [
        coefficient.cast("float") for coefficient in weight_and_target(settings)
    ]
    partitioned = ratings.withColumns({key: col(key).cast("long") for key in PAIR_KEYS})
    partitioned = partitioned.withColumn(
        "pack", hash_bucket("user_id", n_packs)
    ).repartitionById(n_packs, "pack")
    entries = rating_totals(partitioned, "pack", *PAIR_KEYS, "trains").select(
        "pack", *PAIR_KEYS, "trains", "n", *coefficients
    )
    packed = _checkpoint_and_clean_up(
        entries.groupBy("pack").applyInArrow(_pack_ratings, _PACKS)
    )
    block = col("pack") % n_blocks
    tiles = array(
        *(
            (variant * n_trials + col("trial")) * n_blocks + block
            for variant in range(len(variants))
        )
    )
    tiled_packs = packed.select(
        explode(tiles).alias("tile"), "pack", "movies", "entries"
    ).repartitionById(n_tasks, "tile")

    trial = (col("model") % n_trials).alias("trial")
    variant = lit(variant_order)[floor(col("model") / n_trials).cast("int")].alias(
        "variant"
    )
    snapshots = {}
    level = getattr(StorageLevel, settings.storage_level)
    with cached(
        tiled_packs,
        StorageLevel(level.useDisk, level.useMemory, False, True, level.replication),
    ):
        blocks = tiled_packs.groupBy("tile")
        sums = blocks.applyInArrow(
            lambda block: exchange.solve_users(block, None), _MESSAGES
        )
        for iteration in range(1, max(snapshot_iterations) + 1):
            replies = _movie_step(
                exchange, group_by_tile(sums), hands_in=iteration in snapshot_iterations
            )
            if (
                iteration in snapshot_iterations
                or iteration % settings.checkpoint_interval == 0
            ):
                replies = _checkpoint_and_clean_up(replies)
            grouped_replies = group_by_tile(replies.filter(col("tile") != _RESULT))
            sums = _user_step(exchange, blocks, grouped_replies, is_last=False)
            if iteration in snapshot_iterations:
                vectors = _compute_user_vectors(
                    exchange, tiled_packs, grouped_replies, n_packs
                ).union(_extract_movie_vectors(exchange, replies))
                snapshots[iteration] = checkpoint_as_parquet(
                    vectors.select(trial, variant, "*").drop("model")
                )
    return snapshots
