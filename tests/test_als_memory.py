"""Tests for memory usage while an ALS user block builds messages for movie blocks. All ratings are synthetic."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from tastegrid.models.alternation import (
    _decode_sides,
    _encode_ratings,
    _Exchange,
    _deserialize_messages,
    _init_vectors,
)
from tastegrid.models.settings import AlsSettings


def test_messages_are_serialized_one_at_a_time():
    ids = np.arange(10_000)
    ones = np.ones(10_000, np.float32)
    common_cols = {
        "user_id": ids // 10,
        "n": ones.astype(int),
        "weight": ones,
        "target": ones,
    }
    packs = [
        _encode_ratings(pa.table({"movie_id": ids + pack_id * len(ids), **common_cols}))
        for pack_id in range(10)
    ]
    block = pa.Table.from_pylist(
        [{"tile": 0, "pack": pack_id, **pack} for pack_id, pack in enumerate(packs)]
    )
    tracemalloc.start()
    try:
        messages = _Exchange([AlsSettings()], 1, 1, 4).solve_users(block, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert messages["tile"].to_pylist() == [0, 1, 2, 3]
    assert peak_bytes < 3.7 * messages.nbytes


def _block_of_rare_movies(n_packs):
    """Build a block with 10,000 movies per pack, where movie ``m`` has a single rating of 1 from user ``m // 10``."""
    ones = np.ones(10_000, np.float32)
    common_cols = {"n": ones.astype(int), "weight": ones, "target": ones}
    movies = np.arange(n_packs * len(ones)).reshape(n_packs, -1)
    packs = [
        _encode_ratings(
            pa.table({"user_id": ids // 10, "movie_id": ids, **common_cols})
        )
        for ids in movies
    ]
    return pa.Table.from_pylist(
        [{"tile": 0, "pack": pack_id, **pack} for pack_id, pack in enumerate(packs)]
    )


def test_partial_sums_are_freed_as_messages_are_serialized():
    block = _block_of_rare_movies(20)
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        messages = _Exchange([AlsSettings()], 1, 1, 12).solve_users(block, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.7 * messages.nbytes
    assert pa.total_allocated_bytes() - initial_arrow_bytes < messages.nbytes / 100

    payloads = (payload[:-1] for _, payload in _deserialize_messages(messages))
    positions, ids, n_ratings, sums = map(np.concatenate, zip(*payloads, strict=True))
    np.testing.assert_array_equal(np.sort(ids), np.arange(200_000))
    np.testing.assert_array_equal(positions, ids)
    np.testing.assert_array_equal(n_ratings, 1)
    np.testing.assert_array_equal(
        sums[:, -10:], _init_vectors(ids // 10, AlsSettings()).astype(np.float32)
    )


def test_solve_users_releases_unused_arrow_memory(monkeypatch):
    block, pool = _block_of_rare_movies(1), Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    _Exchange([AlsSettings()], 1, 1, 1).solve_users(block, None)
    pool.release_unused.assert_called_once_with()


def _measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_decoded_confidence_weights_add_little_memory_overhead():
    pairs = np.arange(200_000)
    exchange = _Exchange([AlsSettings(implicit=True)], 1, 1, 1)

    def measure_with_weight(weight):
        weights = np.full(len(pairs), weight, np.float32)
        ratings = {
            "user_id": pairs // 20,
            "movie_id": pairs % 997,
            "n": np.ones_like(pairs),
        }
        pack = _encode_ratings(
            pa.table({**ratings, "weight": weights, "target": weights})
        )
        block = pa.Table.from_pylist([{"tile": 0, "pack": 0, **pack}])
        messages, peak_bytes = _measure_peak_memory(
            lambda: exchange.solve_users(block, None)
        )
        ((_, (*_, sums, _)),) = _deserialize_messages(messages)
        return sums, peak_bytes

    (unweighted_sums, unweighted_bytes), (weighted_sums, weighted_bytes) = (
        measure_with_weight(1),
        measure_with_weight(4),
    )
    np.testing.assert_array_equal(weighted_sums, 4 * unweighted_sums)
    assert weighted_bytes < 1.2 * unweighted_bytes


def test_peak_memory_for_rare_movies_stays_close_to_message_size():
    block = _block_of_rare_movies(30)
    messages, peak_bytes = _measure_peak_memory(
        lambda: _Exchange([AlsSettings()], 1, 1, 12).solve_users(block, None)
    )
    assert peak_bytes < 1.8 * messages.nbytes


def test_movie_sums_accumulate_across_packs_in_double_precision():
    users = np.arange(1, 49)
    ones = np.ones(2, np.float32)
    common_cols = {"n": [1, 1], "weight": ones, "target": ones}
    packs = [
        _encode_ratings(
            pa.table({"user_id": [user, user], "movie_id": [0, user], **common_cols})
        )
        for user in users
    ]
    block = pa.Table.from_pylist(
        [{"tile": 0, "pack": pack_id, **pack} for pack_id, pack in enumerate(packs)]
    )
    payloads = (
        payload[:-1]
        for _, payload in _deserialize_messages(
            _Exchange([AlsSettings()], 1, 1, 3).solve_users(block, None)
        )
    )
    _, ids, _, sums = map(np.concatenate, zip(*payloads, strict=True))
    vectors = _init_vectors(users, AlsSettings())
    np.testing.assert_array_equal(
        sums[np.argsort(ids), -10:], np.float32([vectors.sum(axis=0), *vectors])
    )


def test_pack_encoding_is_lossless_and_under_three_bytes_per_rating():
    rng = np.random.default_rng(0)
    users, movies = np.divmod(
        np.unique(rng.integers(0, 20_000 * 2_000, 200_000)), 2_000
    )
    users, ratings, ones = (
        users + 2**40,
        rng.integers(1, 11, len(users)) / 2,
        np.ones(len(users), np.float32),
    )
    common_cols = {"n": ones.astype(int), "weight": ones, "target": np.float32(ratings)}
    pack = _encode_ratings(
        pa.table({"user_id": users, "movie_id": movies, **common_cols})
    )
    assert sum(map(len, pack.values())) < 3 * len(users)

    by_user, by_movie = _decode_sides(
        np.frombuffer(pack["movies"], np.int64), pa.scalar(pack["entries"])
    )
    decoded = (
        by_user.ids.repeat(by_user.n_ratings),
        by_movie.ids[by_user.partners],
        by_user.levels[by_user.goals],
    )
    order = np.lexsort(decoded[::-1])
    for column, expected in zip(decoded, (users, movies, ratings), strict=True):
        np.testing.assert_array_equal(column[order], expected)


def test_solve_users_releases_unused_heap_memory(monkeypatch):
    block = _block_of_rare_movies(1)
    system_pool = Mock()
    monkeypatch.setattr(pa, "system_memory_pool", lambda: system_pool)
    _Exchange([AlsSettings()], 1, 1, 1).solve_users(block, None)
    system_pool.release_unused.assert_called_once_with()
