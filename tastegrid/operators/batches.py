"""NumPy helpers for the steps that work on Arrow batches inside a task."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 generator.
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def freeze_gc() -> None:
    """Make the garbage collection after each task skip what this worker has loaded, which saves some 30 ms a task."""
    if not gc.get_freeze_count():
        gc.freeze()


def release_unused_memory() -> None:
    """Give back what Arrow and NumPy kept from earlier work. Neither can reuse the other's, so the two would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays, as a matrix of doubles with one row each."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays of floats."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float32())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, mapped one to one so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The named columns as NumPy arrays."""
    return [table[name].to_numpy() for name in names]


def lookup_indices(values: pa.ChunkedArray, ids: np.ndarray | pa.Array) -> np.ndarray:
    """The place of each value in ``ids``, or -1 where it is not among them."""
    return (
        pc.index_in(values, value_set=pa.array(ids))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def matching_ranges(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each wanted key's run in ``sorted_keys``."""
    starts = np.searchsorted(sorted_keys, wanted)
    return starts, np.searchsorted(sorted_keys, wanted, side="right") - starts


def key_range_slice(sorted_keys: np.ndarray, low: int, high: int) -> slice:
    """The slice of the keys from ``low`` up to but not including ``high``."""
    return slice(*np.searchsorted(sorted_keys, [low, high]))


def iter_key_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct key with the slice that it occupies."""
    starts = np.flatnonzero(
        np.append(len(sorted_keys) > 0, sorted_keys[1:] != sorted_keys[:-1])
    ).tolist()
    return zip(
        sorted_keys[starts].tolist(),
        map(slice, starts, [*starts[1:], len(sorted_keys)]),
        strict=True,
    )


def top_n_per_row(
    scores: np.ndarray, n: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of each row's ``n`` highest scores above zero. Ties go to the earlier column."""
    rounded = scores.round(decimals)
    lowest = (
        np.partition(rounded, -n, axis=1)[:, -n, None] if scores.shape[1] > n else 0
    )
    rows, places = np.nonzero((rounded >= lowest) & (scores > 0))
    best, _ = first_n_per_group(rows, [-rounded[rows, places]], n)
    return rows[best], places[best]


def first_n_per_group(
    groups: np.ndarray, order: list[np.ndarray], n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of each group's first ``n`` entries by the ascending keys ``order``, and their positions from 1."""
    ranked = np.lexsort([*order[::-1], groups])
    in_order = groups[ranked]
    positions = np.arange(1, len(ranked) + 1) - np.searchsorted(in_order, in_order)
    return ranked[positions <= n], positions[positions <= n]
