"""Vectorized tokenization of text batches into flat arrays, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from tastegrid.operators.batches import concatenated_ranges, matching_ranges, mix64

# Translation tables that flag which bytes belong to a word. All non-ASCII bytes count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")

# 2^64 divided by the golden ratio, an odd multiplier with well-mixed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and replace each non-ASCII punctuation, symbol or whitespace character with a space."""
    return regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one more word."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + word_hashes)


def count_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(key, value)`` pairs in ascending order, with counts. Each pair must fit in 63 bits."""
    bits = int(values.max(initial=0)).bit_length()
    pairs, counts = np.unique(
        keys.astype(np.int64) << bits | values.astype(np.int64), return_counts=True
    )
    return pairs >> bits, pairs & (2**bits - 1), counts


def _hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash consecutive byte segments of ``data`` with the given ``lengths``, using a polynomial hash and ``mix64``."""
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(initial=0), _GOLDEN_RATIO_64))
    positions = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix64(np.add.reduceat(powers[positions] * data, starts))


class Words:
    """A tokenized batch of binary ``texts``, in order. A word is a run of bytes flagged by ``word_bytes``.

    ``data`` holds all texts, each followed by a newline, and text ``t`` begins at ``text_starts[t]``. Word ``w``
    is ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``. Text ``t`` has ``counts[t]`` words, starting at
    word index ``firsts[t]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC, lower: bool = False
    ) -> None:
        parts = texts.to_pylist()
        joined = b"\n".join([*parts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        self._inside = np.frombuffer(joined.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(parts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return _hash_runs(self.data[self._inside], self.ends - self.starts)

    def stems(self, n_characters: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the first ``n_characters`` of each word, skipping shorter words. Return the hashes and word indices."""
        ends = self.starts
        for _ in range(n_characters):
            ends = ends + _CHARACTER_BYTES[self.data.take(ends, mode="clip")]
        word_idx = np.flatnonzero(ends <= self.ends)
        lengths = ends[word_idx] - self.starts[word_idx]
        return (
            _hash_runs(
                self.data[concatenated_ranges(self.starts[word_idx], lengths)], lengths
            ),
            word_idx,
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def line_ends(self) -> np.ndarray:
        """Return the offset in ``data`` at which each line of each text ends."""
        return np.flatnonzero(self.data == ord("\n"))


def hash_word_pairs(
    hashes: np.ndarray, text_idx: np.ndarray, distance: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each pair of words ``distance`` positions apart in the same text."""
    same_text = text_idx[:-distance] == text_idx[distance:]
    return (
        extend(hashes[:-distance], hashes[distance:])[same_text],
        text_idx[distance:][same_text],
    )


class HashSet(NamedTuple):
    """Sorted ``hashes`` with a prefilter on their low bits that rejects most non-members in a single lookup."""

    hashes: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashSet:
        """Build a set from hashes sorted in ascending order. Duplicates are allowed."""
        occupied = np.zeros(max(2**16, 8 << len(hashes).bit_length()), bool)
        occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        return cls(hashes, occupied)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``queries`` and the index into ``hashes`` of every match."""
        candidates = np.flatnonzero(
            self.occupied[queries.view(np.int64) & (len(self.occupied) - 1)]
        )
        starts, lengths = matching_ranges(self.hashes, queries[candidates])
        return np.repeat(candidates, lengths), concatenated_ranges(starts, lengths)
