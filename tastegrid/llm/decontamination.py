"""Benchmark decontamination: detect n-gram overlap in training texts and remove the matching spans or documents.

The benchmark's n-gram hashes are broadcast and the corpus is scanned map-side, so no text is shuffled. Every hash
match is then verified word by word, so results are exact.

A-Z are lower-cased, and words are runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tastegrid.functions.hashing import hash_bucket
from tastegrid.llm.texts import (
    to_list_array,
    to_struct_array,
    map_texts,
    text_or_empty,
    flatten_results,
)
from tastegrid.llm.words import HashSet, Words, count_pairs, extend
from tastegrid.operators.batches import concatenated_ranges
from tastegrid.operators.sizing import compute_num_blocks
from tastegrid.workspace import checkpoint_as_parquet

_SPANS = "ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>"
_HITS = f"n_words BIGINT, n_hit BIGINT, spans {_SPANS}, item_ids ARRAY<STRING>, clean_text BINARY"


def _hash_windows(
    words: Words, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the rolling hashes at every start position. Windows may cross text boundaries."""
    word_hashes = words.hashes()
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, lengths.max(initial=0) + 1):
        hashes = extend(hashes[:-1], word_hashes[length - 1 :])
        if length in lengths:
            yield length, hashes


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compare pairs of windows word by word and return a mask of the equal pairs."""
    is_equal = np.ones(len(lengths), bool)
    for position in range(lengths.max(initial=0)):
        offset = np.minimum(position, lengths - 1)
        is_equal &= pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        ).to_numpy(zero_copy_only=False)
    return is_equal


class _WindowIndex(NamedTuple):
    """Index of the distinct windows (word n-grams) in a set of benchmark items, sorted by hash.

    Window ``w`` is ``spellings[starts[w]:starts[w] + lengths[w]]``. Its posting list,
    ``items[item_bounds[w]:item_bounds[w + 1]]``, holds the indices into ``item_ids`` of the items that contain it.
    """

    hashes: np.ndarray
    occupied: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: np.ndarray
    spellings: pa.Array
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> _WindowIndex:
        words = Words(benchmark["text"], lower=True)
        tokens = words.spellings()
        lengths = np.minimum(words.counts, window_words)[words.owners]
        starts = np.flatnonzero(
            np.arange(len(lengths)) + lengths <= words.firsts[words.owners + 1]
        )
        lengths = lengths[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for length, window_hashes in _hash_windows(words, np.unique(lengths)):
            hashes[lengths == length] = window_hashes[starts[lengths == length]]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order].astype(np.int32)
        lengths = lengths[order].astype(np.int32)
        dup_idx = 1 + np.flatnonzero((np.diff(hashes) == 0) & (np.diff(lengths) == 0))
        dup_idx = dup_idx[
            _windows_equal(
                tokens, starts[dup_idx], tokens, starts[dup_idx - 1], lengths[dup_idx]
            )
        ]
        distinct_idx = np.delete(np.arange(len(hashes)), dup_idx)
        return cls(
            *HashSet.of(hashes[distinct_idx]),
            starts=starts[distinct_idx],
            lengths=lengths[distinct_idx],
            distinct_lengths=np.unique(lengths),
            spellings=tokens,
            item_bounds=np.append(distinct_idx, len(hashes)).astype(np.int32),
            items=words.owners[starts].astype(np.int32),
            item_ids=benchmark["item_id"].combine_chunks(),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and the window index of every verified match."""
        hash_set = HashSet(self.hashes, self.occupied)
        candidates = [np.zeros((2, 0), np.int64)]
        for length, hashes in _hash_windows(words, self.distinct_lengths):
            starts, windows = hash_set.find(hashes)
            is_valid = (self.lengths[windows] == length) & (
                words.owners[starts] == words.owners[starts + length - 1]
            )
            candidates.append(np.stack([starts, windows])[:, is_valid])
        starts, windows = np.concatenate(candidates, axis=1)
        is_match = _windows_equal(
            words.spellings(),
            starts,
            self.spellings,
            self.starts[windows],
            self.lengths[windows],
        )
        return starts[is_match], windows[is_match]

    def items_of(
        self, text_idx: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items that contain any of its matched windows."""
        text_idx, windows, _ = count_pairs(text_idx, windows)
        item_counts = self.item_bounds[windows + 1] - self.item_bounds[windows]
        item_idx = self.items[
            concatenated_ranges(self.item_bounds[windows], item_counts)
        ]
        text_idx, item_idx, _ = count_pairs(np.repeat(text_idx, item_counts), item_idx)
        return to_list_array(text_idx, self.item_ids.take(item_idx), n_texts)


def _remove_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes | None]:
    """Return each text with the word spans ``[start, end)`` removed, or None if the text has no spans."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concatenated_ranges(
            words.starts[starts], words.ends[ends - 1] - words.starts[starts]
        )
    ] = False
    cleaned = [None] * len(texts)
    for text_idx in np.unique(words.owners[starts]):
        text_bytes = np.frombuffer(texts[text_idx].as_py(), np.uint8)
        cleaned[text_idx] = text_bytes[
            keep_mask[words.text_starts[text_idx] :][: len(text_bytes)]
        ].tobytes()
    return cleaned


def _find_overlaps(
    index: _WindowIndex, texts: pa.Array, prev_spans: pa.Array
) -> dict[str, object]:
    """Match texts against one index and merge the matched spans with those from previous benchmark partitions."""
    words = Words(texts, lower=True)
    starts, windows = index.occurrences(words)
    prev_starts, prev_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    prev_starts = prev_starts + np.repeat(words.firsts[:-1], prev_spans.value_lengths())

    all_starts = np.append(starts, prev_starts)
    n_words = len(words.owners)
    all_ends = all_starts + np.append(index.lengths[windows], prev_lengths)
    coverage = np.cumsum(
        np.bincount(all_starts, minlength=n_words + 1)
        - np.bincount(all_ends, minlength=n_words + 1)
    )
    hit_idx = np.flatnonzero(coverage)
    # Adding the text index creates a gap at each text boundary, so spans never merge across texts.
    run_offsets = np.flatnonzero(
        np.diff(hit_idx + words.owners[hit_idx], prepend=-2) != 1
    )
    span_starts = hit_idx[run_offsets]
    lengths = np.diff(run_offsets, append=len(hit_idx))
    text_idx = words.owners[span_starts]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(words.owners[hit_idx], minlength=len(texts)),
        "spans": to_list_array(
            text_idx,
            to_struct_array(
                first_word=span_starts - words.firsts[text_idx], n_words=lengths
            ),
            len(texts),
        ),
        "item_ids": index.items_of(words.owners[starts], windows, len(texts)),
        "clean_text": _remove_spans(texts, words, span_starts, span_starts + lengths),
    }


@dataclass(frozen=True)
class Decontaminator:
    """Checks texts for n-gram overlap with a ``benchmark (item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. Every word of a text
    covered by a matching window counts as a hit. A text is contaminated if it has at least one hit and hits make up
    at least ``hit_percent`` percent of its words. Items without words match nothing. Items with a null id produce
    hits but are omitted from ``item_ids``.

    Up to roughly ``part_bytes`` of benchmark text is indexed and broadcast at a time, using ten times that in memory.
    A larger benchmark is partitioned and gives the same result, with one pass over the corpus per partition.
    """

    benchmark: DataFrame
    window_words: int = 13
    hit_percent: float = 5
    part_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError(
                f"a window needs at least one word, got {self.window_words}"
            )

    def _indexes(self) -> Iterator[Broadcast]:
        columns = [
            col("item_id").cast("string"),
            text_or_empty().cast("binary").alias("text"),
        ]
        items = self.benchmark.select(columns).distinct()
        n_bytes = items.agg(
            F.sum(F.length("text") + zeroifnull(octet_length("item_id")))
        ).first()[0]
        n_parts = compute_num_blocks(n_bytes or 0, self.part_bytes)
        for part_id in range(n_parts):
            part_items = items.filter(
                hash_bucket(struct("item_id", "text"), n_parts) == part_id
            ).toArrow()
            yield items.sparkSession.sparkContext.broadcast(
                tuple(_WindowIndex.of(part_items, self.window_words))
            )

    def _findings(self, index: Broadcast) -> Column:
        """Merge this index's matches for ``document`` into the accumulated ``results`` struct."""
        text = col("document.text")
        hits = map_texts(
            lambda *batch: _find_overlaps(_WindowIndex(*index.value), *batch),
            _HITS,
            text,
            col("results.spans"),
        )
        return struct(
            hits.n_words.alias("n_words"),
            hits.n_hit.alias("n_hit"),
            (
                (hits.n_hit > 0) & (100 * hits.n_hit >= self.hit_percent * hits.n_words)
            ).alias("contaminated"),
            sort_array(
                array_compact(array_union("results.item_ids", hits.item_ids))
            ).alias("item_ids"),
            hits.spans.alias("spans"),
            coalesce(hits.clean_text.cast("string"), text).alias("clean_text"),
        )

    def _scanned(self, docs: DataFrame) -> DataFrame:
        empty_results = struct(
            array().cast(_SPANS).alias("spans"),
            array().cast("array<string>").alias("item_ids"),
        )
        scanned = docs.select(
            struct("*").alias("document"), empty_results.alias("results")
        )
        for part_id, index in enumerate(self._indexes()):
            if part_id:
                scanned = checkpoint_as_parquet(
                    scanned.withColumn(
                        "results", col("results").dropFields("clean_text")
                    )
                )
            scanned = scanned.withColumn("results", self._findings(index))
        return scanned

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``contaminated``, ``item_ids``, ``spans`` and ``clean_text`` to every row.

        ``item_ids`` are the distinct ids of the matched items, sorted as strings. ``spans`` are the runs of matched
        words as ``(first_word, n_words)``, zero-indexed, and ``clean_text`` is the text with those spans removed.
        """
        return flatten_results(self._scanned(docs))

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated rows and return the rest unchanged."""
        return (
            self._scanned(docs)
            .filter(~col("results.contaminated"))
            .select("document.*")
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Return all rows with the matched spans removed from ``text``. A null text stays null."""
        cleaned = col("document").withField("text", col("results.clean_text"))
        return (
            self._scanned(docs).select(cleaned.alias("document")).select("document.*")
        )
