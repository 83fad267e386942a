"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. Tasks train in
parallel on shards of bounded size, and their states are merged after every epoch. Features are first scaled by their
log-count ratio between the two classes across all shards (Wang and Manning, "Baselines and bigrams", 2012), so that
rare insults can be learned from few labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from tastegrid.functions.hashing import hash_bucket
from tastegrid.llm.examples import sample_labelled_texts
from tastegrid.llm.logistic import log_odds, sigmoid
from tastegrid.llm.texts import map_texts, slice_by_bytes
from tastegrid.llm.words import (
    HashSet,
    Words,
    count_pairs,
    normalize_text,
    hash_word_pairs,
)
from tastegrid.operators.sizing import compute_num_blocks
from tastegrid.sources.views import cached

THRESHOLD = 0.5
MAX_EXAMPLES = 100_000
MAX_WEIGHTS = 2**21
SHARD_BYTES = 48 * 2**20
# Longer texts are split into passages and get the maximum passage score.
PASSAGE_WORDS = 2_000
# Sliding windows of these sizes are also scored, so the smallest size bounds how much benign text can dilute abuse.
WINDOW_WORDS = (125, 250, 500, 1_000)

# Words are hashed both in full and by stem (a fixed-length prefix), so weights generalize to other inflections.
STEM_CHARACTERS = 5
# Bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Value multiplier for each feature type: words, stems and word pairs.
_FEATURE_TYPE_VALUES = np.array([1, 1, *(0.5 for _ in PAIR_DISTANCES)])

# A feature id is its type followed by this many hash bits, enough to keep benign words from colliding with insults.
HASH_BITS = 40
# Training uses fixed-size tables, where features that differ only in this many low bits share a bucket.
_CHECK_BITS = 20
_N_BUCKETS = len(_FEATURE_TYPE_VALUES) << (HASH_BITS - _CHECK_BITS)
# Per-shard tables are summed in ranges of this many buckets, one range per task.
_RANGE_BUCKETS = 2**18
# Length normalization: a feature's value is proportional to sqrt(count * _UNIT_WORDS / (n_words + _SMOOTHING_WORDS)).
_UNIT_WORDS, _SMOOTHING_WORDS = 160, 60
# Prior probability that a text is toxic.
_PRIOR = 0.1
# Cumulative sums of integer multiples of this step are exact, so no rounding error carries over between texts.
_QUANTIZATION_STEP = 2.0**-24


class _Batch(NamedTuple):
    """The ``labels`` and sparse feature matrix (COO format) of a batch of texts."""

    labels: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def buckets(self) -> np.ndarray:
        return self.features >> _CHECK_BITS


class _TrainingState(NamedTuple):
    """Optimizer state for each learnable bucket and for the bias.

    ``pull`` and ``norm`` are the FTRL accumulators ``z`` and ``sqrt(n)`` in McMahan et al.
    """

    pull: np.ndarray
    norm: np.ndarray
    bias: float
    bias_squares: float


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature id and last word index of every feature occurrence."""
    hashes = words.hashes()
    word_idx = np.arange(len(words.owners))
    by_type = [(hashes, word_idx), words.stems(STEM_CHARACTERS)]
    positions = word_idx - words.firsts[words.owners]
    for distance in PAIR_DISTANCES:
        by_type.append(
            (
                hash_word_pairs(hashes, words.owners, distance)[0],
                np.flatnonzero(positions >= distance),
            )
        )
    features = [
        (grams >> np.uint64(64 - HASH_BITS)) + (kind << HASH_BITS)
        for kind, (grams, _) in enumerate(by_type)
    ]
    return np.concatenate(features).view(np.int64), np.concatenate(
        [ends for _, ends in by_type]
    )


def _build_sparse_matrix(
    word_to_row: np.ndarray, features: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate occurrences into a sorted sparse matrix ``(row, feature, value)``. A row is a text or a passage."""
    rows, features, counts = count_pairs(word_to_row[ends], features)
    row_scales = _UNIT_WORDS / (np.bincount(word_to_row) + _SMOOTHING_WORDS)
    return (
        rows,
        features,
        (
            np.sqrt(counts * row_scales[rows])
            * _FEATURE_TYPE_VALUES[features >> HASH_BITS]
        ).astype(np.float32),
    )


def _iter_batches(shard: Iterable[Row]) -> Iterator[_Batch]:
    """Yield feature batches from a shard of ``(text, label, size, draw)`` rows, ordered by ``draw``."""
    rows = sorted(shard, key=lambda row: row.draw)
    for chunk in (
        rows[part] for part in slice_by_bytes(np.array([row.size for row in rows], int))
    ):
        words = Words(pa.array([row.text for row in chunk], pa.binary()))
        yield _Batch(
            np.array([row.label for row in chunk], np.float32),
            *_build_sparse_matrix(words.owners, *_extract_features(words)),
        )


@contextmanager
def _map_shards(
    shards: RDD, compute: Callable[..., object], *arguments: object
) -> Iterator[RDD]:
    """Yield an RDD with one ``compute(batches, *arguments)`` result per shard, valid only inside the ``with`` block.

    Each pass rehashes the texts, since cached features would use many times more memory than the texts do.
    """
    broadcast_args = shards.context.broadcast(arguments)
    results = shards.mapPartitions(
        lambda shard: [compute(_iter_batches(shard), *broadcast_args.value)]
    )
    try:
        yield results
    finally:
        results.unpersist(blocking=True)
        broadcast_args.destroy()


def _clean_up_shuffles(sums: RDD, shards: RDD) -> None:
    """Delete the shuffle files between ``shards`` and ``sums``. Spark walks the lineage up to an RDD marked cached."""
    was_uncached = not shards.is_cached
    if was_uncached:
        shards.cache()
    sums.cleanShuffleDependencies(blocking=True)
    if was_uncached:
        shards.unpersist(blocking=True)


@contextmanager
def _sum_by_bucket_range(shards: RDD, tables: RDD, n_buckets: int) -> Iterator[RDD]:
    """Sum per-shard ``tables`` (one column per bucket), yielding an RDD of ``(start bucket, sums)`` per bucket range.

    Tables are summed in shard order, so floating-point rounding does not depend on task completion order. The shuffle
    files are about as large as the texts, so they are deleted when the ``with`` block ends.
    """

    def split_by_range(
        shard_id: int, partition: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        starts = range(0, n_buckets, _RANGE_BUCKETS)
        return (
            (lo, (shard_id, table[:, lo : lo + _RANGE_BUCKETS]))
            for table in partition
            for lo in starts
        )

    parts = tables.mapPartitionsWithIndex(split_by_range)
    ranges = parts.groupByKey(
        compute_num_blocks(n_buckets, _RANGE_BUCKETS),
        lambda start: start // _RANGE_BUCKETS,
    )
    yield ranges.mapValues(
        lambda group: sum(part for _, part in sorted(group, key=itemgetter(0)))
    )
    _clean_up_shuffles(ranges, shards)


def _bucket_totals(batches: Iterator[_Batch]) -> np.ndarray:
    """Return each bucket's count in toxic texts, count in clean texts and sum of feature values."""
    toxic_counts, clean_counts, value_sums = totals = np.zeros(
        (3, _N_BUCKETS), np.float32
    )
    for batch in batches:
        buckets = batch.buckets
        labels = batch.labels[batch.rows]
        np.add.at(toxic_counts, buckets, labels)
        np.add.at(clean_counts, buckets, 1 - labels)
        np.add.at(value_sums, buckets, batch.values)
    return totals


def _sum_by_feature(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(features, values)`` arrays, returning the distinct features and the sum of values for each."""
    features, values = map(
        np.concatenate,
        zip((np.zeros(0, np.int64), np.zeros(0, np.float32)), *parts, strict=True),
    )
    distinct, inverse = np.unique(features, return_inverse=True)
    return distinct, np.bincount(inverse, values)


def _sum_features_in_buckets(
    batches: Iterator[_Batch], wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by feature, restricted to the buckets selected by the ``wanted`` mask."""
    with_masks = ((batch, wanted[batch.buckets]) for batch in batches)
    return _sum_by_feature(
        (batch.features[mask], batch.values[mask]) for batch, mask in with_masks
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features`` and their non-zero ``weights``: typically a few hundred, and at most ``MAX_WEIGHTS``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _known(self) -> HashSet:
        return HashSet.of(self.features)

    def _worst_windows(
        self, words: Words, feature_idx: np.ndarray, ends: np.ndarray, width: int
    ) -> np.ndarray:
        """Return each text's maximum score over sliding windows of ``width`` words, or ``-inf`` if it is shorter.

        ``feature_idx`` indexes ``features``, and ``ends`` gives the last word of each occurrence. The score is the
        logit without the bias, computed as a cumulative sum of deltas as occurrences enter and leave the window.
        """
        n_words = len(words.owners)
        keys = np.sort(feature_idx * (n_words + width) + ends)
        (feature_idx, ends), ranks = np.divmod(keys, n_words + width), np.arange(
            len(keys)
        )

        def sum_deltas(positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
            deltas = (
                self.weights[feature_idx]
                * _FEATURE_TYPE_VALUES[self.features[feature_idx] >> HASH_BITS]
            )
            deltas *= np.sqrt(counts) - np.sqrt(counts - 1)
            return np.bincount(
                positions, np.rint(deltas / _QUANTIZATION_STEP), n_words
            )[:n_words]

        entering = sum_deltas(
            ends, ranks + 1 - np.searchsorted(keys, keys - width, side="right")
        )
        leaving = sum_deltas(ends + width, np.searchsorted(keys, keys + width) - ranks)
        is_full_window = np.arange(n_words) - words.firsts[words.owners] >= width - 1
        max_scores = np.full(len(words.counts), -np.inf)
        np.maximum.at(
            max_scores,
            words.owners[is_full_window],
            np.cumsum(entering - leaving)[is_full_window],
        )
        return (
            max_scores
            * _QUANTIZATION_STEP
            * np.sqrt(_UNIT_WORDS / (width + _SMOOTHING_WORDS))
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        offsets = np.cumsum(n_passages) - n_passages
        text_idx = words.owners
        local_idx = (
            (np.arange(len(text_idx)) - words.firsts[text_idx])
            * n_passages[text_idx]
            // words.counts[text_idx]
        )
        grams, ends = _extract_features(words)
        matched, feature_idx = self._known.find(grams)
        passages, features, values = _build_sparse_matrix(
            offsets[text_idx] + local_idx, grams[matched], ends[matched]
        )
        terms = self.weights[np.searchsorted(self.features, features)] * values
        passage_scores = np.bincount(passages, terms, n_passages.sum())
        window_scores = [
            self._worst_windows(words, feature_idx, ends[matched], width)
            for width in WINDOW_WORDS
        ]
        return sigmoid(
            self.bias
            + np.max(
                [np.maximum.reduceat(passage_scores, offsets), *window_scores], axis=0
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the maximum toxicity probability over a text's passages. Texts without words get ``sigmoid(bias)``.

        Spark broadcasts the sparse weights with the task, which counts only features that have a weight.
        """
        return map_texts(self._probabilities, "DOUBLE", normalize_text(text))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1`` in magnitude. ``smoothing`` is a
    class-neutral pseudocount used when estimating feature scales.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 6
    smoothing: float = 8.0

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (
            np.sign(-z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + norm) / self.alpha + self.l2)
        )

    def _scales(
        self, toxic: np.ndarray, clean: np.ndarray, toxic_frac: float
    ) -> np.ndarray:
        """Return half of each bucket's absolute log-count ratio. ``toxic_frac`` is the toxic fraction of all counts."""
        return (
            np.abs(
                np.log(
                    (toxic / toxic_frac + self.smoothing)
                    / (clean / (1 - toxic_frac) + self.smoothing)
                )
            )
            / 2
        )

    def _learnable(self, shards: RDD) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of buckets frequent enough across all shards to possibly exceed ``l1``, and their scales."""

        def select_buckets(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            toxic_counts, clean_counts, value_sums = totals
            scales = self._scales(
                toxic_counts, clean_counts, n_toxic / (n_toxic + n_clean)
            )
            learnable = self.epochs * scales * value_sums > self.l1
            return np.packbits(learnable), scales[learnable]

        with _map_shards(shards, _bucket_totals) as tables, _sum_by_bucket_range(
            shards, tables, _N_BUCKETS
        ) as summed:
            ranges = summed.values()
            n_toxic, n_clean = (
                ranges.map(lambda totals: totals[:2].sum(axis=1, dtype=float)).sum() + 1
            ).tolist()
            bits, scales = map(
                np.concatenate, zip(*ranges.map(select_buckets).collect(), strict=True)
            )
        return np.unpackbits(bits).view(bool), scales

    def _descend(
        self,
        batches: Iterator[_Batch],
        learnable_bits: np.ndarray,
        scales: np.ndarray,
        state: _TrainingState,
    ) -> tuple[_TrainingState, int]:
        """Run one FTRL pass over a shard and return the updated state and the number of texts processed."""
        bucket_to_idx = np.full(_N_BUCKETS, -1, np.int32)
        bucket_to_idx[np.unpackbits(learnable_bits).view(bool)] = np.arange(len(scales))
        z = state.pull.copy()
        norm = state.norm.copy()
        bias = state.bias
        bias_squares = state.bias_squares
        n_texts = 0
        for batch in batches:
            n_texts += len(batch.labels)
            buckets = bucket_to_idx[batch.buckets].astype(np.intp)
            mask = buckets >= 0
            buckets = buckets[mask]
            bounds = np.searchsorted(batch.rows[mask], np.arange(len(batch.labels) + 1))
            scaled = batch.values[mask] * scales[buckets]
            for label, (start, end) in zip(batch.labels, pairwise(bounds), strict=True):
                active = buckets[start:end]
                inputs = scaled[start:end]
                old_z, old_norm = z[active], norm[active]
                weights = self._weights(old_z, old_norm)
                error = float(sigmoid(bias + weights @ inputs) - label)
                gradient = error * inputs
                norm[active] = new_norm = np.sqrt(old_norm**2 + gradient**2)
                z[active] = (
                    old_z + gradient - (new_norm - old_norm) / self.alpha * weights
                )
                bias_squares += error**2
                bias -= self.alpha * error / (self.beta + bias_squares**0.5)
        return _TrainingState(z, norm, bias, bias_squares), n_texts

    def _epoch(
        self,
        shards: RDD,
        learnable: np.ndarray,
        scales: np.ndarray,
        state: _TrainingState,
    ) -> _TrainingState:
        """Train each shard from ``state`` and sum the accumulator deltas, as averaging would dilute rare features."""

        def train_shard(
            batches: Iterator[_Batch],
            bits: np.ndarray,
            scales: np.ndarray,
            init: _TrainingState,
        ) -> tuple:
            updated, n_texts = self._descend(batches, bits, scales, init)
            deltas = np.stack([updated.pull - init.pull, updated.norm - init.norm])
            return deltas, (
                updated.bias,
                updated.bias_squares - init.bias_squares,
                n_texts,
            )

        sums = np.stack([state.pull, state.norm])
        with _map_shards(
            shards, train_shard, np.packbits(learnable), scales, state
        ) as updates:
            biases, squared_grads, sizes = zip(
                *updates.cache().values().collect(), strict=True
            )
            with _sum_by_bucket_range(shards, updates.keys(), len(scales)) as summed:
                for start, deltas in summed.toLocalIterator(prefetchPartitions=True):
                    sums[:, start : start + _RANGE_BUCKETS] += deltas
        return _TrainingState(
            *sums,
            float(np.average(biases, weights=sizes)),
            sum(squared_grads, state.bias_squares),
        )

    def train(self, shards: RDD) -> ToxicityModel:
        """Train a model on an RDD of ``(text, label, size, draw)`` rows with one partition per shard.

        A bucket's weight is assigned only to those of its features frequent enough to exceed ``l1`` on their own.
        """
        learnable, scales = self._learnable(shards)
        state = _TrainingState(
            *np.zeros((2, len(scales)), np.float32), log_odds(_PRIOR), 0.0
        )
        for _ in range(self.epochs):
            state = self._epoch(shards, learnable, scales, state)
        weights = self._weights(state.pull, state.norm) * scales
        nonzero_mask = learnable.copy()
        nonzero_mask[learnable] = weights != 0
        with _map_shards(
            shards, _sum_features_in_buckets, nonzero_mask
        ) as partial_sums:
            features, sums = _sum_by_feature(partial_sums.collect())
        bucket_idx = np.searchsorted(np.flatnonzero(learnable), features >> _CHECK_BITS)
        selected = self.epochs * scales[bucket_idx] * sums > self.l1
        return ToxicityModel(
            features[selected], weights[bucket_idx[selected]].astype(float), state.bias
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    learner: Ftrl | None = None,
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_examples`` labelled documents, about ``shard_bytes`` per task.

    Features come from the text only. With no usable labels, every text scores the prior of 0.1, so none is rejected.
    """
    texts = sample_labelled_texts(docs, labels, label, max_examples).withColumn(
        "text", normalize_text("text").cast("binary")
    )
    examples = texts.withColumns(
        {"size": length("text"), "draw": xxhash64("label", "text")}
    )
    with cached(examples, StorageLevel.DISK_ONLY):
        n_bytes = examples.agg(F.sum("size")).first()[0]
        if n_bytes is None:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), log_odds(_PRIOR))
        n_shards = compute_num_blocks(n_bytes, shard_bytes)
        # Convert to an RDD so that all passes reuse a single shuffle.
        shards = examples.repartitionById(n_shards, hash_bucket("draw", n_shards)).rdd
    model = (learner or Ftrl()).train(shards)
    if len(model.features) > MAX_WEIGHTS:
        raise ValueError(
            f"the model has more than {MAX_WEIGHTS} weights, too many to broadcast; raise l1"
        )
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only documents whose toxicity score is below ``threshold``."""
    return docs.filter(model.score() < threshold)
