"""Document quality classifier: histogram gradient-boosted trees on :mod:`tastegrid.llm.text_statistics` features.

Splits and leaf values use the second-order method of Chen and Guestrin, "XGBoost", 2016, with logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tastegrid.llm.examples import sample_labelled_texts
from tastegrid.llm.logistic import log_odds, sigmoid
from tastegrid.llm.text_statistics import document_statistics
from tastegrid.llm.texts import map_texts
from tastegrid.operators.batches import to_matrix
from tastegrid.workspace import checkpoint_as_parquet

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
N_BINS = 256


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values())).astype(np.float32)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as arrays with one row per tree. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A row goes right if its value for feature ``features[tree, node]`` exceeds ``thresholds[tree, node]``. A node that
    does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorized over rows and trees, level by level."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(inputs), len(trees)), np.int32)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                inputs, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Empty text gets no special handling."""
        return map_texts(
            lambda texts: self.predict(_extract_features(texts)), "DOUBLE", text
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``N_BINS`` upper bin edges: the midpoints between adjacent quantiles, padded with infinity."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, N_BINS), method="nearest")
    )
    return np.append(
        (quantiles[:-1] + quantiles[1:]) / 2,
        np.full(N_BINS + 1 - len(quantiles), np.inf),
    )


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer. ``l2`` regularizes leaves; ``min_curvature`` is the minimum Hessian sum per child."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_curvature: float = 0.5

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        grad: np.ndarray,
        hess: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        flat_bins = [nodes * N_BINS + column for column in bins]

        def sum_by_child(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(ids, weights, n_nodes * N_BINS).reshape(n_nodes, N_BINS)
                for ids in flat_bins
            ]
            left = np.stack(histograms, axis=1).cumsum(axis=2)
            return np.stack([left, left[..., -1:] - left])

        grad_sums = sum_by_child(grad)
        hess_sums = sum_by_child(hess)
        scores = (grad_sums**2 / (hess_sums + self.l2)).sum(axis=0)
        gains = np.where(
            hess_sums.min(axis=0) >= self.min_curvature, scores - scores[..., -1:], 0
        ).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
        return features, np.where(gains.max(axis=1) > 0, split_bins, N_BINS - 1)

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit each tree to the residuals of the previous trees, level by level, using gradient histograms."""
        edges = np.array([_bin_edges(column) for column in inputs.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, inputs.T, strict=True)],
            np.uint8,
        )
        bias = log_odds((labels.sum() + 1) / (len(labels) + 2))
        logits = np.full(len(labels), bias)
        rows = np.arange(len(labels))
        trees = []
        for _ in range(self.n_trees):
            probabilities = sigmoid(logits)
            grad, hess = probabilities - labels, probabilities * (1 - probabilities)
            nodes, levels = np.zeros(len(labels), np.int64), []
            for level in range(self.depth):
                features, split_bins = self._best_splits(
                    bins, nodes, 2**level, grad, hess
                )
                nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
                levels.append((features, edges[features, split_bins]))
            grad_sums, hess_sums = (
                np.bincount(nodes, weights, 2**self.depth) for weights in (grad, hess)
            )
            leaves = -self.learning_rate * grad_sums / (hess_sums + self.l2)
            logits += leaves[nodes]
            trees.append((*map(np.concatenate, zip(*levels, strict=True)), leaves))
        return Forest(*map(np.array, zip(*trees, strict=True)), bias)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    booster: Booster | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> Forest:
    """Train on at most ``max_examples`` labelled documents. Executors reduce each to about 100 bytes of features.

    Features come only from the text. If there are no usable labels, every text scores 0.5, so none is rejected.
    """
    inputs = map_texts(
        lambda texts: list(_extract_features(texts)), "ARRAY<FLOAT>", "text"
    )
    examples = sample_labelled_texts(docs, labels, label, max_examples)
    features = checkpoint_as_parquet(
        examples.select(inputs.alias("inputs"), "label", xxhash64("text").alias("draw"))
    )
    sample = features.orderBy("draw").limit(max_examples).toArrow()
    if not sample.num_rows:
        return Forest(
            np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)), bias=0.0
        )
    return (booster or Booster()).fit(
        to_matrix(sample["inputs"]), sample["label"].to_numpy()
    )
