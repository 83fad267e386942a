"""Conversions between probabilities and log-odds."""

from __future__ import annotations

import math

import numpy as np


def log_odds(probability: float) -> float:
    """Return the log-odds of a probability strictly between 0 and 1."""
    return math.log(probability / (1 - probability))


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities. Numerically stable for inputs of any magnitude."""
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return row-wise log-probabilities for ``logits`` with one column per class."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
