"""Language-independent document statistics, used as features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tastegrid.llm.words import NON_SPACE, Words, count_pairs, extend, hash_word_pairs
from tastegrid.operators.batches import mix64

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".,;:",
    "emphasis": b"!?",
    "quote": b"\"'()-",
    "symbol": string.punctuation.encode(),
    "control": bytes(range(128)),
}
# Each byte maps to the first class that contains it. The first three classes count as letters.
_BYTE_TO_CLASS = np.array(
    [
        [byte in members for members in _BYTE_CLASSES.values()].index(True)
        for byte in range(256)
    ]
)
_IS_LETTER = _BYTE_TO_CLASS < 3
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\"'"))


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each statistic as an array with one value per text. Ratios with a zero denominator are zero."""
    words = Words(texts, NON_SPACE)
    n_texts = len(texts)
    text_indices = words.owners
    hashes = words.hashes()
    lengths = words.ends - words.starts
    sizes = np.diff(words.text_starts)
    n_words = np.maximum(words.counts, 1)

    def sum_by_text(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts)

    def max_by_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts, np.int64)
        np.maximum.at(maxima, text_indices, values)
        return maxima

    def compute_repetition(
        name: str, ngrams: np.ndarray, text_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        pair_text_indices, _, counts = count_pairs(
            text_indices, ngrams >> np.uint64(24)
        )
        n_ngrams = np.maximum(sum_by_text(text_indices), 1)
        n_repeats = sum_by_text(pair_text_indices, counts - 1)
        max_repeats = max_by_text(pair_text_indices, counts - 1)
        return {
            f"repeated_{name}_share": n_repeats / n_ngrams,
            f"top_{name}_share": max_repeats / n_ngrams,
        }

    bins = (
        np.repeat(np.arange(n_texts) * len(_BYTE_CLASSES), sizes)
        + _BYTE_TO_CLASS[words.data]
    )
    class_shares = (
        np.bincount(bins, minlength=n_texts * len(_BYTE_CLASSES)).reshape(n_texts, -1)
        / sizes[:, None]
    )

    line_ids = np.searchsorted(words.line_ends(), words.starts)
    first_words = np.flatnonzero(np.diff(line_ids, prepend=-1))
    last_words = np.flatnonzero(np.diff(line_ids, append=-1))
    n_lines = np.maximum(sum_by_text(text_indices[first_words]), 1)
    positions = np.arange(len(line_ids)) - np.repeat(
        first_words, last_words - first_words + 1
    )
    line_hashes = mix64(
        np.add.reduceat(extend(hashes, positions.astype(np.uint64)), first_words)
    )
    bigrams = hash_word_pairs(hashes, text_indices)

    return {
        "n_bytes": sizes - 1,
        "n_words": words.counts,
        "words_per_line": words.counts / n_lines,
        "mean_word_bytes": sum_by_text(text_indices, lengths) / n_words,
        "longest_word_bytes": max_by_text(text_indices, lengths),
        "short_word_share": sum_by_text(text_indices, lengths <= 3) / n_words,
        "letter_start_share": sum_by_text(
            text_indices, _IS_LETTER[words.data[words.starts]]
        )
        / n_words,
        "letter_end_share": sum_by_text(
            text_indices, _IS_LETTER[words.data[words.ends - 1]]
        )
        / n_words,
        "closed_line_share": sum_by_text(
            text_indices[last_words],
            _ENDS_SENTENCE[words.data[words.ends[last_words] - 1]],
        )
        / n_lines,
        **{
            f"{name}_share": share
            for name, share in zip(_BYTE_CLASSES, class_shares.T, strict=True)
        },
        **compute_repetition("word", hashes, text_indices),
        **compute_repetition("bigram", *bigrams),
        **compute_repetition("fourgram", *hash_word_pairs(*bigrams, distance=2)),
        **compute_repetition("line", line_hashes, text_indices[first_words]),
    }
