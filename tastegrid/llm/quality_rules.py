"""Rule-based quality checks using repetition counts and the zstandard compression ratios of a text and its chunks.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetition, and a much higher
one indicates noise such as encoded binary data. Per-chunk ratios catch documents that mix both or are only partly bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from tastegrid.llm.texts import map_texts, flatten_results

SYMBOLS = b"#*$%&|<>"


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-uncompressed size ratios, for texts from ``from_bytes`` to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Tuned for compression level 3, with headroom for multi-byte scripts. Below 128 bytes, the ratio is not meaningful.
COMPRESSION_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.35, float("inf")),
    CompressionBand(256, 0.33, 0.95),
    CompressionBand(512, 0.30, 0.82),
    CompressionBand(1_024, 0.27, 0.75),
    CompressionBand(4_096, 0.22, 0.68),
    CompressionBand(16_384, 0.18, 0.62),
    CompressionBand(65_536, 0.15, 0.60),
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(f"{name} BIGINT" for name in (*_COUNT_COLUMNS, "n_bytes", "packed"))
    + ", packed_chunks ARRAY<INT>"
)


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by n-grams that occur more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = prev_end = 0
    for end, ngram in enumerate(ngrams, start=ngram_size):
        if counts[ngram] > 1:
            n_covered += min(ngram_size, end - prev_end)
            prev_end = end
    return n_covered


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    n-grams of length ``window_words``. The text's compression ratio must also be within the band for its length. At
    most ``max_chunk_share`` of its bytes may be in chunks below their band; the same limit applies to chunks above.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = COMPRESSION_BANDS
    chunk_bytes: int = 1_024
    max_chunk_share: float = 0.3
    level: int = 3

    def _measure(self, texts: pa.Array) -> list[tuple]:
        params = zstandard.ZstdCompressionParameters(
            compression_level=self.level,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compress = zstandard.ZstdCompressor(compression_params=params).compress

        def compute_metrics(text: bytes) -> tuple:
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip()]
            chunks = (
                text[start : start + self.chunk_bytes]
                for start in range(0, len(text), self.chunk_bytes)
            )
            return (
                len(words),
                len(b"".join(words).decode(errors="replace")),
                len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                _count_repeated_words(words, self.window_words),
                len(text),
                len(compress(text)),
                [len(compress(chunk)) for chunk in chunks],
            )

        return [compute_metrics(text) for text in texts.to_pylist()]

    def _side(self, compressed_size: Column, n_bytes: Column) -> Column:
        """Return -1 if the compression ratio is below the band for this length, 1 if above, and 0 otherwise."""
        ratio = try_divide(compressed_size, n_bytes)
        side = lit(0)
        for band in sorted(self.bands):
            band_side = (
                when(ratio < band.lowest, -1).when(ratio > band.highest, 1).otherwise(0)
            )
            side = when(n_bytes >= band.from_bytes, band_side).otherwise(side)
        return side

    def measures(self, text: Column | str) -> Column:
        """Return a struct of the counts and compressed sizes of a text."""
        return map_texts(self._measure, _METRICS_SCHEMA, text)

    def verdict(self, metrics: Column) -> Column:
        """Evaluate the rules on :meth:`measures` output and return a struct of the columns :func:`apply_rules` adds."""

        def chunk_share(side: int) -> Column:
            def count_outlier_bytes(compressed_size: Column, index: Column) -> Column:
                n_bytes = least(
                    lit(self.chunk_bytes),
                    metrics.n_bytes - index.cast("long") * self.chunk_bytes,
                )
                return when(
                    self._side(compressed_size, n_bytes) == side, n_bytes
                ).otherwise(0)

            sizes = transform(metrics.packed_chunks, count_outlier_bytes)
            outlier_bytes = aggregate(
                sizes, lit(0).cast("long"), lambda total, size: total + size
            )
            return outlier_bytes / greatest(metrics.n_bytes, lit(1))

        too_short = metrics.n_words < self.min_words
        too_many_repeats = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        side = self._side(metrics.packed, metrics.n_bytes)
        share_below = chunk_share(-1)
        share_above = chunk_share(1)
        reason = (
            when(too_short, "too_short")
            .when(too_many_repeats, "repeated_words")
            .when(side < 0, "repetitive")
            .when(side > 0, "incompressible")
            .when(share_below > self.max_chunk_share, "repetitive_chunks")
            .when(share_above > self.max_chunk_share, "incompressible_chunks")
        )
        return struct(
            *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
            (too_short | too_many_repeats).alias("base_failed"),
            reason.isNull().alias("kept"),
            reason.alias("reason"),
            try_divide(metrics.packed, metrics.n_bytes).alias("compression_ratio"),
            share_below.alias("repetitive_share"),
            share_above.alias("incompressible_share"),
        )


def apply_rules(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add quality metrics and rule results to every row, in one pass and without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words``. The other columns
    are ``base_failed``, ``kept``, ``reason`` (the first failed rule, or null), ``compression_ratio``, and the byte
    fractions ``repetitive_share`` and ``incompressible_share``. A value exactly at a threshold passes. Empty text has
    zero counts and a null ratio, and is rejected as too short.
    """
    rules = rules or QualityRules()
    with_metrics = docs.select(
        struct("*").alias("document"), rules.measures("text").alias("measures")
    )
    return flatten_results(
        with_metrics.withColumn("results", rules.verdict(col("measures")))
    )
