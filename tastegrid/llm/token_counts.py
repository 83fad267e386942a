"""Count tokens per document and attribute them to its sections or fields.

Tokenizing sections separately gives different totals from what a model sees, because tokens merge across section
boundaries. Instead, each document is encoded once and its tokens are joined to its sections by character span.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    zip_with,
)

from tastegrid.llm.texts import (
    to_list_array,
    to_struct_array,
    map_texts,
    text_or_empty,
    flatten_results,
)
from tastegrid.operators.batches import concatenated_ranges, first_n_per_group

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY = 2_000_000
# Pre-tokenization pattern for 50,000-token byte-level BPE vocabularies. Whitespace is first consumed in blocks, which
# leaves the matches unchanged but avoids a regex stack overflow on runs of millions of spaces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512}(?=\s\s))*+\s+(?!\S)|\s+"
ATTRIBUTION_RULES = ("majority", "first", "last")

_COUNTS_SCHEMA = "n_tokens BIGINT, n_crossing BIGINT, sections ARRAY<STRUCT<start: BIGINT, end: BIGINT, n_tokens: BIGINT>>"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer whose ``ranks`` are broadcast, so executors do not need the vocabulary file."""

    ranks: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a local ``.tiktoken`` rank file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        if len(lines) > MAX_VOCABULARY:
            raise ValueError(
                f"a vocabulary may have {MAX_VOCABULARY} tokens, got {len(lines)}"
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(spark.sparkContext.broadcast(ranks), pattern)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ranks = self.ranks.value
        return np.bincount(list(ranks.values()), list(map(len, ranks))).astype(np.int64)

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end as character offsets into the concatenated texts.

        A token containing part of a multi-byte character spans that character. Special tokens are treated as text.
        """
        tokens = [
            self._encoding.encode_to_numpy(text.decode(), disallowed_special=())
            for text in texts
        ]
        sizes = self._token_bytes[np.concatenate(tokens)]
        ends = np.cumsum(sizes)
        cumulative_chars = np.cumsum(
            np.frombuffer(b"".join(texts), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]


def paragraph_sections(text: Column | str = "text") -> Column:
    """Split a text into one section per line, keeping trailing newlines. An empty text yields one empty section."""
    parts = split(text_or_empty(text), r"(?<=\n)(?=[^\n])")
    return transform(
        parts, lambda part: struct(lit("paragraph").alias("name"), part.alias("text"))
    )


def column_sections(*names: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last. Nulls are treated as empty."""

    def build_section(name: str, suffix: str) -> Column:
        return struct(
            lit(name).alias("name"), concat_ws("", name, lit(suffix)).alias("text")
        )

    return array(
        *(build_section(name, separator) for name in names[:-1]),
        build_section(names[-1], ""),
    )


def _attribute_tokens(
    tokenizer: Tokenizer, rule: str, texts: pa.Array, section_lengths: pa.Array
) -> dict[str, object]:
    lengths = section_lengths.flatten().to_numpy().astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), section_lengths.value_lengths())
    section_ends = np.cumsum(lengths)
    section_starts = section_ends - lengths

    # Interval join: both sides are sorted, so each token overlaps a contiguous range of sections.
    starts, ends = tokenizer.spans(texts.to_pylist())
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, ends)
    crossing = np.flatnonzero(first != last)
    assigned_sections = last if rule == "last" else first.copy()
    if rule == "majority":
        n_candidates = last[crossing] - first[crossing] + 1
        tokens = np.repeat(crossing, n_candidates)
        candidates = concatenated_ranges(first[crossing], n_candidates)
        overlaps = np.minimum(ends[tokens], section_ends[candidates]) - np.maximum(
            starts[tokens], section_starts[candidates]
        )
        assigned_sections[crossing] = candidates[
            first_n_per_group(tokens, [-overlaps, candidates], 1)[0]
        ]

    text_starts = section_starts[np.searchsorted(text_indices, text_indices)]
    counts = np.bincount(assigned_sections, minlength=len(lengths))
    sections = to_struct_array(
        start=section_starts - text_starts,
        end=section_ends - text_starts,
        n_tokens=counts,
    )
    return {
        "n_tokens": np.bincount(text_indices, counts, len(texts)).astype(np.int64),
        "n_crossing": np.bincount(text_indices[first[crossing]], minlength=len(texts)),
        "sections": to_list_array(text_indices, sections, len(texts)),
    }


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing`` and ``sections (name, start, end, n_tokens)`` to every row, without a shuffle.

    The ``sections`` argument is an array of ``(name, text)`` structs whose texts concatenate to the document, such as
    :func:`column_sections` or, by default, :func:`paragraph_sections`. Offsets are 0-based character positions.

    Each of the ``n_crossing`` tokens that cross a boundary is assigned to one section, so section counts sum to
    ``n_tokens``. The ``first`` and ``last`` rules pick the section containing the token's first or last character;
    ``majority`` picks the section with the largest character overlap, with ties going to the earlier section.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}, got {rule!r}")
    raw_sections = coalesce(
        paragraph_sections() if sections is None else sections, array()
    )
    sanitized = transform(
        raw_sections,
        lambda part: part.withField(
            "text", make_valid_utf8(text_or_empty(part["text"]))
        ),
    )
    with_sections = docs.select(
        struct("*").alias("document"), array_compact(sanitized).alias("parts")
    )
    lengths = transform("parts.text", lambda text: length(text))
    counts = map_texts(
        partial(_attribute_tokens, tokenizer, rule),
        _COUNTS_SCHEMA,
        array_join("parts.text", ""),
        lengths,
    )

    def add_name(name: Column, section: Column) -> Column:
        return struct(
            name.alias("name"),
            *(section[field].alias(field) for field in ("start", "end", "n_tokens")),
        )

    with_counts = with_sections.select(
        "document", "parts.name", counts.alias("results")
    )
    named_results = col("results").withField(
        "sections", zip_with("name", "results.sections", add_name)
    )
    return flatten_results(with_counts.withColumn("results", named_results))
