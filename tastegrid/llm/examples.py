"""Bounded, deterministic sampling of training examples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tastegrid.llm.texts import text_or_empty

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the 20% test split, based on the CRC-32 of ``doc_id``. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(True))


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def hash_sample(df: DataFrame, key: Column | str, n: int, total_rows: int) -> DataFrame:
    """Sample at most ``n`` of the ``total_rows`` rows in ``df``, taking those with the lowest hashes of ``key``.

    A pre-filter limits how many rows leave each partition. It oversamples to keep a safe margin above ``n`` rows.
    """
    if n < 1:
        raise ValueError(f"a sample must hold at least one row, got {n}")
    sample_hash = hash_uniform(lit("sample"), key)
    return (
        df.filter(sample_hash * total_rows < 2 * n + 100).orderBy(sample_hash).limit(n)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` examples for at most ``max_examples`` document ids labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Texts are deduplicated, and conflicting labels are averaged.
    """
    valid_labels = labels.filter(
        col(label_col).cast("double").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    sampled_labels = broadcast(
        hash_sample(doc_labels, "doc_id", max_examples, doc_labels.count())
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return examples.groupBy("text").agg(avg("label").alias("label"))
