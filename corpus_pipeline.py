"""Build training shards from raw documents: filter toxic, duplicate and contaminated text, then mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. Stages never modify row values, and extra columns pass through. The last stage adds ``shard`` and
``slot``, replacing any existing columns with those names. Null text is treated as empty, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import mixing, sharding, simhash, toxicity
from tastegrid.llm.decontamination import Decontaminator
from tastegrid.llm.tables import read_corpus_table, read_training_labels
from tastegrid.workspace import checkpoint_as_parquet

N_SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Without labels, keep all."""
    model = toxicity.fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash group. Duplicate rows collapse to one, as do documents with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 50% by word count, balanced by source, language and topic. A null source or language is its own group."""
    return mixing.fit_balanced_mixture(docs).sample(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of ``N_SHARDS`` shards, balanced by size in bytes."""
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs
