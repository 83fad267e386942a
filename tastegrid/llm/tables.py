"""Readers for corpus tables. Each table is a ``<name>.parquet`` file or directory in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.examples import is_held_out
from tastegrid.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "tools": ("name", "parameters"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns. Raises ``ValueError`` if a required column is missing."""
    table = spark.read.parquet(table_path(data_dir, name))
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in table.columns
    ]:
        raise ValueError(
            f"table {name} lacks the columns {missing}; it has {table.columns}"
        )
    return table


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
