"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tastegrid.sources.tables import table_path
from tastegrid.sources.views import local_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_SYLLABLES = "an be ca do er fi gu ha in jo ke lu mo ne or pa re st th ul".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
        ).rstrip(" ,.\n")
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "ÉCOLE école İstanbul ß ẞ x y\u0085z\x1cw",
    "日本語のテキスト 🎬🎬 é \0 <|endoftext|>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "#*$%&|<> a<b>c 100% " * 4,
    "x" * 70_000,
    generate_text(60),
    generate_text(60),
    generate_text(60).upper(),
    generate_text(60_000, seed=1),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return local_table(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build edge-case documents with nulls in every column, a duplicate row, and two texts sharing an ID."""
    rows = [
        (i, text, [None, "en", "de"][i % 3], [None, "web"][i % 2], None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_rows = [(-(2**63), generate_text(40, 2), "en", "web", 1)] * 2 + [
        (None, generate_text(40, 3), "en", "", 2),
        (None,) * 5,
    ]
    return local_table(
        spark,
        [*rows, *extra_rows, (3, generate_text(40, 4), "en", "web", 3)],
        DOCUMENTS_SCHEMA,
    )


def read_sample_table(folder: str, name: str) -> pa.Table:
    """Read the named Parquet table from a data directory as an Arrow table."""
    return pq.read_table(table_path(folder, name))


def run_duckdb_sql(sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the named tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return pa.table(connection.sql(sql))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns named after ``names`` and the operators' internal columns, one that needs quoting, and a map."""
    internal_names = "document results identity position group tie size partition task rank label draw cell levels parts key"
    extra_columns = {
        name: lit("mine") for name in (*internal_names.split(), *names, "a.b c")
    }
    return docs.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )
