"""Helpers shared by the tests."""

from __future__ import annotations

import hashlib
import io
import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tastegrid.jobs.fragments import IS_VALID
from tastegrid.sources.store import StoredTable
from tastegrid.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query(input_dir: str, sql: str, **frames: pd.DataFrame | DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``input_dir`` and any additional named DataFrames."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(input_dir, name)).is_file():
                connection.read_parquet(table_path(input_dir, name)).create_view(name)
        for name, df in frames.items():
            connection.register(name, df.toArrow() if isinstance(df, DataFrame) else df)
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas with exact integers and naive UTC timestamps, sorting on rounded floats for a stable order."""
    naive_fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    pdf = table.cast(pa.schema(naive_fields)).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    for name in float_cols:
        pdf[f"{name} is null"] = table[name].is_null().to_numpy()
    sort_cols = [name for name in pdf.columns if name not in float_cols] + float_cols
    return pdf.loc[
        pdf.round(dict.fromkeys(float_cols, 7)).sort_values(sort_cols).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(left),
        _normalize_for_comparison(right),
        rtol=1e-9,
        atol=1e-9,
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive execution plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def draw(seed: int, *keys: int | None) -> float:
    """Compute the hash in [0, 1) that assigns a row to a split, without using Spark."""
    hash_input = ":".join("" if part is None else str(part) for part in (seed, *keys))
    return int(hashlib.md5(hash_input.encode()).hexdigest()[:8], 16) / 2**32


def read_valid_ratings(input_dir: str) -> list[tuple[int, int, float]]:
    """Read the valid ratings in ``input_dir`` as (user, movie, rating) tuples."""
    table = query(
        input_dir, f"SELECT user_id, movie_id, rating FROM ratings WHERE {IS_VALID}"
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def read_user_histories(input_dir: str) -> dict[int, dict[int, float]]:
    """Return each user's highest valid rating per movie."""
    histories = defaultdict(dict)
    for user, movie, rating in sorted(read_valid_ratings(input_dir)):
        histories[user][movie] = rating
    return dict(histories)


def vectors(df: DataFrame) -> dict[int, np.ndarray]:
    """Collect the ``features`` vectors, keyed by the ID in the first column."""
    return {row[0]: np.array(row.features, dtype=float) for row in df.collect()}


def read_output_table(
    spark: SparkSession, output_dir: str | Path, name: str
) -> DataFrame:
    """Read a table from a job's output directory."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Inject a failure before a Parquet write under the ``table`` directory and assert that the block raises it."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" in path:
            raise InterruptedError("stopped by the test")
        original_write(writer, path)

    with (
        mock.patch.object(DataFrameWriter, "parquet", failing_write),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def shuffle_ids_on_disk(spark) -> set[int]:
    """Return the IDs of shuffles that have data files on disk in a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        int(file.name.split("_")[1])
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }
