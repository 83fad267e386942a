"""Tiled (block) matrix multiplication.

A row-level join would materialize every cell of the product as a Spark row. Instead, each side is hash-partitioned
into blocks of bounded size and each pair of blocks is shuffled to one tile, where a task multiplies them in NumPy
and returns only sums or top entries. Nothing is broadcast or collected, so both sides can scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tastegrid.functions.hashing import hash_bucket
from tastegrid.operators.batches import release_unused_memory, freeze_gc
from tastegrid.operators.sizing import compute_num_blocks

Kernel = Callable[..., Iterator[Sequence[np.ndarray | pa.Array]]]

OUTPUT_BATCH_ROWS = 50_000
# Below this many rows per block, replicating the other side again costs more than the extra task saves.
_MIN_BLOCK_ROWS = 2_000


@dataclass(frozen=True)
class TileSize:
    """Target tile size for each input, in dense vectors or sparse matrix entries."""

    vectors: int = 200_000
    entries: int = 4_000_000


DEFAULT_TILE = TileSize()


@dataclass(frozen=True)
class Grid:
    """A 2D grid of tiles. Its methods add the ``tile`` column required by :func:`map_tiles`."""

    rows: int
    columns: int

    @classmethod
    def covering(
        cls,
        spark: SparkSession,
        n_rows: int,
        n_columns: int,
        n_entries: int,
        size: TileSize,
    ) -> Grid:
        """Build a grid for a matrix of this shape with ``n_entries`` sparse entries, sized to use every core."""
        columns = compute_num_blocks(n_columns, size.vectors)
        min_row_blocks = min(
            compute_num_blocks(spark.sparkContext.defaultParallelism, columns),
            compute_num_blocks(n_rows, _MIN_BLOCK_ROWS),
        )
        return cls(
            max(
                min_row_blocks,
                compute_num_blocks(n_rows, size.vectors),
                compute_num_blocks(n_entries / columns, size.entries),
            ),
            columns,
        )

    @property
    def n_tiles(self) -> int:
        """The number of tiles."""
        return self.rows * self.columns

    def by_row(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each record to every tile in the grid row that its key hashes to."""
        first_tile = hash_bucket(key, self.rows) * self.columns
        return df.withColumn(
            "tile", explode(sequence(first_tile, first_tile + self.columns - 1))
        )

    def by_column(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each record to every tile in the grid column that its key hashes to."""
        tiles = sequence(
            hash_bucket(key, self.columns), lit(self.n_tiles - 1), lit(self.columns)
        )
        return df.withColumn("tile", explode(tiles))

    def by_cell(self, df: DataFrame, row_key: str, column_key: str) -> DataFrame:
        """Assign each record to a single tile by hashing its row and column keys."""
        row = hash_bucket(row_key, self.rows)
        column = hash_bucket(column_key, self.columns)
        return df.withColumn("tile", row * self.columns + column)


def _union_with_role(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, tagging each row with its input index as ``role``.

    Missing array columns are filled with empty arrays because Spark's Arrow writer takes quadratic time on null arrays.
    """
    array_types = {
        f.name: f.dataType
        for df in dfs
        for f in df.schema
        if isinstance(f.dataType, ArrayType)
    }
    padded = []
    for role, df in enumerate(dfs):
        empty_arrays = {
            name: array().cast(dtype)
            for name, dtype in array_types.items()
            if name not in df.columns
        }
        padded.append(df.withColumns({"role": lit(role).cast("byte"), **empty_arrays}))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), padded
    )


def _split_by_role(
    batch: pa.RecordBatch, input_cols: Sequence[list[str]]
) -> list[pa.RecordBatch]:
    """Split a unioned batch into one batch per input, keeping only that input's columns."""
    return [
        batch.select(cols).filter(pc.equal(batch["role"], role))
        for role, cols in enumerate(input_cols)
    ]


def _as_batches(
    chunks: Iterator[Sequence[np.ndarray | pa.Array]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def concat_arrays(arrays: Sequence[np.ndarray | pa.Array]) -> np.ndarray | pa.Array:
        return (
            pa.concat_arrays(arrays)
            if isinstance(arrays[0], pa.Array)
            else np.concatenate(arrays)
        )

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(map(concat_arrays, zip(*buffer, strict=True))), schema=schema
        )

    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= OUTPUT_BATCH_ROWS:
            yield build_batch()
            buffer, n_rows = [], 0
    if n_rows:
        yield build_batch()


def map_tiles(
    kernel: Kernel, schema: str, n_tasks: int, **inputs: DataFrame
) -> DataFrame:
    """Call ``kernel`` once per tile, passing each input's rows for that tile as an Arrow table under the same keyword.

    The kernel yields any number of chunks, each with one NumPy or Arrow array per output column. Tiles are assigned
    to tasks round-robin, since hash partitioning would give some tasks several tiles and others none.
    """
    input_names = list(inputs)
    input_cols = [df.drop("tile").columns for df in inputs.values()]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        tables = map(
            pa.Table.from_batches,
            zip(*(_split_by_role(batch, input_cols) for batch in batches), strict=True),
        )
        yield from _as_batches(
            kernel(**dict(zip(input_names, tables, strict=True))), arrow_schema
        )

    return (
        _union_with_role(list(inputs.values()))
        .repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def stream_tiles(
    kernel: Kernel,
    schema: str,
    n_tasks: int,
    order: Sequence[str] = (),
    **inputs: DataFrame,
) -> DataFrame:
    """Like :func:`map_tiles`, but stream the last input as an iterator of batches so it need not fit in memory.

    Each input is sorted by whichever ``order`` columns it contains.
    """
    input_names = list(inputs)
    input_cols = [df.drop("tile").columns for df in inputs.values()]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        release_unused_memory()
        buffer = []
        for batch in batches:
            *input_batches, first_streamed = _split_by_role(batch, input_cols)
            buffer.append(input_batches)
            if first_streamed.num_rows:
                break
        streamed = filter(
            len,
            chain(
                [first_streamed], (batch.select(input_cols[-1]) for batch in batches)
            ),
        )
        tables = [*map(pa.Table.from_batches, zip(*buffer, strict=True)), streamed]
        yield from _as_batches(
            kernel(**dict(zip(input_names, tables, strict=True))), arrow_schema
        )

    tiles = _union_with_role(list(inputs.values())).repartitionById(n_tasks, "tile")
    return (
        tiles.sortWithinPartitions("tile", "role", *order)
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )
