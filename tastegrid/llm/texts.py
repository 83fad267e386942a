"""Helpers for running NumPy code on the UTF-8 bytes of a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use tens of bytes per byte of text, so slices of this size fit in the CPU cache.
SLICE_BYTES = 2**18


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to the empty string."""
    return coalesce(text, lit(""))


def slice_by_bytes(sizes: np.ndarray) -> list[slice]:
    """Group consecutive texts by size into slices of at most ``SLICE_BYTES``, not counting each slice's last text."""
    offsets = np.cumsum(sizes + 1, dtype=np.int64) - (sizes + 1)
    starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def map_texts(
    func: Callable[..., object],
    return_type: str,
    text: Column | str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` to slices of Arrow arrays, returning a column of ``return_type``.

    Texts are passed as binary values, with nulls replaced by empty values. ``func`` returns one value per text in any
    Arrow-convertible form; for a struct type it may also return a dict of columns.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_arrow_array(values: object) -> pa.Array:
        if isinstance(values, dict):
            fields = list(arrow_type)
            return pa.StructArray.from_arrays(
                [pa.array(values[f.name], f.type) for f in fields], fields=fields
            )
        return pa.array(values, arrow_type)

    def process_batch(*batch: pa.Array) -> pa.Array:
        sizes = pc.binary_length(batch[0]).to_numpy()
        chunks = [
            to_arrow_array(func(*(column[row_slice] for column in batch)))
            for row_slice in slice_by_bytes(sizes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, return_type)(
        text_or_empty(text).cast("binary"), *extra_columns
    )


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists. ``parent_indices`` gives each value's list and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flatten_results(df: DataFrame) -> DataFrame:
    """Flatten the ``document`` and ``results`` structs into columns, preferring ``results`` on name collisions.

    Operators wrap each input row in a struct so that its columns cannot collide with their intermediate columns.
    """
    passthrough_columns = (
        df.select("document.*").drop(*df.schema["results"].dataType.names).columns
    )
    return df.select(
        *(col("document")[name].alias(name) for name in passthrough_columns),
        "results.*",
    )


def with_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add each field of the ``results`` struct to ``docs`` as a column, replacing any column with the same name."""
    return flatten_results(
        docs.select(struct("*").alias("document"), results.alias("results"))
    )
