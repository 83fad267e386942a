"""Session-scoped tables: cached DataFrames, temporary SQL views and small DataFrames built from Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``df`` within the block and unpersist it on exit. An already cached DataFrame is left as is."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views, replacing existing views with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame], **params: Any
) -> DataFrame:
    """Register ``views`` and run ``query``, binding its ``:name`` parameter markers to ``params``."""
    register_views(views)
    return spark.sql(query, args=params)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Spark knows its size and reads it without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
