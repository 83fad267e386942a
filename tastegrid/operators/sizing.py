"""Row counts and size-based partitioning and broadcast heuristics."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

BROADCAST_BYTES = 32 * 2**20
TASK_ROWS = 4_000_000
# Target rows per task for high-cardinality aggregations, which hold nearly every row in a hash table.
GROUPING_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(*dfs: DataFrame) -> list[int]:
    """Count the rows of several DataFrames in one Spark job."""
    tagged = union_all(
        df.select(lit(index).alias("table")) for index, df in enumerate(dfs)
    )
    counts = dict(tagged.groupBy("table").count().collect())
    return [counts.get(index, 0) for index in range(len(dfs))]


def compute_num_blocks(n_rows: float, block_rows: int) -> int:
    """Return the number of blocks of size ``block_rows`` needed for ``n_rows``, with a minimum of 1."""
    return max(1, math.ceil(n_rows / block_rows))


def compute_num_tasks(
    spark: SparkSession, n_rows: int, task_rows: int = TASK_ROWS
) -> int:
    """Return a task count that uses every core and limits each task to about ``task_rows`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, compute_num_blocks(n_rows, task_rows)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is at most ``BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(df) if n_rows * row_bytes <= BROADCAST_BYTES else df
