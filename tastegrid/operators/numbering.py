"""Row numbering for groups or tables that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tastegrid.operators.sizing import shuffle_partitions
from tastegrid.operators.skew import HOT_GROUP_ROWS, hot_group_filter
from tastegrid.workspace import checkpoint

Order = Sequence[Column | str]


def require_positive_length(n: int) -> None:
    """Raise ``ValueError`` if the list length ``n`` is less than 1."""
    if n < 1:
        raise ValueError(f"the list length must be at least 1, got {n}")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    name: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit to each input partition before the shuffle, so skewed groups are safe. With
    ``keep_ties``, rows that tie on ``order`` share a dense rank and are all kept, so a group may exceed ``n`` rows.
    """
    require_positive_length(n)
    rank = dense_rank() if keep_ties else F.row_number()
    ranked = df.withColumn(name, rank.over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(col(name) <= n).withColumn(name, col(name).cast("long"))


def sort_with_salt(df: DataFrame, order: Order) -> DataFrame:
    """Sort ``df``, salting ties with the input partition id to spread hot keys across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(
    df: DataFrame,
    order: Order,
    name: str = "position",
    within: Sequence[str] = (),
    start: int = 1,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add row numbers, globally or within a few large groups, and return the rows in that order.

    Rows are range-partitioned into ``n_ranges`` partitions (chosen by Spark by default) and numbered locally.
    Only the row counts, one per partition and group, are shuffled to compute the offsets.
    """
    sort_keys = [*within, *order]
    # Salt with the input partition id so that even identical rows spread across range partitions.
    salted = df.withColumn("_origin", spark_partition_id())
    range_keys = [*sort_keys, "_origin"]
    ranged = (
        salted.repartitionByRange(n_ranges, *range_keys)
        if n_ranges
        else salted.repartitionByRange(*range_keys)
    )
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = checkpoint(
        ranged.sortWithinPartitions(*sort_keys).withColumns(id_columns).drop("_origin")
    )
    segment_key = struct("_range", *within)
    segments = indexed.groupBy("_range", *within).agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )

    # The generated ids increase across partitions, so this window follows each group's sort order.
    running_window = Window.partitionBy(struct(lit(0), *within)).orderBy("_first")
    offset = start + F.sum("_size").over(running_window) - col("_size") - col("_first")
    offsets = broadcast(
        segments.select(segment_key.alias("_piece"), offset.alias("_shift"))
    )
    row_number = (col("_serial") + col("_shift")).alias(name)
    return (
        indexed.withColumn("_piece", segment_key)
        .join(offsets, "_piece")
        .select(*df.columns, row_number)
    )


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, Order],
    hot_rows: int = HOT_GROUP_ROWS,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group row number column for each entry in ``orders``. Later entries may reference earlier ones.

    Non-skewed groups share one shuffle for all columns, while hot groups are spread across tasks. Pass
    ``same_keys`` to detect hot groups from a DataFrame that has the same groups but is cheaper to scan than ``df``.
    """
    is_hot = hot_group_filter(df if same_keys is None else same_keys, keys, hot_rows)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    for name, order in orders.items():
        window = Window.partitionBy(*keys).orderBy(*order)
        regular_df = regular_df.withColumn(
            name, F.row_number().over(window).cast("long")
        )
    if is_hot is None:
        return regular_df

    hot_df = df.filter(is_hot)
    for name, order in orders.items():
        hot_df = number_rows(
            hot_df, order, name, within=keys, n_ranges=shuffle_partitions(df)
        )
    return regular_df.unionByName(hot_df)
