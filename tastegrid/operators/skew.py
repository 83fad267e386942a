"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from tastegrid.operators.sizing import shuffle_partitions

# Up to this size, processing a group in one task is faster than distributing it.
HOT_GROUP_ROWS = 100_000


def hot_group_filter(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> Column | None:
    """Return a predicate matching the largest groups with over ``hot_rows`` rows, or None if there are none.

    The number of groups is capped at the shuffle partition count, as any other is smaller than an average partition.
    """
    key_hash = xxhash64(*keys)
    group_sizes = (
        df.groupBy(key_hash.alias("group")).count().filter(col("count") > hot_rows)
    )
    hot_groups = (
        group_sizes.orderBy(desc("count")).limit(shuffle_partitions(df)).collect()
    )
    return key_hash.isin([row["group"] for row in hot_groups]) if hot_groups else None


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table that is unique on ``key``, without shuffling rows with hot keys.

    Lookup rows for hot keys are broadcast, at most one per shuffle partition. Unlike AQE skew handling, this also
    works in micro-batches and when the join's output partitioning is reused.
    """
    is_hot = hot_group_filter(df, [key], hot_rows)
    if is_hot is None:
        return df.join(lookup, key, "left")
    hot_lookup = (
        lookup.withColumn(key, col(key).try_cast(df.schema[key].dataType))
        .filter(is_hot)
        .dropna(subset=key)
    )
    hot_joined = df.filter(is_hot).join(broadcast(hot_lookup), key, "left")
    return df.filter(~is_hot).join(lookup, key, "left").unionByName(hot_joined)


def with_group_aggregate(
    df: DataFrame,
    key: str,
    aggregate: Column,
    n_tasks: int,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Join each group's ``aggregate`` back to its rows, dropping rows with a null ``key``.

    Uses ``n_tasks`` partitions regardless of the session setting. Aggregates for hot keys are broadcast to avoid
    shuffling their rows.
    """
    is_hot = hot_group_filter(df, [key], hot_rows)
    regular_df = (df if is_hot is None else df.filter(~is_hot)).repartition(
        n_tasks, key
    )
    joined = regular_df.join(
        regular_df.groupBy(key).agg(aggregate).hint("shuffle_hash"), key
    )
    if is_hot is None:
        return joined
    hot_df = df.filter(is_hot)
    return joined.unionByName(
        hot_df.join(broadcast(hot_df.groupBy(key).agg(aggregate)), key)
    )
