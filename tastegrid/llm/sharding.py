"""Split documents into contiguous shards of equal byte size using a global prefix sum.

Documents are ordered by text hash, which interleaves sources and makes identical texts adjacent. Partitioning is a
deterministic function of the data, so a retried task sees the same rows. Only per-partition totals are aggregated
globally; a document's offset is its partition's offset plus a running sum within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastegrid.llm.texts import flatten_results
from tastegrid.operators.sizing import (
    compute_num_blocks,
    broadcast_if_small,
    shuffle_partitions,
)
from tastegrid.workspace import checkpoint_as_parquet

TASK_BYTES = 256 * 2**20
MAX_SHARDS = 2**18

_PARTITIONS_PER_SHARD = 2**11


def document_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text, plus one byte for a separator."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def _with_partitions(
    df: DataFrame, large_groups: DataFrame, prefix_bits: int
) -> DataFrame:
    """Add a ``partition`` key from the group hash prefix, salting groups that are too large for one partition."""
    salt = pmod("tie", "n_pieces")
    partition = struct(
        shiftright("group", 64 - prefix_bits).alias("range"),
        when(salt.isNotNull(), col("group")).alias("large_group"),
        salt.alias("piece"),
    )
    return (
        df.join(large_groups, "group", "left")
        .withColumn("partition", partition)
        .drop("n_pieces")
    )


def _partition_offsets(df: DataFrame) -> DataFrame:
    """Compute each partition's byte and row offsets. The window runs in a single task, on one row per partition."""
    totals = df.groupBy("partition").agg(
        F.sum("size").alias("n_bytes"), count("*").alias("n_rows")
    )
    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        zeroifnull(F.sum(f"n_{unit}").over(preceding)).alias(f"{unit}_before")
        for unit in ("bytes", "rows")
    ]
    return totals.select("partition", *offsets)


def _offset_to_part(offset: Column, total_bytes: int, n_parts: int) -> Column:
    """Map a byte offset to its index among ``n_parts`` equal ranges of ``total_bytes``."""
    return least(
        floor(offset.cast("double") * n_parts / total_bytes), lit(n_parts - 1)
    ).cast("int")


def _with_shards(
    df: DataFrame, offsets: DataFrame, total_bytes: int, n_shards: int, n_tasks: int
) -> DataFrame:
    """Add each row's global ``rank`` and its ``shard``. Each task processes a contiguous range of ranks."""
    joined = df.join(offsets, "partition").withColumn(
        "task", _offset_to_part(col("bytes_before"), total_bytes, n_tasks)
    )
    ordered_window = Window.partitionBy("rows_before", "task").orderBy("group", "tie")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = joined.repartitionById(n_tasks, "task").withColumns(
        {
            "end": col("bytes_before") + F.sum("size").over(running_window),
            "rank": col("rows_before") + row_number().over(running_window) - 1,
        }
    )
    start = col("end") - col("size")
    group_window = Window.partitionBy("rows_before", "task", "group")
    bounds_sum = when(
        isnull("partition.large_group"),
        F.min(start).over(group_window) + F.max("end").over(group_window),
    )
    return ranked.withColumn(
        "shard",
        _offset_to_part(
            bounds_sum.otherwise(start + col("end")) / 2, total_bytes, n_shards
        ),
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | str = "text",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the row's consecutive 0-based index in its shard. Texts are shuffled once.

    A document is assigned to the shard containing its byte midpoint. Rows with the same ``group`` share a shard
    unless their total size exceeds both the largest document and the partition size (at most 1/2,048 of a shard for
    up to 128 shards). No shard deviates from its target size by more than that threshold. Duplicate rows each get
    their own slot, and some shards are empty if there are too few rows. The result is independent of the input
    partitioning.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be between 1 and {MAX_SHARDS}, got {n_shards}"
        )
    keys = [
        xxhash64(group).alias("group"),
        xxhash64("doc_id", "text").alias("tie"),
        document_size().alias("size"),
    ]
    sizes = checkpoint_as_parquet(docs.select(keys))
    total_bytes, max_doc_bytes = (
        value or 1 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    n_partitions = max(
        min(n_shards * _PARTITIONS_PER_SHARD, MAX_SHARDS),
        compute_num_blocks(total_bytes, task_bytes),
    )
    prefix_bits = (n_partitions - 1).bit_length()

    # The number of groups above this threshold is always less than the number of partitions.
    max_group_bytes = max(max_doc_bytes, total_bytes >> prefix_bits)
    salt_counts = sizes.groupBy("group").agg(
        ceil(F.sum("size") / max_group_bytes).alias("n_pieces")
    )
    large_groups = checkpoint_as_parquet(salt_counts.filter(col("n_pieces") > 1))
    large_groups = broadcast_if_small(large_groups, large_groups.count(), row_bytes=32)
    sizes = _with_partitions(sizes, large_groups, prefix_bits)
    offsets = checkpoint_as_parquet(_partition_offsets(sizes))
    offsets = broadcast_if_small(offsets, offsets.count(), row_bytes=48)

    n_tasks = max(shuffle_partitions(docs), compute_num_blocks(total_bytes, task_bytes))
    min_ranks = (
        _with_shards(sizes, offsets, total_bytes, n_shards, n_tasks)
        .groupBy("shard")
        .agg(F.min("rank").alias("first"))
    )
    keyed = _with_partitions(
        docs.select(struct("*").alias("document"), *keys), large_groups, prefix_bits
    )
    sharded = _with_shards(keyed, offsets, total_bytes, n_shards, n_tasks).join(
        broadcast(checkpoint_as_parquet(min_ranks)), "shard"
    )
    return flatten_results(
        sharded.withColumn(
            "results", struct("shard", (col("rank") - col("first")).alias("slot"))
        )
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``path`` without a shuffle, and read it back.

    Each shard is a ``shard=N`` partition directory. Reading its Parquet files in name order yields rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
