"""Connected components for graphs with 64-bit integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from tastegrid.functions.hashing import hash_bucket
from tastegrid.operators.batches import columns
from tastegrid.operators.sizing import compute_num_blocks
from tastegrid.operators.tiles import map_tiles
from tastegrid.workspace import checkpoint_as_parquet

TILE_LINKS = 500_000


def _merge_components_in_tile(links: pa.Table) -> Iterator[list[np.ndarray]]:
    """Use union-find to map each node to the lowest-hash node reachable through this tile's edges."""
    a, b, hash_a, hash_b = columns(links, "a", "b", "draw_a", "draw_b")
    _, first_idx, endpoints = np.unique(
        np.append(hash_a, hash_b), return_index=True, return_inverse=True
    )
    nodes = np.append(a, b)[first_idx]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield [nodes, nodes[parent]]


def _apply_merges(df: DataFrame, merges: DataFrame, node_col: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(node_col, coalesce("into", node_col)).drop("into")


def label_components(links: DataFrame, edges_per_tile: int = TILE_LINKS) -> DataFrame:
    """Return ``(node, label)`` for each node connected to another in ``links (a, b)``. Labels are member node ids.

    Each iteration hash-partitions the edges into tiles and assigns every node a newly seeded hash. A node is merged
    into the lowest-hash node it can reach within any single tile. Even single-edge tiles would remove a constant
    fraction of the nodes on average, so a path of any length converges in a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    labels = links.select(col("a").alias("node"), col("a").alias("label")).limit(0)
    for seed in count():
        links = checkpoint_as_parquet(
            links.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not (n_edges := links.count()):
            break
        n_tiles = compute_num_blocks(n_edges, edges_per_tile)
        node_hashes = {
            f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"
        }
        tiled_edges = links.withColumns(
            {"tile": hash_bucket(struct("a", "b"), n_tiles), **node_hashes}
        )
        merges = checkpoint_as_parquet(
            map_tiles(
                _merge_components_in_tile,
                "node BIGINT, into BIGINT",
                n_tiles,
                links=tiled_edges,
            )
            .groupBy("node")
            .agg(min_by("into", xxhash64(lit(seed), "into")).alias("into"))
        )
        links = _apply_merges(_apply_merges(links, merges, "a"), merges, "b")
        labels = (
            checkpoint_as_parquet(_apply_merges(labels, merges, "label"))
            if seed
            else merges.toDF("node", "label")
        )
    return labels.select("node", "label")
