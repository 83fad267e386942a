"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are scanned once and reduced to 64-bit fingerprints. Fingerprints are deduplicated before pair generation, so
any number of exact duplicates becomes a single graph node. The Hamming distance search is exact.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    isnull,
    lit,
    shiftleft,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tastegrid.llm.texts import map_texts
from tastegrid.operators.components import label_components
from tastegrid.operators.numbering import top_per_group
from tastegrid.operators.sizing import broadcast_if_small, union_all
from tastegrid.operators.skew import skew_aware_left_join
from tastegrid.workspace import checkpoint_as_parquet

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# At Hamming distance 3 this gives 20 keys of about 32 bits, which keeps buckets small up to roughly 10^11 texts.
SHARED_BLOCKS = 3
BUCKET_ROWS = 256

_SHINGLE_BATCH_SIZE = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = (
        xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED)
        for shingle in zip(*shifted, strict=False)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words is a single
    shingle; a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text_bytes, shingle_words) for text_bytes in texts.to_pylist()
        ]

    return map_texts(compute_fingerprints, "BIGINT", text)


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across an array of ``n_blocks`` bitmasks."""
    single_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(BITS))
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, position: position % n_blocks == block_index
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_blocks))), build_mask)


def _split_buckets(
    entries: DataFrame, blocks: list[Column], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one sub-bucket per combination of all but ``max_distance`` blocks.

    Two fingerprints within ``max_distance`` match on at least one combination. For exactly one of those they also
    differ in every skipped block (``passed_over``), and only that combination emits the pair.
    """

    def build_combination(indices: tuple[int, ...]) -> Column:
        skipped_blocks = array(
            *(blocks[i] for i in range(indices[-1]) if i not in indices)
        )
        mask = sum(blocks[i] for i in indices)
        return struct(
            mask.alias("mask"), skipped_blocks.cast("array<long>").alias("passed_over")
        )

    block_combinations = array(
        *map(
            build_combination,
            combinations(range(len(blocks)), len(blocks) - max_distance),
        )
    )
    return entries.select("*", explode(block_combinations).alias("choice")).select(
        "fingerprint",
        xxhash64(
            "bucket", "choice.mask", col("fingerprint").bitwiseAND(col("choice.mask"))
        ).alias("bucket"),
        concat("passed_over", "choice.passed_over").alias("passed_over"),
    )


def _verified_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (entries.withColumnRenamed("fingerprint", name) for name in "ab")
    diff_bits = col("a").bitwiseXOR(col("b"))
    # Force a sort-merge join: Spark estimates the entries' size from before the explode and would broadcast them.
    return (
        left.join(right.hint("merge"), ["bucket", "passed_over"])
        .filter((col("a") < col("b")) & (bit_count(diff_bits) <= max_distance))
        .filter(forall("passed_over", lambda block: block.bitwiseAND(diff_bits) != 0))
        .select("a", "b")
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shared_blocks: int = SHARED_BLOCKS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each pair ``(a, b)`` of distinct ``fingerprint`` values within Hamming distance ``max_distance`` once.

    Only buckets with at most ``bucket_rows`` fingerprints are self-joined. Oversized buckets are split again on the
    bits that still vary within them; the pigeonhole principle guarantees that no pair is missed.
    """
    n_blocks = max_distance + shared_blocks
    if max_distance < 0 or shared_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"cannot cut {BITS} bits into {shared_blocks} shared and {max_distance} other blocks"
        )
    # A bucket above this size has at least one varying bit per block, so every split makes progress.
    bucket_rows = max(bucket_rows, 2**max_distance)
    initial_blocks = [
        lit((1 << np.arange(i, BITS, n_blocks)).sum()) for i in range(n_blocks)
    ]
    root_bucket = {"bucket": lit(0), "passed_over": array().cast("array<long>")}
    distinct = checkpoint_as_parquet(fingerprints.select("fingerprint").distinct())
    entries = _split_buckets(
        distinct.withColumns(root_bucket), initial_blocks, max_distance
    )
    pair_dfs = []

    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bucket_blocks = [col("blocks")[i] for i in range(max_distance + 1)]
    while True:
        sizes = (
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > bucket_rows)
        )
        oversized = checkpoint_as_parquet(
            sizes.select(
                "bucket",
                _block_masks(col("varying"), len(bucket_blocks)).alias("blocks"),
            )
        )
        if not (n_oversized := oversized.count()):
            return union_all([*pair_dfs, _verified_pairs(entries, max_distance)])
        oversized = broadcast_if_small(
            oversized, n_oversized, row_bytes=48 + 8 * len(bucket_blocks)
        )
        pair_dfs.append(
            _verified_pairs(
                entries.join(oversized, "bucket", "left_anti"), max_distance
            )
        )
        entries = checkpoint_as_parquet(
            _split_buckets(
                entries.join(oversized, "bucket"), bucket_blocks, max_distance
            )
        )


def _with_component_labels(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``label`` identifying the connected component of each row's fingerprint."""
    labels = label_components(find_close_pairs(fingerprints, max_distance)).toDF(
        "fingerprint", "label"
    )
    return skew_aware_left_join(fingerprints, labels, "fingerprint").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for every row, dropping other columns.

    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all its IDs are null. Texts with
    no words have fingerprint zero and are matched like any other. Duplicate rows each count toward the size.
    """
    fingerprints = checkpoint_as_parquet(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    labelled = checkpoint_as_parquet(_with_component_labels(fingerprints, max_distance))
    components = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    joined = skew_aware_left_join(labelled, checkpoint_as_parquet(components), "label")
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the lowest ``doc_id``, nulls last.

    Ties are broken by text hash, and identical rows are deduplicated. Texts are shuffled once.
    """
    # Cast so the join key has the same type on both sides; otherwise Spark adds an implicit cast and an extra shuffle.
    key_type = f"struct<nameless:boolean,doc_id:{docs.schema['doc_id'].dataType.simpleString()},text_hash:bigint>"
    join_key = struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(key_type)
    fingerprints = docs.select(
        join_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    labelled = _with_component_labels(checkpoint_as_parquet(fingerprints), max_distance)
    canonical_keys = labelled.groupBy("label").agg(F.min("identity").alias("identity"))

    keyed = docs.select(struct("*").alias("document"), join_key.alias("identity"))
    tiebreak_columns = [col("document")[name] for name in docs.drop("text").columns]
    deduplicated = top_per_group(
        keyed, ["identity"], [to_json(struct(*tiebreak_columns))], 1
    )
    return deduplicated.join(canonical_keys, "identity", "left_semi").select(
        "document.*"
    )
