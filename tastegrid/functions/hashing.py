"""Deterministic pseudo-random values derived from row keys, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def unit_hash(seed: int, *keys: str) -> Column:
    """Hash keys to [0, 1) using the first 32 bits of the MD5 of ``seed:key:key``, treating nulls as empty strings.

    MD5 is available in every database, so other systems can reproduce a split exactly.
    """
    parts = [coalesce(col(key).cast("string"), lit("")) for key in keys]
    digest = md5(concat_ws(":", lit(str(seed)), *parts))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def pair_unit_hash(seed: int = DEFAULT_SEED) -> Column:
    """Hash a user-movie pair to [0, 1) for split or fold assignment."""
    return unit_hash(seed, "user_id", "movie_id")


def hash_bucket(key: Column | str, n_buckets: int) -> Column:
    """Hash a key into one of ``n_buckets`` roughly equal buckets, numbered from 0."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")
