"""User-bucketed tables that let a micro-batch look up its users' rows without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tastegrid.functions.hashing import hash_bucket
from tastegrid.operators.sizing import broadcast_if_small

N_BUCKETS = 4_096


def _user_bucket() -> Column:
    return hash_bucket("user_id", N_BUCKETS).alias("user_bucket")


def sort_by_user_bucket(df: DataFrame) -> DataFrame:
    """Add a ``user_bucket`` column and sort by it to enable Parquet data skipping."""
    return df.select("*", _user_bucket()).orderBy("user_bucket")


class BatchUsers:
    """The distinct users in a batch, broadcast if the set is small enough."""

    def __init__(self, batch: DataFrame) -> None:
        users = batch.select(batch.user_id.cast("long")).distinct()
        self._per_bucket = dict(users.groupBy(_user_bucket()).count().collect())
        self._users = broadcast_if_small(
            users, sum(self._per_bucket.values()), row_bytes=16
        )

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the batch's users."""
        return df.join(self._users, "user_id", "left_semi")

    def rows_in_bucketed(self, df: DataFrame) -> DataFrame:
        """Filter a stored :func:`sort_by_user_bucket` table to the batch's users, reading only their buckets."""
        buckets = ", ".join(map(str, self._per_bucket)) or "NULL"
        return self.rows_in(
            df.filter(f"user_bucket IN ({buckets})").drop("user_bucket")
        )
