"""Helpers for running streaming queries that maintain stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastegrid.sources.views import cached

# Arbitrarily late events are accepted, so state is never evicted and must be able to grow beyond the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming ``query`` and a function to ``read`` its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts; the query keeps its own copy."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``output_dir``, so a restart with the same directory resumes where it stopped.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _streaming_defaults(spark):
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Fully materialise a stateful micro-batch and cache it for the duration of the block.

    Each evaluation of a stateful batch commits its state, so it must be evaluated exactly once and in full.
    """
    with cached(batch):
        batch.count()
        yield


def foreach_update_batch(
    aggregate: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with the rows of a streaming aggregate updated by each micro-batch.

    The rows hold running totals rather than deltas, so replaying a batch after a restart is idempotent.
    """
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: process_batch(updates)
    )
    return start(aggregate.sparkSession, writer, output_dir, interval)
