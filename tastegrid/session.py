"""SparkSession builders with defaults tuned for this library. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions (popular movies, shared accounts) even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding two sorts, when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs reuse more generated classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Favour throughput over short GC pauses, and leave room for the classes that Spark generates for each query.
_BATCH_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=12",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster configured by ``spark-submit``; ``settings`` override the defaults."""
    return (
        SparkSession.builder.appName("tastegrid")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": " ".join(_BATCH_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": str(cores),
            # Parallelise reads even for files of only a few megabytes.
            "spark.sql.files.openCostInBytes": "512k",
            # Short tasks spend much of their time zeroing memory pages at the default size of 64 MB.
            "spark.buffer.pageSize": "4m",
            # Hadoop's local file system already writes checksums, and spawns a process for every rename made by
            # the default checkpoint file manager.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
