"""Shared checkpoint directory where jobs persist intermediate results to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir`` and make Spark checkpoint there.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        active_dir = sc.getCheckpointDir()
        if configured_dir:
            if not active_dir or not filesystem.is_inside(
                spark, active_dir, configured_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not active_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
        return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with its lineage truncated."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so the optimizer uses the actual size instead of an estimate.

    Iterative self-joins need this: their size estimates compound until query planning takes minutes.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if provided, otherwise a unique path under the shared checkpoint directory."""
    return path or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
