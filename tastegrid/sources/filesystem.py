"""Path utilities and small-file I/O for any file system that Spark can read (HDFS, object stores, local)."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is under ``directory``, comparing fully qualified paths."""
    return _qualify_path(spark, path).startswith(
        _qualify_path(spark, directory).rstrip("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"input path does not exist: {pattern}")


def list_files(spark: SparkSession, pattern: str, recursive: bool = False) -> DataFrame:
    """Return ``(path, length, modified)`` and any partition columns for each file Spark would read at ``pattern``."""
    require_input(spark, pattern)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(pattern)
    )
    return files.withColumn("modified", unix_millis("modificationTime")).drop(
        "content", "modificationTime"
    )


def fingerprint(spark: SparkSession, patterns: Sequence[str], *settings: Any) -> str:
    """Return a short hash of the input files' metadata and the settings, for change detection."""
    digest = bit_xor(xxhash64("path", "length", "modified"))
    input_hashes = [
        list_files(spark, pattern, recursive=True).agg(digest).first()[0]
        for pattern in patterns
    ]
    return hashlib.sha256(repr((input_hashes, settings)).encode()).hexdigest()[:16]


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON file. Never overwrites an existing file."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
