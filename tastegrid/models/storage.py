"""Versioned model storage. Each version is a folder of Parquet tables, committed by writing ``model.json`` last."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources import filesystem
from tastegrid.sources.store import StoredTable, VersionedFolder

_METADATA_FILE = "model.json"


class SavedModel:
    """A saved model version, immutable once committed."""

    def __init__(
        self, spark: SparkSession, folder: str, label: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.label = label

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> SavedModel:
        """Return the latest model version at ``path``, skipping incomplete writes."""
        version = VersionedFolder(spark, path, _METADATA_FILE).required()[-1]
        return cls(spark, version.path, version.label)

    def description(self, kind: str) -> dict[str, Any]:
        """Return the model's parameters and training statistics. Raise ``ValueError`` if ``kind`` does not match."""
        metadata = filesystem.read_json(self.spark, f"{self.folder}/{_METADATA_FILE}")
        if (actual_kind := metadata.pop("kind")) != kind:
            raise ValueError(
                f"{self.folder} holds a model of kind {actual_kind!r}, not {kind!r}"
            )
        return metadata

    def table(self, name: str) -> StoredTable:
        """Return the model table with the given name."""
        return StoredTable(self.spark, f"{self.folder}/{name}")


def save_model(
    path: str,
    kind: str,
    metadata: Mapping[str, Any],
    label: str | None = None,
    **tables: DataFrame,
) -> dict[str, DataFrame]:
    """Write a new model version at ``path`` and return its tables, read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    saved = SavedModel(
        spark,
        VersionedFolder(spark, path, _METADATA_FILE)
        .upcoming(is_full=True, label=label)
        .path,
    )
    saved_tables = {name: saved.table(name).replace(df) for name, df in tables.items()}
    filesystem.write_json(
        spark, f"{saved.folder}/{_METADATA_FILE}", {"kind": kind, **metadata}
    )
    return saved_tables


def is_saved(spark: SparkSession, path: str, label: str | None = None) -> bool:
    """Return whether a model exists at ``path`` and, if ``label`` is given, its latest version has that label."""
    versions = VersionedFolder(spark, path, _METADATA_FILE).current()
    return bool(versions) and label in (None, versions[-1].label)
