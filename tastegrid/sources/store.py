"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered directory and is committed only once Spark writes its ``_SUCCESS`` marker::

    lists/00000001-full/            full snapshot
    lists/00000002-part-batch7/     appended rows, here with the label "batch7"

A job that fails mid-write therefore leaves the previous version readable, and labels let a restarted job detect
writes it has already committed. Nothing is ever overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tastegrid.sources import filesystem
from tastegrid.sources.views import local_table

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8,})-(full|part)(?:-([\w.-]+))?")
_METADATA_FILE = "table.json"


class Version(NamedTuple):
    """A table version, stored in a numbered directory."""

    number: int
    is_full: bool
    label: str | None
    path: str


class VersionedFolder:
    """A directory of numbered versions, each committed once it contains the ``marker`` file."""

    def __init__(
        self, spark: SparkSession, path: str, marker: str = "_SUCCESS"
    ) -> None:
        self.spark = spark
        self.path = path
        self.marker = marker

    def _newest_first(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        versions = [
            Version(int(m[1]), m[2] == "full", m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]
        return sorted(versions, key=lambda version: -version.number)

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{self.marker}")

    def current(self) -> list[Version]:
        """Return the latest committed snapshot and the committed parts after it, oldest first."""
        versions: list[Version] = []
        for version in filter(self._is_complete, self._newest_first()):
            versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    def required(self) -> list[Version]:
        """Like :meth:`current`, but raise ``FileNotFoundError`` if no write has been committed."""
        current = self.current()
        if not current:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return current

    def labelled(self, label: str | None) -> Version | None:
        """Return the latest committed version with this label, even if it has been superseded."""
        return next(
            (
                v
                for v in self._newest_first()
                if v.label == label and self._is_complete(v)
            ),
            None,
        )

    def upcoming(self, is_full: bool, label: str | None = None) -> Version:
        """Return the next version to write, numbered after all existing versions, including uncommitted ones."""
        next_number = (
            max((version.number for version in self._newest_first()), default=0) + 1
        )
        name = f"{next_number:08d}-{'full' if is_full else 'part'}" + (
            f"-{label}" if label else ""
        )
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        return Version(next_number, is_full, label, f"{self.path}/{name}")

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to remove."""
        oldest_needed = min((version.number for version in self.current()), default=0)
        return sorted(
            version.path
            for version in self._newest_first()
            if version.number < oldest_needed
        )


def _read_versions(
    spark: SparkSession, versions: Sequence[Version], schema: StructType | None = None
) -> DataFrame:
    if not versions:
        return local_table(spark, [], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(version.path for version in versions))


class StoredTable:
    """A table that can be replaced or appended to. With a ``schema``, it reads as empty before its first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark, self.schema = spark, schema
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions.current())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.versions.labelled(label) is not None

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        versions = (
            self.versions.required() if self.schema is None else self.versions.current()
        )
        return _read_versions(self.spark, versions, self.schema)

    def read_labelled(self, label: str | None) -> DataFrame:
        """Read the latest write with this label. Raises ``FileNotFoundError`` if there is none."""
        if (version := self.versions.labelled(label)) is None:
            raise FileNotFoundError(
                f"{self.versions.path} has no version with the label {label}"
            )
        return _read_versions(self.spark, [version], self.schema)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. ``df`` may read from the table itself."""
        return _read_versions(
            self.spark, [self._write(df, is_full=True, label=label)], df.schema
        )

    def replace_once(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Replace the table with ``build()`` unless its latest write already has this label, and return its rows."""
        current = self.versions.current()
        if current and current[-1].label == label:
            return self.read()
        return self.replace(build(), label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, skipping the write if its label has already been committed."""
        if label is None or not self.has(label):
            self._write(df, is_full=False, label=label)

    def _write(self, df: DataFrame, is_full: bool, label: str | None) -> Version:
        version = self.versions.upcoming(is_full, label)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version.path)
        return version


class KeyedTable:
    """A merge-on-read table with one row per key, for streams whose batches change a small fraction of the rows.

    An upsert writes only the changed rows, as a new part. Once the number of current versions exceeds ``max_parts``,
    they are compacted into a new snapshot, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_parts: int = 32,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.max_parts = max_parts
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored = StoredTable(spark, path)
        self._description = f"{path}/{_METADATA_FILE}"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the schema and keys recorded by its first upsert."""
        metadata = filesystem.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def upsert(self, changes: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``changes``, which must have at most one row per key. Replaying the latest upsert is idempotent."""
        if not filesystem.exists(self.spark, self._description):
            filesystem.write_json(
                self.spark,
                self._description,
                {"schema": self.schema.jsonValue(), "keys": self.keys},
            )
        is_deleted = lit(False) if delete_where is None else delete_where
        version = lit(self._stored.versions.upcoming(is_full=False).number)
        self._stored.append(
            changes.select(
                *self.schema.names,
                is_deleted.alias("_deleted"),
                version.alias("_version"),
            )
        )
        if len(self._stored.versions.current()) > self.max_parts:
            self._stored.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        versions = self._stored.versions.current()
        snapshot = _read_versions(
            self.spark,
            [version for version in versions if version.is_full],
            self.schema,
        )
        parts = [version for version in versions if not version.is_full]
        if not parts:
            return snapshot
        change_schema = (
            StructType([*self.schema])
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        changes = _read_versions(self.spark, parts, change_schema)
        latest_changes = changes
        if len(parts) > 1:
            version_rank = row_number().over(
                Window.partitionBy(self.keys).orderBy(desc("_version"))
            )
            latest_changes = changes.withColumn("_age", version_rank).filter(
                col("_age") == 1
            )
        unchanged = snapshot.join(changes, self.keys, "left_anti")
        return (
            latest_changes.filter(~col("_deleted"))
            .select(self.schema.names)
            .unionByName(unchanged)
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the stored table at ``path`` with ``df`` and return the written rows."""
    return StoredTable(df.sparkSession, path).replace(df)
