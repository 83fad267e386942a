"""The rating service's Parquet tables. Each is a ``<name>.parquet`` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tastegrid.sources import filesystem

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "user_profiles": "user_id BIGINT, user_name STRING, segment STRING, joined_at TIMESTAMP",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "rating_events": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, kind STRING, rating DOUBLE, "
        "event_time TIMESTAMP, logged_at TIMESTAMP"
    ),
    "scored_ratings": (
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction FLOAT, rival_prediction FLOAT, "
        "scored_at TIMESTAMP"
    ),
}

# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "float": ("double",),
    "timestamp": ("timestamp_ntz",),
}

# Process a backlog in micro-batches of at most this many files to limit reprocessing after a failure.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validate it and cast it to its declared schema.

    Raises ``ValueError`` if a column is missing and ``TypeError`` if one has an incompatible type. Passing the
    schema to the reader instead would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    if df.schema == expected_schema:
        return df
    if missing := [
        column for column in expected_schema.names if column not in df.columns
    ]:
        raise ValueError(
            f"table {name} lacks the columns {missing}; it has {df.columns}"
        )
    for field in expected_schema:
        actual_type = df.schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type and actual_type not in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            raise TypeError(
                f"{name}.{field.name} must be of type {expected_type}, not {actual_type}"
            )
    return df.select(
        [col(field.name).cast(field.dataType) for field in expected_schema]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, starting with its existing files and then picking up new ones."""
    filesystem.require_input(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts a single file via a glob, so add braces to turn the path into one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
