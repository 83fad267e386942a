"""Schema inference for many CSV files at once, with a separate schema per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    posexplode,
    size,
    when,
)

from tastegrid.functions.csv import is_well_formed, matches_whole, split_fields
from tastegrid.operators.sizing import broadcast_if_small
from tastegrid.workspace import checkpoint

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
TYPES = ("int", "bigint", "double", "string")


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits the value, or null if the value is empty."""
    is_integer = matches_whole(value, "-?[0-9]++")
    return (
        when(value == "", None)
        .when(is_integer & value.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(is_integer & value.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .when(matches_whole(value, r"-?[0-9]++(?:\.[0-9]++)?"), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )


def infer_schemas(
    lines: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return one row per file and column, with the inferred type and counts of non-empty and empty values.

    ``lines`` must have ``line_no`` and ``line_text``. A file's first line is its header, and its records are the other
    well-formed lines with the same field count. Files with an empty or malformed header are omitted.
    """
    keys = list(file_keys)
    line = col("line_text")
    header = col("header")
    headers = checkpoint(
        lines.groupBy(keys)
        .agg(min_by(line, "line_no").alias("header"))
        .filter((header != "") & is_well_formed(header))
        .withColumn("names", split_fields(header))
    )
    n_files, mean_bytes = headers.agg(
        count("*"), avg(octet_length(concat_ws("", *keys, header)))
    ).first()
    field_counts = headers.select(*keys, header, size("names").alias("width"))
    values = when(size("values") == col("width"), col("values"))
    column_stats = (
        lines.join(
            broadcast_if_small(
                field_counts, n_files, row_bytes=64 + int(mean_bytes or 0)
            ),
            keys,
        )
        .filter((line != header) & is_well_formed(line))
        .select(*keys, "width", split_fields(line).alias("values"))
        .select(*keys, posexplode(values).alias("place", "value"))
        .groupBy(*keys, "place")
        .agg(
            F.max(_narrowest_type(col("value"))).alias("type"),
            count_if(col("value") != "").alias("n_values"),
            count_if(col("value") == "").alias("n_empty"),
        )
    )
    return (
        headers.select(*keys, posexplode("names").alias("place", "column_name"))
        .join(column_stats, [*keys, "place"], "left")
        .fillna({"type": TYPES.index("string"), "n_values": 0, "n_empty": 0})
        .select(
            *keys,
            (col("place") + 1).cast("long").alias("position"),
            "column_name",
            lit(list(TYPES))[col("type")].alias("inferred_type"),
            "n_values",
            "n_empty",
        )
    )
