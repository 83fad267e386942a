"""Dictionary encoding of sparse ids and strings as contiguous integers, and id gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, try_subtract

from tastegrid.operators.matrix import SIDES, id_counts, select_side
from tastegrid.operators.numbering import number_rows


def id_dictionary(ratings: DataFrame) -> DataFrame:
    """Build ``(side, id, idx, n_rows)``, indexing users and movies separately from 0 in id order."""
    indexed = number_rows(id_counts(ratings), ["id"], "idx", within=["side"], start=0)
    return indexed.select("side", "id", "idx", "n_rows")


def value_dictionary(
    df: DataFrame, key_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Build ``(<key_col>, idx, <count_col>)``, indexing a column's distinct non-null values from 0 in sort order."""
    value_counts = (
        df.filter(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(count("*").alias(count_col))
    )
    return number_rows(value_counts, [key_col], "idx", start=0).select(
        key_col, "idx", count_col
    )


def _map_column(
    df: DataFrame, mapping: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Replace ``old_col`` with ``new_col`` from the ``mapping`` lookup table, preserving nulls."""
    return df.join(mapping, old_col, "left").select(
        [new_col if name == old_col else name for name in df.columns]
    )


def encode_values(
    df: DataFrame, dictionary: DataFrame, key_col: str, index_col: str
) -> DataFrame:
    """Replace ``key_col`` with its indices from a :func:`value_dictionary`."""
    return _map_column(
        df, dictionary.select(key_col, col("idx").alias(index_col)), key_col, index_col
    )


def decode_values(
    df: DataFrame, dictionary: DataFrame, key_col: str, index_col: str
) -> DataFrame:
    """Restore the values encoded by :func:`encode_values`."""
    return _map_column(
        df, dictionary.select(key_col, col("idx").alias(index_col)), index_col, key_col
    )


def encode_ids(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``movie_id`` with ``user_idx`` and ``movie_idx`` from an :func:`id_dictionary`."""
    for side in SIDES:
        ratings = encode_values(
            ratings, select_side(dictionary, side, "idx"), f"{side}_id", f"{side}_idx"
        )
    return ratings


def decode_ids(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Restore the ids encoded by :func:`encode_ids`."""
    for side in SIDES:
        encoded = decode_values(
            encoded, select_side(dictionary, side, "idx"), f"{side}_id", f"{side}_idx"
        )
    return encoded


def id_gaps(ratings: DataFrame) -> DataFrame:
    """Return ``(side, gap_start, gap_end, n_missing)`` for each unused range between adjacent ids."""
    ids = id_dictionary(ratings)
    current_ids = ids.select("side", "idx", col("id").alias("lower"))
    next_ids = ids.select(
        "side", (col("idx") - 1).alias("idx"), col("id").alias("higher")
    )
    start = col("lower") + 1
    end = col("higher") - 1
    return (
        current_ids.join(next_ids, ["side", "idx"])
        .filter(start <= end)
        .select(
            "side",
            start.alias("gap_start"),
            end.alias("gap_end"),
            try_subtract(end, col("lower")).alias("n_missing"),
        )
    )
