from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from tastegrid.operators import indexing
from tastegrid.operators.numbering import (
    number_rows,
    number_within_groups,
    top_per_group,
)
from tastegrid.operators.skew import skew_aware_left_join
from tastegrid.sources.tables import read_table
from tastegrid.sources.views import local_table
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    choice = random.Random(0).choice
    records = [
        (choice([1] * 8 + [None] * 5 + list(range(2, 12))), choice([None, 1, 2, 3]), i)
        for i in range(600)
    ]
    return local_table(spark, records, "key INT, score INT, serial INT")


def test_rows_are_numbered_and_returned_in_sort_order(skewed, many_partitions):
    numbered = rows(number_rows(skewed, [desc("score"), "serial"]))
    assert [row[-1] for row in numbered] == list(range(1, 601))
    assert numbered == sorted(numbered, key=lambda row: (-(row[1] or 0), row[2]))


def test_identical_rows_are_distributed_across_partitions(spark, many_partitions):
    numbered = number_rows(
        spark.range(0, 800, 1, 8).select((col("id") < 0).alias("same")), ["same"]
    )
    row_partitions = rows(numbered.select("position", spark_partition_id()))
    assert [position for position, _ in row_partitions] == list(range(1, 801))
    assert (
        max(Counter(partition_id for _, partition_id in row_partitions).values()) <= 200
    )


def test_skewed_group_numbering_matches_window_row_number(skewed, many_partitions):
    sort_orders = {
        "first": [desc("score"), "serial"],
        "second": ["score", desc("first")],
    }
    expected = skewed
    for name, sort_cols in sort_orders.items():
        window = Window.partitionBy("key").orderBy(*sort_cols)
        expected = expected.withColumn(name, row_number().over(window).cast("long"))
    numbered = number_within_groups(skewed, ["key"], sort_orders, hot_rows=50)
    assert_same_rows(numbered, expected)
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(
                    numbered.select("key", spark_partition_id())
                )
                if key == 1
            }
        )
        >= 3
    )


def test_skew_aware_join_broadcasts_hot_keys_and_matches_left_join(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = local_table(
        spark, [(1, "hot"), (2, "cold"), (2**40, "unused")], "key BIGINT, name STRING"
    )
    actual = skew_aware_left_join(skewed, lookup_df, "key", hot_rows=50)
    assert "BroadcastHashJoin" in get_physical_plan(actual)
    assert_same_rows(actual, skewed.join(lookup_df, "key", "left"))


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["serial"], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    with pytest.raises(ValueError, match="at least 1"):
        top_per_group(skewed, ["key"], ["serial"], 0)


def test_id_encoding_round_trip(ratings, many_partitions):
    dictionary = indexing.id_dictionary(ratings)
    indexed = indexing.encode_ids(ratings, dictionary)
    assert indexed.columns == ["user_idx", "movie_idx", "rating", "rated_epoch"]
    assert_same_rows(indexing.decode_ids(indexed, dictionary), ratings)


def test_name_encoding_round_trip(spark, odd_dir, many_partitions):
    profiles = read_table(spark, odd_dir, "user_profiles")
    dictionary = indexing.value_dictionary(profiles, "user_name")
    names = sorted({row.user_name for row in profiles.collect()} - {None})
    assert rows(dictionary.select("idx", "user_name")) == list(enumerate(names))
    indexed = indexing.encode_values(profiles, dictionary, "user_name", "name_idx")
    assert_same_rows(
        indexing.decode_values(indexed, dictionary, "user_name", "name_idx"), profiles
    )


def test_id_gaps_at_int64_boundaries(spark):
    ids = [(-(2**63), 1), (-1, 2), (2**63 - 1, 2)]
    gaps = indexing.id_gaps(local_table(spark, ids, "user_id BIGINT, movie_id BIGINT"))
    assert sorted(rows(gaps)) == [
        ("user", 1 - 2**63, -2, 2**63 - 2),
        ("user", 0, 2**63 - 2, 2**63 - 1),
    ]
