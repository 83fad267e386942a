"""Query plan tests for inputs too large to broadcast and skewed so that one key holds a third of the rows."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from tastegrid.models import alternation, baseline
from tastegrid.models.als import Als
from tastegrid.operators.errors import regression_metrics
from tastegrid.sources.by_user import BatchUsers, sort_by_user_bucket
from tastegrid.sources.store import publish
from tastegrid.workspace import checkpoint
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_scoring_uses_skew_joins_for_hot_user_and_movie_keys(
    spark, model, configure, no_automatic_broadcasts
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    pairs_df = spark.range(0, 30_000, 1, 8).select(
        when(col("id") % 3 == 0, 10).otherwise(col("id")).alias("user_id"),
        when(col("id") % 3 == 1, 77).otherwise(col("id")).alias("movie_id"),
        xxhash64("id").alias("request"),
    )
    scored_df = replace(model, n_movies=10**9).score(pairs_df)
    assert scored_df.toArrow().num_rows == 30_000
    assert "Broadcast" not in get_physical_plan(scored_df)
    assert get_physical_plan(scored_df).count("skew=true") == 2


def get_last_iteration_shuffle_inputs(monkeypatch, module, run_iterations):
    """Return the child operator of each shuffle in the physical plan of the last movie-side update."""
    plans = []
    monkeypatch.setattr(
        module,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    run_iterations()
    return [
        child
        for line, child in pairwise(plans[-2].splitlines())
        if "ENSURE_REQUIREMENTS" in line
    ]


def test_alternating_offsets_shuffle_only_per_movie_aggregates(
    ratings, monkeypatch, no_automatic_broadcasts
):
    (node,) = get_last_iteration_shuffle_inputs(
        monkeypatch, baseline, lambda: baseline.alternating_offsets(ratings, 2)
    )
    assert "HashAggregate(keys=[movie_id" in node


def test_als_iteration_shuffles_twice_without_reshuffling_ratings(ratings, monkeypatch):
    plans = []
    monkeypatch.setattr(
        alternation,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    Als(rank=2, iterations=2, block_rows=100, checkpoint_interval=1).fit(ratings)
    lines = plans[-1].splitlines()
    (cogroup_index,) = (index for index, line in enumerate(lines) if "CoGroups" in line)
    assert "InMemoryTableScan" in lines[cogroup_index + 2]
    # Ignore exchanges in the cached relation's plan, which is indented further.
    cache_indent = next(line.index("==") for line in lines if "== Final Plan" in line)
    assert sum(0 <= line.find("Exchange") < cache_indent for line in lines) == 2


def test_als_trains_on_balanced_blocks_despite_movie_skew(spark, monkeypatch):
    ratings_df = spark.range(30_000).selectExpr(
        "id DIV 3 AS user_id", "if(id % 3 = 0, 77, id % 50) AS movie_id"
    )
    ratings_df = ratings_df.withColumn(
        "rating", expr("(1 + user_id % 2) * (1 + movie_id % 3 / 2)")
    )
    original_sums = alternation._SideRatings.sums

    def sums_with_size_check(side, *args):
        assert side.n_ratings.max() < 1_500 and side.n_ratings.sum() < 4_500
        return original_sums(side, *args)

    monkeypatch.setattr(alternation._SideRatings, "sums", sums_with_size_check)
    model = Als(rank=2, iterations=4, reg_param=0.01, block_rows=3_750).fit(ratings_df)
    assert model.movies.filter("movie_id = 77").first().n_ratings == 10_000
    assert regression_metrics(model.score(ratings_df)).first().rmse < 0.05


def test_small_batch_lookup_pushes_down_bucket_filter_and_avoids_sort_merge(
    spark, tmp_path, no_automatic_broadcasts
):
    users_df = publish(
        sort_by_user_bucket(spark.range(5_000).toDF("user_id")), str(tmp_path)
    )
    matched_df = BatchUsers(spark.range(7, 8).toDF("user_id")).rows_in_bucketed(
        users_df
    )
    assert "EqualTo(user_bucket" in get_physical_plan(matched_df)
    assert "SortMergeJoin" not in get_physical_plan(matched_df)
    assert rows(matched_df) == [(7,)]
    assert rows(BatchUsers(users_df.limit(0)).rows_in_bucketed(users_df)) == []


def test_predictions_are_unchanged_after_cache_eviction(spark, ratings):
    model = Als(rank=3, iterations=3).fit(ratings)
    expected = model.score(ratings).toArrow()
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(model.score(ratings), expected)
