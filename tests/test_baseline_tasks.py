"""Tests for the partitioning of baseline model trials. All ratings are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import count

from tastegrid.models import baseline
from tastegrid.operators.skew import with_group_aggregate
from tastegrid.plans.validation import fold_trials
from tests.support import get_physical_plan, rows


def test_partition_count_scales_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr(baseline, "GROUPING_ROWS", 20)
    ratings = spark.range(400).selectExpr(
        "id DIV 20 AS user_id", "id % 23 AS movie_id", "1.0D + id % 5 AS rating"
    )
    plan = get_physical_plan(
        baseline.Baseline().predict_trials(fold_trials(ratings, [3], 0))
    )
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan)) == {
        ("user_id", "20")
    }


def test_group_aggregate_handles_skewed_and_regular_keys(spark):
    df = spark.range(30).selectExpr("greatest(id DIV 2, 9) AS key", "id")
    actual = with_group_aggregate(
        df, "key", count("*").alias("size"), n_tasks=3, hot_rows=5
    )
    assert sorted(rows(actual)) == [
        (max(i // 2, 9), i, 20 if i < 20 else 2) for i in range(30)
    ]
