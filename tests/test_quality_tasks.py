"""Tests for the partitioning of the ratings data quality report. All ratings are synthetic."""

from __future__ import annotations

from tastegrid.operators import quality
from tests.support import get_physical_plan, rows


def test_duplicates_are_counted_only_after_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPING_ROWS", 20)
    ratings = spark.range(400).selectExpr(
        "id % 100 AS user_id", "id % 4 AS movie_id", "1.0D + id % 5 AS rating"
    )
    report = quality.quality_report(ratings, spark.range(3).toDF("movie_id"))
    _, pre_shuffle_plan = get_physical_plan(report).split(", 20), REPARTITION_BY_NUM")
    assert "Aggregate" not in pre_shuffle_plan.split("Range")[0]
    assert rows(report.filter("n_rows > 0")) == [("valid", 400, 300, 100, 0)]
