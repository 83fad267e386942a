"""Tests that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from __future__ import annotations

import sys

import pytest

from tastegrid.cli import get_all_jobs
from tests.support import assert_same_rows, data_dir, get_physical_plan, query

JOBS = {
    name: (job, text)
    for name, job in get_all_jobs().items()
    if (text := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
REPORTS_WITH_FIXED_ROWS = [
    "ratings_overview",
    "describe_ratings",
    "matrix_density",
    "validate_ratings",
    "fold_training_sets",
    "cold_start_report",
    "cold_start_policies",
    "regression_metrics",
    "ndcg_summary",
    "compare_models",
    "baseline_grid_search",
]
SORT_KEYS = {
    "sort_by_item": "movie_id",
    "movie_rating_counts": "movie_id",
    "sort_by_prediction": "position",
    "user_ranked_movies": "position",
}


def assert_job_matches_sql(spark, name, input_dir):
    job, sql = JOBS[name]
    result = job(spark, input_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_same_rows(result, query(input_dir, sql))
    result.unpersist()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(spark, name):
    assert_job_matches_sql(spark, name, data_dir("sf0.001"))


@pytest.mark.parametrize(("name", "column"), SORT_KEYS.items())
def test_job_sort_order_matches_sql(spark, odd_dir, configure, name, column):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job, sql = JOBS[name]
    assert [row[column] for row in job(spark, odd_dir).collect()] == query(
        odd_dir, sql
    )[column].to_pylist()
