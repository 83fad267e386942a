from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tastegrid.jobs import profiling
from tastegrid.jobs.fragments import IS_VALID
from tastegrid.operators.bootstrap import bootstrap_mean_interval
from tests.support import data_dir, query, read_valid_ratings


@pytest.fixture(params=["odd rows", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir(request.param)


def test_monthly_estimates_approximate_exact_cumulative_counts(spark, folder):
    ratings_by_month = defaultdict(list)
    for row in query(
        folder,
        f"FROM ratings WHERE {IS_VALID} AND rated_epoch BETWEEN 0 AND 253402300799",
    ).to_pylist():
        ratings_by_month[
            (date(1970, 1, 1) + timedelta(seconds=row["rated_epoch"])).replace(day=1)
        ].append(row)
    months = sorted(profiling.approx_matrix_growth(spark, folder).collect())
    assert [month.month_start for month in months] == sorted(ratings_by_month)
    users, movies = Counter(), Counter()
    for month in months:
        users.update(row["user_id"] for row in ratings_by_month[month.month_start])
        movies.update(row["movie_id"] for row in ratings_by_month[month.month_start])
        assert month.n_ratings == users.total()
        assert (month.approx_users, month.approx_movies) == pytest.approx(
            (len(users), len(movies)), rel=0.03
        )
        n_cells = month.approx_users * month.approx_movies
        assert month.approx_density_pct == pytest.approx(
            100 * month.n_ratings / n_cells
        )


@pytest.mark.parametrize("stratum_users", [70, 1_000])
def test_bootstrap_interval_width_is_independent_of_stratification(
    spark, stratum_users
):
    """With users split evenly between 0 and 1, the resampled mean is a scaled binomial regardless of the strata."""
    users_df = spark.range(400).selectExpr("id AS user_id", "double(id >= 200) AS hit")
    interval = bootstrap_mean_interval(
        users_df, "hit", stratum_users=stratum_users
    ).first()
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (0.5 - 1.96 / 40, 0.5 + 1.96 / 40), abs=0.008
    )


def test_activity_quantile_rank_error_is_within_half_a_percentage_point(spark, folder):
    valid_rows = read_valid_ratings(folder)
    users = Counter(row[0] for row in valid_rows)
    movies = Counter(row[1] for row in valid_rows)
    activity = {
        "user": np.array(list(users.values())),
        "movie": np.array(list(movies.values())),
    }
    report = profiling.approx_activity_quantiles(spark, folder).collect()
    assert {row[:2] for row in report} == {
        (side, percent) for side in activity for percent in (25, 50, 75, 90, 99)
    }
    for row in report:
        counts = activity[row.side]
        assert (row.n_ids, row.max_activity) == (len(counts), counts.max())
        assert row.activity in counts
        assert (
            100 * np.mean(counts < row.activity) - 0.5
            <= row.pct
            <= 100 * np.mean(counts <= row.activity) + 0.5
        )
