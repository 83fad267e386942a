from __future__ import annotations

from datetime import date

import pytest

from tastegrid.jobs import fragments as sql
from tastegrid.jobs import training
from tastegrid.models.baseline import Baseline
from tastegrid.plans.backtest import list_hit_metrics, yearly_backtest
from tastegrid.sources.views import local_table
from tests.support import assert_same_rows, data_dir, query, rows


def test_each_year_is_predicted_from_earlier_years_only(ratings, odd_dir):
    year_expr = "CASE WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN year(make_timestamp(rated_epoch * 1000000)) END"
    trials = [
        sql.baseline_trial(f"{year_expr} < {year}", f"{year_expr} = {year}", year=year)
        for year in (2021, 2022, 2023)
    ]
    expected = query(odd_dir, f"WITH {sql.VALID} {' UNION ALL '.join(trials)}")
    assert_same_rows(
        yearly_backtest(ratings, predictor=Baseline()).drop("n_test", "n_after"),
        expected,
    )


def test_ratings_after_as_of_date_are_counted_and_excluded(ratings, odd_dir):
    future_ratings = query(
        odd_dir,
        f"WITH {sql.VALID} FROM valid WHERE rated_epoch BETWEEN 1577836800 AND 253402300799",
    )
    report = yearly_backtest(
        ratings, n_years=1, predictor=Baseline(), as_of=date(2019, 12, 31)
    )
    assert rows(report.select("year", "n_after")) == [(2019, future_ratings.num_rows)]


def test_users_without_hits_or_recommendations_count_as_misses(spark):
    recommendations = local_table(
        spark,
        [(1, 1, 5), (1, 2, 6), (2, 1, 5), (4, 1, 5)],
        "user_id INT, position INT, movie_id INT",
    )
    liked = local_table(
        spark, [(1, 6), (1, 7), (2, 6), (3, 5)], "user_id INT, movie_id INT"
    )
    assert list_hit_metrics(recommendations, liked).first() == pytest.approx(
        (3, 1 / 3, 1 / 6)
    )


def test_implicit_model_has_higher_hit_rate_than_explicit(spark):
    explicit, implicit = sorted(
        rows(training.catalogue_hit_rate(spark, data_dir("sf0.01")))
    )
    assert explicit[1] == implicit[1] > 100
    assert implicit[2] > max(explicit[2], 0.1)
