"""Tests that check job output against hand-computed results on small tables. All rows are synthetic."""

from __future__ import annotations

from math import log2, sqrt

import pytest

from tastegrid.cli import get_all_jobs
from tastegrid.jobs import exploring
from tests.odd_tables import NAN, START, write_rows
from tests.support import get_physical_plan, rows, read_output_table

YEAR_2001 = 1_000_000_000
YEAR_2004 = 1_100_000_000
MOVIES = [(1, "One", "A|B|A"), (2, "Twin", "A|"), (3, "Twin", "b"), (4, None, None)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *args, **tables):
        for table, records in tables.items():
            write_rows(tmp_path / f"{table}.parquet", table, records)
        return sorted(rows(get_all_jobs()[name](spark, str(tmp_path), *args)))

    return run_job


def with_null_timestamps(*ratings):
    return [(*rating, None) for rating in ratings]


def make_scored_rows(*scores):
    return [(*score, *[None] * (5 - len(score)), START) for score in scores]


def approx_rows(*expected):
    return [pytest.approx(row) for row in expected]


def test_describe_ratings(run):
    assert run(
        "describe_ratings",
        ratings=with_null_timestamps((1, 7, 2.0), (1, None, 10.0), (4, None, NAN)),
    ) == approx_rows(
        ("movie_id", 1, 7, None, 7, 7),
        ("rated_epoch", 0, None, None, None, None),
        ("rating", 2, 6, sqrt(32), 2, 10),
        ("user_id", 3, 2, sqrt(3), 1, 4),
    )


def test_matrix_tiles(run):
    ratings = with_null_timestamps(
        (0, 1000, 3.0), (999, 1999, 3.0), (-1, -1001, 99.0), (1, 1, NAN), (None, 1, 3.0)
    )
    assert run("matrix_tiles", ratings=ratings) == [(-1, -2, 99, 1), (0, 1, 3, 2)]


def test_positive_users(run):
    ratings = with_null_timestamps(
        (1, 1, 4.0), (1, 1, 5.0), (1, 2, 0.0), (2, 1, 3.5), (2, 1, 5.0), (3, 1, 9.0)
    )
    assert run("positive_users", ratings=ratings) == [(1, 2, 4, 4.5)]


def test_most_rated_movies(run):
    ratings = with_null_timestamps(
        (1, 3, 1.0), (1, 2, 1.0), (None, 4, None), (1, 4, 99.0), *[(1, 9, 1.0)] * 3
    )
    assert run("most_rated_movies", ratings=ratings, movies=MOVIES) == [
        (1, 4, None, 2),
        (2, 2, "Twin", 1),
        (3, 3, "Twin", 1),
    ]


def test_genre_rating_stats(run):
    ratings = with_null_timestamps(
        (1, 1, 5.0), (1, 2, 4.0), (2, 2, 3.0), (2, 3, 0.0), (2, 4, 5.0), (2, 9, 5.0)
    )
    assert run("genre_rating_stats", ratings=ratings, movies=MOVIES) == [
        ("A", 2, 2, 3, 1, 2, 4),
        ("B", 1, 1, 1, 1, 1, 5),
        ("b", 1, 0, 0, 0, 0, None),
    ]


def test_popularity_by_cohort(run):
    movie_timestamps = [
        (1, YEAR_2001),
        (1, YEAR_2004),
        (1, None),
        (1, -5),
        (2, YEAR_2001),
        (3, YEAR_2004),
        (4, 2**60),
    ]
    ratings = [(1, movie, 3.0, timestamp) for movie, timestamp in movie_timestamps] + [
        (1, 3, 0.0, YEAR_2001)
    ]
    assert run("popularity_by_cohort", ratings=ratings) == [
        (2001, 2, 5, 2.5, 4),
        (2004, 1, 1, 1, 1),
    ]


def test_infer_csv_schema(run):
    texts = ["a,b,c,d", '"-1",2147483648,1,', "a,b,c,d", ",1,1.5, 1", "1,2"]
    lines = [(line_no, "f", line_no, text) for line_no, text in enumerate(texts, 1)]
    assert [
        row[2:] for row in run("infer_csv_schema", rating_lines=lines, movie_lines=[])
    ] == [
        (1, "a", "int", 1, 1),
        (2, "b", "bigint", 2, 0),
        (3, "c", "double", 2, 0),
        (4, "d", "string", 1, 1),
    ]


def test_latest_ratings(run):
    ratings = [
        (1, 1, 5.0, None),
        (1, 1, 1.0, -7),
        (1, 1, 2.0, -7),
        (1, 1, 9.0, 8),
        (1, 2, 3.0, None),
    ]
    assert run("latest_ratings", ratings=ratings) == [
        (1, 1, 2, -7, 3),
        (1, 2, 3, None, 1),
    ]


def test_compare_models(run):
    scored = make_scored_rows(
        (1, 1, 4, 4, 1),
        (1, 2, 2, 2, 3),
        (2, 1, 3, 1, 3),
        (3, 1, 0, 0, 0),
        (4, 1, 5, 5, NAN),
    )
    reversed_ndcg = (2 + 4 / log2(3)) / (4 + 2 / log2(3))
    assert run("compare_models", scored_ratings=scored) == approx_rows(
        (4, sqrt(4 / 4), sqrt(10 / 4), 2, 1, (reversed_ndcg + 1) / 2, 1, 0, 1)
    )


def test_top_k_hit_metrics(run):
    long_list = [
        (1, rank, 5 if rank in (1, 4, 11) else 4, -rank) for rank in range(1, 13)
    ]
    scored = make_scored_rows(
        *long_list, (2, 2, 4.5, 1), (2, 1, 1, 1), (3, 1, 4, 1), (3, 2, 5, NAN)
    )
    assert run("top_k_hit_metrics", scored_ratings=scored) == approx_rows(
        (1, 3, 2, 0.2, 2 / 3, (1 / 1 + 2 / 4) / 3), (2, 1, 1, 0.1, 1, 1 / 2)
    )


def test_top_list_exposure(run):
    scored = make_scored_rows(
        (1, 9, 1, 9),
        (1, 1, None, 1),
        (1, 1, 1, 5),
        (1, 2, 1, 3),
        (2, 2, 1, 1),
        (2, 3, 1, NAN),
    )
    ratings = with_null_timestamps((1, 3, 2.0), (1, 3, 4.0), (2, 3, 0.0))
    assert run(
        "top_list_exposure", scored_ratings=scored, ratings=ratings, movies=MOVIES
    ) == [
        (1, 1, 1, 0),
        (2, 2, 1.5, 0),
        (3, 0, None, 1),
        (4, 0, None, 0),
    ]


def test_error_by_history_size(run):
    ratings = with_null_timestamps(
        *((1, movie, 3.0) for movie in range(5)), *[(2, 1, 3.0)] * 5
    )
    scored = make_scored_rows(
        (1, 1, 4, 1),
        (1, 2, 1, 2),
        (1, 3, 1, NAN),
        (1, 4, None, 1),
        (2, 1, 2, 2),
        (3, 1, 2, None),
    )
    assert run(
        "error_by_history_size", scored_ratings=scored, ratings=ratings
    ) == approx_rows(
        (0, 1, 1, 0, None, None), (1, 1, 1, 1, 0, 0), (5, 1, 3, 2, sqrt(5), 2)
    )


def test_index_ids_writes_output_tables(spark, run, tmp_path):
    actual = run(
        "index_ids",
        f"{tmp_path}/out",
        ratings=[(2**40, 7, 1.0, 1), (-3, 7, 2.0, 2), (None, 5, 3.0, 3)],
    )
    users = [(-3, 0, 1), (2**40, 1, 1)]
    movies = [(5, 0, 1), (7, 1, 2)]
    assert actual == [("movie", *entry) for entry in movies] + [
        ("user", *entry) for entry in users
    ]
    assert (
        sorted(rows(read_output_table(spark, tmp_path, "out/user_dictionary"))) == users
    )
    assert (
        sorted(rows(read_output_table(spark, tmp_path, "out/movie_dictionary")))
        == movies
    )
    assert set(rows(read_output_table(spark, tmp_path, "out/indexed_ratings"))) == {
        (1, 1, 1, 1),
        (0, 1, 2, 2),
        (None, 0, 3, 3),
    }


def test_index_names_writes_output_tables(spark, run, tmp_path):
    profiles = [
        (user, name, None, None)
        for user, name in enumerate(["a ", "a", None, "Z", "a", ""])
    ]
    dictionary = [("", 0, 1), ("Z", 1, 1), ("a", 2, 2), ("a ", 3, 1)]
    assert run("index_names", f"{tmp_path}/out", user_profiles=profiles) == dictionary
    assert (
        sorted(rows(read_output_table(spark, tmp_path, "out/name_dictionary")))
        == dictionary
    )
    assert [
        row[1]
        for row in sorted(
            rows(read_output_table(spark, tmp_path, "out/indexed_profiles"))
        )
    ] == [3, 2, None, 1, 2, 0]


def test_cache_table_writes_reports_from_cache(spark, run, tmp_path, monkeypatch):
    plans, original_publish = [], exploring.publish
    monkeypatch.setattr(
        exploring,
        "publish",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_publish(df, path),
    )
    ratings = with_null_timestamps((1, 7, 2.0), (2, 7, 5.0))
    assert run("cache_table", f"{tmp_path}/out", ratings=ratings) == ratings
    assert ["InMemoryTableScan" in plan for plan in plans] == [True] * 3
    assert rows(read_output_table(spark, tmp_path, "out/overview")) == [
        (2, 2, 1, 1, 3.5)
    ]
    assert rows(read_output_table(spark, tmp_path, "out/movie_counts")) == [(7, 2)]
    assert read_output_table(spark, tmp_path, "out/columns").count() == 4
    assert "InMemoryTableScan" not in get_physical_plan(
        spark.read.parquet(f"{tmp_path}/ratings.parquet")
    )
