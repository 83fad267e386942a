"""Tests that streaming jobs produce correct output across multiple micro-batches and mid-batch failures."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from tastegrid.jobs import streams, training
from tastegrid.jobs.fragments import RATE_EVENTS
from tastegrid.sources.tables import stream_table
from tastegrid.streaming import feed
from tests import odd_tables
from tests.odd_tables import START
from tests.support import assert_same_rows, query, rows, stop_before_writing, vectors


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


class IncrementalSource:
    """A source directory where one table is written incrementally in three batches."""

    def __init__(self, folder, odd_dir, table):
        shutil.copytree(
            odd_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.folder, self.table = folder, table

    def deliver(self, batch):
        batch_rows = getattr(odd_tables, self.table)()[batch::3]
        odd_tables.write_rows(
            self.folder / f"{self.table}.parquet" / f"{batch}.parquet",
            self.table,
            batch_rows,
        )
        return str(self.folder)


def remove_checkpoint_commit(output_dir, batch):
    """Delete the batch's commit log entry to simulate a crash right after its writes and force a replay."""
    for name in (f"{batch}", f".{batch}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "source", "table"),
    [
        ("stream_current_ratings", "rating_events", "current_ratings"),
        ("stream_movie_stats", "rating_events", "movie_stats"),
        ("stream_daily_top_movies", "rating_events", "chart"),
        ("stream_user_eligibility", "rating_events", "eligible_users"),
        ("stream_error_monitor", "scored_ratings", "daily_errors"),
    ],
)
def test_stream_matches_batch_query_after_failure_and_replay(
    spark, odd_dir, tmp_path, name, source, table
):
    job = getattr(streams, name)
    inputs = IncrementalSource(tmp_path / "data", odd_dir, source)
    out = tmp_path / "out"
    job(spark, inputs.deliver(0), str(out))
    with stop_before_writing(table):
        job(spark, inputs.deliver(1), str(out))
    job(spark, str(inputs.folder), str(out))
    remove_checkpoint_commit(out, batch=1)
    job(spark, str(inputs.folder), str(out))
    expected = query(odd_dir, getattr(streams, f"{name.upper()}_SQL"))
    assert_same_rows(job(spark, inputs.deliver(2), str(out)), expected)
    assert expected.num_rows


def test_late_event_does_not_restore_deleted_rating(spark, tmp_path):
    def process_event(event_id, event_type, rating, day):
        event = (event_id, 1, 1, event_type, rating, START.replace(day=day), START)
        odd_tables.write_rows(tmp_path / "draft", "rating_events", [event])
        (tmp_path / "draft").rename(
            tmp_path / "rating_events.parquet" / f"{event_id}.parquet"
        )
        stream.query.processAllAvailable()
        return rows(stream.read().select("rating"))

    (tmp_path / "rating_events.parquet").mkdir()
    stream = feed.current_ratings(
        stream_table(spark, str(tmp_path), "rating_events"),
        f"{tmp_path}/out",
        "1 second",
    )
    try:
        assert process_event(1, "rate", 2.0, day=1) == [(2.0,)]
        assert process_event(2, "delete", None, day=5) == []
        assert process_event(3, "rate", 3.0, day=4) == []
        assert process_event(4, "rate", 4.0, day=5) == [(4.0,)]
    finally:
        stream.query.stop()


def test_events_are_scored_exactly_once_by_same_model_across_restarts_and_fold_ins(
    spark, model, odd_dir, tmp_path
):
    inputs = IncrementalSource(tmp_path / "data", odd_dir, "rating_events")
    out = tmp_path / "out"
    model.save(f"{out}/model")
    streams.stream_score_events(spark, inputs.deliver(0), str(out))
    assert not training.fold_in_new_users(spark, odd_dir, str(out)).isEmpty()
    streams.stream_score_events(spark, inputs.deliver(1), str(out))
    replace(model, users=model.users.limit(1), mean_rating=1.0).save(f"{out}/model")
    remove_checkpoint_commit(out, batch=1)
    scored_df = streams.stream_score_events(spark, inputs.deliver(2), str(out))

    events = query(
        odd_dir,
        f"WITH {RATE_EVENTS} SELECT event_id, user_id, movie_id, rating FROM rate_events",
    )
    assert_same_rows(scored_df.select(events.column_names), events)
    user_factors = vectors(model.users)
    movie_factors = vectors(model.movies)
    for row in scored_df.collect():
        assert row.is_cold == (
            row.user_id not in user_factors or row.movie_id not in movie_factors
        )
        expected = (
            model.mean_rating
            if row.is_cold
            else user_factors[row.user_id] @ movie_factors[row.movie_id]
        )
        assert row.prediction == pytest.approx(expected)
