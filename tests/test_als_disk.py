"""Tests for executor disk usage during ALS training. All ratings are synthetic."""

from __future__ import annotations

from tastegrid.models import alternation
from tastegrid.models.als import Als
from tastegrid.workspace import checkpoint
from tests.support import shuffle_ids_on_disk


def test_message_shuffle_files_are_removed_at_each_checkpoint(spark, monkeypatch):
    ratings = spark.range(400).selectExpr(
        "id DIV 20 AS user_id", "id % 23 AS movie_id", "1.0D + id % 5 AS rating"
    )
    initial_shuffle_ids = shuffle_ids_on_disk(spark)
    refs_to_prevent_gc = []
    remaining_shuffle_ids = []

    def tracking_checkpoint(df):
        refs_to_prevent_gc.append(df)
        remaining_shuffle_ids.append(shuffle_ids_on_disk(spark) - initial_shuffle_ids)
        return checkpoint(df)

    monkeypatch.setattr(alternation, "checkpoint", tracking_checkpoint)
    Als(rank=2, iterations=4, checkpoint_interval=1).fit(ratings)
    after_first, _, after_third = remaining_shuffle_ids[-3:]
    assert set() < after_third <= after_first
