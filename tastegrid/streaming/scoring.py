"""Streaming inference with a saved model, and error monitoring for a deployed model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.models.factors import FactorModel, with_cold_start_flag
from tastegrid.models.storage import SavedModel
from tastegrid.operators.changes import first_arrivals
from tastegrid.operators.errors import daily_errors
from tastegrid.sources import filesystem
from tastegrid.sources.by_user import BatchUsers, sort_by_user_bucket
from tastegrid.sources.store import KeyedTable, StoredTable
from tastegrid.streaming.runner import (
    LiveTable,
    computed_once,
    foreach_update_batch,
    start,
)

_SCORED_EVENTS_SCHEMA = "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, is_cold BOOLEAN, prediction DOUBLE"


def _load_pinned_model(
    spark: SparkSession, model_path: str, output_dir: str
) -> FactorModel:
    """Load the model version pinned for this stream, pinning the latest version on the first run."""
    pin_path = f"{output_dir}/model_version.json"
    if not filesystem.exists(spark, pin_path):
        filesystem.write_json(
            spark, pin_path, {"folder": SavedModel.newest(spark, model_path).folder}
        )
    return FactorModel.from_saved(
        SavedModel(spark, filesystem.read_json(spark, pin_path)["folder"])
    )


def score_events(
    events: DataFrame, model_path: str, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Score each new rating and append it once to ``scored_events``, using the training mean for cold-start rows.

    The model version stays pinned across restarts, even if a newer one has been saved. Each batch reads only the
    vectors of its own users.
    """
    spark = events.sparkSession
    model = _load_pinned_model(spark, model_path, output_dir)
    table = StoredTable(
        spark, f"{output_dir}/scored_events", StructType.fromDDL(_SCORED_EVENTS_SCHEMA)
    )
    user_vectors = StoredTable(spark, f"{output_dir}/user_vectors").replace_once(
        "pinned", lambda: sort_by_user_bucket(model.users)
    )

    def score_and_append(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            scored = replace(
                model, users=BatchUsers(batch).rows_in_bucketed(user_vectors)
            ).score(batch, spare_hot_keys=True)
            table.append(
                with_cold_start_flag(scored).fillna(model.mean_rating, ["prediction"]),
                label=f"batch{batch_id}",
            )

    writer = (
        first_arrivals(events)
        .writeStream.outputMode("update")
        .foreachBatch(score_and_append)
    )
    return LiveTable(start(spark, writer, output_dir, interval), table.read)


def error_monitor(
    scored: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the ``daily_errors`` table: request count, unscored request count and rating error per UTC day."""
    errors = daily_errors(scored)
    table = KeyedTable(
        scored.sparkSession, f"{output_dir}/daily_errors", errors.schema, ["score_day"]
    )
    return LiveTable(
        foreach_update_batch(errors, table.upsert, output_dir, interval), table.read
    )
