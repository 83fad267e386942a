"""Tables maintained from the rating event stream. Late or duplicate delivery does not affect their final contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, col, count, count_if, desc, size

from tastegrid.functions.dates import utc_date
from tastegrid.functions.ratings import MIN_HISTORY, is_liked, is_rate_event
from tastegrid.operators.changes import distinct_rate_events, last_events
from tastegrid.operators.matrix import PAIR_KEYS
from tastegrid.operators.numbering import top_per_group
from tastegrid.operators.quality import standardize_ratings
from tastegrid.operators.users import short_histories, with_short_history
from tastegrid.sources.by_user import BatchUsers, sort_by_user_bucket
from tastegrid.sources.store import KeyedTable, StoredTable
from tastegrid.streaming.runner import LiveTable, computed_once, foreach_update_batch

_CHART_SCHEMA = (
    "event_day DATE, position BIGINT, movie_id BIGINT, title STRING, n_ratings BIGINT"
)
_NEW_MOVIES_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, n_before BIGINT, first_rated_at TIMESTAMP"
)
_ELIGIBLE_USERS_SCHEMA = (
    "user_id BIGINT, n_before BIGINT, n_new BIGINT, eligible_at TIMESTAMP"
)


def current_ratings(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the ``current_ratings`` table: the latest rating per user-movie pair, unless it was later deleted.

    Deletes are kept in state as tombstones, so a late-arriving older rating does not restore a deleted pair.
    """
    latest = last_events(events)
    table = KeyedTable(
        events.sparkSession,
        f"{output_dir}/current_ratings",
        latest.drop("kind").schema,
        PAIR_KEYS,
    )

    def upsert_batch(updates: DataFrame) -> None:
        table.upsert(updates, delete_where=col("kind") == "delete")

    return LiveTable(
        foreach_update_batch(latest, upsert_batch, output_dir, interval), table.read
    )


def movie_stats(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain the ``movie_stats`` table: rating count, like count, mean rating and last rating time per movie."""
    stats = (
        distinct_rate_events(events)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            count_if(is_liked()).alias("n_liked"),
            avg("rating").alias("mean_rating"),
            F.max("event_time").alias("last_rated_at"),
        )
    )
    table = KeyedTable(
        events.sparkSession, f"{output_dir}/movie_stats", stats.schema, ["movie_id"]
    )
    return LiveTable(
        foreach_update_batch(stats, table.upsert, output_dir, interval), table.read
    )


def daily_top_movies(
    events: DataFrame,
    movies: DataFrame,
    output_dir: str,
    n: int = 10,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the ``chart`` table: the ``n`` most-rated catalogue movies per UTC day.

    Counts only increase, so a day's new top ``n`` can be computed from its previous one and the batch's updated counts.
    """
    spark = events.sparkSession
    counts = (
        distinct_rate_events(events)
        .groupBy(utc_date("event_time").alias("event_day"), "movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    chart = KeyedTable(
        spark, f"{output_dir}/chart", _CHART_SCHEMA, ["event_day", "position"]
    )

    def upsert_batch(updates: DataFrame) -> None:
        with computed_once(updates):
            updated_entries = updates.join(
                movies.select("movie_id", "title"), "movie_id"
            )
            unchanged_entries = (
                chart.read()
                .join(updates.select("event_day").distinct(), "event_day", "left_semi")
                .join(updates, ["event_day", "movie_id"], "left_anti")
            )
            candidates = updated_entries.unionByName(unchanged_entries.drop("position"))
            chart.upsert(
                top_per_group(
                    candidates, ["event_day"], [desc("n_ratings"), "movie_id"], n
                )
            )

    return LiveTable(
        foreach_update_batch(counts, upsert_batch, output_dir, interval), chart.read
    )


def _newly_eligible(new_movies: DataFrame, min_movies: int) -> DataFrame:
    earliest_ratings = top_per_group(
        new_movies, ["user_id"], ["first_rated_at"], min_movies
    )
    qualifying_ratings = earliest_ratings.filter(
        col("n_before") + col("position") == min_movies
    )
    new_counts = new_movies.groupBy("user_id").agg(count("*").alias("n_new"))
    return qualifying_ratings.join(new_counts, "user_id").withColumnRenamed(
        "first_rated_at", "eligible_at"
    )


def user_eligibility(
    events: DataFrame,
    ratings: DataFrame,
    output_dir: str,
    min_movies: int = MIN_HISTORY,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the ``eligible_users`` table: users who reached ``min_movies`` rated movies via the stream, and when.

    ``ratings`` holds the history from before the stream and is summarised once, on the first run. Events are
    aggregated to one row per user-movie pair before the join to that summary, to avoid skew from very active accounts.
    """
    spark = events.sparkSession
    histories = StoredTable(spark, f"{output_dir}/histories").replace_once(
        f"below{min_movies}",
        lambda: sort_by_user_bucket(
            short_histories(standardize_ratings(ratings), min_movies)
        ),
    )
    first_ratings = (
        events.filter(is_rate_event())
        .groupBy(PAIR_KEYS)
        .agg(F.min("event_time").alias("first_rated_at"))
    )
    new_movies = KeyedTable(
        spark, f"{output_dir}/new_movies", _NEW_MOVIES_SCHEMA, PAIR_KEYS
    )
    eligible_users = KeyedTable(
        spark, f"{output_dir}/eligible_users", _ELIGIBLE_USERS_SCHEMA, ["user_id"]
    )

    def upsert_batch(updates: DataFrame) -> None:
        with computed_once(updates):
            batch_users = BatchUsers(updates)
            with_history = with_short_history(
                updates, batch_users.rows_in_bucketed(histories)
            )
            unseen = with_history.filter(~array_contains("seen", col("movie_id")))
            new_movies.upsert(unseen.withColumn("n_before", size("seen").cast("long")))
            eligible_users.upsert(
                _newly_eligible(batch_users.rows_in(new_movies.read()), min_movies)
            )

    return LiveTable(
        foreach_update_batch(first_ratings, upsert_batch, output_dir, interval),
        eligible_users.read,
    )
