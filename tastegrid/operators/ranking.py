"""Ranked lists and their quality.

A list is ordered by descending prediction; ties go to the lower movie id, then to the higher rating. The gain
of a row is its rating, so NDCG rewards the order of graded ratings and not only hits and misses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tastegrid.functions.metrics import discounted_gain, mse
from tastegrid.functions.ratings import is_liked, is_number
from tastegrid.operators.cold_start import drop_unscored
from tastegrid.operators.matrix import PAIR_KEYS, rater_counts
from tastegrid.operators.numbering import (
    number_rows,
    number_within_groups,
    top_per_group,
)
from tastegrid.operators.reports import with_every_label
from tastegrid.sources.views import run_sql

SCORED_COLUMNS = [*PAIR_KEYS, "rating", "prediction"]

# What to do with a rated row that has no prediction: leave it out, or rank it above all others.
UNSCORED_POLICIES = ("drop", "first")

# Equal rows are counted, numbered by running sums within narrow bands of the prediction, and expanded again in
# pieces. So not even a shared account's list has to pass through one task.
_USER_MOVIES_SQL = """
    WITH equal_rows AS (
        SELECT user_id, movie_id, rating, prediction, width_bucket(prediction, 0, 6, 4096) AS band, count(*) AS n
        FROM IDENTIFIER(:scored_view) AS scored LEFT SEMI JOIN IDENTIFIER(:movies_view) AS movies USING (movie_id)
        WHERE user_id = :user_id AND nanvl(rating, NULL) IS NOT NULL AND nanvl(prediction, NULL) IS NOT NULL
        GROUP BY user_id, movie_id, rating, prediction
    ),
    bands AS (
        SELECT user_id, band, sum(sum(n)) OVER (PARTITION BY user_id ORDER BY band DESC) - sum(n) AS n_above
        FROM equal_rows GROUP BY user_id, band
    ),
    placed AS (
        SELECT *, n_above + sum(n) OVER (PARTITION BY band ORDER BY prediction DESC, movie_id, rating DESC) AS last
        FROM equal_rows JOIN bands USING (user_id, band)
    )
    SELECT position, placed.user_id, movie_id, placed.rating, placed.prediction, movies.title, movies.genres
    FROM placed JOIN IDENTIFIER(:movies_view) AS movies USING (movie_id)
    LATERAL VIEW explode(sequence(placed.last - placed.n + 1, placed.last, 65536)) AS piece
    LATERAL VIEW explode(sequence(piece, least(piece + 65535, placed.last))) AS position
    ORDER BY position
"""


def _predicted_order(score: str = "prediction") -> list[Column]:
    return [desc(score), asc("movie_id"), desc("rating")]


def _ideal_order() -> list[Column]:
    return [desc("rating"), asc("movie_id"), asc("position")]


def _dcg(position: str, cutoff: Column | None = None) -> Column:
    gain = discounted_gain(position)
    return F.sum(gain if cutoff is None else when(col(position) <= cutoff, gain))


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to every row whose movie is in the catalogue, and drop the others."""
    return df.join(movies, "movie_id").select(*df.columns, "title", "genres")


def sort_by_prediction(scored: DataFrame) -> DataFrame:
    """All scored rows from the best prediction to the worst, each after its ``position``."""
    order = [desc("prediction"), "user_id", "movie_id", desc("rating")]
    return number_rows(drop_unscored(scored), order).select("position", *scored.columns)


def user_ranked_movies(
    scored: DataFrame,
    movies: DataFrame,
    user_id: int,
    scored_view: str = "scored_ratings",
    movies_view: str = "movies",
) -> DataFrame:
    """One user's scored, catalogued movies with titles, best first. Both tables stay named as views."""
    return run_sql(
        scored.sparkSession,
        _USER_MOVIES_SQL,
        {scored_view: scored, movies_view: movies},
        scored_view=scored_view,
        movies_view=movies_view,
        user_id=user_id,
    )


def rank_within_user(scored: DataFrame) -> DataFrame:
    """Each scored row with its ``position``, its ``ideal_position`` by rating, and its ``discounted_gain``."""
    orders = {"position": _predicted_order(), "ideal_position": _ideal_order()}
    ranked = number_within_groups(
        drop_unscored(scored).select(SCORED_COLUMNS), ["user_id"], orders
    )
    return ranked.select(
        "user_id",
        "position",
        "movie_id",
        "rating",
        "prediction",
        "ideal_position",
        discounted_gain().alias("discounted_gain"),
    )


def ndcg_per_user(scored: DataFrame, policies: Sequence[str] = ("drop",)) -> DataFrame:
    """``(policy, user_id, n_items, dcg, idcg, ndcg)`` over whole lists; ``ndcg`` is null if nothing can be gained."""
    if not policies or not set(policies) <= set(UNSCORED_POLICIES):
        raise ValueError(f"policies must be among {UNSCORED_POLICIES}, got {policies}")
    rows = (
        scored.filter(is_number("rating"))
        .select(*SCORED_COLUMNS, explode(lit(sorted(set(policies)))).alias("policy"))
        .filter(is_number("prediction") | (col("policy") == "first"))
        # NaN sorts above every number, which is where the remaining unscored rows belong.
        .withColumn("prediction", coalesce("prediction", lit(float("nan"))))
    )
    keys = ["policy", "user_id"]
    return (
        number_within_groups(
            rows,
            keys,
            {"position": _predicted_order(), "ideal_position": _ideal_order()},
        )
        .groupBy(keys)
        .agg(
            count("*").alias("n_items"),
            _dcg("position").alias("dcg"),
            _dcg("ideal_position").alias("idcg"),
        )
        .withColumn("ndcg", try_divide("dcg", "idcg"))
    )


def ndcg_summary(per_user: DataFrame, policies: Sequence[str] = ("drop",)) -> DataFrame:
    """Mean, minimum and maximum of :func:`ndcg_per_user` for each policy. Every user weighs the same."""
    summary = per_user.groupBy("policy").agg(
        count("ndcg").alias("n_users"),
        avg("ndcg").alias("mean_ndcg"),
        F.min("ndcg").alias("min_ndcg"),
        F.max("ndcg").alias("max_ndcg"),
    )
    return with_every_label(summary, "policy", policies, ["n_users"])


def ndcg_at_k(scored: DataFrame, cutoffs: Sequence[int] = (5, 10)) -> DataFrame:
    """``(user_id, k, n_items, dcg, idcg, ndcg)``, with the predicted and the ideal list each cut after k places."""
    if not cutoffs or min(cutoffs) < 1:
        raise ValueError(f"cut-offs must be at least 1, got {cutoffs}")
    gains = [
        struct(
            k.cast("long").alias("k"),
            _dcg("position", k).alias("dcg"),
            _dcg("ideal_position", k).alias("idcg"),
        )
        for k in map(lit, cutoffs)
    ]
    return (
        rank_within_user(scored)
        .groupBy("user_id")
        .agg(count("*").alias("n_items"), array(*gains).alias("gains"))
        .select("user_id", "n_items", inline("gains"))
        .select(
            "user_id",
            "k",
            "n_items",
            "dcg",
            "idcg",
            try_divide("dcg", "idcg").alias("ndcg"),
        )
    )


def compare_models(
    scored: DataFrame, rival: str = "rival_prediction", margin: float = 1e-9
) -> DataFrame:
    """One row that sets ``prediction`` against a rival score on the rows both scored.

    A user is a win or a loss if their NDCG under the two scores differs by more than ``margin``.
    """
    rows = drop_unscored(scored).filter(is_number(rival)).select(*SCORED_COLUMNS, rival)
    orders = {
        "position": _predicted_order(),
        "rival_position": _predicted_order(rival),
        "ideal_position": _ideal_order(),
    }
    per_user = (
        number_within_groups(rows, ["user_id"], orders)
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            mse(col("prediction")).alias("mse"),
            mse(col(rival)).alias("rival_mse"),
            try_divide(_dcg("position"), _dcg("ideal_position")).alias("ndcg"),
            try_divide(_dcg("rival_position"), _dcg("ideal_position")).alias(
                "rival_ndcg"
            ),
        )
    )

    def pooled_rmse(name: str) -> Column:
        return sqrt(try_divide(F.sum(col(name) * col("n")), F.sum("n")))

    lead = col("ndcg") - col("rival_ndcg")
    return per_user.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_rows"),
        pooled_rmse("mse").alias("rmse"),
        pooled_rmse("rival_mse").alias("rival_rmse"),
        count("ndcg").alias("n_users"),
        avg("ndcg").alias("mean_ndcg"),
        avg("rival_ndcg").alias("rival_mean_ndcg"),
        count_if(lead > margin).alias("n_wins"),
        count_if(lead < -margin).alias("n_losses"),
        count_if(F.abs(lead) <= margin).alias("n_ties"),
    )


def hit_metrics(scored: DataFrame, k: int = 10) -> DataFrame:
    """Precision, recall and average precision of the top ``k``, for every user who liked a scored movie."""
    rows = drop_unscored(scored).select(SCORED_COLUMNS)
    hits_so_far = row_number().over(Window.partitionBy("user_id").orderBy("position"))
    hits = (
        top_per_group(rows, ["user_id"], _predicted_order(), k)
        .filter(is_liked())
        .withColumn("precision", hits_so_far / col("position"))
        .groupBy("user_id")
        .agg(count("*").alias("n_hits"), F.sum("precision").alias("precision_sum"))
    )
    liked = rows.filter(is_liked()).groupBy("user_id").agg(count("*").alias("n_liked"))
    return (
        liked.join(hits, "user_id", "left")
        .fillna(0, ["n_hits", "precision_sum"])
        .select(
            "user_id",
            "n_liked",
            "n_hits",
            (col("n_hits") / k).alias(f"precision_at_{k}"),
            (col("n_hits") / col("n_liked")).alias(f"recall_at_{k}"),
            (col("precision_sum") / least("n_liked", lit(k))).alias(
                "average_precision"
            ),
        )
    )


def list_exposure(
    scored: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """``(movie_id, n_lists, mean_position, n_raters)``: how often each catalogued movie makes a top ``k``."""
    catalogue = movies.select("movie_id")
    best_scores = (
        scored.filter(is_number("prediction"))
        .groupBy(PAIR_KEYS)
        .agg(F.max("prediction").alias("prediction"))
        .join(catalogue, "movie_id", "left_semi")
    )
    exposure = (
        top_per_group(best_scores, ["user_id"], [desc("prediction"), "movie_id"], k)
        .groupBy("movie_id")
        .agg(count("*").alias("n_lists"), avg("position").alias("mean_position"))
    )
    return (
        catalogue.join(exposure, "movie_id", "left")
        .join(rater_counts(ratings), "movie_id", "left")
        .fillna(0, ["n_lists", "n_raters"])
    )
