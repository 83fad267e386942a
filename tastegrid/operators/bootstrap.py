"""Bootstrap confidence intervals."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tastegrid.functions.arithmetic import floor_divide
from tastegrid.functions.hashing import DEFAULT_SEED
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.sizing import compute_num_blocks, compute_num_tasks
from tastegrid.operators.tiles import map_tiles
from tastegrid.workspace import checkpoint

STRATUM_USERS = 2_000
_STRATA_PER_TASK = 500


def _stratum_draw_counts(
    stratum: int, stratum_users: int, n_users: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return how many of each resample's ``n_users`` draws are allocated to the given stratum.

    The range of strata is bisected repeatedly, and each split divides the draws with a binomial seeded by its bounds.
    All strata therefore derive their counts from the same multinomial sample without coordination between tasks.
    """
    draws = np.full(n_resamples, n_users)
    low = 0
    high = compute_num_blocks(n_users, stratum_users)
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (
            (mid - low)
            * stratum_users
            / (min(high * stratum_users, n_users) - low * stratum_users)
        )
        left_draws = np.random.default_rng([seed % 2**64, low, high]).binomial(
            draws, left_fraction
        )
        draws, low, high = (
            (left_draws, low, mid) if stratum < mid else (draws - left_draws, mid, high)
        )
    return draws


def _resample_stratum(
    users: pa.Table, seed: int, **sizes: int
) -> Iterator[list[np.ndarray]]:
    stratum = users["stratum"][0].as_py()
    values = np.sort(users["value"].to_numpy())
    rng = np.random.default_rng([seed % 2**64, stratum])
    draws = _stratum_draw_counts(stratum, seed=seed, **sizes)
    yield [
        np.arange(len(draws)),
        np.array([values[rng.integers(len(values), size=n)].sum() for n in draws]),
    ]


def bootstrap_mean_interval(
    user_metrics: DataFrame,
    metric_col: str,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = DEFAULT_SEED,
    stratum_users: int = STRATUM_USERS,
) -> DataFrame:
    """Return ``(n_users, mean_<metric_col>, std_error, ci_low, ci_high)`` for a metric with one row per ``user_id``.

    Computes a percentile interval for the mean at the given ``confidence`` level by resampling users with replacement.
    Users are partitioned into strata only to distribute the work: each resample's draws are allocated across strata
    by a multinomial, so this is the standard bootstrap at any data size. Null values are ignored.
    """
    if not 0 < confidence < 1 or n_resamples < 2:
        raise ValueError(
            "confidence must lie strictly between 0 and 1, and there must be at least two resamples"
        )
    users = checkpoint(
        user_metrics.select("user_id", col(metric_col).alias("value")).dropna(
            subset="value"
        )
    )
    n_users, mean, std_error = users.agg(
        count("*"), avg("value"), try_divide(stddev_samp("value"), sqrt(count("*")))
    ).first()

    n_strata = compute_num_blocks(n_users, stratum_users)
    stratum = floor_divide(col("position"), stratum_users).cast("int")
    totals = map_tiles(
        partial(
            _resample_stratum,
            seed=seed,
            stratum_users=stratum_users,
            n_users=n_users,
            n_resamples=n_resamples,
        ),
        "resample BIGINT, total DOUBLE",
        min(
            n_strata, compute_num_tasks(users.sparkSession, n_strata, _STRATA_PER_TASK)
        ),
        users=number_rows(users, ["user_id"], start=0).withColumns(
            {"tile": stratum, "stratum": stratum}
        ),
    )
    means = totals.groupBy("resample").agg(
        when(lit(n_users >= 2), F.sum("total") / n_users).alias("mean")
    )
    tail_prob = (1 - confidence) / 2
    return means.agg(
        lit(n_users).cast("long").alias("n_users"),
        lit(mean).cast("double").alias(f"mean_{metric_col}"),
        lit(std_error).cast("double").alias("std_error"),
        percentile("mean", tail_prob).alias("ci_low"),
        percentile("mean", 1 - tail_prob).alias("ci_high"),
    )
