"""Least-squares solvers for factor vectors, based on the normal equations.

The optimal vector for a user or movie depends only on a few sums over its ratings: the lower triangle of the weighted
outer products of the opposite side's vectors, in row-major order, followed by the weighted vectors themselves. These
can be partially aggregated across any number of tasks, so even a movie with a third of all ratings causes no skew.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from tastegrid.models.settings import AlsSettings
from tastegrid.operators.batches import to_matrix, to_vectors

# Minimum ridge term, as a fraction of the trace. It dominates float32 rounding error however small reg_param is.
_MIN_RIDGE = 2e-7
_SIGN_TOLERANCE = 1e-10
_MAX_BLOCK_PIVOTS = 5


def sum_layout(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sum's row and column index in a system of ``rank`` matrix rows followed by the right-hand side."""
    return np.tril_indices(rank + 1, m=rank)


def _cholesky_solve(systems: np.ndarray) -> np.ndarray:
    """Solve systems of shape ``(rank + 1, rank, n)`` by in-place Cholesky decomposition, using their lower triangles.

    Each step is vectorized over all ``n`` systems. At low ranks this is several times faster than one LAPACK call each.
    """
    rank = systems.shape[1]
    for j in range(rank):
        column = systems[j:, j] - np.einsum(
            "ikn,kn->in", systems[j:, :j], systems[j, :j]
        )
        systems[j:, j] = column / np.sqrt(column[0])
    x = systems[rank]
    for j in reversed(range(rank)):
        x[j] = (
            x[j] - np.einsum("kn,kn->n", systems[j + 1 : rank, j], x[j + 1 :])
        ) / systems[j, j]
    return x


def _solve_nonnegative(systems: np.ndarray) -> np.ndarray:
    """Solve nonnegative least-squares (NNLS) systems by principal pivoting (Portugal, Júdice and Vicente, 1994).

    Components switch between free and fixed at zero until all sign constraints hold. Early steps switch all infeasible
    components at once. Later steps switch only the first in each system, which guarantees termination.
    """
    lower, targets = systems[:-1], systems[-1]
    identity = np.eye(len(targets))[..., None]
    matrices = lower + lower.transpose(1, 0, 2) * (1 - identity)
    solutions = np.zeros_like(targets)
    free = np.ones(targets.shape, bool)
    unsolved = np.arange(targets.shape[1])
    for step in count():
        if not len(unsolved):
            break
        a = matrices[..., unsolved]
        b = targets[:, unsolved]
        is_free = free[:, unsolved]
        x = _cholesky_solve(
            np.concatenate(
                [np.where(is_free & is_free[:, None], a, identity), [b * is_free]]
            )
        )
        infeasible = (
            np.where(is_free, x, np.einsum("ikn,kn->in", a, x) - b) < -_SIGN_TOLERANCE
        )
        free[:, unsolved] ^= (
            infeasible
            if step < _MAX_BLOCK_PIVOTS
            else infeasible & (infeasible.cumsum(axis=0) == 1)
        )
        solutions[:, unsolved], unsolved = (
            np.maximum(x, 0),
            unsolved[infeasible.any(axis=0)],
        )
    return solutions


def solve_sums(
    sums: np.ndarray, n_ratings: np.ndarray, gram: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Solve the regularized normal equations for each row of ``sums``, given its rating count in ``n_ratings``.

    ``gram`` is the Gram matrix (sum of outer products) of all the opposite side's vectors, used by the implicit loss.
    """
    rank = settings.rank
    diagonal = np.arange(settings.rank)
    systems = np.zeros((rank + 1, rank, len(sums)))
    systems[sum_layout(rank)] = sums.T
    systems[diagonal, diagonal] += np.maximum(
        settings.reg_param * n_ratings, _MIN_RIDGE * systems.trace()
    )
    if settings.implicit:
        systems[:rank] += np.tril(gram)[..., None]
    return (_solve_nonnegative if settings.nonnegative else _cholesky_solve)(systems).T


def weight_and_target(settings: AlsSettings) -> tuple[Column, Column]:
    """Return the coefficients of the outer product and the vector for a row of ``n`` ratings summing to ``total``."""
    n = col("n").cast("double")
    total = col("total")
    weight, target = (
        (settings.alpha * total, n + settings.alpha * total)
        if settings.implicit
        else (n, total)
    )
    return weight.alias("weight"), target.alias("target")


def solve_vectors(
    ratings: DataFrame, fixed_vectors: DataFrame, key: str, settings: AlsSettings
) -> DataFrame:
    """Return ``(key, n_ratings, features)`` with the least-squares vector per key, holding the opposite side fixed.

    ``fixed_vectors`` holds the opposite side's ID and ``features``. ``ratings`` has both IDs, and each row aggregates
    ``n`` ratings summing to ``total``. Rows with no matching fixed vector are dropped.
    """
    settings, rank, join_key = settings.bare(), settings.rank, fixed_vectors.columns[0]
    vector = [col("features")[dim].cast("double") for dim in range(rank)]
    gram = np.zeros((rank, rank))
    if settings.implicit:
        gram.flat = fixed_vectors.agg(
            array(*(F.sum(left * right) for left in vector for right in vector))
        ).first()[0]

    @arrow_udf("array<float>")
    def solve(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
        return to_vectors(
            solve_sums(to_matrix(sums), n_ratings.to_numpy(), gram, settings)
        )

    weight, target = weight_and_target(settings)
    row_terms = [*(weight * component for component in vector), target]
    sums = array(
        *(
            F.sum(row_terms[i] * vector[j])
            for i, j in zip(*sum_layout(rank), strict=True)
        )
    )
    return (
        ratings.join(fixed_vectors.select(join_key, "features"), join_key)
        .groupBy(key)
        .agg(F.sum("n").alias("n_ratings"), sums.alias("sums"))
        .select(key, "n_ratings", solve("sums", "n_ratings").alias("features"))
    )
