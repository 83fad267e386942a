"""Column expressions for aggregate regression metrics and per-position discounted gain.

The aggregates compare a prediction with the ``rating`` column and assume that neither is null or NaN.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log2, sqrt, try_divide, var_pop, when


def _error(prediction: Column) -> Column:
    return col("rating").cast("double") - prediction.cast("double")


def mse(prediction: Column) -> Column:
    """Compute the mean squared error."""
    return avg(_error(prediction) * _error(prediction))


def rmse(prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(prediction))


def mae(prediction: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(_error(prediction)))


def r2(prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if all ratings are equal."""
    return when(
        F.min("rating") < F.max("rating"),
        1 - try_divide(mse(prediction), var_pop("rating")),
    )


def explained_var(prediction: Column) -> Column:
    """Compute the explained variance: the mean squared difference between the prediction and the mean rating."""
    bias = avg(_error(prediction))
    return var_pop(prediction.cast("double")) + bias * bias


@dataclass(frozen=True)
class Metric:
    """A named evaluation metric and its optimization direction."""

    name: str
    of: Callable[[Column], Column]
    larger_is_better: bool = False


METRICS = (
    Metric("rmse", rmse),
    Metric("mse", mse),
    Metric("mae", mae),
    Metric("r2", r2, larger_is_better=True),
    Metric("explained_var", explained_var, larger_is_better=True),
)


def get_metric(name: str) -> Metric:
    """Look up a metric in ``METRICS`` by name. MLlib's ``var`` is accepted as an alias for ``explained_var``."""
    metrics_by_name = {metric.name: metric for metric in METRICS}
    metrics_by_name["var"] = metrics_by_name["explained_var"]
    if name not in metrics_by_name:
        raise ValueError(
            f"unknown metric {name!r}; choose from {', '.join(metrics_by_name)}"
        )
    return metrics_by_name[name]


def discounted_gain(position_col: str = "position") -> Column:
    """Compute the discounted gain, ``rating / log2(position + 1)``. Positions are 1-based."""
    return col("rating") / log2(col(position_col) + 1)
