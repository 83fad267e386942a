"""Integer and vector arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    expr,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

# Scores that match to this many decimal places are ties, so floating-point error doesn't affect the sort order.
TIE_DECIMALS = 9

# Unrolling longer sums would exceed the JVM's method size limit for JIT compilation.
_MAX_UNROLLED_LENGTH = 32


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer, avoiding the precision loss of doubles on 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def score_desc(col_name: str) -> Column:
    """Return a descending sort expression for a score rounded to ``TIE_DECIMALS`` decimal places."""
    return F.round(col_name, TIE_DECIMALS).desc()


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision, or null if either is null.

    The sum is unrolled for short vectors, which keeps the expression eligible for code generation.
    """
    if length <= _MAX_UNROLLED_LENGTH:
        return expr(
            " + ".join(
                f"double({left}[{i}]) * double({right}[{i}])" for i in range(length)
            )
        )
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def l2_normalize(col_name: str, length: int) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are left unchanged."""
    norm = sqrt(dot(col_name, col_name, length))
    return transform(
        col_name,
        lambda value: coalesce(try_divide(value.cast("double"), norm), lit(0.0)),
    )
