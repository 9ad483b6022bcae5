"""Statistical expressions that handle degenerate input where Spark's built-ins fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Comparison tolerance: differences this small are treated as floating-point noise.
EPSILON = 1e-9


def pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    ``corr`` raises on a constant column, or returns noise when merging partial aggregates leaves a
    variance just above zero. Comparing min and max detects constant columns exactly.
    """
    return expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def round_to_epsilon(value: Column | str) -> Column:
    """Round ``value`` to the precision of ``EPSILON`` for stable ranking."""
    return F.round(value, 9)
