"""Exact quantiles, histograms, densities and box plots for groups of any size.

Spark's exact ``percentile`` holds a whole group in the memory of one task. This module pre-aggregates to
value counts, which shrinks sensor data by orders of magnitude, and ranks them using ``Series.sliced``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from skyledger.functions.columns import alias_columns
from skyledger.functions.stats import EPSILON
from skyledger.operators.keyed import join_lookup
from skyledger.operators.series import Series, series_sum, sum_before
from skyledger.session import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Values are binned into cells of 1/64 of the bandwidth and merged at their weighted mean. Kernels are truncated
# at 12 bandwidths, where they are below 1e-31. The combined error is less than 0.01% of the peak density.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 12


def _quantile(probability: float) -> Column:
    """Build an aggregate over ranked counts that interpolates the value at position ``probability * (n - 1)``.

    The position is computed with integer arithmetic, so it is exact for any ``n``.
    """
    numer, denom = Fraction(str(probability)).as_integer_ratio()
    lower, upper = (
        f"max(if(below <= {numer} * (n - 1) div {denom} + {offset}, value, NULL))"
        for offset in (0, 1)
    )
    return expr(
        f"{lower} + ({upper} - {lower}) * ({numer} * (max(n) - 1) % {denom} / {denom})"
    )


@dataclass(frozen=True)
class Distribution:
    """A frequency table of each distinct ``value`` and its row count (``weight``), grouped by ``keys``."""

    counts: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str = "value",
        **extra_aggs: Column,
    ) -> Distribution:
        """Count non-null values and materialize the result for reuse. ``extra_aggs`` adds aggregates per value."""
        counts = (
            rows.filter(col(value_col).isNotNull())
            .groupBy(*keys, col(value_col).cast("double").alias("value"))
            .agg(count("*").alias("weight"), *alias_columns(extra_aggs))
        )
        return cls(materialize(counts), tuple(keys))

    def pooled(self, keys: Sequence[str]) -> Distribution:
        """Roll up the counts to a subset of the grouping keys."""
        return Distribution(
            materialize(
                self.counts.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
            ),
            keys,
        )

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Compute ``n``, ``mean``, sample ``sd``, ``minimum``, the named exact quantiles and ``maximum`` per group."""
        weight = col("weight")
        sums = {
            "below": sum_before(weight),
            "n": series_sum(weight),
            "total": series_sum(weight * col("value")),
        }
        ranked = Series.sliced(self.counts, self.keys, ["value"]).running(
            self.counts, sums
        )
        return ranked.groupBy(*self.keys).agg(
            expr("max(n) AS n"),
            expr("max(total / n) AS mean"),
            expr(
                "sqrt(try_divide(sum(weight * pow(value - total / n, 2)), max(n) - 1)) AS sd"
            ),
            F.min("value").alias("minimum"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max("value").alias("maximum"),
        )

    def boxes(self) -> DataFrame:
        """Compute box plot quartiles, whiskers (the extreme values within the IQR fences) and outlier counts."""
        fence_margin = (col("q75") - col("q25")) * WHISKER_IQR_MULTIPLIER + EPSILON
        is_inlier = col("value").between(
            col("q25") - fence_margin, col("q75") + fence_margin
        )
        return (
            join_lookup(
                self.counts, self.summary().select(*self.keys, *QUARTILES), self.keys
            )
            .groupBy(*self.keys)
            .agg(
                F.sum("weight").alias("n"),
                *(F.max(name).alias(name) for name in QUARTILES),
                F.min(when(is_inlier, col("value"))).alias("whisker_low"),
                F.max(when(is_inlier, col("value"))).alias("whisker_high"),
                F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
            )
        )

    def histogram(self, bins: int) -> DataFrame:
        """Compute an equal-width histogram over each group's range, including empty bins and the group ``mean``.

        The last bin includes its upper edge. A constant group uses a range of width 1 centred on its value.
        """
        padding = f"if(max(value) - min(value) <= {EPSILON}, 0.5D, 0D)"
        ranges = self.counts.groupBy(*self.keys).agg(
            expr(f"min(value) - {padding} AS low"),
            expr(f"max(value) + {padding} AS high"),
            expr("sum(weight) AS total"),
            expr("sum(weight * value) / sum(weight) AS mean"),
        )
        bin_index = expr(
            f"int(least(floor({bins} * (value - low) / (high - low) + {EPSILON}), {bins - 1})) AS bin"
        )
        bin_counts = (
            join_lookup(self.counts, ranges, self.keys)
            .groupBy(*self.keys, bin_index)
            .agg(F.sum("weight").alias("n"))
        )
        return (
            ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
            .join(bin_counts, [*self.keys, "bin"], "left")
            .selectExpr(
                *self.keys,
                "bin",
                f"low + (high - low) * bin / {bins} AS bin_low",
                f"low + (high - low) * (bin + 1) / {bins} AS bin_high",
                "coalesce(n, 0) AS n",
                f"coalesce(n, 0) / total * {bins} / (high - low) AS density",
                "mean",
            )
        )

    def density(self, num_points: int) -> DataFrame:
        """Estimate Gaussian kernel density with Scott's bandwidth, on a grid padded by half the range at each end.

        Groups with a single distinct value have no bandwidth and are excluded.
        """
        kde_params = materialize(
            self.summary({})
            .filter("minimum < maximum")
            .selectExpr(
                *self.keys,
                "n",
                "sd * pow(n, -0.2) AS bandwidth",
                "minimum - (maximum - minimum) / 2 AS origin",
                f"2 * (maximum - minimum) / {num_points - 1} AS step",
            )
        )
        cells = (
            join_lookup(self.counts, kde_params, self.keys, "inner")
            .groupBy(
                *kde_params.columns,
                expr(
                    f"floor((value - origin) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"
                ),
            )
            .agg(
                expr("sum(weight) AS mass"),
                expr("sum(weight * (value - origin)) / sum(weight) AS centre"),
            )
        )
        first_point = (
            f"int(greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth) / step), 0))"
        )
        last_point = f"int(least(ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step), {num_points - 1}))"
        kernel_sums = (
            cells.selectExpr(
                "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
            )
            .groupBy(*self.keys, "point_no")
            .agg(
                expr(
                    "sum(mass * exp(-pow((point_no * step - centre) / bandwidth, 2) / 2)) AS height"
                )
            )
        )
        return (
            kde_params.selectExpr(
                "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
            )
            .join(kernel_sums, [*self.keys, "point_no"], "left")
            .selectExpr(
                *self.keys,
                "point_no",
                "n",
                "origin + point_no * step AS x",
                f"coalesce(height, 0) / (n * bandwidth * {math.sqrt(math.tau)}D) AS density",
            )
        )
