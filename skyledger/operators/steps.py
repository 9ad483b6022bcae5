"""Step changes between consecutive readings, used to detect faulty sensors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from skyledger.functions.stats import EPSILON
from skyledger.operators.distributions import Distribution
from skyledger.operators.series import STATION, Reach, Series

STEP_MEASURES = ("temp_c", "pressure_hpa")


def compute_step_changes(
    rows: DataFrame, measures: Sequence[str], series: Series
) -> DataFrame:
    """Replace each measure with its difference from the previous row, regardless of the time gap."""
    window = series.window()
    changes = {
        measure: col(measure) - lag(measure).over(window) for measure in measures
    }
    return series.framed(
        rows.select(*series.keys, *series.order, *measures), changes, Reach(before=1)
    )


def step_change_quantiles(filled: DataFrame, series: Series) -> DataFrame:
    """Compute the exact 1% and 99% quantiles of each station's temperature changes."""
    quantiles = {"q01": 0.01, "q99": 0.99}
    distribution = Distribution.of(
        compute_step_changes(filled, ["temp_c"], series), STATION, "temp_c"
    )
    return distribution.summary(quantiles).select("station_id", "n", *quantiles)


def step_change_histograms(
    filled: DataFrame, series: Series, bins: int = 60
) -> DataFrame:
    """Compute network-wide histograms of temperature and pressure changes."""
    changes = compute_step_changes(filled, STEP_MEASURES, series).unpivot(
        [], list(STEP_MEASURES), "measure", "value"
    )
    return Distribution.of(changes, ["measure"]).histogram(bins).drop("density", "mean")


def clipped_step_limits(
    observations: DataFrame, max_deviations: float = 3.0
) -> DataFrame:
    """Estimate the mean and standard deviation of each station's temperature steps by iterative sigma clipping.

    Clipping runs on pre-aggregated value counts. Steps are differences of values with three decimals,
    so their cardinality per station is bounded regardless of the length of its history.
    """
    readings = observations.where(col("temp_c").isNotNull())
    step_counts = (
        compute_step_changes(readings, ["temp_c"], Series.sliced(readings))
        .where(col("temp_c").isNotNull())
        .groupBy("station_id", col("temp_c").cast("double").alias("step"))
        .count()
    )

    def sigma_clip(key: tuple[int], station_counts: pd.DataFrame) -> pd.DataFrame:
        sorted_counts = station_counts.sort_values("step")
        steps = sorted_counts["step"].to_numpy()
        weights = sorted_counts["count"].to_numpy()
        total, iterations = weights.sum(), 0
        while True:
            mean = np.average(steps, weights=weights)
            stddev = np.sqrt(weights @ (steps - mean) ** 2 / max(weights.sum() - 1, 1))
            is_inlier = np.abs(steps - mean) <= max_deviations * stddev + EPSILON
            if is_inlier.all():
                return pd.DataFrame(
                    [(*key, total, weights.sum(), iterations, mean, stddev)]
                )
            steps = steps[is_inlier]
            weights = weights[is_inlier]
            iterations = iterations + 1

    output_schema = "station_id bigint, n bigint, kept bigint, rounds int, mean_step double, sd_step double"
    return (
        step_counts.groupBy("station_id")
        .applyInPandas(sigma_clip, output_schema)
        .where(col("n") >= 2)
    )
