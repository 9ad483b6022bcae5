"""Forecast bias correction from past residuals, using point-in-time joins to avoid data leakage.

Residuals tend to be autocorrelated: a model that overpredicted last time is likely to do so again. The
correction weight is estimated per station and horizon by regressing each past residual on the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from skyledger.functions.times import MICROSECOND, shift
from skyledger.operators.accuracy import MATCH_TOLERANCE, select_nearby_readings
from skyledger.operators.asof import asof_join, with_nearest_reading
from skyledger.operators.series import UnboundedWindowFunction, max_before, sum_before
from skyledger.session import materialize

_SERIES_KEYS = ("station_id", "horizon_hours")
_OUTPUT_COLUMNS = ("id", *_SERIES_KEYS, "predicted_for", "pred_temp_c")


def _with_residuals(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    forecasts = predictions.filter("pred_temp_c IS NOT NULL").select(
        *_OUTPUT_COLUMNS, "created_at"
    )
    readings = select_nearby_readings(
        observations, forecasts, "predicted_for", MATCH_TOLERANCE
    )
    actuals = readings.withColumn("outcome", struct("temp_c", "ingested_at"))
    return with_nearest_reading(
        forecasts, "predicted_for", actuals, "outcome", MATCH_TOLERANCE
    ).selectExpr(
        *forecasts.columns,
        "pred_temp_c - nearest.value.temp_c AS residual",
        "greatest(created_at, predicted_for, nearest.value.ingested_at) AS known_at",
    )


def _with_prior_residual_lookups(
    forecasts: DataFrame, lookups: Mapping[str, UnboundedWindowFunction]
) -> DataFrame:
    """Add ``lookups`` over residuals in the same series that were known strictly before each forecast was created."""
    residuals = forecasts.filter("residual IS NOT NULL").withColumn(
        "measured_at", shift("known_at", MICROSECOND)
    )
    return asof_join(forecasts, "created_at", residuals, _SERIES_KEYS, lookups)


def correct_forecasts(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each forecast with its ``residual``, last known residual, correction ``weight`` and corrected value."""
    latest = max_before(
        expr("if(is_request, NULL, struct(predicted_for, id, residual))")
    )
    paired = _with_prior_residual_lookups(
        materialize(_with_residuals(predictions, observations)), {"latest": latest}
    )
    paired = materialize(
        paired.withColumn("last_residual", col("latest.residual")).drop("latest")
    )
    regression_sums = {
        "carried": sum_before(expr("residual * last_residual")),
        "spread": sum_before(expr("last_residual * last_residual")),
    }
    return _with_prior_residual_lookups(paired, regression_sums).selectExpr(
        *_OUTPUT_COLUMNS,
        "residual",
        "last_residual",
        "least(greatest(try_divide(double(carried), double(spread)), 0D), 1D) AS weight",
        "pred_temp_c - weight * zeroifnull(last_residual) AS corrected_temp_c",
    )


def evaluate_correction(corrected: DataFrame) -> DataFrame:
    """Compute the mean absolute error per horizon, before and after correction."""
    return (
        corrected.filter("residual IS NOT NULL")
        .groupBy("horizon_hours")
        .agg(
            count("*").alias("n"),
            expr("avg(double(abs(residual))) AS mae_before"),
            expr("avg(abs(residual + corrected_temp_c - pred_temp_c)) AS mae_after"),
        )
    )
