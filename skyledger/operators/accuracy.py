"""Match stored predictions to observations and measure forecast accuracy.

There are two definitions of the actual temperature, and they can disagree. Reports use the reading
nearest the target time. The predictions table stores the latest reading in the target hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)

from skyledger.functions.columns import ThresholdBands
from skyledger.functions.times import HOUR, MINUTE, instant, shift
from skyledger.operators.asof import with_nearest_reading
from skyledger.operators.cleaning import hour_start, hourly_latest
from skyledger.operators.keyed import TimeRanges, join_lookup
from skyledger.schemas import PREDICTIONS

MATCH_TOLERANCE = 5 * MINUTE

# Colour bands for the mean absolute error, with thresholds in degrees.
MAE_BANDS = ThresholdBands("green", {1: "yellow", 2.5: "red"})


def issue_time() -> Column:
    """Return a prediction's issue time: its target time minus its horizon."""
    return shift("predicted_for", -HOUR, col("horizon_hours"))


def _select_forecasts(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    return predictions.filter(col("pred_temp_c").isNotNull()).select(
        "id", "station_id", "predicted_for", "horizon_hours", *extra_cols, "pred_temp_c"
    )


def select_nearby_readings(
    observations: DataFrame, requests: DataFrame, time_col: str, margin: timedelta
) -> DataFrame:
    """Filter observations to the requests' time ranges, widened by ``margin``. The ranges are computed eagerly."""
    return observations.filter(
        TimeRanges.of(requests, time_col).widened(margin).cover("measured_at")
    )


def prediction_accuracy(
    predictions: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Run ``match_forecasts_to_readings``, reading only the observations near the predictions' target times."""
    nearby_readings = select_nearby_readings(
        observations, predictions, "predicted_for", tolerance
    )
    return match_forecasts_to_readings(predictions, nearby_readings, tolerance)


def match_forecasts_to_readings(
    predictions: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Add the nearest reading and absolute error to each forecast, or nulls if no reading is within ``tolerance``."""
    forecasts = _select_forecasts(predictions, "model_name")
    return with_nearest_reading(
        forecasts, "predicted_for", observations, "temp_c", tolerance
    ).selectExpr(
        *forecasts.columns,
        "nearest.id AS observation_id",
        "nearest.value AS actual_temp_c",
        "abs(pred_temp_c - nearest.value) AS abs_error_temp",
    )


def select_scored_predictions(accuracy: DataFrame) -> DataFrame:
    """Return the forecasts that have an actual, in the schema that ``evaluation`` expects."""
    return accuracy.filter(col("actual_temp_c").isNotNull()).selectExpr(
        "id",
        "station_id",
        "horizon_hours",
        "predicted_for",
        "double(actual_temp_c) AS actual",
        "double(pred_temp_c - actual_temp_c) AS residual",
    )


def predicted_vs_actual_series(
    accuracy: DataFrame, horizons: Sequence[int] | None = None
) -> DataFrame:
    """Build chart series of the mean forecast per selected horizon. The actual series ignores ``horizons``."""
    is_selected = (
        lit(True) if horizons is None else col("horizon_hours").isin(*horizons)
    )
    forecast = expr(
        "struct(concat('forecast +', horizon_hours, 'h') AS series, double(pred_temp_c) AS value)"
    )
    actual = expr("struct('actual' AS series, double(actual_temp_c) AS value)")
    return (
        accuracy.select(
            "station_id",
            "predicted_for",
            inline(array(when(is_selected, forecast), actual)),
        )
        .filter(col("series").isNotNull())
        .groupBy("station_id", "predicted_for", "series")
        .agg(avg("value").alias("mean_temp_c"), count("*").alias("n"))
    )


def mae_by_horizon(accuracy: DataFrame) -> DataFrame:
    """Compute the mean absolute error and its colour band per station and horizon."""
    exact_mean = F.sum("abs_error_temp") / count("*")
    return (
        accuracy.filter(col("abs_error_temp").isNotNull())
        .groupBy("station_id", "horizon_hours")
        .agg(
            expr("concat('+', horizon_hours, 'h') AS label"),
            count("*").alias("n"),
            exact_mean.cast("double").alias("mae"),
            MAE_BANDS.of(exact_mean).alias("band"),
        )
    )


def forecast_horizons(predictions: DataFrame) -> DataFrame:
    """Return each station's distinct forecast horizons, ranked in ascending order."""
    rank = row_number().over(Window.partitionBy("station_id").orderBy("horizon_hours"))
    return (
        predictions.select("station_id", "horizon_hours")
        .distinct()
        .withColumn("place", rank)
    )


def filter_due_predictions(predictions: DataFrame, now: Column) -> DataFrame:
    """Return the forecasts whose target time has passed and that have no actual yet."""
    return predictions.filter(
        "actual_temp_c IS NULL AND pred_temp_c IS NOT NULL"
    ).filter(col("predicted_for") < now)


def _with_hourly_actual(
    predictions: DataFrame, observations: DataFrame, how: str
) -> DataFrame:
    actuals = hourly_latest(observations).selectExpr(
        "station_id", "hour_start", "temp_c AS hourly_actual"
    )
    return join_lookup(
        predictions.select("*", hour_start("predicted_for")),
        actuals,
        ["station_id", "hour_start"],
        how,
    )


def with_actual(predictions: DataFrame, actual: Column) -> DataFrame:
    """Set the actual temperature and the absolute error, which is null if it overflows the column type."""
    error = F.abs(col("pred_temp_c") - actual).try_cast(PREDICTIONS.columns["mae_temp"])
    return predictions.withColumns({"actual_temp_c": actual, "mae_temp": error})


def verify_predictions(
    due_predictions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Set the actual and error from the latest reading in each target hour, and return only the changed rows.

    If that reading has no temperature, the actual stays null and any stale error is cleared.
    """
    matched = _with_hourly_actual(due_predictions, observations, "inner")
    changed = matched.filter("hourly_actual IS NOT NULL OR mae_temp IS NOT NULL")
    return with_actual(changed, col("hourly_actual")).select(*due_predictions.columns)


def actual_definitions_compared(
    predictions: DataFrame, observations: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compare the match counts and MAE of past forecasts under both definitions of the actual, per horizon."""
    past_predictions = predictions.filter(col("predicted_for") < instant(now))
    nearby_readings = select_nearby_readings(
        observations, past_predictions, "predicted_for", HOUR
    )
    return (
        _with_hourly_actual(
            match_forecasts_to_readings(past_predictions, nearby_readings),
            nearby_readings,
            "left",
        )
        .selectExpr(
            "*",
            "actual_temp_c IS NOT NULL AS near",
            "hourly_actual IS NOT NULL AS hourly",
        )
        .groupBy("horizon_hours")
        .agg(
            expr("count_if(near AND hourly) AS n_both"),
            expr("count_if(near AND NOT hourly) AS n_nearest_only"),
            expr("count_if(hourly AND NOT near) AS n_hourly_only"),
            expr("count_if(NOT near AND NOT hourly) AS n_neither"),
            expr("count_if(actual_temp_c != hourly_actual) AS n_differ"),
            expr("avg(if(hourly, double(abs_error_temp), NULL)) AS mae_nearest"),
            expr(
                "avg(if(near, double(abs(pred_temp_c - hourly_actual)), NULL)) AS mae_hourly"
            ),
        )
    )


def forecast_skill(
    predictions: DataFrame,
    observations: DataFrame,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Compute the skill score per model and horizon against a persistence baseline (no temperature change).

    The readings at the target time and the issue time are looked up in a single pass over the observations.
    """
    model_cols = ["model_name", "model_version"]
    forecasts = _select_forecasts(predictions, *model_cols).fillna(
        "unknown", model_cols
    )
    requests = forecasts.withColumn(
        "wanted_at", explode(array("predicted_for", issue_time()))
    )
    nearby_readings = select_nearby_readings(
        observations, requests, "wanted_at", tolerance
    )
    nearest_temp = col("nearest.value")
    return (
        with_nearest_reading(
            requests, "wanted_at", nearby_readings, "temp_c", tolerance
        )
        .groupBy("id", *model_cols, "horizon_hours", "pred_temp_c")
        .agg(
            F.max(when(col("wanted_at") == col("predicted_for"), nearest_temp)).alias(
                "actual"
            ),
            F.max(when(col("wanted_at") == issue_time(), nearest_temp)).alias(
                "baseline"
            ),
        )
        .dropna(subset=["actual", "baseline"])
        .groupBy(*model_cols, "horizon_hours")
        .agg(
            count("*").alias("n"),
            expr("avg(double(abs(pred_temp_c - actual))) AS mae"),
            expr("avg(double(abs(baseline - actual))) AS baseline_mae"),
        )
        .withColumn("skill", 1 - try_divide("mae", "baseline_mae"))
    )
