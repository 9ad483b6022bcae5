"""Accuracy queries for stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import accuracy, evaluation
from skyledger.operators.keyed import with_membership_flag
from skyledger.plans.predicting import publish_corrections
from skyledger.plans.updating import fill_actuals
from skyledger.queries.snapshot import AS_OF, Workspace, read
from skyledger.streaming.accuracy import (
    DAILY_ACCURACY,
    read_daily_accuracy,
    start_accuracy_tracker,
)


def _read_accuracy_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, folder, "predictions"), read(spark, folder, "observations")


def _load_scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy.select_scored_predictions(prediction_accuracy(spark, folder))


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Match each stored forecast to the nearest observation."""
    return accuracy.prediction_accuracy(*_read_accuracy_inputs(spark, folder))


def fill_prediction_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill actuals and errors for predictions that are due, and return the full table."""
    workspace = Workspace(spark, folder)
    predictions = workspace.copy("predictions")
    updated = fill_actuals(predictions, workspace.source("observations"), AS_OF)
    output_columns = (
        "id",
        "station_id",
        "predicted_for",
        "horizon_hours",
        "pred_temp_c",
        "actual_temp_c",
        "mae_temp",
    )
    return with_membership_flag(
        predictions.read().select(*output_columns), updated, "id", "filled"
    )


def predicted_vs_actual_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart series for each horizon's forecasts and for the observed values."""
    return accuracy.predicted_vs_actual_series(prediction_accuracy(spark, folder))


def mae_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean absolute error per station and horizon, with its display colour."""
    return accuracy.mae_by_horizon(prediction_accuracy(spark, folder))


def forecast_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """List the available forecast horizons for each station."""
    return accuracy.forecast_horizons(read(spark, folder, "predictions"))


def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per horizon."""
    return evaluation.error_metrics(_load_scored_predictions(spark, folder))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histogram and mean of the residuals per horizon."""
    return evaluation.residual_histogram(_load_scored_predictions(spark, folder))


def bias_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast bias by temperature decile."""
    return evaluation.bias_by_decile(_load_scored_predictions(spark, folder))


def mae_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE by hour of day and by month of the forecast's issue time."""
    return evaluation.mae_by_calendar(_load_scored_predictions(spark, folder))


def residual_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation of the forecast residuals."""
    return evaluation.residual_autocorrelation(_load_scored_predictions(spark, folder))


def approx_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the offsets that define a 90% prediction interval around a forecast."""
    return evaluation.error_bands(_load_scored_predictions(spark, folder))


def actual_definitions_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast error across definitions of the actual value."""
    return accuracy.actual_definitions_compared(
        *_read_accuracy_inputs(spark, folder), AS_OF
    )


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model version with the persistence baseline (no change in temperature)."""
    return accuracy.forecast_skill(*_read_accuracy_inputs(spark, folder))


def accuracy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream predictions and observations through the accuracy tracker and return the daily error metrics."""
    workspace = Workspace(spark, folder)
    daily_metrics = workspace.output(DAILY_ACCURACY)
    predictions = workspace.source("predictions").stream()
    observations = workspace.source("observations").stream()
    start_accuracy_tracker(
        predictions, observations, daily_metrics, workspace.store.progress("accuracy")
    ).awaitTermination()
    return read_daily_accuracy(daily_metrics)


def correct_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-correct each stored forecast using the errors known at issue time, and return the corrected forecasts."""
    return publish_corrections(
        *_read_accuracy_inputs(spark, folder), Workspace(spark, folder).report()
    )
