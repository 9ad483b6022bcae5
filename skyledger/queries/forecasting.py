"""Model training, validation and forecasting queries.

Snapshots do not include models. Queries reuse the models this Spark application last trained on
the same files with the same settings, or train them on demand if none exist.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.forecasting import validation
from skyledger.forecasting.models import ForecastModels, TreeSettings
from skyledger.plans import predicting, training
from skyledger.plans.loading import publish_polls
from skyledger.queries.features import training_frame
from skyledger.queries.snapshot import AS_OF, Workspace, read
from skyledger.session import materialize, get_shared_folder
from skyledger.sources.files import compute_fingerprint, staged
from skyledger.sources.report import ReportFolder
from skyledger.streaming.forecaster import start_forecaster
from skyledger.streaming.services import Services

# Spark config key for a JSON object that overrides ``TreeSettings`` defaults in these queries.
TREES_SETTING = "spark.skyledger.trees"

_PROMPTLY = timedelta(milliseconds=250)


def get_tree_settings(spark: SparkSession) -> TreeSettings:
    return TreeSettings(**json.loads(spark.conf.get(TREES_SETTING, "{}")))


def get_model_folder(spark: SparkSession, folder: str) -> ReportFolder:
    """Return the model folder, keyed by application ID, observation file fingerprint and tree settings."""
    fingerprint = compute_fingerprint(spark, f"{folder}/observations.parquet")
    cache_key = (
        f"{spark.sparkContext.applicationId} {fingerprint} {get_tree_settings(spark)}"
    )
    digest = hashlib.sha256(cache_key.encode()).hexdigest()
    return ReportFolder(spark, f"{get_shared_folder(spark)}/skyledger-models-{digest}")


def _load_published_models(models: ReportFolder, *horizons: int) -> ForecastModels:
    return (
        ForecastModels.load(models.spark, models.location, horizons)
        if models.is_published()
        else ForecastModels()
    )


def _load_or_train_models(
    spark: SparkSession, folder: str, *horizons: int
) -> ForecastModels:
    model_folder = get_model_folder(spark, folder)
    if not model_folder.is_published():
        train_forecast_models(spark, folder)
    return _load_published_models(model_folder, *horizons)


@contextmanager
def _open_frame_and_models(
    spark: SparkSession, folder: str
) -> Iterator[tuple[DataFrame, ForecastModels]]:
    """Yield the training DataFrame, staged until the context exits, and the saved models, training them if needed."""
    model_folder = get_model_folder(spark, folder)
    with staged(training_frame(spark, folder), "training") as training_df:
        if not model_folder.is_published():
            training.train_on_frame(training_df, model_folder, get_tree_settings(spark))
        yield training_df, _load_published_models(model_folder)


def train_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish one model per horizon, and return their holdout errors."""
    return training.train_models(
        read(spark, folder, "observations"),
        get_model_folder(spark, folder),
        get_tree_settings(spark),
    )


def select_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved tree models with persistence and linear baselines, and publish the best per horizon."""
    with _open_frame_and_models(spark, folder) as (training_df, models):
        return training.select_on_frame(
            training_df, models, Workspace(spark, folder).report()
        )


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Score every hour in the holdout set at each horizon using the saved models."""
    with _open_frame_and_models(spark, folder) as (training_df, models):
        return materialize(models.score_holdout(training_df))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most important features of the saved 1-hour model."""
    return validation.feature_importance(
        spark, _load_or_train_models(spark, folder, 1), horizon=1
    )


def boosting_error_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved models' training and holdout errors after every ten boosting iterations."""
    return validation.compute_boosting_error_curve(
        _load_or_train_models(spark, folder), training_frame(spark, folder)
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 6-hour forecast error of models refitted at three historical cutoffs."""
    return validation.walk_forward_backtest(training_frame(spark, folder))


def tune_tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 3-hour validation error for three tree depths and flag the best."""
    return validation.tune_tree_depth(training_frame(spark, folder))


def station_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish separate models for every station, and return their holdout errors."""
    workspace = Workspace(spark, folder)
    return training.train_station_models(
        workspace.read("observations"), workspace.report()
    )


def prediction_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run one forecast cycle for all stations using the saved models, and return the new predictions."""
    workspace = Workspace(spark, folder)
    models = _load_or_train_models(spark, folder)
    predictions = workspace.copy("predictions")
    return predicting.prediction_cycle(
        workspace.source("observations"), models, predictions, AS_OF
    ).added.select(
        *(
            "station_id",
            "horizon_hours",
            "base_hour",
            "base_temp_c",
            "predicted_for",
            "created_at",
        ),
        *("pred_temp_c", "model_name", "model_version"),
    )


def forecast_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly streaming forecaster on the observations and return the predictions from all cycles."""
    workspace = Workspace(spark, folder)
    predictions = workspace.store.table("predictions")
    progress = workspace.store.progress("forecaster")
    models = _load_or_train_models(spark, folder)
    start_forecaster(
        workspace.source("observations"), models, predictions, progress
    ).awaitTermination()
    return predictions.read().select(
        "station_id",
        "cycle_at",
        "horizon_hours",
        "hours_seen",
        "predicted_for",
        "base_temp_c",
        "pred_temp_c",
    )


def run_all_services(spark: SparkSession, folder: str) -> DataFrame:
    """Run all services on the live topic, stop them, publish pending poll responses, then restart the services.

    Return the number of records processed per service and station.
    """
    workspace = Workspace(spark, folder)
    for table_name in ("live_messages", "observations", "alerts", "predictions"):
        workspace.copy(table_name)
    services = Services(
        workspace.store,
        _load_or_train_models(spark, folder),
        workspace.read("weather_codes"),
        now=AS_OF,
    )
    with services.start(_PROMPTLY, _PROMPTLY):
        services.settle()
    publish_polls(
        workspace.read("poll_responses"),
        services.live_topic,
        workspace.store.table("failed_polls"),
    )
    with services.start(_PROMPTLY, _PROMPTLY):
        services.settle()
    return services.activity()
