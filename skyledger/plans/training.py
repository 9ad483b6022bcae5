"""Fit, evaluate and publish forecast models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, zeroifnull

from skyledger.forecasting import selection, station_models, validation
from skyledger.forecasting.models import DEFAULT_TREES, ForecastModels, TreeSettings
from skyledger.functions.times import DEFAULT_ZONE, as_utc, instant
from skyledger.operators import evaluation, quality
from skyledger.operators.cleaning import fill_gaps
from skyledger.operators.features import (
    FEATURES,
    get_available_features,
    serving_features,
    build_training_frame,
)
from skyledger.schemas import MEASURES
from skyledger.session import materialize
from skyledger.sources.files import staged
from skyledger.sources.report import ReportFolder, write_sections
from skyledger.sources.table import Table

log = logging.getLogger(__name__)


def train_models(
    observations: DataFrame,
    folder: ReportFolder,
    settings: TreeSettings = DEFAULT_TREES,
    zone: str = DEFAULT_ZONE,
    version: str = "1.0",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit one model per horizon, publish the models with holdout diagnostics, and return their error metrics.

    If there are no training rows, the metrics are empty and the previously published models remain current.
    """
    with staged(
        build_training_frame(observations, zone, features=features), "training"
    ) as dataset:
        return train_on_frame(dataset, folder, settings, zone, version, features)


def train_on_frame(
    dataset: DataFrame,
    folder: ReportFolder,
    settings: TreeSettings = DEFAULT_TREES,
    zone: str = DEFAULT_ZONE,
    version: str = "1.0",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Like ``train_models``, but for a persisted training frame built with the same ``zone`` and ``features``."""
    training_rows = dataset.filter("is_train")
    models = ForecastModels.fit(
        training_rows, settings, zone, version=version, features=features
    )
    holdout = materialize(models.score_holdout(dataset))
    metrics = validation.compute_holdout_metrics(holdout, training_rows.count())
    if not models.horizons:
        log.warning(
            "No station has enough history to train on; %s is unchanged",
            folder.location,
        )
        return metrics

    scored = validation.format_holdout_for_evaluation(holdout)
    with folder.new_edition() as version_dir:
        models.save(version_dir)
        write_sections(
            version_dir,
            {
                "residual_autocorrelation": lambda: evaluation.residual_autocorrelation(
                    scored
                ),
                "bias_by_decile": lambda: evaluation.bias_by_decile(scored),
                "residual_histogram": lambda: evaluation.residual_histogram(scored),
                "mae_by_calendar": lambda: evaluation.mae_by_calendar(scored, zone),
                "feature_importance": lambda: validation.feature_importance(
                    folder.spark, models
                ),
                "holdout": lambda: holdout,
                "metrics": lambda: metrics,
            },
        )
    log.info(
        "Published models for the horizons %s in %s", models.horizons, folder.location
    )
    return folder.read("metrics")


def train_on_available_measures(
    observations: DataFrame,
    folder: ReportFolder,
    predictions: Table,
    settings: TreeSettings = DEFAULT_TREES,
    zone: str = DEFAULT_ZONE,
    now: datetime | None = None,
) -> DataFrame:
    """Train without sparse measures, which would otherwise leave no complete rows, and run one forecast.

    Returns the error metrics, the dropped measures and the number of stations served by the reloaded models.
    The result is empty if there is no training data or if temperature itself is too sparse.
    """
    sparsity_report = quality.sparse_columns(
        observations, fill_gaps(observations), MEASURES
    )
    dropped = sorted(
        row.column_name for row in sparsity_report.filter("dropped").collect()
    )
    log.info("Training without the sparse measures %s", dropped)
    features = get_available_features(
        [
            measure
            for measure in MEASURES
            if measure == "temp_c" or measure not in dropped
        ]
    )
    usable_observations = observations.limit(0) if "temp_c" in dropped else observations
    metrics = train_models(
        usable_observations, folder, settings, zone, features=features
    )

    now = as_utc(now)
    models = (
        ForecastModels()
        if metrics.isEmpty()
        else ForecastModels.load(folder.spark, folder.location)
    )
    forecasts = models.forecast(
        serving_features(usable_observations, now, models.zone, models.features)
    )
    appended = predictions.append(forecasts.withColumn("created_at", instant(now)))
    served_counts = appended.rows.groupBy("horizon_hours").agg(
        count("pred_temp_c").alias("n_served")
    )
    return metrics.join(served_counts, "horizon_hours", "left").select(
        "horizon_hours",
        lit(",".join(dropped)).alias("dropped_measures"),
        lit(len(features)).alias("n_features"),
        *("n_train", "n_test", "mae", "rmse", "baseline_mae"),
        zeroifnull("n_served").alias("n_served"),
    )


def select_models(
    observations: DataFrame, tree_models: ForecastModels, output: ReportFolder
) -> DataFrame:
    """Publish the best forecaster per horizon as a separate model set, and return the candidate comparison.

    If there are no tree models or selection rows, the comparison is empty and nothing is published.
    """
    with staged(
        build_training_frame(
            observations, tree_models.zone, features=tree_models.features
        ),
        "selection",
    ) as dataset:
        return select_on_frame(dataset, tree_models, output)


def select_on_frame(
    dataset: DataFrame, tree_models: ForecastModels, output: ReportFolder
) -> DataFrame:
    """Like ``select_models``, but for a persisted training frame with the zone and features of ``tree_models``."""
    candidates = selection.fit_candidates(dataset, tree_models)
    comparison = materialize(selection.compare_candidates(dataset, candidates))
    selected = {
        row.horizon_hours: row.candidate
        for row in comparison.filter("chosen").collect()
    }
    if selected:
        with output.new_edition() as version_dir:
            selection.combine(
                {horizon: candidates[name] for horizon, name in selected.items()}
            ).save(version_dir)
            write_sections(version_dir, {"comparison": lambda: comparison})
        log.info("Published the forecasters %s in %s", selected, output.location)
    return comparison


def train_station_models(
    observations: DataFrame, folder: ReportFolder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Fit and publish a model for every station and horizon, and return their error metrics."""
    folder.publish(
        {
            "models": lambda: station_models.fit_station_models(
                build_training_frame(observations, zone)
            )
        }
    )
    log.info("Published station models in %s", folder.location)
    return folder.read("models").drop("intercept", "weights")


def load_station_model(
    folder: ReportFolder, station_id: int, horizon: int
) -> DataFrame:
    """Load one published station model for use with ``station_models.predict_by_station``."""
    return folder.read("models").filter(
        (col("station_id") == station_id) & (col("horizon_hours") == horizon)
    )
