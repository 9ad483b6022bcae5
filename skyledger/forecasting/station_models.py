"""Per-station, per-horizon models, stored as a table of coefficients.

A station may have only a few days of history, so these are ridge regressions on the temperature
delta: with little data they shrink towards a persistence forecast. They are fitted in parallel, one
station per group. Group size is bounded by the length of the history, as there is one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from skyledger.operators.features import FEATURES, HORIZONS, target_name

MIN_TRAINING_ROWS = 24
RIDGE_PENALTY = 20.0

_MODEL_SCHEMA = (
    "station_id bigint, horizon_hours smallint, n_train bigint, n_test bigint, mae double, baseline_mae double,"
    " intercept double, weights array<double>"
)


def fit_station_models(
    features_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a model per horizon for each station with enough training rows; return test errors and feature weights.

    The training DataFrame is already partitioned by station, so this adds no shuffle.
    """
    feature_cols = list(FEATURES)
    target_cols = [target_name(horizon) for horizon in horizons]

    def fit_station(key: tuple[int], station_pdf: pd.DataFrame) -> pd.DataFrame:
        station_pdf = station_pdf.sort_values("hour_start")
        is_train = station_pdf["is_train"].to_numpy(bool)
        if is_train.sum() < MIN_TRAINING_ROWS:
            return pd.DataFrame()
        inputs = station_pdf[feature_cols].to_numpy(float)
        deltas = station_pdf[target_cols].to_numpy(float) - station_pdf[
            ["temp_c"]
        ].to_numpy(float)

        # Floor the scale at 1 so that a later change in a near-constant feature does not dominate the forecast.
        mean = inputs[is_train].mean(axis=0)
        scale = np.maximum(inputs[is_train].std(axis=0), 1.0)
        scaled = (inputs[is_train] - mean) / scale
        solution = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(feature_cols)),
            scaled.T @ deltas[is_train],
        )
        weights = solution.T / scale
        intercepts = deltas[is_train].mean(axis=0) - weights @ mean

        return pd.DataFrame(
            {
                "station_id": key[0],
                "horizon_hours": horizons,
                "n_train": is_train.sum(),
                "n_test": (~is_train).sum(),
                "mae": np.abs(
                    inputs[~is_train] @ weights.T + intercepts - deltas[~is_train]
                ).mean(axis=0),
                "baseline_mae": np.abs(deltas[~is_train]).mean(axis=0),
                "intercept": intercepts,
                "weights": list(weights),
            }
        )

    weight_fields_sql = ", ".join(
        f"weights[{index}] AS {name}" for index, name in enumerate(feature_cols)
    )
    return (
        features_df.select(
            "station_id",
            unix_micros("hour_start").alias("hour_start"),
            "is_train",
            *feature_cols,
            *target_cols,
        )
        .groupBy("station_id")
        .applyInPandas(fit_station, _MODEL_SCHEMA)
        .withColumn("weights", expr(f"struct({weight_fields_sql})"))
    )


def predict_by_station(models_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each feature row to every model for its station and add the ``predicted`` temperature."""
    weighted_sum_sql = " + ".join(
        f"weights.{name} * {name}"
        for name in models_df.schema["weights"].dataType.names
    )
    return (
        rows.join(
            models_df.select("station_id", "horizon_hours", "intercept", "weights"),
            "station_id",
        )
        .withColumn("predicted", expr(f"temp_c + intercept + {weighted_sum_sql}"))
        .drop("intercept", "weights")
    )
