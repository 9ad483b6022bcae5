from __future__ import annotations

import math

import pytest

from skyledger.operators.accuracy import predicted_vs_actual_series, prediction_accuracy
from skyledger.schemas import PREDICTIONS
from tests.building import NOON, at, create_dataframe, readings
from tests.comparing import to_sorted_records


def create_predictions_df(spark, *horizons):
    common_fields = {
        "station_id": 1,
        "created_at": at(-60),
        "predicted_for": NOON,
        "pred_temp_c": 10,
        "model_name": "kept",
    }
    return create_dataframe(
        spark,
        PREDICTIONS,
        [
            {**common_fields, "id": horizon, "horizon_hours": horizon}
            for horizon in horizons
        ],
    )


@pytest.mark.parametrize(
    ("minutes", "matched"),
    [
        ([-3, 2], 1),
        ([5], 0),
        ([5 + 1 / 60], None),
        ([2, -2], 1),
        ([-1, -1, -4], 0),
        ([0, 0], 0),
        ([-6, 4, 4], 1),
    ],
)
def test_matches_nearest_observation(spark, minutes, matched):
    accuracy = prediction_accuracy(
        create_predictions_df(spark, 1),
        readings(spark, minutes, temp_c=[None] * len(minutes)),
    )
    assert to_sorted_records(accuracy, "observation_id") == [(matched,)]


def test_matches_observations_across_time_bucket_boundaries(spark):
    rows = [
        {"id": minute, "station_id": 1, "predicted_for": at(minute), "pred_temp_c": 0}
        for minute in range(1800)
    ]
    observations = readings(spark, range(0, 1801, 9), temp_c=[0] * 201)
    matched = to_sorted_records(
        prediction_accuracy(create_dataframe(spark, PREDICTIONS, rows), observations),
        "id",
        "observation_id",
    )
    assert matched == [(minute, (minute + 4) // 9) for minute in range(1800)]


def test_horizon_filter_does_not_affect_actual_series(spark):
    accuracy = prediction_accuracy(
        create_predictions_df(spark, 1, 3), readings(spark, temp_c=[11])
    )
    assert to_sorted_records(
        predicted_vs_actual_series(accuracy, [3]), "series", "n"
    ) == [("actual", 2), ("forecast +3h", 1)]
