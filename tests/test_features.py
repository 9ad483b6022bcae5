from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from skyledger.operators.cleaning import fill_gaps, hourly_latest, resample_hourly
from skyledger.operators.features import (
    FEATURES,
    serving_features,
    build_training_frame,
)
from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.queries.snapshot import AS_OF, read
from skyledger.schemas import MODEL_MEASURES
from tests.building import at, readings, settings
from tests.comparing import assert_tables_equal, to_sorted_records


def compute_features_with_pandas(station_pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute reference features for one station, deriving each definition from the feature name."""
    ordered = station_pdf.sort_values(["measured_at", "id"])
    hourly = (
        ordered.groupby(ordered["measured_at"].dt.floor("h"))[list(MODEL_MEASURES)]
        .last()
        .astype(float)
    )
    hourly = hourly[hourly["temp_c"].notna()].tz_convert("Europe/Warsaw")
    hourly = hourly.fillna(
        {"rain_1h_mm": 0, "snow_1h_mm": 0, "wind_gust_ms": hourly["wind_speed_ms"]}
    ).interpolate("time")
    timestamps = hourly.index

    def compute_feature(name: str):
        prefix, *suffix_parts = name.split("_")
        measure = next(
            (hourly[column] for column in MODEL_MEASURES if column.startswith(prefix)),
            None,
        )
        match suffix_parts:
            case _ if name in MODEL_MEASURES:
                return hourly[name]
            case ["lag", periods]:
                return measure.shift(int(periods[:-1]))
            case ["delta", periods]:
                return measure.diff(int(periods[:-1]))
            case ["roll", statistic, window_size]:
                return measure.rolling(int(window_size[:-1]), min_periods=1).agg(
                    statistic
                )
            case ["sin" | "cos" as trig_name]:
                cycle_fraction = {
                    "hour": timestamps.hour / 24,
                    "month": timestamps.month / 12,
                    "dow": timestamps.dayofweek / 7,
                }[prefix]
                return getattr(np, trig_name)(2 * np.pi * cycle_fraction)
            case ["weekend"]:
                return timestamps.dayofweek > 4
        return getattr(timestamps, name)

    return pd.DataFrame(
        {name: compute_feature(name) for name in FEATURES}, index=timestamps
    ).astype(float)


def test_serving_features_match_pandas_and_median_imputation_is_a_no_op(spark, awkward):
    observations = read(spark, awkward, "observations")
    observations_pdf = observations.toArrow().to_pandas()
    recent_pdf = observations_pdf[
        observations_pdf["measured_at"] >= AS_OF - pd.Timedelta(hours=55)
    ]
    features_pdf = (
        serving_features(observations, AS_OF)
        .toArrow()
        .to_pandas()
        .set_index("station_id")[list(FEATURES)]
    )
    assert features_pdf.shape == (3, 59)
    assert features_pdf.isna().any(axis=None)
    for station_id, row in features_pdf.iterrows():
        history = compute_features_with_pandas(
            recent_pdf[recent_pdf["station_id"] == station_id]
        )
        np.testing.assert_allclose(
            row,
            history.iloc[-1].fillna(history.dropna(axis=1, how="all").median()),
            atol=1e-6,
        )


def test_interpolation_is_time_weighted(spark):
    filled = fill_gaps(
        readings(spark, [0, 15, 30, 75, 180], temp_c=[None, 1, None, 5, None])
    )
    assert [value for _, value in to_sorted_records(filled, "id", "temp_c")] == [
        None,
        1,
        2,
        5,
        5,
    ]


def test_interpolation_uses_previous_value_when_timestamps_are_equal(spark):
    assert to_sorted_records(
        fill_gaps(readings(spark, [0, 0, 0], temp_c=[1, None, 5])), "id", "temp_c"
    )[1] == (1, 1)


def test_resampling_skips_nulls_but_hourly_latest_keeps_them(spark):
    observations = readings(spark, [15, 45], temp_c=[5, None])
    assert to_sorted_records(resample_hourly(observations), "temp_c") == [(5,)]
    assert to_sorted_records(hourly_latest(observations), "temp_c") == [(None,)]


@pytest.mark.parametrize(("hours", "served"), [(48, 0), (49, 1)])
def test_serving_requires_enough_history_for_max_lag(spark, hours, served):
    assert (
        serving_features(readings(spark, temp_c=[1] * hours), at(hours=50)).count()
        == served
    )


def test_training_frame_drops_72_rows_of_complete_series_and_splits_80_20(spark):
    observations = spark.range(56_455).selectExpr(
        "id",
        "1L AS station_id",
        "timestamp_seconds(id * 3600) AS measured_at",
        *(f"id % 7 AS {name}" for name in MODEL_MEASURES),
    )
    assert to_sorted_records(
        build_training_frame(observations).groupBy("is_train").count()
    ) == [(False, 11_277), (True, 45_106)]


def test_training_frame_without_resampling_is_independent_of_slicing(spark, awkward):
    observations = read(spark, awkward, "observations")
    with settings(spark, {SLICE_ROWS_SETTING: "30"}):
        sliced = build_training_frame(observations, resample=False)
    assert_tables_equal(sliced, build_training_frame(observations, resample=False))
