from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from skyledger.operators import features
from skyledger.operators.features import FEATURES
from skyledger.plans.training import (
    select_models,
    train_models,
    train_on_available_measures,
    train_station_models,
)
from skyledger.queries import forecasting, forecasting_sql
from skyledger.queries.snapshot import read
from tests.building import at, readings, settings
from tests.comparing import assert_matches_sql, assert_tables_equal, to_sorted_records


def test_saved_models_are_reused_only_for_the_same_files_and_settings(spark, tmp_path):
    def append_and_get_model_path() -> str:
        readings(spark, temp_c=[1]).write.mode("append").parquet(
            f"{tmp_path}/observations.parquet/part=1"
        )
        return forecasting.get_model_folder(spark, str(tmp_path)).location

    first_path = append_and_get_model_path()
    second_path = append_and_get_model_path()
    assert (
        first_path
        != second_path
        == forecasting.get_model_folder(spark, str(tmp_path)).location
    )
    with settings(spark, {forecasting.TREES_SETTING: '{"trees": 21}'}):
        assert (
            forecasting.get_model_folder(spark, str(tmp_path)).location != second_path
        )


def test_training_with_insufficient_history_keeps_current_model_version(spark, trained):
    version_path = trained.current().location
    assert train_models(readings(spark, temp_c=[1, 2]), trained).isEmpty()
    assert trained.current().location == version_path


def test_boosting_error_curve_ends_at_reported_rmse(spark, trained, awkward):
    curve = forecasting.boosting_error_curve(spark, awkward)
    assert to_sorted_records(curve, "horizon_hours", "trees") == list(
        product((1, 3, 6, 24), (10, 20))
    )
    final_metrics = curve.filter("trees = 20").selectExpr(
        "horizon_hours", "n_train", "n_test", "test_rmse AS rmse"
    )
    assert_tables_equal(
        final_metrics, trained.read("metrics").select(final_metrics.columns)
    )
    errors = [
        error
        for *_, error in to_sorted_records(
            curve, "horizon_hours", "trees", "train_rmse"
        )
    ]
    assert all(later <= earlier for earlier, later in zip(errors[::2], errors[1::2]))


def test_feature_importances_are_ranked_and_normalized(spark, trained, awkward):
    ranks, names, importances = zip(
        *to_sorted_records(forecasting.feature_importance(spark, awkward))
    )
    assert ranks == tuple(range(1, 16))
    assert len(set(names) & set(FEATURES)) == 15
    assert list(importances) == sorted(importances, reverse=True)
    assert 0 < sum(importances) <= 1 + 1e-12


def test_backtests_beat_persistence_baseline(spark, medium_sample):
    folds = forecasting.walk_forward_backtest(spark, medium_sample)
    assert_matches_sql(folds, forecasting_sql.BACKTEST_BASELINES, medium_sample)
    assert folds.filter("mae <= rmse AND mae < baseline_mae").count() == 3


def test_tuning_selects_depth_with_lowest_validation_mae(spark, medium_sample):
    tuning_results = forecasting.tune_tree_depth(spark, medium_sample)
    assert_matches_sql(tuning_results, forecasting_sql.TUNING_BASELINES, medium_sample)
    best, *others = tuning_results.orderBy("valid_mae").collect()
    assert best.is_best and best.valid_mae < best.baseline_mae
    assert not any(row.is_best for row in others)
