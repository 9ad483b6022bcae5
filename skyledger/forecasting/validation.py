"""Model validation: holdout metrics, feature importance, backtesting and hyperparameter tuning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, lit

from skyledger.forecasting.models import (
    ForecastModels,
    TreeSettings,
    as_examples,
    feature_vector,
)
from skyledger.functions.times import HOUR, shift
from skyledger.operators.evaluation import error_metrics
from skyledger.operators.features import (
    FEATURES,
    HORIZONS,
    HOURLY_SERIES,
    chronological_split,
    target_name,
    with_positions,
)
from skyledger.session import run_in_parallel
from skyledger.sources.files import staged

# Validation fits several models, so it defaults to fewer trees and a higher learning rate.
VALIDATION_TREE_SETTINGS = TreeSettings(trees=20, max_depth=5, learning_rate=0.2)

# Targets look this many rows ahead, so exclude as many training rows before each test block to prevent leakage.
EMBARGO_ROWS = max(HORIZONS)

# Fit small folds in parallel to keep the cores busy. Larger folds would evict each other from the cache.
PARALLEL_FIT_ROWS_PER_CORE = 1_000_000


def format_holdout_for_evaluation(holdout_df: DataFrame) -> DataFrame:
    """Add the columns that ``operators.evaluation`` expects. Timestamps never tie, so ``id`` can be constant."""
    return holdout_df.withColumns(
        {"predicted_for": shift("hour_start", HOUR, col("horizon_hours")), "id": lit(0)}
    )


def compute_holdout_metrics(holdout_df: DataFrame, n_train: int) -> DataFrame:
    """Compute error metrics per horizon, along with the MAE of the persistence (no-change) baseline."""
    baseline_df = holdout_df.groupBy("horizon_hours").agg(
        expr("avg(abs(temp_c - actual)) AS baseline_mae")
    )
    return (
        error_metrics(holdout_df)
        .join(baseline_df, "horizon_hours")
        .withColumn("n_train", lit(n_train).cast("bigint"))
        .selectExpr(
            "horizon_hours",
            "n_train",
            "n AS n_test",
            "mae",
            "rmse",
            "mape",
            "baseline_mae",
        )
    )


def feature_importance(
    spark: SparkSession, models: ForecastModels, horizon: int = 1, top_n: int = 15
) -> DataFrame:
    """Return a model's top features by share of total gain. The result is empty if the model has no splits."""
    regressor = models.regressors.get(horizon)
    gains = regressor.featureImportances.toArray().tolist() if regressor else []
    ranked = (
        sorted(zip(models.features, gains), key=lambda entry: (-entry[1], entry[0]))
        if any(gains)
        else []
    )
    rows = [(rank, *entry) for rank, entry in enumerate(ranked[:top_n], start=1)]
    return spark.createDataFrame(rows, "place int, feature string, importance double")


def compute_boosting_error_curve(
    models: ForecastModels, features_df: DataFrame, step: int = 10
) -> DataFrame:
    """Compute each model's train and test RMSE every ``step`` boosting iterations, in one pass per split."""
    spark = features_df.sparkSession
    examples_df = features_df.select(
        "is_train", feature_vector(models.features), *map(target_name, models.horizons)
    )
    with staged(examples_df, "curve") as staged_df:
        split_sizes = staged_df.selectExpr(
            "count_if(is_train)", "count_if(NOT is_train)"
        ).first()

        def compute_mse_curve(case: tuple[int, bool]) -> list[float]:
            horizon, is_train = case
            split_df = staged_df.filter(col("is_train") == is_train)
            return models.regressors[horizon].evaluateEachIteration(split_df, "squared")

        cases = list(product(models.horizons, (True, False)))
        curves = dict(zip(cases, run_in_parallel(spark, compute_mse_curve, cases)))
    points = [
        (
            horizon,
            n_trees,
            *split_sizes,
            *(
                math.sqrt(curves[horizon, split][n_trees - 1])
                for split in (True, False)
            ),
        )
        for horizon in models.horizons
        for n_trees in range(step, len(curves[horizon, True]) + 1, step)
    ]
    schema = "horizon_hours smallint, trees int, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    return spark.createDataFrame(points, schema)


def _evaluate_regressor(regressor: GBTRegressionModel, rows: DataFrame) -> Row:
    label_col = regressor.getLabelCol()
    residual_sql = f"({regressor.getPredictionCol()} - {label_col})"
    return (
        regressor.transform(rows.select("temp_c", label_col, feature_vector()))
        .selectExpr(
            f"avg(abs({residual_sql})) AS mae",
            f"sqrt(avg(pow({residual_sql}, 2))) AS rmse",
            f"avg(abs(temp_c - {label_col})) AS baseline_mae",
        )
        .first()
    )


def walk_forward_backtest(
    features_df: DataFrame,
    settings: TreeSettings = VALIDATION_TREE_SETTINGS,
    horizon: int = 6,
    n_blocks: int = 5,
    folds: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Split each station's history into equal blocks. Each fold trains on earlier blocks and tests on its own."""
    spark = features_df.sparkSession

    def get_block_index(row_offset: int = 0) -> Column:
        return expr(f"{n_blocks} * (position + {row_offset}) div series_rows")

    fold_filters = {
        fold: (get_block_index(EMBARGO_ROWS) < fold, get_block_index() == fold)
        for fold in folds
    }
    selected_df = features_df.select(
        *HOURLY_SERIES.keys, *HOURLY_SERIES.order, *FEATURES, target_name(horizon)
    )
    with staged(with_positions(selected_df, HOURLY_SERIES), "backtest") as staged_df:
        count_exprs = (
            array(*map(count_if, filters)) for filters in fold_filters.values()
        )
        fold_sizes = dict(
            zip(fold_filters, staged_df.select(*count_exprs).first() or ())
        )

        def evaluate_fold(fold: int) -> tuple:
            (train_filter, test_filter), (n_train, n_test) = (
                fold_filters[fold],
                fold_sizes[fold],
            )
            regressor = settings.fit(
                as_examples(staged_df.filter(train_filter), n_train, [horizon]), horizon
            )
            return (
                fold,
                n_train,
                n_test,
                *_evaluate_regressor(regressor, staged_df.filter(test_filter)),
            )

        valid_folds = [fold for fold in folds if all(fold_sizes[fold])]
        rows_per_core = (
            sum(fold_sizes[fold][0] for fold in valid_folds)
            / spark.sparkContext.defaultParallelism
        )
        if rows_per_core <= PARALLEL_FIT_ROWS_PER_CORE:
            results = run_in_parallel(spark, evaluate_fold, valid_folds)
        else:
            results = [evaluate_fold(fold) for fold in valid_folds]
    schema = "fold int, n_train bigint, n_test bigint, mae double, rmse double, baseline_mae double"
    return spark.createDataFrame(results, schema)


def tune_tree_depth(
    features_df: DataFrame,
    settings: TreeSettings = VALIDATION_TREE_SETTINGS,
    horizon: int = 3,
    depths: Sequence[int] = (4, 6, 8),
) -> DataFrame:
    """Compare tree depths, validating on each station's latest training rows so the holdout set stays unseen."""
    spark = features_df.sparkSession
    schema = "max_depth int, n_fit bigint, n_valid bigint, valid_mae double, baseline_mae double, is_best boolean"
    with staged(
        chronological_split(features_df.filter("is_train"), HOURLY_SERIES), "tuning"
    ) as staged_df:
        n_fit, n_valid = staged_df.selectExpr(
            "count_if(is_train)", "count_if(NOT is_train)"
        ).first()
        if n_fit == 0:
            return spark.createDataFrame([], schema)
        train_df = as_examples(staged_df.filter("is_train"), n_fit, [horizon])
        regressors = settings.fit_together(
            train_df, [(horizon, depth) for depth in depths]
        )
        metrics = dict(
            zip(
                depths,
                run_in_parallel(
                    spark,
                    partial(_evaluate_regressor, rows=staged_df.filter("NOT is_train")),
                    regressors,
                ),
            )
        )
    best_depth = min(depths, key=lambda depth: (metrics[depth].mae, depth))
    results = [
        (depth, n_fit, n_valid, row.mae, row.baseline_mae, depth == best_depth)
        for depth, row in metrics.items()
    ]
    return spark.createDataFrame(results, schema)
