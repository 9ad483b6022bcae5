"""Streaming service that tracks daily forecast error as predictions and observations arrive.

Either stream can be arbitrarily late, which rules out a watermark, so the readings and each
prediction's current match are stored in tables. Each micro-batch rematches only the affected
predictions and applies the deltas to the daily totals. Totals use decimals to avoid floating-point drift.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import HOUR, floor_time, local_date, shift
from skyledger.operators.accuracy import MATCH_TOLERANCE
from skyledger.operators.asof import with_nearest_reading
from skyledger.operators.keyed import TimeRanges
from skyledger.schemas import TableSchema
from skyledger.session import cached
from skyledger.sources.table import Table
from skyledger.streaming.batches import start_batches

DAILY_ACCURACY = TableSchema(
    {
        "horizon_hours": "smallint",
        "target_date": "date",
        "n": "bigint",
        "mae": "double",
        "bias": "double",
        "total_abs_error": "decimal(28,3)",
        "total_error": "decimal(28,3)",
    },
    key=("horizon_hours", "target_date"),
)

SEEN_READINGS = TableSchema(
    {
        "id": "bigint",
        "station_id": "bigint",
        "measured_at": "timestamp",
        "temp_c": "decimal(7,3)",
    },
    time="measured_at",
)

MATCHES = TableSchema(
    {
        "id": "bigint",
        "station_id": "bigint",
        "predicted_for": "timestamp",
        "horizon_hours": "smallint",
        "pred_temp_c": "decimal(7,3)",
        "error": "decimal(8,3)",
    },
    key=("id", "predicted_for"),
    time="predicted_for",
)


def read_daily_accuracy(daily_table: Table) -> DataFrame:
    """Read the current daily accuracy metrics, excluding days whose matches were all retracted."""
    return (
        daily_table.read()
        .filter(col("n") > 0)
        .select(*DAILY_ACCURACY.key, "n", "mae", "bias")
    )


def _get_affected_matches(matches: DataFrame, readings: DataFrame) -> DataFrame:
    """Return matches in the station-hours that fall within ``MATCH_TOLERANCE`` of the readings."""
    hours = array(
        *(
            floor_time(shift("measured_at", MATCH_TOLERANCE, direction), HOUR)
            for direction in (-1, 1)
        )
    )
    affected_hours = readings.select(
        "station_id", explode(hours).alias("hour")
    ).distinct()
    matches_by_hour = matches.withColumn("hour", floor_time("predicted_for", HOUR))
    return matches_by_hour.join(
        affected_hours, ["station_id", "hour"], "left_semi"
    ).drop("hour")


def _get_changed_matches(forecasts: DataFrame, readings_table: Table) -> DataFrame:
    """Return forecasts that are new or whose error has changed, with the previous error as ``old_error``."""
    readings = readings_table.read(
        during=TimeRanges.of(forecasts, "predicted_for").widened(MATCH_TOLERANCE)
    )
    return (
        with_nearest_reading(
            forecasts, "predicted_for", readings, "temp_c", MATCH_TOLERANCE
        )
        .withColumns(
            {
                "old_error": col("error"),
                "error": col("pred_temp_c") - col("nearest.value"),
            }
        )
        .filter("is_new OR error IS DISTINCT FROM old_error")
    )


def _compute_updated_totals(
    changed_matches: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    deltas = changed_matches.groupBy(
        "horizon_hours", local_date("predicted_for").alias("target_date")
    ).agg(
        expr("count(error) - count(old_error) AS n_moved"),
        expr(
            "sum(abs(zeroifnull(error)) - abs(zeroifnull(old_error))) AS abs_error_moved"
        ),
        expr("sum(zeroifnull(error) - zeroifnull(old_error)) AS error_moved"),
    )
    return (
        deltas.join(daily_totals, list(DAILY_ACCURACY.key), "left")
        .selectExpr(
            *DAILY_ACCURACY.key,
            "zeroifnull(n) + n_moved AS n",
            "zeroifnull(total_abs_error) + abs_error_moved AS total_abs_error",
            "zeroifnull(total_error) + error_moved AS total_error",
        )
        .selectExpr(
            "*",
            "try_divide(double(total_abs_error), n) AS mae",
            "try_divide(double(total_error), n) AS bias",
        )
    )


def start_accuracy_tracker(
    predictions: DataFrame,
    observations: DataFrame,
    daily_table: Table,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the count, mean absolute error and bias per horizon and UTC target date in ``daily_table``."""
    spark = predictions.sparkSession
    readings_table = Table(spark, f"{progress}/seen_readings", SEEN_READINGS).create()
    matches_table = Table(spark, f"{progress}/matches", MATCHES).create()
    daily_table.create()

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as incoming_df:
            new_readings = readings_table.append(
                incoming_df.filter(col("measured_at").isNotNull()), token
            ).rows
            match_ranges = TimeRanges.of(new_readings, "measured_at").widened(
                MATCH_TOLERANCE
            )
            affected_matches = _get_affected_matches(
                matches_table.read(before=token, during=match_ranges), new_readings
            )
            new_predictions = incoming_df.filter(col("pred_temp_c").isNotNull()).drop(
                "measured_at", "temp_c"
            )
            forecasts = new_predictions.withColumn("is_new", lit(True)).unionByName(
                affected_matches.withColumn("is_new", lit(False)),
                allowMissingColumns=True,
            )
            with cached(
                _get_changed_matches(forecasts, readings_table)
            ) as changed_matches:
                matches_table.upsert(changed_matches, token)
                daily_table.upsert(
                    _compute_updated_totals(
                        changed_matches, daily_table.read(before=token)
                    ),
                    token,
                )

    combined_df = predictions.select(
        "id", "station_id", "predicted_for", "horizon_hours", "pred_temp_c"
    ).unionByName(observations.select(*SEEN_READINGS.columns), allowMissingColumns=True)
    return start_batches(combined_df, process_batch, progress, every)
