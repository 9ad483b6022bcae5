"""Gap filling and hourly resampling of raw observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from skyledger.functions.columns import latest_value, latest_non_null_value
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.series import (
    Series,
    following,
    max_before,
    next_timestamp,
    previous,
)
from skyledger.schemas import MEASURES, MODEL_MEASURES

# Missing precipitation means that none fell, so these measures never need interpolation.
ZERO_WHEN_MISSING = ("rain_1h_mm", "snow_1h_mm")


def hour_start(time_col: str = "measured_at") -> Column:
    return floor_time(time_col, HOUR).alias("hour_start")


def as_doubles(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {measure: expr(f"double({measure})") for measure in measures}
    )


def default_value_expressions() -> dict[str, Column]:
    """Return expressions that default null rain and snow to 0, and a null gust to the wind speed."""
    defaults = {
        **dict.fromkeys(ZERO_WHEN_MISSING, lit(0)),
        "wind_gust_ms": col("wind_speed_ms"),
    }
    return {
        measure: coalesce(measure, default) for measure, default in defaults.items()
    }


def fill_defaults(rows: DataFrame) -> DataFrame:
    return rows.withColumns(default_value_expressions())


def interpolate(rows: DataFrame, measures: Sequence[str], series: Series) -> DataFrame:
    """Fill nulls by linear interpolation, using the series' first order column as the timestamp.

    Trailing nulls are forward-filled and leading nulls stay null. If both neighbours have the same
    timestamp, the previous value is used.
    """
    micros_sql = f"unix_micros({series.order[0]})"
    neighbour_cols, filled_cols = {}, {}
    for measure in measures:
        value = col(measure)
        timestamp = expr(f"if({measure} IS NULL, NULL, {micros_sql})")
        left, left_at, right, right_at = (
            f"_{measure}_{suffix}"
            for suffix in ("left", "left_at", "right", "right_at")
        )
        neighbour_cols |= {left: previous(value), left_at: max_before(timestamp)}
        neighbour_cols |= {right: following(value), right_at: next_timestamp(timestamp)}
        fraction = f"try_divide({micros_sql} - {left_at}, {right_at} - {left_at})"
        filled_cols[measure] = expr(
            f"coalesce({measure}, {left} + ({right} - {left}) * {fraction}, {left})"
        )
    return (
        series.running(rows, neighbour_cols)
        .withColumns(filled_cols)
        .drop(*neighbour_cols)
        if measures
        else rows
    )


def fill_gaps(
    rows: DataFrame, measures: Sequence[str] = MEASURES, series: Series | None = None
) -> DataFrame:
    """Apply default values, cast ``measures`` to double and interpolate the remaining nulls."""
    to_interpolate = [
        measure for measure in measures if measure not in ZERO_WHEN_MISSING
    ]
    return interpolate(
        as_doubles(fill_defaults(rows), measures),
        to_interpolate,
        series or Series.sliced(rows),
    )


def resample_hourly(
    observations: DataFrame, measures: Sequence[str] = MODEL_MEASURES
) -> DataFrame:
    """Return each measure's latest non-null value per station and UTC hour, dropping hours with no temperature."""
    return (
        observations.groupBy("station_id", hour_start())
        .agg(
            count("*").alias("row_count"),
            *(latest_non_null_value(measure).alias(measure) for measure in measures),
        )
        .withColumns({measure: col(f"{measure}.value") for measure in measures})
        .filter(col("temp_c").isNotNull())
    )


def hourly_latest(observations: DataFrame) -> DataFrame:
    """Return the latest reading per station and UTC hour, even if its temperature is null."""
    return (
        observations.groupBy("station_id", hour_start())
        .agg(latest_value("temp_c").alias("latest"))
        .selectExpr(
            "station_id",
            "hour_start",
            "latest.id AS observation_id",
            "latest.measured_at",
            "latest.value AS temp_c",
        )
    )
