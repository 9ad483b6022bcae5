"""Exploratory analysis of historical observations: data quality, distributions, seasonality and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import correlation, exploration, quality, steps
from skyledger.operators.cleaning import fill_gaps
from skyledger.operators.series import Series
from skyledger.plans import exploring
from skyledger.queries.snapshot import Workspace, read


def _load_filled_series(
    spark: SparkSession, folder: str, measures: Sequence[str]
) -> tuple[DataFrame, Series]:
    observations_df = read(spark, folder, "observations")
    series = Series.sliced(observations_df)
    filled_df = fill_gaps(observations_df, measures, series).select(
        *series.keys, *series.order, *measures
    )
    return series.between_steps(filled_df), series


def _load_filled_observations(
    spark: SparkSession, folder: str, measures: Sequence[str]
) -> DataFrame:
    return fill_gaps(read(spark, folder, "observations"), measures)


def explore_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full exploratory report and return summary statistics per station."""
    workspace = Workspace(spark, folder)
    return exploring.explore_history(workspace.read("observations"), workspace.report())


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and percentages per station for columns with missing values."""
    return quality.null_profile(read(spark, folder, "observations"))


def sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write gap-filled rows without mostly null columns, and return each column's null counts and drop status."""
    workspace = Workspace(spark, folder)
    return exploring.drop_sparse_columns(
        workspace.read("observations"), workspace.report()
    )


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals of consecutive hours with no temperature reading."""
    return quality.observation_gaps(read(spark, folder, "observations"))


def live_archive_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize differences between live and archive readings with the same station and timestamp."""
    return quality.live_archive_differences(read(spark, folder, "observations"))


def approx_network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of stations and station-hours per source and month."""
    return quality.network_coverage(read(spark, folder, "observations"))


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics per station and measure."""
    return exploration.describe_measures(read(spark, folder, "observations"))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly quantiles of each measure across all stations."""
    return exploration.approx_monthly_quantiles(read(spark, folder, "observations"))


def measure_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the six charted measures per station."""
    return exploration.compute_histograms(
        _load_filled_observations(spark, folder, exploration.CHARTED_MEASURES)
    )


def measure_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kernel density estimates of the six charted measures across all stations."""
    return exploration.estimate_densities(
        _load_filled_observations(spark, folder, exploration.CHARTED_MEASURES)
    )


def monthly_temperature_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature box plot statistics per station and month of the year."""
    return exploration.monthly_temperature_boxes(
        _load_filled_observations(spark, folder, ["temp_c"])
    )


def daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rain and snow totals per station and local date, including dates with no observations."""
    return exploration.daily_precipitation(read(spark, folder, "observations"))


def hourly_temperature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature by station and local hour of the day."""
    return exploration.hourly_temperature_profile(
        _load_filled_observations(spark, folder, ["temp_c"])
    )


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature and wind speed by station and day of the week."""
    return exploration.weekday_profile(
        _load_filled_observations(spark, folder, ["temp_c", "wind_speed_ms"])
    )


def hour_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean temperature per station and hour, pivoted by day of the week."""
    return exploration.hour_weekday_pivot(
        _load_filled_observations(spark, folder, ["temp_c"])
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of ten measures per station."""
    measures = exploration.CORRELATED_MEASURES
    return correlation.correlation_matrix(
        _load_filled_observations(spark, folder, measures), measures
    )


def temperature_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature autocorrelation per station at lags of 1 to 48 readings."""
    filled_df, series = _load_filled_series(spark, folder, ["temp_c"])
    return correlation.autocorrelation(filled_df, "temp_c", series)


def strongest_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five lags with the highest temperature autocorrelation per station."""
    return correlation.strongest_lags(temperature_autocorrelation(spark, folder))


def step_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's 1st and 99th percentiles of temperature change between consecutive readings."""
    return steps.step_change_quantiles(*_load_filled_series(spark, folder, ["temp_c"]))


def step_change_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network-wide histograms of temperature and pressure changes between consecutive readings."""
    return steps.step_change_histograms(
        *_load_filled_series(spark, folder, steps.STEP_MEASURES)
    )


def clipped_step_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each station's temperature changes after removing outliers by sigma clipping."""
    return steps.clipped_step_limits(read(spark, folder, "observations"))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wind frequency and speed statistics per station and compass direction."""
    return exploration.wind_rose(read(spark, folder, "observations"))
