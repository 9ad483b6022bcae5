"""Publish the exploratory report and the cleaned table used as input for modelling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from skyledger.functions.times import DEFAULT_ZONE
from skyledger.operators import correlation, exploration, quality
from skyledger.operators.cleaning import fill_gaps
from skyledger.operators.series import Series
from skyledger.session import materialize
from skyledger.sources.files import staged
from skyledger.sources.report import ReportFolder

log = logging.getLogger(__name__)


def _select_analysis_columns(observations: DataFrame) -> DataFrame:
    return observations.select(
        "id", "station_id", "measured_at", *quality.PROFILED_COLUMNS
    )


def explore_history(
    observations: DataFrame, report: ReportFolder, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Gap-fill the history once, publish all report sections, and return each station's findings."""
    raw = _select_analysis_columns(observations)
    series = Series.sliced(raw)
    with staged(fill_gaps(raw, series=series), "filled") as filled:
        counts = exploration.value_counts(filled, ["station_id"])
        report.publish(
            {
                "correlations": lambda: correlation.correlation_matrix(
                    filled, exploration.CORRELATED_MEASURES
                ),
                "temperature_autocorrelation": lambda: correlation.autocorrelation(
                    filled, "temp_c", series
                ),
                "statistics": lambda: exploration.describe_measures(raw),
                "densities": lambda: counts.pooled(["measure"]).density(
                    exploration.POINTS
                ),
                "histograms": lambda: counts.histogram(exploration.BINS),
                "monthly_temperature_boxes": lambda: exploration.monthly_temperature_boxes(
                    filled, zone
                ),
                "nulls_before_filling": lambda: quality.null_profile(raw),
                "nulls_after_filling": lambda: quality.null_profile(filled),
                "daily_precipitation": lambda: exploration.daily_precipitation(
                    raw, zone
                ),
                "hourly_temperature_profile": lambda: exploration.hourly_temperature_profile(
                    filled, zone
                ),
                "weekday_profile": lambda: exploration.weekday_profile(filled, zone),
                "hour_weekday_pivot": lambda: exploration.hour_weekday_pivot(
                    filled, zone
                ),
                "findings": lambda: exploration.summarise_stations(filled, zone),
            }
        )
    log.info("Published the exploratory report in %s", report.location)
    return report.read("findings")


def drop_sparse_columns(
    observations: DataFrame, output: ReportFolder, max_null_fraction: float = 0.5
) -> DataFrame:
    """Publish the gap-filled ``rows`` without columns that remain sparse, and return the per-column sparsity report."""
    raw = _select_analysis_columns(observations)
    with staged(fill_gaps(raw), "filled") as filled:
        sparsity_report = materialize(
            quality.sparse_columns(raw, filled, max_null_share=max_null_fraction)
        )
        dropped_columns = [
            row.column_name for row in sparsity_report.filter("dropped").collect()
        ]
        output.publish(
            {
                "columns": lambda: sparsity_report,
                "rows": lambda: filled.drop(*dropped_columns),
            }
        )
    log.info(
        "Published the filled rows in %s without the columns %s",
        output.location,
        dropped_columns,
    )
    return sparsity_report
