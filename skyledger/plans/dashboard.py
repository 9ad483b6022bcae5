"""Build and publish the dashboard datasets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.times import DAY, as_utc
from skyledger.operators import accuracy, alert_log, reports
from skyledger.operators.keyed import TimeRanges
from skyledger.plans.summaries import running_summary
from skyledger.plans.views import clock_at, register_views
from skyledger.session import materialize
from skyledger.sources.report import ReportFolder
from skyledger.sources.table import Table

log = logging.getLogger(__name__)

DEFAULT_RANGE = 7 * DAY


def refresh_dashboard(
    stations: DataFrame,
    observations: Table,
    alerts: Table,
    predictions: Table,
    output: ReportFolder,
    now: datetime | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    bucket: timedelta = reports.CHART_BUCKET,
    horizons: Sequence[int] | None = None,
) -> DataFrame:
    """Replace all panels atomically and return the status tiles. Charts cover the week up to ``now`` by default.

    Later refreshes are incremental: they read only the charted time range and rows written since the last refresh.
    """
    now = as_utc(now)
    end = end or now
    start = start or end - DEFAULT_RANGE
    register_views(observations, predictions, clock_at(now))

    chart_range = TimeRanges.between(start, end)
    last_day = TimeRanges.between(now - DAY, now)
    readings = observations.read(
        during=chart_range.widened(accuracy.MATCH_TOLERANCE) | last_day
    )
    chart_readings = readings.filter(chart_range.cover("measured_at"))
    logged_alerts = alerts.read(during=chart_range | last_day.onwards())
    matched_forecasts = materialize(
        accuracy.match_forecasts_to_readings(
            predictions.read(during=chart_range), readings
        )
    )
    get_latest_readings = partial(
        running_summary, observations, reports.newest_readings, output.location
    )
    output.publish(
        {
            "status_tiles": lambda: reports.status_tiles(
                stations, get_latest_readings(), logged_alerts, now
            ),
            "series_legend": lambda: reports.series_legend(
                readings, now, start, end, bucket
            ),
            "last_day_series": lambda: reports.series_between(readings, now - DAY, now),
            "bucket_series": lambda: reports.bucket_series(chart_readings, bucket),
            "daily_temperature_band": lambda: reports.daily_temperature_band(
                chart_readings
            ),
            "predicted_vs_actual_series": lambda: accuracy.predicted_vs_actual_series(
                matched_forecasts, horizons
            ),
            "mae_by_horizon": lambda: accuracy.mae_by_horizon(matched_forecasts),
            "forecast_horizons": lambda: running_summary(
                predictions, accuracy.forecast_horizons, output.location
            ),
            "latest_alerts": lambda: running_summary(
                alerts, alert_log.latest_alerts, output.location
            ),
            "alert_annotations": lambda: alert_log.alert_annotations(
                logged_alerts, start, end
            ),
        }
    )
    log.info("Refreshed the dashboard in %s for %s to %s", output.location, start, end)
    return output.read("status_tiles")
