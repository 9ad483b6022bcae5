"""Views, dashboard panels and streaming rollups over the observations."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import HOUR, MICROSECOND, in_time_range
from skyledger.operators import reports
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.plans.loading import deliver
from skyledger.plans.views import clock_at, offer_live_views
from skyledger.queries.snapshot import (
    ARRIVAL_TIME_COLUMNS,
    AS_OF,
    WEEK_START,
    Workspace,
    read,
)
from skyledger.session import new_scratch_folder, create_isolated_session
from skyledger.streaming import rollups


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard panel and return each station's status tiles."""
    workspace = Workspace(spark, folder)
    tables = map(workspace.source, ("observations", "alerts", "predictions"))
    return refresh_dashboard(
        workspace.read("stations"), *tables, output=workspace.report(), now=AS_OF
    )


def live_views(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load an empty store and return four snapshots of both views, 12 hours apart."""
    session = create_isolated_session(spark)
    workspace = Workspace(session, folder)
    output_path = new_scratch_folder(spark, "sightings")
    session.sql("DECLARE VARIABLE as_of TIMESTAMP")
    offer_live_views(workspace.store, clock="session.as_of")

    as_of_times = [AS_OF + offset * 12 * HOUR for offset in (-2, -1, 0, 1)]
    for batch_id, (start, end) in enumerate(pairwise([None, *as_of_times[:-1], None])):
        for table_name in ("observations", "predictions"):
            in_batch = in_time_range(
                ARRIVAL_TIME_COLUMNS[table_name], start and start + MICROSECOND, end
            )
            deliver(
                workspace.read(table_name).filter(in_batch),
                workspace.store.table(table_name),
                str(batch_id),
            )
        session.sql(f"SET VARIABLE as_of = {clock_at(as_of_times[batch_id])}")
        summary_df = reports.view_contents(
            session.table("last_24_hours"), session.table("prediction_accuracy")
        )
        summary_df.selectExpr("session.as_of AS as_of", "*").write.mode(
            "append"
        ).parquet(output_path)
    return spark.read.parquet(output_path)


def last_24_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Everything measured in the last 24 hours."""
    return reports.recent_readings(read(spark, folder, "observations"), AS_OF)


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest and three earliest observations for each station."""
    return reports.latest_observations(read(spark, folder, "observations"))


def series_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's raw observations, numbered chronologically per station."""
    return reports.series_between(
        read(spark, folder, "observations"), WEEK_START, AS_OF
    )


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return rounded temperature and pressure statistics per station and day."""
    return reports.daily_summary(read(spark, folder, "observations"))


def daily_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, mean and maximum temperature per station and day."""
    return reports.daily_temperature_band(read(spark, folder, "observations"))


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and time range per station and source (live or archive)."""
    return reports.source_summary(read(spark, folder, "observations"))


def bucket_series(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the full history into three-hour buckets for charting."""
    return reports.bucket_series(read(spark, folder, "observations"))


def series_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest, minimum, maximum and mean value of each charted temperature series."""
    return reports.series_legend(read(spark, folder, "observations"), AS_OF)


def hourly_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming rollup of the latest observation per station and hour, and return its output."""
    workspace = Workspace(spark, folder)
    sink = workspace.output(rollups.HOURLY_LATEST)
    checkpoint = workspace.store.progress("hours")
    rollups.start_hourly_latest(
        workspace.source("observations").stream(), sink, checkpoint
    ).awaitTermination()
    return sink.read()


def live_buckets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming rollup of live messages into hourly chart buckets, and return its output."""
    workspace = Workspace(spark, folder)
    sink = workspace.output(rollups.LIVE_BUCKETS)
    checkpoint = workspace.store.progress("buckets")
    rollups.start_live_buckets(
        workspace.source("live_messages").stream(), sink, checkpoint
    ).awaitTermination()
    return sink.read()


def current_conditions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming rollup of each station's last known conditions, and return its output."""
    workspace = Workspace(spark, folder)
    sink = workspace.output(rollups.CURRENT_CONDITIONS)
    checkpoint = workspace.store.progress("conditions")
    rollups.start_current_conditions(
        workspace.source("observations").stream(), sink, checkpoint
    ).awaitTermination()
    return sink.read()
