"""Anomaly detection and alert log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from skyledger.operators import alert_log, rules
from skyledger.operators.keyed import with_membership_flag
from skyledger.plans import updating
from skyledger.plans.scanning import scan_history
from skyledger.queries.loading import backfilled_observations
from skyledger.queries.snapshot import AS_OF, WEEK_START, Workspace, read
from skyledger.streaming.alert_feeds import start_alert_feed, start_monitor
from skyledger.streaming.detector import start_detector

_VERDICT = ("severity", "trigger_value", "threshold_value")


def detect_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming detector on live messages and return the alerts published to the topic."""
    workspace = Workspace(spark, folder)
    store = workspace.store
    topic = store.topic("alert_messages")
    start_detector(
        workspace.source("live_messages").stream(),
        store.table("alerts"),
        topic,
        store.table("unreadable_messages"),
        store.progress("detector"),
        now=AS_OF,
    ).awaitTermination()
    return (
        topic.read()
        .select(inline(array(alert_log.alert_fields("payload", "message_id"))))
        .select(
            "message_id",
            "alert_type",
            "station_id",
            col("measured_at").cast("timestamp"),
            *_VERDICT,
            "message",
        )
    )


def history_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches of the four alert rules in historical observations, whether logged or not."""
    return rules.history_alerts(read(spark, folder, "observations"))


def scan_history_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Scan historical observations, append any alerts missing from the log, and return them."""
    workspace = Workspace(spark, folder)
    alerts = workspace.copy("alerts")
    scan_history(workspace.read("observations"), alerts, now=AS_OF)
    return alerts.appended().select(
        *alert_log.ALERT_EVENT, "observation_id", *_VERDICT, "message"
    )


def backfill_then_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill observations from the archive, scan the full history, and return the newly appended alerts."""
    workspace = Workspace(spark, folder)
    observations = backfilled_observations(workspace)
    alerts = workspace.copy("alerts")
    scan_history(observations.read(), alerts, now=AS_OF)
    backfilled_ids_df = observations.appended().selectExpr("id AS observation_id")
    flagged_df = with_membership_flag(
        alerts.appended(), backfilled_ids_df, "observation_id", "from_backfill"
    )
    return flagged_df.select(*alert_log.ALERT_EVENT, *_VERDICT, "from_backfill")


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return temperatures over two standard deviations from the station's rolling mean, with window statistics."""
    return rules.temperature_anomalies(read(spark, folder, "observations"))


def pressure_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return pressure changes of more than 5 hPa between consecutive readings."""
    return rules.pressure_jumps(read(spark, folder, "observations"))


def wind_visibility_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with high wind or low visibility, classified by severity."""
    return rules.wind_visibility_alerts(read(spark, folder, "observations")).select(
        "id",
        "alert_type",
        "station_id",
        "measured_at",
        "severity",
        col("trigger_value").cast("decimal(13,3)"),
        col("threshold_value").cast("decimal(10,3)"),
    )


def monthly_alert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each alert rule fires per station and month."""
    return rules.monthly_alert_rates(read(spark, folder, "observations"))


def alert_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the alert log against rule matches in historical observations."""
    return alert_log.reconcile(
        history_alerts(spark, folder), read(spark, folder, "alerts")
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize logged alerts into one row per episode, such as a storm or a period of fog."""
    return alert_log.alert_episodes(read(spark, folder, "alerts"))


def resolve_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve wind and visibility alerts whose condition has cleared, and return the full alert log."""
    workspace = Workspace(spark, folder)
    alerts = workspace.copy("alerts")
    resolved_df = updating.resolve_alerts(alerts, workspace.read("observations"))
    alerts_df = alerts.read().select("id", *alert_log.ALERT_EVENT, "resolved_at")
    return with_membership_flag(alerts_df, resolved_df, "id", "newly_resolved")


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 alerts per station."""
    return alert_log.latest_alerts(read(spark, folder, "alerts"))


def alert_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Format alerts from the past week as chart annotations."""
    return alert_log.alert_annotations(read(spark, folder, "alerts"), WEEK_START, AS_OF)


def alert_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming monitor on the alert log and return every evaluation that fired."""
    workspace = Workspace(spark, folder)
    firings = workspace.store.table("alert_firings")
    start_monitor(
        workspace.source("alerts").stream(),
        firings,
        workspace.store.progress("monitor"),
    ).awaitTermination()
    return firings.read()


def publish_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the alert log as JSON and read the messages back from the topic."""
    workspace = Workspace(spark, folder)
    topic = workspace.store.topic("alert_messages")
    start_alert_feed(
        workspace.source("alerts").stream(),
        topic,
        workspace.store.progress("feed"),
        now=AS_OF,
    ).awaitTermination()
    return (
        topic.read()
        .select("payload", inline(array(alert_log.alert_fields("payload", "id"))))
        .select(
            *("id", "station_id", "payload", "alert_type", "severity", "message"),
            *("trigger_value", "threshold_value", "measured_at", "published_at"),
        )
    )
