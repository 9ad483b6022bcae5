"""CLI command handlers. Every parameter except ``spark`` maps to the option of the same name in ``cli.options``."""

from __future__ import annotations

from collections.abc import Callable

from skyledger.forecasting.models import ForecastModels
from skyledger.functions.times import DEFAULT_ZONE, HOUR
from skyledger.operators.reports import CHART_BUCKET
from skyledger.plans import exploring, loading, training, updating
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.plans.predicting import prediction_cycle, publish_corrections
from skyledger.plans.scanning import scan_history
from skyledger.plans.views import clock_at, offer_live_views
from skyledger.queries.catalog import all_queries
from skyledger.schemas import POLL_RESPONSES
from skyledger.sources import database
from skyledger.sources.files import write_files
from skyledger.sources.landed import (
    read_archive,
    build_default_weather_codes,
    stream_landed,
)
from skyledger.sources.table import Table
from skyledger.streaming import alert_feeds, rollups
from skyledger.streaming.accuracy import DAILY_ACCURACY, start_accuracy_tracker
from skyledger.streaming.detector import start_detector
from skyledger.streaming.forecaster import start_forecaster
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.publisher import start_publisher
from skyledger.streaming.services import Services

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def adopt(store, table, source):
    """Initialize a store table from existing Parquet data without copying it."""
    if store.table(table).open_writes():
        raise SystemExit(f"The table {table} has been written to already.")
    store.table(table).create(starting_from=source)


@command
def deliver(spark, store, table, source, delivery):
    """Load processed rows from Parquet into a store table, partitioned by time."""
    target = store.table(table)
    loading.deliver(Table(spark, source, target.layout).read(), target, delivery)


@command
def import_table(
    spark, url, name, store, table, station_id=database.DEFAULT_STATION_ID
):
    """Append a database table to a store table, assigning new IDs."""
    target = store.table(table)
    target.append(
        database.read_database(spark, url, name, target.layout, station_id).drop(
            target.layout.serial
        )
    )


@command
def export_table(store, table, url, name):
    """Append a store table to an existing database table."""
    database.append_to_database(store.table(table).read(), url, name)


@command
def compact(store, table):
    """Compact a table's writes into one to keep reads fast. Stop its writer first."""
    store.table(table).compact()


@command
def publish(
    spark, source, messages, rejects, progress, source_format="parquet", every=None
):
    """Add metadata to landed provider responses and publish them as live messages."""
    responses = stream_landed(spark, source, POLL_RESPONSES, source_format)
    return start_publisher(responses, messages, rejects, progress, every)


@command
def ingest(spark, messages, observations, rejects, progress, codes=None, every=None):
    """Stream live messages into the observations table."""
    codes = codes or build_default_weather_codes(spark)
    return start_ingest(
        messages.stream(), observations, rejects, codes, progress, every
    )


@command
def backfill(
    spark,
    source,
    observations,
    rejects,
    stations,
    start_date,
    end_date=None,
    codes=None,
    source_format="parquet",
):
    """Backfill the observations table from hourly archive documents."""
    documents = read_archive(spark, source, source_format)
    codes = codes or build_default_weather_codes(spark)
    loading.backfill_archive(
        documents, observations, rejects, stations, codes, start_date, end_date
    )


@command
def catch_up(
    spark,
    store,
    messages,
    source,
    stations,
    start_date,
    now=None,
    codes=None,
    source_format="parquet",
):
    """Load all live messages and then the archive documents into the store."""
    documents = read_archive(spark, source, source_format)
    codes = codes or build_default_weather_codes(spark)
    return loading.catch_up(
        store, messages.read(), documents, stations, codes, start_date, now
    )


@command
def repair(observations):
    """Fill null measurements in live rows from their stored payloads."""
    return updating.repair_from_payloads(observations)


@command
def detect(messages, alerts, alert_topic, rejects, progress, rules, every=None):
    """Apply the anomaly rules to live messages, then store and publish the alerts."""
    return start_detector(
        messages.stream(), alerts, alert_topic, rejects, progress, every, rules
    )


@command
def scan(observations, alerts, rules, now=None):
    """Apply the anomaly rules to all stored observations and backfill missing alerts."""
    scan_history(observations.read(), alerts, rules, now)


@command
def resolve_alerts(alerts, observations, rules):
    """Resolve wind and visibility alerts whose condition has cleared."""
    updating.resolve_alerts(alerts, observations.read(), rules)


@command
def publish_alerts(alerts, alert_topic, progress, every=None, batch_bytes=None):
    """Publish the alert log as JSON messages."""
    return alert_feeds.start_alert_feed(
        alerts.stream(batch_bytes), alert_topic, progress, every
    )


@command
def monitor(alerts, firings, progress, every=None, batch_bytes=None):
    """Record a firing every minute for each station with an alert in the preceding 15 minutes."""
    return alert_feeds.start_monitor(
        alerts.stream(batch_bytes), firings, progress, every
    )


@command
def explore(observations, report, zone=DEFAULT_ZONE):
    """Publish the exploratory data analysis report."""
    return exploring.explore_history(observations.read(), report, zone)


@command
def clean(observations, report):
    """Publish the gap-filled history, dropping columns that remain mostly null."""
    return exploring.drop_sparse_columns(observations.read(), report)


@command
def train(observations, models, trees, zone=DEFAULT_ZONE, version="1.0"):
    """Fit, evaluate and publish one temperature model per horizon."""
    return training.train_models(observations.read(), models, trees, zone, version)


@command
def train_available(
    observations, models, predictions, trees, zone=DEFAULT_ZONE, now=None
):
    """Train without measurements that are mostly missing across the network, then run one forecast."""
    return training.train_on_available_measures(
        observations.read(), models, predictions, trees, zone, now
    )


@command
def select_models(spark, observations, models, report):
    """Select the best model per horizon (trees, linear or persistence baseline) and publish it for forecasting."""
    return training.select_models(
        observations.read(), ForecastModels.load(spark, models.location), report
    )


@command
def train_stations(observations, models, zone=DEFAULT_ZONE):
    """Fit, evaluate and publish separate models for every station."""
    return training.train_station_models(observations.read(), models, zone)


@command
def predict(spark, observations, models, predictions, now=None):
    """Run one forecast per station and verify earlier predictions against observations."""
    return prediction_cycle(
        observations, ForecastModels.load(spark, models.location), predictions, now
    ).added


@command
def forecast(spark, observations, models, predictions, progress, every=None):
    """Generate hourly forecasts as observations arrive."""
    return start_forecaster(
        observations,
        ForecastModels.load(spark, models.location),
        predictions,
        progress,
        every,
    )


@command
def fill_actuals(predictions, observations, now=None):
    """Fill in the observed temperature for predictions that are due."""
    updating.fill_actuals(predictions, observations, now)


@command
def correct(predictions, observations, report):
    """Bias-correct stored forecasts using past errors, publish them and show the change in error."""
    publish_corrections(predictions.read(), observations.read(), report)
    return report.read("errors")


@command
def track_accuracy(
    spark, predictions, observations, output, progress, every=None, batch_bytes=None
):
    """Maintain a table of daily forecast error."""
    accuracy_table = Table(spark, output, DAILY_ACCURACY)
    streams = predictions.stream(batch_bytes), observations.stream(batch_bytes)
    return start_accuracy_tracker(*streams, accuracy_table, progress, every)


@command
def hourly_latest(spark, observations, output, progress, every=None, batch_bytes=None):
    """Maintain a table of the latest reading per hour."""
    hourly_table = Table(spark, output, rollups.HOURLY_LATEST)
    return rollups.start_hourly_latest(
        observations.stream(batch_bytes), hourly_table, progress, every
    )


@command
def live_buckets(spark, messages, output, progress, every=None):
    """Maintain a table of hourly chart buckets directly from live messages."""
    return rollups.start_live_buckets(
        messages.stream(), Table(spark, output, rollups.LIVE_BUCKETS), progress, every
    )


@command
def current_conditions(
    spark, observations, output, progress, every=None, batch_bytes=None
):
    """Maintain a table of each station's last known conditions."""
    conditions_table = Table(spark, output, rollups.CURRENT_CONDITIONS)
    return rollups.start_current_conditions(
        observations.stream(batch_bytes), conditions_table, progress, every
    )


@command
def dashboard(
    stations,
    observations,
    alerts,
    predictions,
    report,
    now=None,
    start=None,
    end=None,
    bucket=CHART_BUCKET,
    horizons=None,
):
    """Refresh the data for all dashboard panels."""
    return refresh_dashboard(
        stations,
        observations,
        alerts,
        predictions,
        report,
        now,
        start,
        end,
        bucket,
        horizons,
    )


@command
def services(
    spark,
    store,
    models,
    messages=None,
    alert_topic=None,
    codes=None,
    every=None,
    forecast_every=HOUR,
):
    """Run the ingestion, detection, forecasting and monitoring services on one store."""
    forecast_models = ForecastModels.load(spark, models.location)
    runner = Services(
        store,
        forecast_models,
        codes or build_default_weather_codes(spark),
        messages,
        alert_topic,
    )
    if every is None:
        runner.catch_up()
    else:
        with runner.start(every, forecast_every):
            runner.wait()


@command
def sql(spark, store, statement, now=None):
    """Run a SQL statement against the store."""
    offer_live_views(store, clock_at(now))
    return spark.sql(statement)


@command
def list_queries():
    """List the name and description of every query."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command
def query(spark, name, snapshot, output=None):
    """Run a named query against a snapshot, and show the first rows or write the full result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name}; list-queries shows them all.")
    result = queries[name](spark, snapshot)
    return result if output is None else write_files(result, output)
