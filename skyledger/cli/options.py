"""Command-line option definitions and their conversion to job arguments."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.forecasting.models import TreeSettings
from skyledger.operators.rules import Rules
from skyledger.sources.landed import read_landed
from skyledger.sources.report import ReportFolder
from skyledger.sources.store import STORE_TABLES, Store
from skyledger.sources.table import Table
from skyledger.sources.topic import open_topic


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def whole_numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


@dataclass(frozen=True)
class Option:
    """A single CLI option. ``parse`` validates it before Spark starts; ``open`` resolves a location to an object."""

    help: str
    parse: Callable[[str], Any] = str
    open: Callable[[SparkSession, str], Any] | None = None
    choices: tuple[str, ...] | None = None

    def declare(self, parser: ArgumentParser, parameter: inspect.Parameter) -> None:
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        help_text = (
            self.help if default is None else f"{self.help} (default: {default})"
        )
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=self.parse,
            required=required,
            default=default,
            choices=self.choices,
            help=help_text,
        )

    def resolve(self, spark: SparkSession, name: str, args: Namespace) -> Any:
        value = getattr(args, name)
        return self.open(spark, value) if self.open and value is not None else value


@dataclass(frozen=True)
class SettingsGroup:
    """An argument group that exposes each field of a settings dataclass as an option."""

    title: str
    kind: type

    def declare(self, parser: ArgumentParser, parameter: inspect.Parameter) -> None:
        group = parser.add_argument_group(self.title)
        for field in fields(self.kind):
            default = field.default
            group.add_argument(
                _to_cli_flag(field.name),
                type=type(default),
                default=default,
                help=f"default: {default}",
            )

    def resolve(self, spark: SparkSession, name: str, args: Namespace) -> Any:
        return self.kind(
            **{field.name: getattr(args, field.name) for field in fields(self.kind)}
        )


def _table_option(description: str, schema: schemas.TableSchema) -> Option:
    return Option(
        f"table of {description}",
        open=lambda spark, location: Table(spark, location, schema),
    )


def _parquet_option(description: str, schema: schemas.TableSchema) -> Option:
    return Option(
        f"Parquet with {description}",
        open=lambda spark, location: read_landed(spark, location, schema),
    )


OPTIONS: dict[str, Option | SettingsGroup] = {
    "observations": _table_option("observations", schemas.OBSERVATIONS),
    "alerts": _table_option("alerts", schemas.ALERTS),
    "predictions": _table_option("predictions", schemas.PREDICTIONS),
    "firings": _table_option("the monitor's firing evaluations", schemas.ALERT_FIRINGS),
    "rejects": _table_option("input that was set aside", schemas.REJECTS),
    "stations": _parquet_option("the configured stations", schemas.STATIONS),
    "codes": _parquet_option(
        "weather codes to use instead of the built-in ones", schemas.WEATHER_CODES
    ),
    "messages": Option(
        "topic of live messages: a folder, or kafka://host:port/name", open=open_topic
    ),
    "alert_topic": Option(
        "topic of alert messages: a folder, or kafka://host:port/name", open=open_topic
    ),
    "store": Option("root folder of the shared store", open=Store),
    "models": Option("folder of published models", open=ReportFolder),
    "report": Option("folder to publish the results in", open=ReportFolder),
    "table": Option("one of the store's tables", choices=tuple(STORE_TABLES)),
    "source": Option("location of the input"),
    "source_format": Option("format of the landed files", choices=("parquet", "json")),
    "output": Option("location to write to"),
    "progress": Option("folder in which this stream keeps its position"),
    "every": Option(
        "keep running and look for input every so many seconds; otherwise catch up and stop",
        seconds,
    ),
    "batch_bytes": Option(
        "work off a backlog in steps of about so many bytes, saving progress after each",
        int,
    ),
    "delivery": Option(
        "name of the delivery; one that the table has seen adds nothing"
    ),
    "forecast_every": Option("seconds between forecasts while running", seconds),
    "now": Option(
        "the present as ISO time, if not the clock's", datetime.fromisoformat
    ),
    "start": Option("ISO time at which the charts begin", datetime.fromisoformat),
    "end": Option("ISO time at which the charts end", datetime.fromisoformat),
    "start_date": Option("first UTC date to load", date.fromisoformat),
    "end_date": Option("last UTC date to load, if not yesterday", date.fromisoformat),
    "bucket": Option("seconds per chart point", seconds),
    "horizons": Option("comma-separated horizons to chart, if not all", whole_numbers),
    "zone": Option("time zone of hours, weekdays and months"),
    "version": Option("version to record with the models' predictions"),
    "url": Option("JDBC address of the database"),
    "station_id": Option("station of rows that name none", int),
    "statement": Option("Spark SQL over the store's tables and views"),
    "snapshot": Option("folder with one <table>.parquet per table"),
    "name": Option("name of the query or database table"),
    "rules": SettingsGroup("rule thresholds", Rules),
    "trees": SettingsGroup("model settings", TreeSettings),
}
