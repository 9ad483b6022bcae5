"""Command-line interface: ``python -m skyledger COMMAND --option value ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.cli.commands import COMMANDS
from skyledger.cli.options import OPTIONS
from skyledger.session import build_session

MAX_DISPLAY_ROWS = 50


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Jobs for a network of weather stations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in _get_command_parameters(command):
            OPTIONS[parameter.name].declare(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and log its counts. Await a returned streaming query, or show a returned DataFrame."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters
    spark = build_session() if parameters else None
    kwargs = {
        name: spark if name == "spark" else OPTIONS[name].resolve(spark, name, args)
        for name in parameters
    }
    result = command(**kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
