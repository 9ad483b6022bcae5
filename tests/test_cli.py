"""Test the CLI commands that need no external system, in the order a deployment would run them."""

from __future__ import annotations

import inspect

import pytest

from skyledger.cli import build_parser, main
from skyledger.cli.commands import COMMANDS
from skyledger.queries import loading_sql, reports_sql
from skyledger.queries.snapshot import AS_OF
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def run(spark, store, sample):
    """Return a command runner that defaults unspecified options to test paths and dates."""

    def run_command(command: str, **options: object) -> None:
        command_dir = f"{store.root}/{command}"
        defaults = {
            **{
                name: f"{store.root}/{name}"
                for name in ("observations", "alerts", "predictions", "models")
            },
            **{
                name: f"{command_dir}/{name}"
                for name in ("rejects", "progress", "report", "output", "firings")
            },
            "store": store.root,
            "messages": f"{store.root}/live_messages",
            "alert_topic": f"{store.root}/alert_messages",
            "stations": f"{sample}/stations.parquet",
            "start_date": "2026-01-01",
            "now": AS_OF.isoformat(),
        }
        command_params = inspect.signature(COMMANDS[command]).parameters
        resolved_options = {
            name: value for name, value in defaults.items() if name in command_params
        } | options
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in resolved_options.items()
                ),
            ]
        )

    return run_command


def test_end_to_end_from_raw_files_to_alerts_and_rollups(run, store, sample, capsys):
    run("publish", source=f"{sample}/poll_responses.parquet")
    assert (
        store.topic("live_messages").read().count()
        == run_sql(loading_sql.PUBLISHED_STAMPS, sample).num_rows
    )
    run("ingest")
    run("backfill", source=f"{sample}/archive_documents.parquet", end_date="2026-03-31")
    loaded_count = store.table("observations").read().count()
    run(
        "catch-up",
        source=f"{sample}/archive_documents.parquet",
        codes=f"{sample}/weather_codes.parquet",
    )
    run("detect", warning_wind_ms=0.5)
    assert not store.table("alerts").read().filter("threshold_value = 0.5").isEmpty()
    for command in ("scan", "resolve-alerts", "publish-alerts", "monitor", "repair"):
        run(command)
    for command in (
        "hourly-latest",
        "live-buckets",
        "current-conditions",
        "clean",
        "explore",
    ):
        run(command)
    run("compact", table="observations")

    capsys.readouterr()
    run("sql", statement="SELECT concat(count(*), ' rows') FROM observations")
    assert f"{loaded_count} rows" in capsys.readouterr().out


def test_query_command_writes_results_and_rejects_unknown_names(
    spark, run, store, sample
):
    run("query", name="source_summary", snapshot=sample)
    assert_tables_equal(
        spark.read.parquet(f"{store.root}/query/output"),
        run_sql(reports_sql.SOURCE_SUMMARY, sample),
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query", name="unheard_of", snapshot=sample)


def test_list_queries_prints_descriptions(capsys):
    main(["list-queries"])
    assert (
        "last_24_hours: Everything measured in the last 24 hours."
        in capsys.readouterr().out.splitlines()
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"skyledger {command}" in capsys.readouterr().out
