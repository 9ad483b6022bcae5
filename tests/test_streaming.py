"""Test that each streaming service matches its batch SQL reference across incremental runs and crashes."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.queries import accuracy_sql, alerts_sql, loading_sql, reports_sql
from skyledger.queries.forecasting import run_all_services
from skyledger.schemas import ALERTS, POLL_RESPONSES, PREDICTIONS
from skyledger.sources.files import Folder
from skyledger.sources.landed import stream_landed
from skyledger.sources.table import Table
from skyledger.streaming import rollups
from skyledger.streaming.accuracy import (
    DAILY_ACCURACY,
    read_daily_accuracy,
    start_accuracy_tracker,
)
from skyledger.streaming.publisher import start_publisher
from tests.building import NOON, at, create_dataframe, messages, readings
from tests.comparing import assert_matches_sql, to_sorted_records, run_sql

NUM_INPUT_BATCHES = 3


@pytest.fixture
def replay(spark, awkward, store, monkeypatch):
    """Return a function that appends edge-case snapshot tables to the store in batches, restarting a service for each.

    During the second batch, a simulated crash follows immediately after every committed write.
    """
    monkeypatch.setattr("skyledger.sources.table.MAX_OPEN_WRITES", 2)
    original_rename = Folder.rename

    def commit_and_crash(staging_dir, target):
        original_rename(staging_dir, target)
        raise OSError("simulated crash")

    def replay_batches(start, **sort_keys):
        for batch_index in range(NUM_INPUT_BATCHES):
            for name, sort_key in sort_keys.items():
                rows = pq.read_table(f"{awkward}/{name}.parquet").sort_by(sort_key)
                start_row, end_row = (
                    len(rows) * boundary // NUM_INPUT_BATCHES
                    for boundary in (batch_index, batch_index + 1)
                )
                store.table(name).append(spark.createDataFrame(rows[start_row:end_row]))
            with monkeypatch.context() as patch:
                if batch_index == 1:
                    patch.setattr(Folder, "rename", commit_and_crash)
                assert (restart_until_complete(start) > 0) == (batch_index == 1)

    return replay_batches


def restart_until_complete(start) -> int:
    for crash_count in range(10):
        try:
            start().awaitTermination()
            return crash_count
        except StreamingQueryException as error:
            if "simulated crash" not in str(error):
                raise
    pytest.fail("The service makes no progress.")


def test_publisher_deduplicates_overlapping_polls(spark, store, awkward, tmp_path):
    polls = pq.read_table(f"{awkward}/poll_responses.parquet")
    landing_dir = tmp_path / "landing"
    topic = store.topic("live_messages")
    failures = store.table("failed_polls")
    landing_dir.mkdir()
    for batch_index, batch in enumerate([polls[:200], polls[150:]]):
        pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
        responses_df = stream_landed(spark, landing_dir, POLL_RESPONSES)
        start_publisher(
            responses_df, topic, failures, store.progress("publisher")
        ).awaitTermination()
    assert_matches_sql(
        topic.read(),
        f"SELECT poll_id AS source_id FROM ({loading_sql.PUBLISHED_STAMPS})",
        awkward,
    )
    assert topic.read().count() + failures.read().count() == len(
        polls["poll_id"].unique()
    )


@pytest.mark.parametrize(
    ("start", "layout", "source", "order", "sql"),
    [
        (
            rollups.start_hourly_latest,
            rollups.HOURLY_LATEST,
            "observations",
            "id",
            reports_sql.HOURLY_LATEST_STREAM,
        ),
        (
            rollups.start_current_conditions,
            rollups.CURRENT_CONDITIONS,
            "observations",
            "id",
            reports_sql.CURRENT_CONDITIONS_STREAM,
        ),
        (
            rollups.start_live_buckets,
            rollups.LIVE_BUCKETS,
            "live_messages",
            "message_id",
            reports_sql.LIVE_BUCKETS_STREAM,
        ),
    ],
    ids=["hourly_latest", "current_conditions", "live_buckets"],
)
def test_rollups_match_batch_sql(
    spark, replay, store, awkward, start, layout, source, order, sql
):
    output = Table(spark, f"{store.root}/output", layout)
    replay(
        lambda: start(store.table(source).stream(), output, store.progress("rollup")),
        **{source: order},
    )
    assert_matches_sql(output.read(), sql, awkward)


@pytest.fixture
def tracker(spark, store):
    daily_table = Table(spark, f"{store.root}/daily", DAILY_ACCURACY)

    def start():
        streams = (
            store.table("predictions").stream(),
            store.table("observations").stream(),
        )
        return start_accuracy_tracker(*streams, daily_table, store.progress("accuracy"))

    return start, daily_table


def test_accuracy_tracker_handles_out_of_order_data(replay, tracker, awkward):
    start, daily_table = tracker
    replay(start, predictions="id", observations="id")
    assert_matches_sql(
        read_daily_accuracy(daily_table), accuracy_sql.ACCURACY_STREAM, awkward
    )


def test_closer_observation_with_null_temperature_retracts_match(spark, store, tracker):
    start, daily_table = tracker
    forecast = {
        "station_id": 1,
        "created_at": NOON,
        "predicted_for": NOON,
        "horizon_hours": 1,
        "pred_temp_c": 10,
    }
    store.table("predictions").append(create_dataframe(spark, PREDICTIONS, [forecast]))
    for minute, temperature, expected in [
        (4, 12, [(1, -2)]),
        (3, None, []),
        (2, 9, [(1, 1)]),
    ]:
        store.table("observations").append(
            readings(spark, [minute], temp_c=[temperature]).drop("id")
        )
        start().awaitTermination()
        assert (
            to_sorted_records(read_daily_accuracy(daily_table), "n", "bias") == expected
        )


def test_full_pipeline_processes_each_message_exactly_once(spark, trained, awkward):
    totals = (
        run_all_services(spark, awkward).drop("station_id").toArrow().to_pandas().sum()
    )
    expected_message_count = sum(
        run_sql(sql, awkward).num_rows
        for sql in ("FROM live_messages", loading_sql.PUBLISHED_STAMPS)
    )
    assert totals["messages"] == expected_message_count
    assert (
        totals["observations_added"]
        > run_sql(loading_sql.INGEST_LIVE_STREAM, awkward).num_rows
    )
    assert (
        totals["alerts_raised"]
        == totals["alerts_published"]
        > run_sql(alerts_sql.DETECTED_ALERTS, awkward).num_rows
    )
    assert totals.min() > 0
    assert spark.streams.active == []
    assert (
        spark.table("alerts").where("message_id IS NOT NULL").count()
        == totals["alerts_raised"]
    )
