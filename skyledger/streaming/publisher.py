"""Streaming service that publishes provider responses as they land."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.keyed import TimeRanges
from skyledger.plans.loading import publish_polls
from skyledger.schemas import TableSchema
from skyledger.sources.table import Table
from skyledger.sources.topic import Topic
from skyledger.streaming.batches import start_batches

PROCESSED_POLLS = TableSchema(
    {"poll_id": "bigint", "fetched_at": "timestamp"}, time="fetched_at"
)


def start_publisher(
    responses: DataFrame,
    topic: Topic,
    failures_table: Table,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Timestamp and publish each successful poll once, skipping duplicates that arrive in later files."""
    processed_table = Table(
        responses.sparkSession, f"{progress}/handled_polls", PROCESSED_POLLS
    ).create()

    def publish_batch(batch_df: DataFrame, token: str) -> None:
        incoming_df = processed_table.append(
            batch_df.select(*PROCESSED_POLLS.columns).dropna().distinct(), token
        ).rows
        existing_df = processed_table.read(
            before=token, during=TimeRanges.of(incoming_df, "fetched_at")
        )
        publish_polls(
            batch_df.join(existing_df, "poll_id", "left_anti"),
            topic,
            failures_table,
            token,
        )

    return start_batches(responses, publish_batch, progress, every)
