"""Ordered logs of JSON messages keyed by station, backed by Kafka or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from skyledger.operators.series import STATION, Series
from skyledger.schemas import MESSAGES
from skyledger.session import materialize
from skyledger.sources.table import Table

MAX_KAFKA_PARTITIONS = 1 << 16

_SEND_ORDER = ("received_at", "source_id")


class Topic(Protocol):
    """A message log with the ``MESSAGES`` schema. ``message_id`` increases monotonically per station."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def publish(
        self, messages: DataFrame, token: str | None = None, ordered: bool = True
    ) -> None:
        """Publish rows of ``source_id``, ``station_id``, ``received_at`` and ``payload``, in time order by default."""


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open ``kafka://host:port/topic?option=value``, a topic folder, or a Parquet dump of messages."""
    url = urlsplit(str(location))
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(Table(spark, location, MESSAGES))


class FolderTopic:
    """A topic stored as UTF-8 JSON Lines. Republishing with the same token is a no-op."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read()

    def stream(self) -> DataFrame:
        return self.table.stream()

    def publish(
        self, messages: DataFrame, token: str | None = None, ordered: bool = True
    ) -> None:
        self.table.append(
            messages.orderBy(*_SEND_ORDER) if ordered else messages, token
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Delivery is at-least-once, so tokens are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str],
    ):
        self.spark = spark
        connection_options = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **connection_options,
        }
        self.write_options = {"topic": name, **connection_options}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(
        self, messages: DataFrame, token: str | None = None, ordered: bool = True
    ) -> None:
        for batch_df in (
            split_into_send_batches(materialize(messages)) if ordered else [messages]
        ):
            to_kafka_records(batch_df).write.save(format="kafka", **self.write_options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Records without a numeric key default to station 0 (single-site setup)."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        coalesce(col("key").cast("string").try_cast("bigint"), lit(0)).alias(
            "station_id"
        ),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        lit(None).cast("bigint").alias("source_id"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records without repartitioning."""
    return messages.select(
        col("station_id").cast("string").alias("key"), col("payload").alias("value")
    )


def split_into_send_batches(messages: DataFrame) -> list[DataFrame]:
    """Split messages into batches to send sequentially. Kafka preserves per-key order only with one sending task at a time.

    A station with too many messages for a single task is therefore split into time ranges, one per batch.
    """
    batches = Series.sliced(messages, STATION, _SEND_ORDER).layers(messages)
    return [
        batch_df.repartition(*STATION).sortWithinPartitions(*_SEND_ORDER)
        for batch_df in batches
    ]
