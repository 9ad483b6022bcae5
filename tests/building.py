"""Helpers for building small test datasets from Python values."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.snapshot import SNAPSHOT_TABLES
from skyledger.schemas import ARCHIVE_FIELDS, MESSAGES, OBSERVATIONS, TableSchema

NOON = datetime(2026, 3, 20, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_HOURLY_STRUCT_TYPE = pa.struct(
    {
        "time": pa.list_(pa.string()),
        **dict.fromkeys(ARCHIVE_FIELDS, pa.list_(pa.float64())),
    }
)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%dT%H:%M}"


def create_arrow_table(schema: TableSchema, rows: Sequence[Mapping]) -> pa.Table:
    columns = {}
    for name, data_type in schema.columns.items():
        values = [row.get(name) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
            decimals = [
                None if value is None else Decimal(f"{value:.{decimal_match[2]}f}")
                for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
            )
        else:
            columns[name] = pa.array(
                values, _ARROW_TYPES.get(data_type, _HOURLY_STRUCT_TYPE)
            )
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, schema: TableSchema, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def readings(
    spark: SparkSession,
    minutes: Iterable[float] | None = None,
    **measurements: Sequence,
) -> DataFrame:
    """Create observations for station 1 with IDs from 0, at the given minutes after noon (hourly by default)."""
    rows = [dict(zip(measurements, values)) for values in zip(*measurements.values())]
    minute_offsets = minutes or range(0, 60 * len(rows), 60)
    for index, (row, minute) in enumerate(zip(rows, minute_offsets, strict=True)):
        row.update(
            id=index, station_id=1, measured_at=at(minute), ingested_at=at(minute)
        )
    return create_dataframe(spark, OBSERVATIONS, rows)


def payload(minutes: float = 0, **current: object) -> str:
    return json.dumps({"current": {"time": format_timestamp(at(minutes)), **current}})


def messages(spark: SparkSession, payloads: Sequence[str | None]) -> DataFrame:
    """Create messages for station 1 with IDs from 0, received one second apart starting a day after ``NOON``."""
    rows = [
        {
            "message_id": index,
            "station_id": 1,
            "received_at": at(days=1, seconds=index),
            "payload": text,
        }
        for index, text in enumerate(payloads)
    ]
    return create_dataframe(spark, MESSAGES, rows)


def document(
    doc_id: int, hours: Iterable[int], station_id: int = 1, **overrides: list | None
) -> dict:
    """Build an archive document for the given hours after noon. Unspecified measurement arrays are filled with 1.0."""
    times = [format_timestamp(at(hours=hour)) for hour in hours]
    hourly = {
        "time": times,
        **{field: [1.0] * len(times) for field in ARCHIVE_FIELDS},
        **overrides,
    }
    return {
        "doc_id": doc_id,
        "station_id": station_id,
        "fetched_at": at(days=12),
        "hourly": hourly,
    }


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, schema in SNAPSHOT_TABLES.items():
        table = create_arrow_table(schema, tables.get(name, []))
        pq.write_table(
            table.drop_columns(list(schema.optional)), snapshot_dir / f"{name}.parquet"
        )
    return str(snapshot_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
