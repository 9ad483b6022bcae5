"""Streaming services that maintain rollups of the readings, including arbitrarily late data.

Per-station aggregates use Spark's state store. Hourly aggregates would cause unbounded state
growth, so they are merged into the matching hours of their target table instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import latest_non_null_value
from skyledger.functions.times import HOUR
from skyledger.operators.cleaning import hour_start, hourly_latest
from skyledger.operators.keyed import TimeRanges, get_new_records
from skyledger.operators.live import READING_KEY, parse_raw_readings
from skyledger.schemas import TableSchema
from skyledger.session import cached
from skyledger.sources.table import Table
from skyledger.streaming.batches import start_batches, start_updates

_STATION_HOUR_KEY = ("station_id", "hour_start")
_BUCKET_MEASURES = ("temp_c", "pressure_hpa", "wind_speed_ms", "wind_gust_ms")
_CONDITION_TIME_COLUMNS = {
    "temp_c": "temp_at",
    "pressure_hpa": "pressure_at",
    "wind_speed_ms": "wind_at",
    "visibility_m": "visibility_at",
}

CURRENT_CONDITIONS = TableSchema(
    {
        "station_id": "bigint",
        "last_measured_at": "timestamp",
        "temp_c": "decimal(7,3)",
        "temp_at": "timestamp",
        "pressure_hpa": "decimal(7,2)",
        "pressure_at": "timestamp",
        "wind_speed_ms": "decimal(6,3)",
        "wind_at": "timestamp",
        "visibility_m": "int",
        "visibility_at": "timestamp",
    },
    key=("station_id",),
)

HOURLY_LATEST = TableSchema(
    {
        "station_id": "bigint",
        "hour_start": "timestamp",
        "observation_id": "bigint",
        "measured_at": "timestamp",
        "temp_c": "decimal(7,3)",
    },
    key=_STATION_HOUR_KEY,
    time="hour_start",
)

LIVE_BUCKETS = TableSchema(
    {
        "station_id": "bigint",
        "hour_start": "timestamp",
        "readings": "bigint",
        "avg_temp_c": "double",
        "avg_pressure_hpa": "double",
        "avg_wind_speed_ms": "double",
        "max_wind_gust_ms": "double",
    },
    key=_STATION_HOUR_KEY,
    time="hour_start",
)

COUNTED_READINGS = TableSchema(
    {
        "station_id": "bigint",
        "measured_at": "timestamp",
        **dict.fromkeys(_BUCKET_MEASURES, "double"),
    },
    time="measured_at",
)


def start_current_conditions(
    observations: DataFrame,
    conditions: Table,
    progress: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one row per station with the latest non-null value and timestamp for each of four measures."""
    latest_df = observations.groupBy("station_id").agg(
        F.max("measured_at").alias("last_measured_at"),
        *(latest_non_null_value(name).alias(name) for name in _CONDITION_TIME_COLUMNS),
    )
    conditions_df = latest_df.selectExpr(
        "station_id",
        "last_measured_at",
        *(f"{name}.value AS {name}" for name in _CONDITION_TIME_COLUMNS),
        *(
            f"{name}.measured_at AS {time_column}"
            for name, time_column in _CONDITION_TIME_COLUMNS.items()
        ),
    )
    return start_updates(conditions_df, conditions, progress, every)


def start_hourly_latest(
    observations: DataFrame, hours: Table, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest reading per station and hour for forecast verification."""
    hours.create()

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        with cached(hourly_latest(batch_df)) as incoming_df:
            sort_key = struct("measured_at", "observation_id")
            existing_df = hours.read(during=TimeRanges.of(incoming_df, "hour_start"))
            joined_df = incoming_df.join(
                existing_df.select(*_STATION_HOUR_KEY, sort_key.alias("kept")),
                list(_STATION_HOUR_KEY),
                "left",
            )
            hours.upsert(
                joined_df.filter(col("kept").isNull() | (sort_key > col("kept"))), token
            )

    return start_batches(
        observations.select("id", *READING_KEY, "temp_c"), upsert_batch, progress, every
    )


def start_live_buckets(
    messages: DataFrame, buckets: Table, progress: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain hourly chart buckets directly from the topic, keeping the first message per station and timestamp."""
    readings_table = Table(
        messages.sparkSession, f"{progress}/counted_readings", COUNTED_READINGS
    ).create()
    buckets.create()

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        timestamped_df = parse_raw_readings(batch_df, *_BUCKET_MEASURES).filter(
            col("stated_at").isNotNull()
        )
        readings = timestamped_df.selectExpr(
            "message_id", "station_id", "stated_at AS measured_at", *_BUCKET_MEASURES
        )
        with cached(readings) as incoming_df:
            existing_df = readings_table.read(
                before=token,
                during=TimeRanges.of(incoming_df, "measured_at").widened(HOUR),
            )
            new_readings = readings_table.append(
                get_new_records(incoming_df, existing_df, READING_KEY, ["message_id"]),
                token,
            ).rows
        hourly_df = (
            new_readings.withColumn("is_new", lit(True))
            .unionByName(existing_df.withColumn("is_new", lit(False)))
            .groupBy("station_id", hour_start())
            .agg(
                bool_or("is_new").alias("changed"),
                count("*").alias("readings"),
                avg("temp_c").alias("avg_temp_c"),
                avg("pressure_hpa").alias("avg_pressure_hpa"),
                avg("wind_speed_ms").alias("avg_wind_speed_ms"),
                F.max("wind_gust_ms").alias("max_wind_gust_ms"),
            )
        )
        buckets.upsert(hourly_df.filter("changed"), token)

    return start_batches(messages, upsert_batch, progress, every)
