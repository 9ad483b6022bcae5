"""Schema definitions for the stored tables, landed inputs and provider JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, key and storage layout.

    ``key`` lists the immutable columns that identify a row; filters on them are pushed down to the files
    even after updates. ``serial`` names an auto-generated ID column. ``time`` names the timestamp column
    used for lookups, which any key must include: files are partitioned by its month and sorted by it.
    The ``optional`` columns may be missing from external data.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    serial: str | None = None
    time: str | None = None
    optional: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def build_struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL type string for a struct with the given fields."""
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


# Maps provider field names to measure columns.
LIVE_FIELDS = {
    "temperature_2m": "temp_c",
    "apparent_temperature": "feels_like_c",
    "relative_humidity_2m": "humidity_pct",
    "pressure_msl": "pressure_hpa",
    "visibility": "visibility_m",
    "wind_speed_10m": "wind_speed_ms",
    "wind_direction_10m": "wind_deg",
    "wind_gusts_10m": "wind_gust_ms",
    "cloud_cover": "clouds_pct",
    "precipitation": "rain_1h_mm",
    "weather_code": "weather_id",
}
ARCHIVE_FIELDS = {**LIVE_FIELDS, "snowfall": "snow_1h_mm"}
MEASURE_TO_FIELD = {measure: field for field, measure in ARCHIVE_FIELDS.items()}

# Forecast models use only the measures that are also available in archive data.
MODEL_MEASURES = (
    "temp_c",
    "feels_like_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_ms",
    "wind_deg",
    "wind_gust_ms",
    "clouds_pct",
    "rain_1h_mm",
    "snow_1h_mm",
)
MEASURES = (*MODEL_MEASURES, "visibility_m")

PAYLOAD_SCHEMA = build_struct_ddl(
    {
        "latitude": "double",
        "longitude": "double",
        "current": build_struct_ddl(
            {"time": "string", **dict.fromkeys(LIVE_FIELDS, "double")}
        ),
        "daily": build_struct_ddl(
            {"sunrise": "array<string>", "sunset": "array<string>"}
        ),
    }
)


def prune_payload_schema(*measures: str) -> str:
    """Return ``PAYLOAD_SCHEMA`` pruned to the time field and the given measures."""
    measure_fields = {MEASURE_TO_FIELD[measure]: "double" for measure in measures}
    return build_struct_ddl(
        {"current": build_struct_ddl({"time": "string", **measure_fields})}
    )


STATIONS = TableSchema(
    {
        "station_id": "bigint",
        "lat": "decimal(9,6)",
        "lon": "decimal(9,6)",
        "poll_interval_s": "int",
    }
)

WEATHER_CODES = TableSchema(
    {"weather_id": "bigint", "weather_main": "string", "weather_description": "string"}
)

POLL_RESPONSES = TableSchema(
    {
        "poll_id": "bigint",
        "station_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    }
)

ARCHIVE_DOCUMENTS = TableSchema(
    {
        "doc_id": "bigint",
        "station_id": "bigint",
        "fetched_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "hourly": build_struct_ddl(
            {"time": "array<string>", **dict.fromkeys(ARCHIVE_FIELDS, "array<double>")}
        ),
    }
)

# A topic record: offset, key, arrival timestamp, JSON payload and source record ID.
MESSAGES = TableSchema(
    {
        "message_id": "bigint",
        "station_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
        "source_id": "bigint",
    },
    serial="message_id",
    optional=("source_id",),
    file_format="json",
)

# ``message_id`` and ``doc_id`` record the lineage of rows loaded by this library.
# ``time_imputed`` flags rows whose source message had no valid event timestamp.
OBSERVATIONS = TableSchema(
    {
        "id": "bigint",
        "station_id": "bigint",
        "ingested_at": "timestamp",
        "measured_at": "timestamp",
        "temp_k": "decimal(7,3)",
        "temp_c": "decimal(7,3)",
        "feels_like_k": "decimal(7,3)",
        "feels_like_c": "decimal(7,3)",
        "temp_min_k": "decimal(7,3)",
        "temp_max_k": "decimal(7,3)",
        "pressure_hpa": "decimal(7,2)",
        "humidity_pct": "smallint",
        "visibility_m": "int",
        "wind_speed_ms": "decimal(6,3)",
        "wind_deg": "smallint",
        "wind_gust_ms": "decimal(6,3)",
        "clouds_pct": "smallint",
        "rain_1h_mm": "decimal(6,2)",
        "snow_1h_mm": "decimal(6,2)",
        "weather_id": "bigint",
        "weather_main": "string",
        "weather_description": "string",
        "weather_icon": "string",
        "sunrise_at": "timestamp",
        "sunset_at": "timestamp",
        "lat": "decimal(9,6)",
        "lon": "decimal(9,6)",
        "raw_payload": "string",
        "message_id": "bigint",
        "doc_id": "bigint",
        "time_imputed": "boolean",
    },
    key=("id", "station_id", "measured_at"),
    serial="id",
    time="measured_at",
    optional=("message_id", "doc_id", "time_imputed"),
)

# ``observation_id`` and ``message_id`` link an alert to the reading that triggered it.
ALERTS = TableSchema(
    {
        "id": "bigint",
        "station_id": "bigint",
        "created_at": "timestamp",
        "alert_type": "string",
        "severity": "string",
        "message": "string",
        "measured_at": "timestamp",
        "trigger_value": "decimal(10,3)",
        "threshold_value": "decimal(10,3)",
        "resolved_at": "timestamp",
        "observation_id": "bigint",
        "message_id": "bigint",
    },
    key=("id", "station_id", "created_at"),
    serial="id",
    time="created_at",
    optional=("observation_id", "message_id"),
)

# The optional columns record a forecast's inputs and, for the hourly service, its forecast cycle and the as-of
# timestamp of its actual value.
PREDICTIONS = TableSchema(
    {
        "id": "bigint",
        "station_id": "bigint",
        "created_at": "timestamp",
        "predicted_for": "timestamp",
        "horizon_hours": "smallint",
        "model_name": "string",
        "model_version": "string",
        "pred_temp_c": "decimal(7,3)",
        "pred_pressure_hpa": "decimal(7,2)",
        "pred_humidity_pct": "decimal(5,2)",
        "pred_wind_speed_ms": "decimal(6,3)",
        "pred_temp_lower": "decimal(7,3)",
        "pred_temp_upper": "decimal(7,3)",
        "actual_temp_c": "decimal(7,3)",
        "mae_temp": "decimal(7,3)",
        "base_hour": "timestamp",
        "base_temp_c": "decimal(7,3)",
        "hours_seen": "int",
        "cycle_at": "timestamp",
        "verified_at": "timestamp",
    },
    key=("id", "station_id", "created_at", "predicted_for"),
    serial="id",
    time="predicted_for",
    optional=("base_hour", "base_temp_c", "hours_seen", "cycle_at", "verified_at"),
)

# A rejected input record: source ID, rejection reason and raw content.
REJECTS = TableSchema(
    {
        "source_id": "bigint",
        "station_id": "bigint",
        "received_at": "timestamp",
        "reason": "string",
        "content": "string",
    }
)

ALERT_FIRINGS = TableSchema(
    {"station_id": "bigint", "evaluated_at": "timestamp", "new_alerts": "bigint"},
    key=("station_id", "evaluated_at"),
    time="evaluated_at",
)
