"""Add metadata to provider responses and convert live messages to observation rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, get, lit, when

from skyledger.functions import json
from skyledger.functions.columns import any_of, evaluate_once
from skyledger.functions.times import iso_text, parse_time
from skyledger.functions.units import kelvin_columns, stored_value
from skyledger.operators.codes import describe_codes
from skyledger.operators.keyed import TimeRanges, get_new_records, join_lookup, spread
from skyledger.schemas import LIVE_FIELDS, PAYLOAD_SCHEMA, prune_payload_schema
from skyledger.session import materialize

READING_KEY = ("station_id", "measured_at")
LIVE_SOURCE_NAME = "provider-current"

# Temperatures are excluded because each is stored in multiple columns.
REPAIRABLE_MEASURES = (
    "pressure_hpa",
    "humidity_pct",
    "visibility_m",
    "wind_speed_ms",
    "wind_deg",
    "wind_gust_ms",
    "clouds_pct",
    "rain_1h_mm",
)

_NUMERIC_FIELD_PATHS = {
    "lat": "latitude",
    "lon": "longitude",
    **{measure: f"current.{field}" for field, measure in LIVE_FIELDS.items()},
}


def is_live() -> Column:
    """Return whether an observation came from a live message rather than from an archive."""
    return col("raw_payload").isNotNull()


def source_label() -> Column:
    return when(is_live(), "live").otherwise("archive")


def validate_polls(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by poll ID and add a ``problem`` column with the rejection reason, if any."""
    rejection_reason = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") >= 400, "http_error")
        .when(~json.is_object(col("body")), "malformed")
    )
    return responses.dropDuplicates(["poll_id"]).withColumn("problem", rejection_reason)


def build_poll_messages(
    validated: DataFrame, source: str = LIVE_SOURCE_NAME
) -> DataFrame:
    """Build a message from each valid poll by adding the fetch time and source to its body."""
    metadata = {
        "_producer_ts": iso_text("fetched_at", always_fraction=True),
        "_source": lit(source),
    }
    return validated.filter(col("problem").isNull()).select(
        col("poll_id").alias("source_id"),
        "station_id",
        col("fetched_at").alias("received_at"),
        json.with_keys(col("body"), metadata).alias("payload"),
    )


def _get_payload_field(column: str) -> Column:
    return col(f"document.{_NUMERIC_FIELD_PATHS[column]}")


def _parse_messages(
    messages: DataFrame, schema: str, columns: Iterable[str]
) -> DataFrame:
    """Add the parsed ``document``, ``stated_at``, and a ``problem`` for malformed JSON or non-numeric ``columns``."""
    bad_type = ~col("well_typed") & json.has_non_number(
        "payload", [_NUMERIC_FIELD_PATHS[column] for column in columns]
    )
    rejection_reason = when(col("document").isNull(), "malformed").when(
        bad_type, "bad_type"
    )
    derived_columns = {
        "stated_at": parse_time(col("document.current.time")),
        "problem": rejection_reason,
    }
    parsed = json.with_document(spread(messages, "message_id"), "payload", schema)
    return parsed.select(*messages.columns, "document", evaluate_once(derived_columns))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's reading, cast to the storage types, and any rejection reason in ``problem``.

    A missing or unparseable timestamp is not rejected: it falls back to ``received_at`` and sets ``time_imputed``.
    """
    reading_columns = {
        **{
            column: stored_value(column, _get_payload_field(column))
            for column in _NUMERIC_FIELD_PATHS
        },
        "sunrise_at": parse_time(get("document.daily.sunrise", 0)),
        "sunset_at": parse_time(get("document.daily.sunset", 0)),
    }
    overflow_sql = " OR ".join(
        f"document.{path} IS NOT NULL AND {name} IS NULL"
        for name, path in _NUMERIC_FIELD_PATHS.items()
    )
    return (
        _parse_messages(messages, PAYLOAD_SCHEMA, _NUMERIC_FIELD_PATHS)
        .select("*", evaluate_once(reading_columns))
        .selectExpr(
            *messages.columns,
            "coalesce(stated_at, received_at) AS measured_at",
            "stated_at IS NULL AS time_imputed",
            *reading_columns,
            f"coalesce(problem, if({overflow_sql}, 'overflow', NULL)) AS problem",
        )
    )


def to_live_observations(validated: DataFrame, codes: DataFrame) -> DataFrame:
    """Convert accepted messages to observation rows without deduplicating readings."""
    accepted = (
        validated.filter(col("problem").isNull())
        .drop("problem")
        .withColumns(kelvin_columns())
    )
    return describe_codes(accepted, codes).withColumnsRenamed(
        {"received_at": "ingested_at", "payload": "raw_payload"}
    )


def get_new_live_rows(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first reading per station and timestamp with no existing live row. Archive rows are ignored."""
    return get_new_records(
        readings, existing.filter(is_live()), READING_KEY, ["message_id"]
    )


def classify_message_outcomes(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each message with its ingest outcome: rejection reason, ``already_stored``, ``repeat`` or ``inserted``."""
    validated = materialize(
        validated.select("message_id", *READING_KEY, "time_imputed", "problem")
    )
    accepted = validated.filter(col("problem").isNull())
    existing = existing.filter(
        is_live() & TimeRanges.of(accepted, "measured_at").cover("measured_at")
    )
    combined = accepted.unionByName(
        existing.select(*READING_KEY), allowMissingColumns=True
    )
    key_status = combined.groupBy(*READING_KEY).agg(
        F.min("message_id").alias("first_message_id"),
        bool_or(col("message_id").isNull()).alias("is_stored"),
    )
    outcome = (
        when(col("is_stored"), "already_stored")
        .when(col("message_id") > col("first_message_id"), "repeat")
        .otherwise("inserted")
    )
    rejected = validated.filter(col("problem").isNotNull()).selectExpr(
        "message_id", "station_id", "problem AS outcome"
    )
    return (
        join_lookup(
            accepted,
            key_status.filter(col("first_message_id").isNotNull()),
            READING_KEY,
        )
        .select(
            "message_id",
            "station_id",
            outcome.alias("outcome"),
            "measured_at",
            "time_imputed",
        )
        .unionByName(rejected, allowMissingColumns=True)
    )


def parse_raw_readings(messages: DataFrame, *measures: str) -> DataFrame:
    """Add ``measures`` as unrounded doubles, the ``stated_at`` timestamp, and any parse error in ``problem``."""
    return _parse_messages(messages, prune_payload_schema(*measures), measures).select(
        *messages.columns,
        "stated_at",
        *(_get_payload_field(measure).alias(measure) for measure in measures),
        "problem",
    )


def repair_null_measures(observations: DataFrame) -> DataFrame:
    """Backfill null measures from each live row's raw payload and return only the repaired rows."""
    is_null = {measure: col(measure).isNull() for measure in REPAIRABLE_MEASURES}
    backfills = {
        f"found_{name}": when(
            is_null[name], stored_value(name, _get_payload_field(name))
        )
        for name in is_null
    }
    incomplete = observations.filter(is_live() & any_of(is_null.values()))
    return (
        json.with_document(incomplete, "raw_payload", prune_payload_schema(*is_null))
        .select("*", evaluate_once(backfills))
        .dropna("all", subset=list(backfills))
        .withColumns(
            {measure: coalesce(measure, f"found_{measure}") for measure in is_null}
        )
        .select(*observations.columns)
    )


def rejects(
    validated: DataFrame,
    source_id_col: str,
    received_at_col: str,
    content_col: Column | str,
) -> DataFrame:
    """Return the rows that have a ``problem``, projected to the rejects table schema."""
    return (
        validated.filter(col("problem").isNotNull())
        .select(source_id_col, "station_id", received_at_col, "problem", content_col)
        .toDF("source_id", "station_id", "received_at", "reason", "content")
    )
