"""DuckDB reference SQL for ``queries.loading``."""

from skyledger.queries.shared_sql import (
    MEASURES,
    UTC_TIME,
    expand_template,
    parse_timestamp_sql,
)

_MEASURE_FIELDS = {
    "temp_c": ("temperature_2m", "DECIMAL(7,3)"),
    "feels_like_c": ("apparent_temperature", "DECIMAL(7,3)"),
    "pressure_hpa": ("pressure_msl", "DECIMAL(7,2)"),
    "humidity_pct": ("relative_humidity_2m", "SMALLINT"),
    "visibility_m": ("visibility", "INT"),
    "wind_speed_ms": ("wind_speed_10m", "DECIMAL(6,3)"),
    "wind_deg": ("wind_direction_10m", "SMALLINT"),
    "wind_gust_ms": ("wind_gusts_10m", "DECIMAL(6,3)"),
    "clouds_pct": ("cloud_cover", "SMALLINT"),
    "rain_1h_mm": ("precipitation", "DECIMAL(6,2)"),
    "weather_id": ("weather_code", "BIGINT"),
}
_LIVE_PATHS = {
    **{
        name: (f"$.current.{field}", dtype)
        for name, (field, dtype) in _MEASURE_FIELDS.items()
    },
    "lat": ("$.latitude", "DECIMAL(9,6)"),
    "lon": ("$.longitude", "DECIMAL(9,6)"),
}
_ARCHIVE_FIELDS = {**_MEASURE_FIELDS, "snow_1h_mm": ("snowfall", "DECIMAL(6,2)")}
_ARCHIVE_ARRAY_FIELDS = ["time", *(field for field, _ in _ARCHIVE_FIELDS.values())]
_REPAIRABLE_MEASURES = [
    name
    for name in _MEASURE_FIELDS
    if name not in ("temp_c", "feels_like_c", "weather_id")
]

_KELVIN = "(temp_c + 273.15)::DECIMAL(7,3) AS temp_k"
_WEATHER_LABELS = """coalesce(weather_main, 'Unknown') AS weather_main,
coalesce(weather_description, 'unknown') AS weather_description"""
_BACKFILL_DATE_FILTER = f"{UTC_TIME}::DATE BETWEEN '2026-01-01' AND '2026-03-31'"


def document(column: str) -> str:
    """Select valid JSON objects as ``doc``, else NULL. Rejects trailing commas, which DuckDB otherwise accepts."""
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_valid = (
        rf"json_valid({column}) AND NOT regexp_matches({masked_json}, ',\s*[]}}]')"
    )
    return f"CASE WHEN {is_valid} THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END AS doc"


def number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '{path}')::DOUBLE END"


def wrong_type(path: str) -> str:
    return f"coalesce(json_type(doc, '{path}'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"


def json_timestamp_sql(path: str) -> str:
    return parse_timestamp_sql(f"(doc ->> '{path}')")


def _cast_measure_sql(name: str, value: str, dtype: str) -> str:
    decimal = f"try_cast(({value})::VARCHAR AS DECIMAL(34,12))"
    if name in ("temp_c", "feels_like_c"):
        decimal = f"try_cast({decimal} + 273.15 AS {dtype}) - 273.15"
    return (
        f"try_cast({decimal} * 10 AS {dtype})"
        if name == "snow_1h_mm"
        else f"try_cast({decimal} AS {dtype})"
    )


PUBLISHED_STAMPS = f"""
SELECT DISTINCT poll_id, station_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS producer_ts,
       'provider-current' AS source,
       CASE WHEN json_type(doc, '$.current.time') = 'VARCHAR' THEN doc ->> '$.current.time' END AS reading_time
FROM (SELECT *, {document("body")} FROM poll_responses) WHERE http_status < 400 AND doc IS NOT NULL
"""

_TYPED_COLUMNS = ", ".join(
    f"{_cast_measure_sql(name, number(path), dtype)} AS {name}"
    for name, (path, dtype) in _LIVE_PATHS.items()
)
_BAD_TYPE = " OR ".join(wrong_type(path) for path, _ in _LIVE_PATHS.values())
_OVERFLOW = " OR ".join(
    f"({number(path)} IS NOT NULL AND {name} IS NULL)"
    for name, (path, _) in _LIVE_PATHS.items()
)

_VALIDATED_MESSAGES = f"""(
SELECT *, coalesce(stated_at, received_at) AS measured_at, stated_at IS NULL AS time_imputed,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN {_BAD_TYPE} THEN 'bad_type'
            WHEN {_OVERFLOW} THEN 'overflow' END AS problem
FROM (SELECT *, {_TYPED_COLUMNS}, {json_timestamp_sql("$.current.time")} AS stated_at,
             {json_timestamp_sql("$.daily.sunrise[0]")} AS sunrise_at, {json_timestamp_sql("$.daily.sunset[0]")} AS sunset_at
      FROM (SELECT *, {document("payload")} FROM live_messages)))"""

FLATTEN_LIVE_MESSAGES = f"""
SELECT message_id, station_id, measured_at, time_imputed, {_KELVIN}, {expand_template("@", _MEASURE_FIELDS)}, {_WEATHER_LABELS},
       sunrise_at, sunset_at, lat, lon
FROM {_VALIDATED_MESSAGES} LEFT JOIN weather_codes USING (weather_id) WHERE problem IS NULL
"""

INGEST_LIVE_STREAM = f"""
SELECT * FROM ({FLATTEN_LIVE_MESSAGES})
ANTI JOIN (FROM observations WHERE raw_payload IS NOT NULL) USING (station_id, measured_at)
QUALIFY message_id = min(message_id) OVER (PARTITION BY station_id, measured_at)
"""

LIVE_MESSAGE_OUTCOMES = f"""
SELECT message_id, station_id,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN EXISTS (FROM observations o WHERE o.raw_payload IS NOT NULL
                         AND o.station_id = m.station_id AND o.measured_at = m.measured_at) THEN 'already_stored'
            WHEN message_id > min(message_id) OVER (PARTITION BY station_id, m.measured_at, problem) THEN 'repeat'
            ELSE 'inserted' END AS outcome,
       if(problem IS NULL, m.measured_at, NULL) AS measured_at, if(problem IS NULL, time_imputed, NULL) AS time_imputed
FROM {_VALIDATED_MESSAGES} m
"""

_REPAIRS = ", ".join(
    f"if({name} IS NULL, {_cast_measure_sql(name, number(path), dtype)}, NULL)::DECIMAL(13,3) AS {name}"
    for name, (path, dtype) in _LIVE_PATHS.items()
    if name in _REPAIRABLE_MEASURES
)

REPARSE_STORED_PAYLOADS = f"""
SELECT id, measure, station_id, measured_at, new_value
FROM (SELECT id, station_id, measured_at, {_REPAIRS} FROM (SELECT *, {document("raw_payload")} FROM observations))
UNPIVOT (new_value FOR measure IN ({expand_template("@", _REPAIRABLE_MEASURES)}))
"""

_ENTRY_VALUES = ", ".join(
    f"if(isnan(hourly.{field}[entry_no]), NULL, hourly.{field}[entry_no]) AS {name}"
    for name, (field, _) in _ARCHIVE_FIELDS.items()
)
_ENTRY_TYPED_COLUMNS = ", ".join(
    f"{_cast_measure_sql(name, name, dtype)} AS {name}"
    for name, (_, dtype) in _ARCHIVE_FIELDS.items()
)
_ENTRY_OVERFLOWS = " OR ".join(
    f"({name} IS NOT NULL AND {_cast_measure_sql(name, name, dtype)} IS NULL)"
    for name, (_, dtype) in _ARCHIVE_FIELDS.items()
)

_ARCHIVE = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM archive_documents),
entries AS (
    SELECT doc_id, entry_no::INT AS entry_no, station_id, {parse_timestamp_sql("hourly.time[entry_no]")} AS measured_at,
           {_ENTRY_VALUES}
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS entry_no FROM docs)),
verdicts AS (
    SELECT doc_id, station_id,
           CASE WHEN {expand_template("hourly.@ IS NULL", _ARCHIVE_ARRAY_FIELDS, " OR ")} THEN 'missing_list'
                WHEN {expand_template("len(hourly.@) != len(hourly.time)", _ARCHIVE_ARRAY_FIELDS, " OR ")} THEN 'ragged'
                WHEN doc_id IN (SELECT doc_id FROM entries WHERE measured_at IS NULL) THEN 'bad_time'
                WHEN doc_id IN (SELECT doc_id FROM entries WHERE {_ENTRY_OVERFLOWS}) THEN 'overflow'
                ELSE 'ok' END AS status
    FROM docs),
accepted AS (FROM entries SEMI JOIN (FROM verdicts WHERE status = 'ok') USING (doc_id)),
added AS (
    FROM accepted ANTI JOIN observations USING (station_id, measured_at) WHERE {_BACKFILL_DATE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY station_id, measured_at ORDER BY doc_id, entry_no) = 1)
"""

EXPLODE_ARCHIVE_DOCUMENTS = f"""{_ARCHIVE}
SELECT doc_id, entry_no, station_id, measured_at,
       {expand_template("@", MEASURES).replace("snow_1h_mm", "snow_1h_mm * 10 AS snow_1h_mm")}
FROM entries SEMI JOIN (FROM verdicts WHERE status IN ('ok', 'overflow')) USING (doc_id)
"""

ARCHIVE_LOAD_REPORT = f"""{_ARCHIVE}
SELECT *, fetched - inserted AS skipped FROM (
    SELECT doc_id, station_id, status,
           (SELECT count(*) FROM accepted a WHERE a.doc_id = v.doc_id AND {_BACKFILL_DATE_FILTER}) AS fetched,
           (SELECT count(*) FROM accepted a WHERE a.doc_id = v.doc_id AND NOT {_BACKFILL_DATE_FILTER}) AS outside_range,
           (SELECT count(*) FROM added a WHERE a.doc_id = v.doc_id) AS inserted
    FROM verdicts v)
"""

BACKFILL_ARCHIVE = f"""{_ARCHIVE}
SELECT station_id, measured_at, doc_id, {_KELVIN}, temp_c, feels_like_c, {expand_template("@", _REPAIRABLE_MEASURES)}, snow_1h_mm,
       weather_id, {_WEATHER_LABELS}, lat, lon
FROM (SELECT station_id, measured_at, doc_id, {_ENTRY_TYPED_COLUMNS} FROM added)
LEFT JOIN weather_codes USING (weather_id) LEFT JOIN stations USING (station_id)
"""

CATCH_UP_STORE = f"""
WITH live AS ({INGEST_LIVE_STREAM})
SELECT station_id, {UTC_TIME}::DATE AS obs_date, count(*) FILTER (origin = 'stored') AS stored_rows,
       count(*) FILTER (origin = 'live') AS live_added, count(*) FILTER (origin = 'archive') AS archive_added,
       avg(temp_c) AS mean_temp_c
FROM (SELECT station_id, measured_at, temp_c, 'stored' AS origin FROM observations
      UNION ALL SELECT station_id, measured_at, temp_c, 'live' FROM live
      UNION ALL SELECT station_id, measured_at, temp_c, 'archive'
                FROM ({BACKFILL_ARCHIVE}) ANTI JOIN live USING (station_id, measured_at))
GROUP BY ALL
"""

STORE_BY_TIME = """
SELECT table_name, timezone('UTC', lookup_at)::DATE AS store_date, count(*) AS row_count,
       count(*) FILTER (arrived_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS added_rows,
       count(DISTINCT station_id) AS station_count, min(lookup_at) AS first_at, max(lookup_at) AS last_at
FROM (SELECT 'observations' AS table_name, station_id, measured_at AS lookup_at, ingested_at AS arrived_at
      FROM observations
      UNION ALL SELECT 'alerts', station_id, created_at, created_at FROM alerts
      UNION ALL SELECT 'predictions', station_id, predicted_for, created_at FROM predictions)
GROUP BY ALL
"""
