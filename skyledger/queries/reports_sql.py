"""DuckDB reference SQL for ``queries.reports``."""

from skyledger.queries.loading_sql import document, number, json_timestamp_sql
from skyledger.queries.shared_sql import (
    HOURLY_LATEST,
    STATION_WINDOW_SPEC,
    LAST_WEEK,
    NOW,
    UTC_TIME,
    bucket,
)

DASHBOARD_REFRESH = f"""
SELECT station_id, measured_at, temp_c,
       CASE WHEN temp_c < -10 THEN 'dark-blue' WHEN temp_c < 0 THEN 'blue' WHEN temp_c < 25 THEN 'green'
            WHEN temp_c < 30 THEN 'yellow' WHEN temp_c >= 30 THEN 'red' END AS temp_band,
       round((epoch_us({NOW}) - epoch_us(measured_at)) / 60e6)::BIGINT AS minutes_stale,
       CASE WHEN minutes_stale < 30 THEN 'green' WHEN minutes_stale < 60 THEN 'yellow'
            WHEN minutes_stale >= 60 THEN 'red' END AS stale_band,
       coalesce(recent, 0) AS alerts_24h, if(alerts_24h = 0, 'green', 'red') AS alert_band
FROM stations
LEFT JOIN (SELECT DISTINCT ON (station_id) * FROM observations ORDER BY measured_at DESC, id DESC) USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS recent FROM alerts
           WHERE created_at > {NOW} - INTERVAL 24 HOUR GROUP BY ALL) USING (station_id)
"""

LAST_24_HOURS = f"""
SELECT id, station_id, measured_at, temp_c, feels_like_c, pressure_hpa, humidity_pct, wind_speed_ms, wind_deg,
       wind_gust_ms, clouds_pct, rain_1h_mm, snow_1h_mm, weather_main, weather_description, visibility_m
FROM observations WHERE measured_at >= {NOW} - INTERVAL 24 HOUR
"""

LATEST_OBSERVATIONS = f"""
SELECT station_id, side, place::INT AS place, id, measured_at, temp_c, feels_like_c, pressure_hpa, humidity_pct,
       weather_description
FROM (SELECT *, 'oldest' AS side, row_number() OVER ({STATION_WINDOW_SPEC}) AS place FROM observations QUALIFY place <= 3
      UNION ALL
      SELECT *, 'newest', row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, id DESC) AS place
      FROM observations QUALIFY place <= 10)
"""

SERIES_BETWEEN = f"""
SELECT id, station_id, row_number() OVER ({STATION_WINDOW_SPEC}) AS point_no, measured_at, temp_c, feels_like_c, pressure_hpa,
       humidity_pct, wind_speed_ms, wind_gust_ms
FROM observations WHERE measured_at {LAST_WEEK}
"""


def _rounded_mean_sql(column: str, scale: int) -> str:
    """Round the mean half away from zero using integer arithmetic, since DuckDB divides decimals as doubles."""
    total = f"(sum({column}) * 1000)::HUGEINT"
    divisor = f"(count({column}) * {10 ** (3 - scale)})"
    scaled_mean = f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"
    return f"({scaled_mean} / {10**scale})::DECIMAL(7,{scale})"


DAILY_SUMMARY = f"""
SELECT station_id, {UTC_TIME}::DATE AS obs_date, {_rounded_mean_sql("temp_c", 2)} AS avg_temp_c,
       round(min(temp_c), 2) AS min_temp_c, round(max(temp_c), 2) AS max_temp_c,
       {_rounded_mean_sql("pressure_hpa", 1)} AS avg_pressure_hpa, count(*) AS row_count
FROM observations GROUP BY ALL
"""

DAILY_TEMPERATURE_BAND = f"""
SELECT station_id, {bucket("measured_at", 24)} AS day_start, min(temp_c) AS min_temp_c, avg(temp_c) AS mean_temp_c,
       max(temp_c) AS max_temp_c
FROM observations GROUP BY ALL
"""

SOURCE_SUMMARY = """
SELECT station_id, if(raw_payload IS NULL, 'archive', 'live') AS source, count(*) AS row_count,
       min(measured_at) AS first_at, max(measured_at) AS last_at
FROM observations GROUP BY ALL
"""

BUCKET_SERIES = f"""
SELECT station_id, {bucket("measured_at", 3)} AS bucket_start, avg(temp_c) AS avg_temp_c,
       avg(pressure_hpa) AS avg_pressure_hpa, avg(humidity_pct) AS avg_humidity_pct, avg(clouds_pct) AS avg_clouds_pct,
       avg(wind_speed_ms) AS avg_wind_speed_ms, max(wind_gust_ms) AS max_wind_gust_ms
FROM observations GROUP BY ALL
"""

SERIES_LEGEND = f"""
WITH recent AS (FROM observations WHERE measured_at BETWEEN {NOW} - INTERVAL 24 HOUR AND {NOW}),
band AS ({DAILY_TEMPERATURE_BAND})
SELECT station_id, series, count(*) AS points, last(x ORDER BY measured_at, id) AS latest, min(x) AS lowest,
       max(x) AS highest, avg(x) AS mean
FROM (SELECT station_id, 'temp_24h' AS series, measured_at, id, temp_c::DOUBLE AS x FROM recent
      UNION ALL SELECT station_id, 'feels_like_24h', measured_at, id, feels_like_c FROM recent
      UNION ALL SELECT station_id, 'bucket_mean', bucket_start, 0, avg_temp_c FROM ({BUCKET_SERIES})
      UNION ALL SELECT station_id, 'daily_min', day_start, 0, min_temp_c FROM band
      UNION ALL SELECT station_id, 'daily_mean', day_start, 0, mean_temp_c FROM band
      UNION ALL SELECT station_id, 'daily_max', day_start, 0, max_temp_c FROM band)
WHERE x IS NOT NULL GROUP BY ALL
"""

HOURLY_LATEST_STREAM = HOURLY_LATEST

LIVE_BUCKETS_STREAM = f"""
SELECT station_id, {bucket("measured_at")} AS hour_start, count(*) AS readings,
       avg({number("$.current.temperature_2m")}) AS avg_temp_c,
       avg({number("$.current.pressure_msl")}) AS avg_pressure_hpa,
       avg({number("$.current.wind_speed_10m")}) AS avg_wind_speed_ms,
       max({number("$.current.wind_gusts_10m")}) AS max_wind_gust_ms
FROM (SELECT DISTINCT ON (station_id, measured_at) *
      FROM (SELECT *, {json_timestamp_sql("$.current.time")} AS measured_at
            FROM (SELECT *, {document("payload")} FROM live_messages))
      WHERE measured_at IS NOT NULL ORDER BY message_id)
GROUP BY ALL
"""


def _last_non_null_sql(measure: str, time_alias: str) -> str:
    order_and_filter = f"ORDER BY measured_at, id) FILTER ({measure} IS NOT NULL)"
    return f"last({measure} {order_and_filter} AS {measure}, last(measured_at {order_and_filter} AS {time_alias}"


CURRENT_CONDITIONS_STREAM = f"""
SELECT station_id, max(measured_at) AS last_measured_at, {_last_non_null_sql("temp_c", "temp_at")},
       {_last_non_null_sql("pressure_hpa", "pressure_at")}, {_last_non_null_sql("wind_speed_ms", "wind_at")},
       {_last_non_null_sql("visibility_m", "visibility_at")}
FROM observations GROUP BY station_id
"""

LIVE_VIEWS = f"""
WITH clock AS (SELECT {NOW} + INTERVAL 12 HOUR * step AS as_of, step = 1 AS is_last FROM range(-2, 2) steps(step)),
readings AS (FROM clock JOIN observations ON is_last OR ingested_at <= as_of),
recent AS (
    SELECT as_of, station_id, count(*) AS n, min(measured_at) AS oldest_at, max(measured_at) AS newest_at
    FROM readings WHERE measured_at >= as_of - INTERVAL 24 HOUR GROUP BY ALL),
pairs AS (
    SELECT DISTINCT ON (clock.as_of, p.id) clock.as_of, p.station_id, abs(pred_temp_c - temp_c) AS miss
    FROM clock JOIN predictions p ON clock.is_last OR created_at <= clock.as_of
    LEFT JOIN readings r ON r.as_of = clock.as_of AND r.station_id = p.station_id
        AND measured_at BETWEEN predicted_for - INTERVAL 5 MINUTE AND predicted_for + INTERVAL 5 MINUTE
    WHERE pred_temp_c IS NOT NULL
    ORDER BY abs(epoch_us(measured_at) - epoch_us(predicted_for)), measured_at, r.id),
accuracy AS (SELECT as_of, station_id, count(*) AS n, count(miss) AS scored, avg(miss) AS mae FROM pairs GROUP BY ALL)
SELECT as_of, station_id, coalesce(recent.n, 0) AS recent_rows, oldest_at, newest_at,
       coalesce(accuracy.n, 0) AS prediction_rows, coalesce(scored, 0) AS scored_rows, mae
FROM recent FULL JOIN accuracy USING (as_of, station_id)
"""
