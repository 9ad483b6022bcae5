"""DuckDB SQL equivalents of the queries in ``queries.alerts``. Generated free-text columns are omitted."""

from skyledger.queries.loading_sql import (
    BACKFILL_ARCHIVE,
    document,
    number,
    json_timestamp_sql,
    wrong_type,
)
from skyledger.queries.shared_sql import (
    STATION_WINDOW_SPEC,
    LAST_WEEK,
    UTC_TIME,
    rule_hits_sql,
)

_MONITORED_MEASURE_PATHS = {
    "temp_c": "$.current.temperature_2m",
    "pressure_hpa": "$.current.pressure_msl",
    "wind_speed_ms": "$.current.wind_speed_10m",
    "visibility_m": "$.current.visibility",
}
_LIVE_READINGS = f"""(
SELECT message_id AS id, station_id, coalesce({json_timestamp_sql("$.current.time")}, received_at) AS measured_at,
       {", ".join(f"{number(path)} AS {name}" for name, path in _MONITORED_MEASURE_PATHS.items())}
FROM (SELECT *, {document("payload")} FROM live_messages)
WHERE doc IS NOT NULL AND NOT ({" OR ".join(map(wrong_type, _MONITORED_MEASURE_PATHS.values()))}))"""

_BACKFILLED_HISTORY = f"""(
SELECT id, station_id, measured_at, {", ".join(_MONITORED_MEASURE_PATHS)} FROM observations
UNION ALL SELECT NULL, station_id, measured_at, {", ".join(_MONITORED_MEASURE_PATHS)} FROM ({BACKFILL_ARCHIVE}))"""


def _unlogged_hits_sql(hits_sql: str) -> str:
    return f"""
    SELECT station_id, alert_type, measured_at, id AS observation_id, severity,
           try_cast(trigger_value AS DECIMAL(10,3)) AS trigger_value,
           try_cast(threshold_value AS DECIMAL(10,3)) AS threshold_value
    FROM {hits_sql} ANTI JOIN alerts USING (station_id, alert_type, measured_at)
    QUALIFY row_number() OVER (PARTITION BY station_id, alert_type, measured_at ORDER BY id) = 1
    """


DETECTED_ALERTS = f"""
SELECT id AS message_id, alert_type, station_id, measured_at, severity, trigger_value, threshold_value
FROM {rule_hits_sql(_LIVE_READINGS, order="id")}
"""

HISTORY_HITS = (
    f"SELECT id AS observation_id, * EXCLUDE (id) FROM {rule_hits_sql('observations')}"
)

UNLOGGED_HITS = _unlogged_hits_sql(rule_hits_sql("observations"))

BACKFILL_THEN_SCAN = f"""
SELECT * EXCLUDE (observation_id), observation_id IS NULL AS from_backfill
FROM ({_unlogged_hits_sql(rule_hits_sql(_BACKFILLED_HISTORY))})
"""

TEMPERATURE_ANOMALIES = f"""
SELECT id, station_id, measured_at, temp_c, (count(*) OVER w)::INT AS history_n, avg(temp_c) OVER w AS history_mean,
       stddev_samp(temp_c) OVER w AS history_sd, if(temp_c > history_mean, 'rise', 'fall') AS direction,
       history_mean + 2 * history_sd AS threshold_value
FROM observations WHERE temp_c IS NOT NULL
WINDOW w AS ({STATION_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY history_n >= 3 AND min(temp_c) OVER w < max(temp_c) OVER w
    AND abs(temp_c - history_mean) > 2 * history_sd + 1e-9
"""

PRESSURE_JUMPS = f"""
SELECT id, station_id, measured_at, pressure_hpa, lag(measured_at) OVER w AS previous_at,
       lag(pressure_hpa) OVER w AS previous_hpa, pressure_hpa - previous_hpa AS change_hpa,
       if(change_hpa > 0, 'rise', 'fall') AS direction
FROM observations WHERE pressure_hpa IS NOT NULL WINDOW w AS ({STATION_WINDOW_SPEC})
QUALIFY abs(pressure_hpa::DOUBLE - previous_hpa::DOUBLE) > 5
"""

WIND_VISIBILITY_ALERTS = f"""
SELECT id, alert_type, station_id, measured_at, severity, trigger_value::DECIMAL(13,3) AS trigger_value,
       threshold_value::DECIMAL(10,3) AS threshold_value
FROM {rule_hits_sql("observations")} WHERE alert_type IN ('HIGH_WIND', 'LOW_VISIBILITY')
"""

MONTHLY_ALERT_RATES = f"""
SELECT station_id, date_trunc('month', {UTC_TIME})::DATE AS month_start, count(DISTINCT id) AS row_count,
       count(*) FILTER (alert_type = 'TEMP_ANOMALY') AS temp_anomalies,
       count(*) FILTER (alert_type = 'PRESSURE_DROP') AS pressure_jumps,
       count(*) FILTER (alert_type = 'HIGH_WIND') AS high_winds,
       count(*) FILTER (alert_type = 'LOW_VISIBILITY') AS low_visibilities,
       count(DISTINCT id) FILTER (severity = 'CRITICAL') AS critical_rows,
       count(DISTINCT id) FILTER (alert_type IS NOT NULL) AS alert_rows, alert_rows / row_count AS alert_share
FROM observations LEFT JOIN {rule_hits_sql("observations")} USING (id, station_id, measured_at) GROUP BY 1, 2
"""

ALERT_LOG_RECONCILIATION = f"""
SELECT station_id, alert_type, count(*) FILTER (found AND entries > 0) AS confirmed,
       count(*) FILTER (entries IS NULL) AS missed, count(measured_at) FILTER (found IS NULL) AS unfounded,
       coalesce(sum(entries - 1) FILTER (measured_at IS NOT NULL), 0)::BIGINT AS repeats,
       coalesce(sum(entries) FILTER (measured_at IS NULL), 0)::BIGINT AS untimed
FROM (SELECT DISTINCT station_id, alert_type, measured_at, true AS found FROM {rule_hits_sql("observations")})
FULL JOIN (SELECT station_id, alert_type, measured_at, count(*) AS entries FROM alerts GROUP BY ALL)
USING (station_id, alert_type, measured_at) GROUP BY ALL
"""

ALERT_EPISODES = """
SELECT station_id, alert_type, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS alert_count,
       count(DISTINCT measured_at) AS readings, bool_or(severity = 'CRITICAL') AS any_critical,
       min(trigger_value) AS min_trigger, max(trigger_value) AS max_trigger
FROM (
    SELECT *, count(*) FILTER (pause > 3600e6)
              OVER (PARTITION BY station_id, alert_type ORDER BY measured_at) AS episode
    FROM (SELECT *, epoch_us(measured_at) AS t,
                 t - lag(t) OVER (PARTITION BY station_id, alert_type ORDER BY measured_at) AS pause
          FROM alerts WHERE measured_at IS NOT NULL))
GROUP BY station_id, alert_type, episode
"""

RESOLVE_ALERTS = """
SELECT id, station_id, alert_type, measured_at, coalesce(a.resolved_at, cleared_at) AS resolved_at,
       a.resolved_at IS NULL AND cleared_at IS NOT NULL AS newly_resolved
FROM (SELECT *, (SELECT min(o.measured_at) FROM observations o
                 WHERE o.station_id = alerts.station_id AND o.measured_at > alerts.measured_at
                   AND (alert_type = 'HIGH_WIND' AND wind_speed_ms <= 15
                        OR alert_type = 'LOW_VISIBILITY' AND visibility_m >= 1000)) AS cleared_at
      FROM alerts) a
"""

LATEST_ALERTS = """
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC, id DESC))::INT AS place, id,
       created_at, measured_at, severity, alert_type, message, trigger_value, threshold_value
FROM alerts QUALIFY place <= 100
"""

ALERT_ANNOTATIONS = f"""
SELECT id, station_id, created_at, concat(alert_type, ' (', severity, '): ', message) AS annotation, severity AS tags
FROM alerts WHERE created_at {LAST_WEEK}
"""

ALERT_MONITOR_STREAM = """
SELECT station_id, evaluated_at, count(*) AS new_alerts
FROM (SELECT *, date_trunc('minute', created_at) + to_minutes(unnest(range(16))) AS evaluated_at FROM alerts)
WHERE created_at > evaluated_at - INTERVAL 15 MINUTE AND created_at <= evaluated_at GROUP BY ALL
"""

PUBLISHED_ALERT_FIELDS = f"""
SELECT id, station_id, alert_type, severity, message, trigger_value::DOUBLE AS trigger_value,
       threshold_value::DOUBLE AS threshold_value,
       replace(strftime({UTC_TIME}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS measured_at,
       '2026-04-01T12:00:00+00:00' AS published_at
FROM alerts
"""
