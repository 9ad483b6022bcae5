"""SQL fragments shared by the DuckDB reference queries.

They favor clarity over performance, using windows over each station's full history and range joins.
"""

MEASURES = (
    "temp_c feels_like_c pressure_hpa humidity_pct wind_speed_ms wind_deg wind_gust_ms clouds_pct "
    "rain_1h_mm snow_1h_mm visibility_m"
).split()

NOW = "TIMESTAMPTZ '2026-04-01 12:00:00+00'"
LAST_WEEK = f"BETWEEN {NOW} - INTERVAL 168 HOUR AND {NOW}"
UTC_TIME = "timezone('UTC', measured_at)"
LOCAL_TIME = "timezone('Europe/Warsaw', measured_at)"
STATION_WINDOW_SPEC = "PARTITION BY station_id ORDER BY measured_at, id"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def bucket(timestamp: str, hours: int = 1) -> str:
    return f"timezone('UTC', time_bucket(INTERVAL {hours} HOUR, timezone('UTC', {timestamp})))"


def parse_timestamp_sql(expr: str) -> str:
    iso_pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d\d:\d\d)?"
    )
    without_offset = rf"regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '')"
    return f"""CASE WHEN regexp_full_match({expr}, '{iso_pattern}')
        THEN timezone('UTC', try_strptime({without_offset}, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S'])) END"""


def correlation_sql(x: str, y: str) -> str:
    non_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null} > 1 AND count(DISTINCT {y}) {non_null} > 1 THEN corr({x}, {y}) END"


def interpolate_sql(rows: str, measures) -> str:
    """Build SQL that applies defaults to ``rows`` and linearly interpolates remaining null ``measures`` over time."""
    neighbors_template = """last_value(@::DOUBLE IGNORE NULLS) OVER behind AS @_0,
        first_value(@::DOUBLE IGNORE NULLS) OVER ahead AS @_1,
        max(epoch_us(measured_at)) FILTER (WHERE @ IS NOT NULL) OVER behind AS @_t0,
        min(epoch_us(measured_at)) FILTER (WHERE @ IS NOT NULL) OVER ahead AS @_t1"""
    interpolation_template = """CASE WHEN @_t1 > @_t0 THEN @_0 + (@_1 - @_0) * ((epoch_us(measured_at) - @_t0) / (@_t1 - @_t0))
        ELSE @_0 END AS @"""
    return f"""(
    SELECT id, station_id, measured_at, {expand_template(interpolation_template, measures)}
    FROM (
        SELECT id, station_id, measured_at, {expand_template(neighbors_template, measures)}
        FROM (SELECT * REPLACE (coalesce(rain_1h_mm, 0) AS rain_1h_mm, coalesce(snow_1h_mm, 0) AS snow_1h_mm,
                                coalesce(wind_gust_ms, wind_speed_ms) AS wind_gust_ms) FROM {rows})
        WINDOW behind AS ({STATION_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING),
               ahead AS ({STATION_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)))"""


def histogram(relation: str, keys: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram of column ``x`` in ``relation``, grouped by ``keys``."""
    return f"""(
    WITH points AS (FROM {relation} WHERE x IS NOT NULL),
    ranges AS (
        SELECT {keys}, if(max(x) - min(x) <= 1e-9, 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi,
               count(*) AS total, avg(x) AS mean
        FROM points GROUP BY {keys}),
    counts AS (
        SELECT {keys}, least(floor({num_bins} * (x - lo) / (hi - lo) + 1e-9), {num_bins - 1}) AS bin, count(*) AS hits
        FROM points JOIN ranges USING ({keys}) GROUP BY ALL)
    SELECT {keys}, bin::INT AS bin, lo + bin * (hi - lo) / {num_bins} AS bin_low,
           lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high,
           coalesce(hits, 0) AS n, n / total / ((hi - lo) / {num_bins}) AS density, mean
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM ranges) LEFT JOIN counts USING ({keys}, bin))"""


def rule_hits_sql(readings: str, order: str = "measured_at, id") -> str:
    """Build SQL that returns one row per reading and triggered alert rule."""
    return f"""(
    WITH readings AS (FROM {readings})
    SELECT id, station_id, measured_at, 'TEMP_ANOMALY' AS alert_type, 'WARNING' AS severity,
           round(x, 3) AS trigger_value, round(avg(x) OVER w + 2 * stddev_samp(x) OVER w, 3) AS threshold_value
    FROM (SELECT *, temp_c::DOUBLE AS x FROM readings WHERE temp_c IS NOT NULL)
    WINDOW w AS (PARTITION BY station_id ORDER BY {order} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 3 AND min(x) OVER w < max(x) OVER w
        AND abs(x - avg(x) OVER w) > 2 * stddev_samp(x) OVER w + 1e-9
    UNION ALL
    SELECT id, station_id, measured_at, 'PRESSURE_DROP', 'WARNING', round(abs(x - lag(x) OVER w), 3), 5
    FROM (SELECT *, pressure_hpa::DOUBLE AS x FROM readings WHERE pressure_hpa IS NOT NULL)
    WINDOW w AS (PARTITION BY station_id ORDER BY {order}) QUALIFY abs(x - lag(x) OVER w) > 5
    UNION ALL
    SELECT id, station_id, measured_at, 'HIGH_WIND', if(wind_speed_ms > 25, 'CRITICAL', 'WARNING'),
           round(wind_speed_ms, 3), 15
    FROM readings WHERE wind_speed_ms > 15
    UNION ALL
    SELECT id, station_id, measured_at, 'LOW_VISIBILITY', if(visibility_m < 200, 'CRITICAL', 'WARNING'),
           round(visibility_m, 3), 1000
    FROM readings WHERE visibility_m < 1000)"""


FILLED_OBSERVATIONS = interpolate_sql("observations", MEASURES)
FILLED_TEMPERATURES = (
    f"(FROM {interpolate_sql('observations', ['temp_c'])} WHERE temp_c IS NOT NULL)"
)

HOURLY_LATEST = f"""
SELECT DISTINCT ON (station_id, hour_start)
       station_id, {bucket("measured_at")} AS hour_start, id AS observation_id, measured_at, temp_c
FROM observations ORDER BY measured_at DESC, id DESC
"""
