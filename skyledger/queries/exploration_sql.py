"""DuckDB SQL equivalents of the queries in ``queries.exploration``, with exact results for the approximate ones."""

from itertools import combinations

from skyledger.queries.shared_sql import (
    FILLED_OBSERVATIONS,
    FILLED_TEMPERATURES,
    STATION_WINDOW_SPEC,
    LOCAL_TIME,
    MEASURES,
    UTC_TIME,
    bucket,
    correlation_sql,
    expand_template,
    histogram,
)

_PROFILED_COLUMNS = [*MEASURES, "weather_main"]
_CHART_MEASURES = [
    "temp_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_ms",
    "clouds_pct",
    "visibility_m",
]
_COMPARISON_MEASURES = ["temp_c", "pressure_hpa", "humidity_pct", "wind_speed_ms"]
_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _unpivot_sql(rows: str, measures, value_template: str = "@::DOUBLE") -> str:
    return f"(SELECT *, unnest({list(measures)}) AS measure, unnest([{expand_template(value_template, measures)}]) AS x FROM {rows})"


EXPLORE_HISTORY = f"""
WITH filled AS {FILLED_OBSERVATIONS},
hours AS (
    SELECT station_id, hour({LOCAL_TIME})::INT AS hour, avg(temp_c) AS mean,
           mean - min(mean) OVER w <= 1e-9 AS coldest, max(mean) OVER w - mean <= 1e-9 AS warmest
    FROM filled GROUP BY 1, 2 WINDOW w AS (PARTITION BY station_id))
SELECT station_id, count(*) AS row_count, min(measured_at) AS first_at, max(measured_at) AS last_at,
       ((epoch_us(last_at) - epoch_us(first_at)) // 86400000000)::INT AS span_days,
       min(temp_c) AS temp_min, avg(temp_c) AS temp_mean, max(temp_c) AS temp_max,
       (SELECT min(hour) FROM hours h WHERE h.station_id = f.station_id AND coldest) AS coldest_hour,
       (SELECT min(hour) FROM hours h WHERE h.station_id = f.station_id AND warmest) AS warmest_hour,
       count(*) FILTER (rain_1h_mm > 0) AS rain_rows, count(*) FILTER (snow_1h_mm > 0) AS snow_rows,
       100 * rain_rows / row_count AS rain_pct, 100 * snow_rows / row_count AS snow_pct
FROM filled f GROUP BY station_id
"""

NULL_PROFILE = f"""
SELECT station_id, measure AS column_name, count(*) FILTER (x) AS null_count, count(*) AS row_count,
       (round_even(10000 * null_count / row_count, 0) / 100)::DECIMAL(5,2) AS null_pct
FROM {_unpivot_sql("observations", _PROFILED_COLUMNS, "@ IS NULL")} GROUP BY 1, 2 HAVING null_count > 0
"""

_FILLED_WITH_LABEL = (
    f"{FILLED_OBSERVATIONS} JOIN (SELECT id, weather_main FROM observations) USING (id)"
)

SPARSE_COLUMNS = f"""
SELECT measure AS column_name, row_count, nulls_before, nulls_after, 2 * nulls_after > row_count AS dropped
FROM (SELECT measure, count(*) AS row_count, count(*) FILTER (x) AS nulls_before
      FROM {_unpivot_sql("observations", _PROFILED_COLUMNS, "@ IS NULL")} GROUP BY ALL)
JOIN (SELECT measure, count(*) FILTER (x) AS nulls_after
      FROM {_unpivot_sql(_FILLED_WITH_LABEL, _PROFILED_COLUMNS, "@ IS NULL")} GROUP BY ALL) USING (measure)
"""

OBSERVATION_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS missing_hours,
       (SELECT count(*) FROM observations o
        WHERE o.station_id = g.station_id AND measured_at >= gap_start AND measured_at < gap_end) AS rows_without_temp
FROM (SELECT station_id, covered + INTERVAL 1 HOUR AS gap_start,
             lead(covered) OVER (PARTITION BY station_id ORDER BY covered) AS gap_end
      FROM (SELECT DISTINCT station_id, {bucket("measured_at")} AS covered
            FROM observations WHERE temp_c IS NOT NULL)) g
WHERE gap_start < gap_end
"""

_LIVE_ARCHIVE_PAIRS = """(
WITH firsts AS (SELECT DISTINCT ON (station_id, measured_at, raw_payload IS NULL) * FROM observations ORDER BY id)
SELECT station_id, live, archive FROM firsts live JOIN firsts archive USING (station_id, measured_at)
WHERE live.raw_payload IS NOT NULL AND archive.raw_payload IS NULL)"""

LIVE_ARCHIVE_DIFFERENCES = f"""
SELECT station_id, measure, count(*) AS n, avg(x) AS mean_diff, avg(abs(x)) AS mean_abs_diff,
       max(abs(x)) AS max_abs_diff
FROM {_unpivot_sql(_LIVE_ARCHIVE_PAIRS, _COMPARISON_MEASURES, "live.@::DOUBLE - archive.@")} WHERE x IS NOT NULL GROUP BY ALL
"""

EXACT_NETWORK_COVERAGE = f"""
SELECT date_trunc('month', {UTC_TIME})::DATE AS month_start, source, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count,
       count(DISTINCT (station_id, {bucket("measured_at")})) AS station_hours
FROM (SELECT *, unnest([if(raw_payload IS NULL, 'archive', 'live'), 'all']) AS source FROM observations) GROUP BY ALL
"""

DESCRIBE_MEASURES = f"""
SELECT station_id, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM {_unpivot_sql("observations", MEASURES)} GROUP BY ALL
"""

SORTED_MONTHLY_VALUES = f"""
SELECT measure, month({LOCAL_TIME}) AS month, list(x ORDER BY x) AS sorted_values
FROM {_unpivot_sql("observations", MEASURES)} WHERE x IS NOT NULL GROUP BY ALL
"""

MEASURE_HISTOGRAMS = f"FROM {histogram(_unpivot_sql(FILLED_OBSERVATIONS, _CHART_MEASURES), 'station_id, measure', 50)}"

EXACT_DENSITIES = f"""
WITH points AS (SELECT measure, x AS value FROM {_unpivot_sql(FILLED_OBSERVATIONS, _CHART_MEASURES)} WHERE x IS NOT NULL),
shapes AS (
    SELECT measure, count(*) AS n, stddev_samp(value) * pow(n, -0.2) AS h, min(value) AS lo, max(value) - lo AS span
    FROM points GROUP BY measure HAVING span > 0)
SELECT measure, point_no::INT AS point_no, n, x,
       sum(weight * exp(-pow((x - value) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM (SELECT *, lo - span / 2 + point_no * 2 * span / 999 AS x
      FROM (SELECT *, unnest(range(1000)) AS point_no FROM shapes))
JOIN (SELECT measure, value, count(*) AS weight FROM points GROUP BY ALL) USING (measure)
GROUP BY measure, point_no, n, x, h
"""

MONTHLY_TEMPERATURE_BOXES = f"""
SELECT station_id, month, count(*) AS n, q25, median, q75, min(temp_c) FILTER (inside) AS whisker_low,
       max(temp_c) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, quantile_cont(temp_c, 0.25) OVER w AS q25, quantile_cont(temp_c, 0.5) OVER w AS median,
             quantile_cont(temp_c, 0.75) OVER w AS q75,
             temp_c BETWEEN q25 - 1.5 * (q75 - q25) - 1e-9 AND q75 + 1.5 * (q75 - q25) + 1e-9 AS inside
      FROM (SELECT *, month({LOCAL_TIME})::INT AS month FROM {FILLED_TEMPERATURES})
      WINDOW w AS (PARTITION BY station_id, month))
GROUP BY ALL
"""

DAILY_PRECIPITATION = f"""
WITH dated AS (SELECT *, {LOCAL_TIME}::DATE AS local_date FROM observations)
SELECT station_id, local_date, coalesce(sum(rain_1h_mm), 0)::DECIMAL(16,2) AS rain_mm,
       coalesce(sum(snow_1h_mm), 0)::DECIMAL(16,2) AS snow_mm, count(id) AS row_count
FROM (SELECT station_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
      FROM dated GROUP BY station_id)
LEFT JOIN dated USING (station_id, local_date) GROUP BY ALL
"""

HOURLY_TEMPERATURE_PROFILE = f"""
SELECT station_id, hour({LOCAL_TIME})::INT AS hour, count(*) AS n, avg(temp_c) AS mean_temp_c,
       stddev_samp(temp_c) AS sd_temp_c, mean_temp_c - sd_temp_c AS band_low, mean_temp_c + sd_temp_c AS band_high
FROM {FILLED_TEMPERATURES} GROUP BY 1, 2
"""

WEEKDAY_PROFILE = f"""
SELECT station_id, (isodow({LOCAL_TIME}) - 1)::INT AS dayofweek, count(*) AS row_count, avg(temp_c) AS mean_temp_c,
       stddev_samp(temp_c) AS sd_temp_c, avg(wind_speed_ms) AS mean_wind_ms
FROM {FILLED_OBSERVATIONS} GROUP BY ALL
"""

HOUR_WEEKDAY_PIVOT = f"""
SELECT station_id, hour({LOCAL_TIME})::INT AS hour,
       {expand_template(f"avg(temp_c) FILTER (lower(strftime({LOCAL_TIME}, '%a')) = '@') AS @", _WEEKDAYS)}
FROM {FILLED_TEMPERATURES} GROUP BY ALL
"""

CORRELATION_MATRIX = f"WITH filled AS MATERIALIZED {FILLED_OBSERVATIONS} " + " UNION ALL ".join(
    f"SELECT station_id, '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS n, {correlation_sql(a, b)} AS r"
    " FROM filled GROUP BY station_id"
    for a, b in combinations(
        [measure for measure in MEASURES if measure != "wind_deg"], 2
    )
)

TEMPERATURE_AUTOCORRELATION = f"""
WITH numbered AS (SELECT station_id, temp_c, row_number() OVER ({STATION_WINDOW_SPEC}) AS i FROM {FILLED_TEMPERATURES})
SELECT a.station_id, lag_rows::INT AS lag_rows, count(*) AS pairs, {correlation_sql("a.temp_c", "b.temp_c")} AS r
FROM (SELECT *, unnest(range(1, 49)) AS lag_rows FROM numbered) a
JOIN numbered b ON a.station_id = b.station_id AND a.i - lag_rows = b.i GROUP BY 1, 2 HAVING pairs >= 2
"""

STRONGEST_LAGS = f"""
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY round(r, 9) DESC, lag_rows DESC))::INT AS place,
       lag_rows, r
FROM ({TEMPERATURE_AUTOCORRELATION}) WHERE r IS NOT NULL QUALIFY place <= 5
"""

_STEP_CHANGES = f"""(
SELECT station_id, {expand_template("@ - lag(@) OVER w AS @", ["temp_c", "pressure_hpa"])}
FROM {FILLED_OBSERVATIONS} WINDOW w AS ({STATION_WINDOW_SPEC}))"""

STEP_CHANGE_QUANTILES = f"""
SELECT station_id, count(*) AS n, quantile_cont(temp_c, 0.01) AS q01, quantile_cont(temp_c, 0.99) AS q99
FROM {_STEP_CHANGES} WHERE temp_c IS NOT NULL GROUP BY ALL
"""

STEP_CHANGE_HISTOGRAMS = f"""
SELECT measure, bin, bin_low, bin_high, n FROM {histogram(_unpivot_sql(_STEP_CHANGES, ["temp_c", "pressure_hpa"]), "measure", 60)}
"""

CLIPPED_STEP_LIMITS = f"""
WITH RECURSIVE clipping(station_id, n, passes, steps) AS (
    SELECT station_id, count(*), 0, list(step)
    FROM (SELECT station_id, (temp_c - lag(temp_c) OVER ({STATION_WINDOW_SPEC}))::DOUBLE AS step
          FROM observations WHERE temp_c IS NOT NULL)
    WHERE step IS NOT NULL GROUP BY station_id HAVING count(*) >= 2
    UNION ALL
    SELECT station_id, n, passes + 1, normal
    FROM (SELECT *, [step FOR step IN steps IF abs(step - mean) <= 3 * sd + 1e-9] AS normal
          FROM (SELECT *, list_avg(steps) AS mean, list_stddev_samp(steps) AS sd FROM clipping))
    WHERE len(normal) < len(steps))
SELECT DISTINCT ON (station_id) station_id, n, len(steps) AS kept, passes AS rounds, list_avg(steps) AS mean_step,
       list_stddev_samp(steps) AS sd_step
FROM clipping ORDER BY passes DESC
"""

WIND_ROSE = """
SELECT station_id,
       if(wind_speed_ms = 0, 'calm', string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ')[
           1 + round((wind_deg % 360 + 360) % 360 / 22.5)::INT]) AS direction,
       count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
       avg(wind_speed_ms) AS mean_speed_ms, max(wind_speed_ms) AS max_speed_ms,
       count(*) FILTER (wind_speed_ms > 15) AS high_wind_hours
FROM (SELECT DISTINCT ON (station_id, floor(epoch_us(measured_at) / 3600e6)) * FROM observations
      WHERE wind_deg IS NOT NULL AND wind_speed_ms >= 0 ORDER BY measured_at DESC, id DESC)
GROUP BY station_id, direction
"""
