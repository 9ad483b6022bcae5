"""DuckDB SQL equivalents of the queries in ``queries.accuracy``."""

from skyledger.queries.shared_sql import (
    HOURLY_LATEST,
    NOW,
    bucket,
    correlation_sql,
    histogram,
)


def _nearest_observation_sql(time_expr: str) -> str:
    """Build a subquery for each prediction's nearest observation within 5 minutes of ``time_expr``."""
    return f"""(
    SELECT DISTINCT ON (p.id) p.id, o.id AS observation_id, o.temp_c
    FROM predictions p JOIN observations o ON o.station_id = p.station_id
     AND o.measured_at BETWEEN {time_expr} - INTERVAL 5 MINUTE AND {time_expr} + INTERVAL 5 MINUTE
    ORDER BY abs(epoch_us(o.measured_at) - epoch_us({time_expr})), o.measured_at, o.id)"""


_ISSUED_AT = "(predicted_for - to_hours(horizon_hours))"
_PREDICTIONS_WITH_HOURLY = f"""(SELECT *, {bucket("predicted_for")} AS hour_start FROM predictions)
LEFT JOIN ({HOURLY_LATEST}) hourly USING (station_id, hour_start)"""

PREDICTION_ACCURACY = f"""
SELECT id, station_id, predicted_for, horizon_hours, model_name, pred_temp_c, observation_id, temp_c AS actual_temp_c,
       abs(pred_temp_c - temp_c) AS abs_error_temp
FROM predictions LEFT JOIN {_nearest_observation_sql("predicted_for")} USING (id) WHERE pred_temp_c IS NOT NULL
"""

RESIDUALS = f"""(
SELECT *, actual_temp_c::DOUBLE AS actual, (pred_temp_c - actual_temp_c)::DOUBLE AS x
FROM ({PREDICTION_ACCURACY}) WHERE actual_temp_c IS NOT NULL)"""

FILL_PREDICTION_ACTUALS = f"""
SELECT id, station_id, predicted_for, horizon_hours, pred_temp_c, if(updated, temp_c, actual_temp_c) AS actual_temp_c,
       if(updated, try_cast(abs(pred_temp_c - temp_c) AS DECIMAL(7,3)), mae_temp) AS mae_temp,
       updated AND temp_c IS NOT NULL AS filled
FROM (SELECT *, actual_temp_c IS NULL AND pred_temp_c IS NOT NULL AND predicted_for < {NOW}
                AND observation_id IS NOT NULL AS updated FROM {_PREDICTIONS_WITH_HOURLY})
"""

PREDICTED_VS_ACTUAL_SERIES = f"""
WITH accuracy AS ({PREDICTION_ACCURACY})
SELECT station_id, predicted_for, 'forecast +' || horizon_hours || 'h' AS series, avg(pred_temp_c) AS mean_temp_c,
       count(*) AS n
FROM accuracy GROUP BY ALL
UNION ALL SELECT station_id, predicted_for, 'actual', max(actual_temp_c), count(*) FROM accuracy GROUP BY ALL
"""

MAE_BY_HORIZON = f"""
SELECT station_id, horizon_hours, '+' || horizon_hours || 'h' AS label, count(*) AS n, avg(abs(x)) AS mae,
       CASE WHEN sum(abs_error_temp) < n THEN 'green'
            WHEN sum(abs_error_temp) < 2.5 * n THEN 'yellow' ELSE 'red' END AS band
FROM {RESIDUALS} GROUP BY 1, 2
"""

FORECAST_HORIZONS = """
SELECT DISTINCT station_id, horizon_hours,
       (dense_rank() OVER (PARTITION BY station_id ORDER BY horizon_hours))::INT AS place
FROM predictions
"""

ERROR_METRICS = f"""
SELECT horizon_hours, count(*) AS n, avg(abs(x)) AS mae, sqrt(avg(x * x)) AS rmse,
       count(*) FILTER (abs(actual) > 0.5) AS n_mape, 100 * avg(if(abs(actual) > 0.5, abs(x / actual), NULL)) AS mape
FROM {RESIDUALS} GROUP BY ALL
"""

RESIDUAL_HISTOGRAM = f"""
SELECT horizon_hours, bin, bin_low, bin_high, n, mean AS mean_residual FROM {histogram(RESIDUALS, "horizon_hours", 50)}
"""

BIAS_BY_DECILE = f"""
WITH scored AS {RESIDUALS},
edges AS (SELECT horizon_hours, quantile_cont(actual, {[decile / 10 for decile in range(11)]}) AS edge
          FROM scored GROUP BY ALL)
SELECT horizon_hours, decile::INT AS decile, count(*) AS n, avg(actual) AS mean_actual, avg(x) AS mean_residual
FROM scored JOIN (SELECT *, unnest(range(1, 11)) AS decile FROM edges) USING (horizon_hours)
WHERE actual >= edge[decile] - 1e-9 AND actual < edge[decile + 1] - 1e-9 GROUP BY ALL
"""

MAE_BY_CALENDAR = f"""
SELECT horizon_hours, calendar_part, part_value::INT AS part_value, count(*) AS n, avg(abs(x)) AS mae
FROM (SELECT horizon_hours, x, unnest(['hour', 'month']) AS calendar_part,
             unnest([hour(issued), month(issued)]) AS part_value
      FROM (SELECT *, timezone('Europe/Warsaw', {_ISSUED_AT}) AS issued FROM {RESIDUALS}))
GROUP BY ALL
"""

RESIDUAL_AUTOCORRELATION = f"""
WITH numbered AS (
    SELECT station_id, horizon_hours, x, row_number() OVER (w ORDER BY predicted_for, id) AS i, count(*) OVER w AS n
    FROM {RESIDUALS} WINDOW w AS (PARTITION BY station_id, horizon_hours))
SELECT station_id, horizon_hours, (a.i - b.i)::INT AS lag_rows, a.n, {correlation_sql("a.x", "b.x")} AS r,
       1.96 / sqrt(a.n) AS band
FROM numbered a JOIN numbered b USING (station_id, horizon_hours)
WHERE a.i - b.i BETWEEN 1 AND least(48, a.n // 2 - 1) GROUP BY 1, 2, 3, 4
"""

ACTUAL_DEFINITIONS_COMPARED = f"""
SELECT horizon_hours, count(a + b) AS n_both, count(a) - n_both AS n_nearest_only, count(b) - n_both AS n_hourly_only,
       count(*) - count(coalesce(a, b)) AS n_neither, count(*) FILTER (a != b) AS n_differ,
       avg(abs(pred_temp_c - a)) FILTER (b IS NOT NULL) AS mae_nearest,
       avg(abs(pred_temp_c - b)) FILTER (a IS NOT NULL) AS mae_hourly
FROM (SELECT horizon_hours, pred_temp_c, near.temp_c AS a, hourly.temp_c AS b
      FROM {_PREDICTIONS_WITH_HOURLY} LEFT JOIN {_nearest_observation_sql("predicted_for")} near USING (id)
      WHERE pred_temp_c IS NOT NULL AND predicted_for < {NOW})
GROUP BY horizon_hours
"""

FORECAST_SKILL = f"""
SELECT coalesce(model_name, 'unknown') AS model_name, coalesce(model_version, 'unknown') AS model_version,
       horizon_hours, count(*) AS n, avg(abs(pred_temp_c - actual.temp_c)) AS mae,
       avg(abs(base.temp_c - actual.temp_c)) AS baseline_mae, 1 - mae / nullif(baseline_mae, 0) AS skill
FROM predictions JOIN {_nearest_observation_sql("predicted_for")} actual USING (id) JOIN {_nearest_observation_sql(_ISSUED_AT)} base USING (id)
WHERE pred_temp_c + actual.temp_c + base.temp_c IS NOT NULL GROUP BY 1, 2, 3
"""

ACCURACY_STREAM = f"""
SELECT horizon_hours, timezone('UTC', predicted_for)::DATE AS target_date, count(*) AS n,
       avg(abs(x)) AS mae, avg(x) AS bias
FROM {RESIDUALS} GROUP BY ALL
"""

SORTED_ERRORS = f"SELECT horizon_hours, list(-x ORDER BY -x) AS misses FROM {RESIDUALS} GROUP BY ALL"

CORRECT_FORECASTS = f"""
WITH scored AS MATERIALIZED (
    SELECT a.id, a.station_id, a.horizon_hours, a.predicted_for, a.pred_temp_c, p.created_at,
           (a.pred_temp_c - a.actual_temp_c)::DECIMAL(8,3) AS residual,
           greatest(p.created_at, a.predicted_for, o.ingested_at) AS known_at
    FROM ({PREDICTION_ACCURACY}) a JOIN predictions p USING (id) LEFT JOIN observations o ON o.id = a.observation_id),
history AS MATERIALIZED (
    SELECT own.id, past.id AS past_id, past.predicted_for, past.residual
    FROM scored own JOIN scored past USING (station_id, horizon_hours)
    WHERE past.residual IS NOT NULL AND past.known_at < own.created_at),
lasts AS (SELECT id, arg_max(residual, (predicted_for, past_id)) AS last_residual FROM history GROUP BY id),
slopes AS (
    SELECT history.id, sum(residual * last_residual) / nullif(sum(last_residual * last_residual), 0) AS slope
    FROM history JOIN lasts ON lasts.id = past_id GROUP BY history.id)
SELECT id, station_id, horizon_hours, predicted_for, pred_temp_c, residual, last_residual,
       least(greatest(coalesce(slope, 0), 0), 1) AS weight,
       pred_temp_c - weight * coalesce(last_residual, 0) AS corrected_temp_c
FROM scored LEFT JOIN lasts USING (id) LEFT JOIN slopes USING (id)
"""
