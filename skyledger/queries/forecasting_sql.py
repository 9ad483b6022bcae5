"""DuckDB reference SQL for the model-independent parts of the ``queries.forecasting`` results."""

from skyledger.queries.features_sql import SERVING_FEATURES, TRAINING_FRAME
from skyledger.queries.shared_sql import NOW, bucket

_HORIZONS = "unnest([1, 3, 6, 24])::SMALLINT AS horizon_hours"

_BY_HORIZON = f"""(
SELECT station_id, hour_start, {_HORIZONS}, temp_c, is_train,
       unnest([target_temp_1h, target_temp_3h, target_temp_6h, target_temp_24h]) AS actual
FROM ({TRAINING_FRAME}))"""

_SIZES_AND_BASELINE = """count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
avg(abs(temp_c - actual)) FILTER (NOT is_train) AS baseline_mae"""

HOLDOUT_ROWS = f"SELECT * EXCLUDE (is_train) FROM {_BY_HORIZON} WHERE NOT is_train"

HOLDOUT_BASELINES = (
    f"SELECT horizon_hours, {_SIZES_AND_BASELINE} FROM {_BY_HORIZON} GROUP BY ALL"
)

STATION_BASELINES = f"""
SELECT station_id, horizon_hours, {_SIZES_AND_BASELINE} FROM {_BY_HORIZON} GROUP BY ALL HAVING n_train >= 24
"""

BACKTEST_BASELINES = f"""
SELECT fold, count(*) FILTER (i < earlier - 24) AS n_train, count(*) FILTER (block = fold) AS n_test,
       avg(abs(temp_c - target_temp_6h)) FILTER (block = fold) AS baseline_mae
FROM (SELECT *, count(*) FILTER (block < fold) OVER (PARTITION BY station_id, fold) AS earlier
      FROM (SELECT *, unnest([2, 3, 4]) AS fold
            FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour_start) - 1 AS i,
                         5 * i // count(*) OVER (PARTITION BY station_id) AS block
                  FROM ({TRAINING_FRAME}))))
GROUP BY fold HAVING n_train > 0 AND n_test > 0
"""

TUNING_BASELINES = f"""
SELECT unnest([4, 6, 8]) AS max_depth, count(*) FILTER (fits) AS n_fit, count(*) FILTER (NOT fits) AS n_valid,
       avg(abs(temp_c - target_temp_3h)) FILTER (NOT fits) AS baseline_mae
FROM (SELECT *, 5 * row_number() OVER (PARTITION BY station_id ORDER BY hour_start)
                <= 4 * count(*) OVER (PARTITION BY station_id) AS fits
      FROM ({TRAINING_FRAME}) WHERE is_train)
HAVING n_fit > 0
"""

CYCLE_TARGETS = f"""
SELECT station_id, horizon_hours, base_hour, base_temp_c, base_hour + to_hours(horizon_hours) AS predicted_for,
       {NOW} AS created_at
FROM (SELECT *, {_HORIZONS} FROM ({SERVING_FEATURES}))
"""

STREAMED_CYCLE_TARGETS = f"""
SELECT station_id, cycle_at, horizon_hours, hours_seen, base_hour + to_hours(horizon_hours) AS predicted_for,
       base_temp_c
FROM (SELECT station_id, cycle_at, {_HORIZONS}, count(DISTINCT {bucket("measured_at")})::INT AS hours_seen,
             {bucket("max(measured_at)")} AS base_hour, last(temp_c ORDER BY measured_at, id) AS base_temp_c
      FROM (SELECT DISTINCT station_id, {bucket("ingested_at")} + INTERVAL 1 HOUR AS cycle_at FROM observations)
      JOIN observations USING (station_id)
      WHERE ingested_at < cycle_at AND measured_at >= cycle_at - INTERVAL 55 HOUR AND temp_c IS NOT NULL
      GROUP BY station_id, cycle_at HAVING hours_seen >= 49)
"""
