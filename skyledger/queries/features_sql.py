"""DuckDB SQL equivalents of the queries in ``queries.features``."""

from skyledger.queries.shared_sql import (
    FILLED_OBSERVATIONS,
    STATION_WINDOW_SPEC,
    LOCAL_TIME,
    MEASURES,
    NOW,
    bucket,
    correlation_sql,
    expand_template,
    interpolate_sql,
)

_MODEL_MEASURES = [measure for measure in MEASURES if measure != "visibility_m"]
_HORIZONS = [1, 3, 6, 24]

_CALENDAR = f"""
hour({LOCAL_TIME})::INT AS hour, (isodow({LOCAL_TIME}) - 1)::INT AS dayofweek, month({LOCAL_TIME})::INT AS month,
dayofyear({LOCAL_TIME})::INT AS dayofyear, (dayofweek IN (5, 6))::INT AS is_weekend,
sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
sin(2 * pi() * dayofweek / 7) AS dow_sin, cos(2 * pi() * dayofweek / 7) AS dow_cos"""

_LONG_LAGS = "lag(temp_c::DOUBLE, @) OVER w AS temp_lag_@h, lag(pressure_hpa::DOUBLE, @) OVER w AS pressure_lag_@h"
_SHORT_LAGS = """lag(humidity_pct::DOUBLE, @) OVER w AS humidity_lag_@h,
lag(wind_speed_ms::DOUBLE, @) OVER w AS wind_lag_@h"""
_LAGS_AND_DELTAS = f"""
{expand_template(_LONG_LAGS, [1, 2, 3, 6, 12, 24, 48])}, {expand_template(_SHORT_LAGS, [1, 3, 6, 24])},
{expand_template("temp_c - temp_lag_@h AS temp_delta_@h", [1, 3, 6])},
{expand_template("pressure_hpa - pressure_lag_@h AS pressure_delta_@h", [1, 3])},
humidity_pct - humidity_lag_1h AS humidity_delta_1h, wind_speed_ms - wind_lag_1h AS wind_delta_1h"""

_ROLLING = expand_template(
    """avg(temp_c) OVER (w ROWS @ - 1 PRECEDING) AS temp_roll_mean_@h,
    stddev_samp(temp_c) OVER (w ROWS @ - 1 PRECEDING) AS temp_roll_std_@h,
    avg(pressure_hpa) OVER (w ROWS @ - 1 PRECEDING) AS pressure_roll_mean_@h""",
    [3, 6, 24],
)
_FEATURES = f"{expand_template('@', _MODEL_MEASURES)}, {_CALENDAR}, {_LAGS_AND_DELTAS}, {_ROLLING}"
_TARGETS = expand_template("lead(temp_c, @) OVER w AS target_temp_@h", _HORIZONS)
_LAST_NON_NULL_VALUES = expand_template(
    "last(@ ORDER BY measured_at, id) FILTER (@ IS NOT NULL) AS @", _MODEL_MEASURES
)


def _train_test_split_sql(rows: str, order_by: str) -> str:
    return f"""
    SELECT *, 5 * row_number() OVER (PARTITION BY station_id ORDER BY {order_by})
              <= 4 * count(*) OVER (PARTITION BY station_id) AS is_train
    FROM (FROM ({rows}) WHERE COLUMNS(*) IS NOT NULL)
    """


FILL_GAPS = f"FROM {FILLED_OBSERVATIONS}"

RESAMPLE_HOURLY = f"""
SELECT station_id, {bucket("measured_at")} AS hour_start, count(*) AS row_count, {_LAST_NON_NULL_VALUES}
FROM observations GROUP BY 1, 2 HAVING count(observations.temp_c) > 0
"""

CALENDAR_FEATURES = f"SELECT id, station_id, measured_at, {_CALENDAR} FROM observations"

LAG_DELTA_FEATURES = f"""
SELECT id, station_id, measured_at, {_LAGS_AND_DELTAS} FROM observations WINDOW w AS ({STATION_WINDOW_SPEC})
"""

ROLLING_FEATURES = f"SELECT id, station_id, measured_at, {_ROLLING} FROM observations WINDOW w AS ({STATION_WINDOW_SPEC})"

TARGETS_AND_SPLIT = _train_test_split_sql(
    f"SELECT id, station_id, measured_at, temp_c, {_TARGETS} FROM observations WINDOW w AS ({STATION_WINDOW_SPEC})",
    "measured_at, id",
)

_HOURLY_ROWS = (
    f"(SELECT *, hour_start AS measured_at, 0 AS id FROM ({RESAMPLE_HOURLY}))"
)
_RECENT_HOURLY_ROWS = (
    f"(FROM {_HOURLY_ROWS} WHERE hour_start >= {NOW} - INTERVAL 55 HOUR)"
)

TRAINING_FRAME = _train_test_split_sql(
    f"""SELECT station_id, measured_at AS hour_start, {_FEATURES}, {_TARGETS}
    FROM {interpolate_sql(_HOURLY_ROWS, _MODEL_MEASURES)} WINDOW w AS ({STATION_WINDOW_SPEC})""",
    "hour_start",
)

SERVING_FEATURES = f"""
SELECT station_id, measured_at AS base_hour, temp_c::DECIMAL(7,3) AS base_temp_c,
       (row_number() OVER w)::INT AS hours_seen, {_FEATURES}
FROM {interpolate_sql(_RECENT_HOURLY_ROWS, _MODEL_MEASURES)} WINDOW w AS ({STATION_WINDOW_SPEC})
QUALIFY hours_seen >= 49 AND lead(id) OVER w IS NULL
"""

TOP_CORRELATED_FEATURES = f"""
SELECT (row_number() OVER (ORDER BY round(abs_r, 9) DESC, feature))::INT AS place, feature, abs_r
FROM (SELECT feature, abs({correlation_sql("x", "target")}) AS abs_r
      FROM (SELECT target_temp_1h AS target,
                   * EXCLUDE (station_id, hour_start, is_train, {expand_template("target_temp_@h", _HORIZONS)})
            FROM ({TRAINING_FRAME}) WHERE is_train)
      UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (target))))
      GROUP BY feature)
WHERE abs_r IS NOT NULL QUALIFY place <= 20
"""
