"""Model features and targets, computed consistently for training and serving.

Lags, deltas, rolling statistics and targets use row offsets. They are named in hours because the
models use one row per hour; hours without a temperature are skipped, not padded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    dayofyear,
    expr,
    hour,
    lead,
    lit,
    month,
    sort_array,
    stddev_samp,
    struct,
    unix_micros,
    weekday,
)

from skyledger.functions.columns import evaluate_once, alias_columns
from skyledger.functions.times import (
    DEFAULT_ZONE,
    HOUR,
    as_utc,
    to_local_time,
    in_time_range,
)
from skyledger.operators.cleaning import (
    as_doubles,
    default_value_expressions,
    fill_gaps,
    resample_hourly,
)
from skyledger.operators.series import STATION, Reach, Series, series_sum, sum_before
from skyledger.schemas import MEASURES, MODEL_MEASURES, OBSERVATIONS

HORIZONS = (1, 3, 6, 24)
TRAIN_PERCENT = 80
SERVING_LOOKBACK = 55 * HOUR

# The source measure for each feature prefix, followed by the lag offsets, delta offsets and rolling window sizes.
_MEASURE_BY_PREFIX = {
    "temp": "temp_c",
    "pressure": "pressure_hpa",
    "humidity": "humidity_pct",
    "wind": "wind_speed_ms",
}
_LAGS = (
    *(
        (prefix, lag)
        for lag in (1, 2, 3, 6, 12, 24, 48)
        for prefix in ("temp", "pressure")
    ),
    *((prefix, lag) for lag in (1, 3, 6, 24) for prefix in ("humidity", "wind")),
)
_DELTAS = (
    ("temp", 1),
    ("temp", 3),
    ("temp", 6),
    ("pressure", 1),
    ("pressure", 3),
    ("humidity", 1),
    ("wind", 1),
)
_ROLLING_SPECS = tuple(
    (prefix, statistic, size)
    for size in (3, 6, 24)
    for prefix, statistic in (("temp", "mean"), ("temp", "std"), ("pressure", "mean"))
)
# The calendar field and period for each cyclical encoding.
_CYCLICAL_ENCODINGS = {
    "hour": ("hour", 24),
    "month": ("month", 12),
    "dow": ("dayofweek", 7),
}

MAX_LAG = max(lag for _, lag in _LAGS)
MIN_SERVING_HOURS = MAX_LAG + 1

CALENDAR_FEATURES = (
    "hour",
    "dayofweek",
    "month",
    "dayofyear",
    "is_weekend",
    *(
        f"{name}_{trig_fn}"
        for name in _CYCLICAL_ENCODINGS
        for trig_fn in ("sin", "cos")
    ),
)
LAG_FEATURES = tuple(f"{prefix}_lag_{lag}h" for prefix, lag in _LAGS)
DELTA_FEATURES = tuple(f"{prefix}_delta_{lag}h" for prefix, lag in _DELTAS)
ROLLING_FEATURES = tuple(
    f"{prefix}_roll_{statistic}_{size}h" for prefix, statistic, size in _ROLLING_SPECS
)
FEATURES = (
    *MODEL_MEASURES,
    *CALENDAR_FEATURES,
    *LAG_FEATURES,
    *DELTA_FEATURES,
    *ROLLING_FEATURES,
)

# With one row per hour, a station's partition size is bounded by its time span, regardless of sampling rate.
HOURLY_SERIES = Series(STATION, ["hour_start"])

_ID_COLUMNS = ("id", "station_id", "measured_at")


def target_name(horizon: int) -> str:
    return f"target_temp_{horizon}h"


def get_available_features(measures: Sequence[str]) -> tuple[str, ...]:
    """Return the given measures and all derived features that require no other measure."""
    derived = (*LAG_FEATURES, *DELTA_FEATURES, *ROLLING_FEATURES)
    return (
        *measures,
        *CALENDAR_FEATURES,
        *(
            name
            for name in derived
            if _MEASURE_BY_PREFIX[name.partition("_")[0]] in measures
        ),
    )


def get_required_measures(features: Sequence[str]) -> tuple[str, ...]:
    """Return the measures to resample: ``MODEL_MEASURES`` (needed together for imputation) and any in ``features``."""
    return tuple(
        measure
        for measure in MEASURES
        if measure in MODEL_MEASURES or measure in features
    )


def with_calendar_features(
    rows: DataFrame, time_col: str = "measured_at", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Add local calendar fields (Monday = 0) and cyclical encodings that make hour 23 adjacent to hour 0."""
    local_time = to_local_time(time_col, zone)
    calendar_cols = {
        "hour": hour(local_time),
        "dayofweek": weekday(local_time),
        "month": month(local_time),
        "dayofyear": dayofyear(local_time),
    }
    cyclical_cols = {
        f"{name}_{trig_fn}": expr(f"{trig_fn}(2 * pi() * {field} / {period})")
        for name, (field, period) in _CYCLICAL_ENCODINGS.items()
        for trig_fn in ("sin", "cos")
    }
    return rows.withColumns(calendar_cols).withColumns(
        {"is_weekend": expr("int(dayofweek >= 5)"), **cyclical_cols}
    )


def _build_lag_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        name: F.lag(_MEASURE_BY_PREFIX[prefix], lag).over(window)
        for name, (prefix, lag) in zip(LAG_FEATURES, _LAGS)
    }


def _build_delta_columns() -> dict[str, Column]:
    return {
        name: expr(f"{_MEASURE_BY_PREFIX[prefix]} - {prefix}_lag_{lag}h")
        for name, (prefix, lag) in zip(DELTA_FEATURES, _DELTAS)
    }


def _build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
    agg_functions = {"mean": avg, "std": stddev_samp}
    return {
        name: agg_functions[statistic](_MEASURE_BY_PREFIX[prefix]).over(
            window.rowsBetween(1 - size, 0)
        )
        for name, (prefix, statistic, size) in zip(ROLLING_FEATURES, _ROLLING_SPECS)
    }


def lag_delta_features(observations: DataFrame) -> DataFrame:
    """Compute lags and deltas of temperature, pressure, humidity and wind speed for each observation."""
    measures = list(_MEASURE_BY_PREFIX.values())
    readings = as_doubles(observations.select(*_ID_COLUMNS, *measures), measures)
    series = Series.sliced(readings)
    lagged = series.framed(
        readings, _build_lag_columns(series.window()), Reach(before=MAX_LAG)
    )
    return lagged.withColumns(_build_delta_columns()).drop(*measures)


def rolling_features(observations: DataFrame) -> DataFrame:
    """Compute rolling statistics for each observation over trailing windows that include the current row."""
    measures = ["temp_c", "pressure_hpa"]
    readings = as_doubles(observations.select(*_ID_COLUMNS, *measures), measures)
    series = Series.sliced(readings)
    bounds = Reach(before=max(size for _, _, size in _ROLLING_SPECS) - 1)
    return series.framed(
        readings, _build_rolling_columns(series.window()), bounds
    ).drop(*measures)


def _build_target_columns(
    window: WindowSpec, horizons: Sequence[int]
) -> dict[str, Column]:
    return {
        target_name(horizon): lead("temp_c", horizon).over(window)
        for horizon in horizons
    }


def _with_window_features(
    rows: DataFrame, series: Series, measures: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Fill gaps in the measures, then add the lag, rolling and target columns."""
    window = series.window()
    columns = (
        _build_lag_columns(window)
        | _build_rolling_columns(window)
        | _build_target_columns(window, horizons)
    )
    bounds = Reach(before=MAX_LAG, after=max(horizons, default=0))
    return series.framed(
        series.between_steps(fill_gaps(rows, measures, series)), columns, bounds
    )


def _with_row_features(rows: DataFrame, time_col: str, zone: str) -> DataFrame:
    """Add delta and calendar features. They need no window, so they are added last to keep window buffers small."""
    return with_calendar_features(
        rows.withColumns(_build_delta_columns()), time_col, zone
    )


def with_positions(rows: DataFrame, series: Series) -> DataFrame:
    """Add ``position``, the zero-based index within the series, and ``series_rows``, the series' row count."""
    return series.running(
        rows, {"position": sum_before(lit(1)), "series_rows": series_sum(lit(1))}
    )


def chronological_split(
    rows: DataFrame, series: Series, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Flag the earliest rows of each series as ``is_train``, so that no test row precedes a training row."""
    is_train = expr(f"position < series_rows * {train_percent} div 100")
    return (
        with_positions(rows, series)
        .withColumn("is_train", is_train)
        .drop("position", "series_rows")
    )


def targets_and_split(
    observations: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add targets, drop readings with a null temperature or target, and split chronologically into train and test."""
    readings = observations.select(*_ID_COLUMNS, "temp_c")
    series = Series.sliced(readings)
    labelled = series.framed(
        readings,
        _build_target_columns(series.window(), horizons),
        Reach(after=max(horizons)),
    )
    return chronological_split(series.between_steps(labelled.dropna()), series)


def build_training_frame(
    observations: DataFrame,
    zone: str = DEFAULT_ZONE,
    horizons: Sequence[int] = HORIZONS,
    resample: bool = True,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return rows with no null ``features`` or targets, split chronologically into train and test per station.

    By default there is one row per hour, as in serving. With ``resample=False`` there is one per reading.
    """
    measures = get_required_measures(features)
    required_cols = [*features, *map(target_name, horizons)]
    rows = resample_hourly(observations, measures) if resample else observations
    series = HOURLY_SERIES if resample else Series.sliced(rows)
    id_cols = [*series.keys, *series.order]
    windowed = _with_window_features(
        rows.select(*id_cols, *measures), series, measures, horizons
    )
    # Deltas need no null check: they are non-null whenever the measure and its lag are, and both are features too.
    complete = series.between_steps(
        windowed.dropna(
            subset=[name for name in windowed.columns if name in required_cols]
        )
    )
    training_df = _with_row_features(
        chronological_split(complete, series), series.order[0], zone
    )
    return training_df.select(*id_cols, *required_cols, "is_train")


def build_hour_struct(measures: Sequence[str]) -> Column:
    """Pack an hourly row into a struct for the ``hours`` array that ``compute_latest_features`` expects."""
    defaults = default_value_expressions()
    values = {
        measure: defaults.get(measure, col(measure)).cast("double")
        for measure in measures
    }
    return struct(unix_micros("hour_start").alias("at"), *alias_columns(values))


def _interpolate_measure_array(measure: str, size: int) -> Column:
    """Extract ``measure`` from the first ``size`` elements of ``hours``, filling nulls like ``cleaning.interpolate``."""
    prev_entry = f"get(filter(hours, other -> other.at < own.at AND other.{measure} IS NOT NULL), 0)"
    next_entry = f"try_element_at(filter(hours, other -> other.at > own.at AND other.{measure} IS NOT NULL), -1)"
    left = f"gap.earlier.{measure}"
    right = f"gap.later.{measure}"
    fraction = "((own.at - gap.earlier.at) / (gap.later.at - gap.earlier.at))"
    neighbours = f"array(struct({prev_entry} AS earlier, {next_entry} AS later))"
    interpolated = f"transform({neighbours}, gap -> coalesce({left} + ({right} - {left}) * {fraction}, {left}))[0]"
    return expr(
        f"transform(slice(hours, 1, {size}), own -> coalesce(own.{measure}, {interpolated}))"
    )


def _build_rolling_stat_sql(array_col: str, statistic: str, size: int) -> str:
    """Build SQL for the mean or sample standard deviation of an array's first ``size`` elements, ignoring nulls."""
    # Shift by the latest value to keep the sums small and avoid catastrophic cancellation in the variance.
    delta = f"(value - {array_col}[0])"
    merge_sql = f"struct(so_far.n + 1 AS n, so_far.total + {delta} AS total, so_far.squares + {delta} * {delta} AS squares)"
    finish_sql = {
        "mean": f"{array_col}[0] + try_divide(sums.total, sums.n)",
        "std": "sqrt(try_divide(sums.squares - try_divide(sums.total * sums.total, sums.n), sums.n - 1))",
    }
    return (
        f"aggregate(slice({array_col}, 1, {size}), struct(0 AS n, 0D AS total, 0D AS squares),"
        f" (so_far, value) -> if(value IS NULL, so_far, {merge_sql}), sums -> {finish_sql[statistic]})"
    )


def compute_latest_features(
    rows: DataFrame, zone: str = DEFAULT_ZONE, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace ``hours``, a latest-first array of ``build_hour_struct`` values, with the latest hour's features.

    Rows whose array is too short for the longest lag are dropped. Values are forward-filled, so a
    feature that is null here is also null in every earlier hour and cannot be imputed from the
    series' own statistics. The models supply their own fallback.
    """
    keys = [name for name in rows.columns if name != "hours"]
    measures = get_required_measures(features)
    sizes = {_MEASURE_BY_PREFIX[prefix]: lag + 1 for prefix, lag in sorted(_LAGS)}
    filled_cols = {
        f"past_{measure}": _interpolate_measure_array(measure, sizes.get(measure, 1))
        for measure in measures
    }
    history_cols = {
        prefix: f"past_{measure}" for prefix, measure in _MEASURE_BY_PREFIX.items()
    }
    latest_df = (
        rows.filter(F.size("hours") >= MIN_SERVING_HOURS)
        .select("*", evaluate_once(filled_cols))
        .selectExpr(
            *keys,
            "timestamp_micros(hours[0].at) AS base_hour",
            f"cast(hours[0].temp_c AS {OBSERVATIONS.columns['temp_c']}) AS base_temp_c",
            "size(hours) AS hours_seen",
            *(f"past_{measure}[0] AS {measure}" for measure in measures),
            *(
                f"{history_cols[prefix]}[{lag}] AS {name}"
                for name, (prefix, lag) in zip(LAG_FEATURES, _LAGS)
            ),
            *(
                f"{_build_rolling_stat_sql(history_cols[prefix], *spec)} AS {name}"
                for name, (prefix, *spec) in zip(ROLLING_FEATURES, _ROLLING_SPECS)
            ),
        )
    )
    output_cols = [*keys, "base_hour", "base_temp_c", "hours_seen", *features]
    return _with_row_features(latest_df, "base_hour", zone).selectExpr(*output_cols)


def serving_features(
    observations: DataFrame,
    now: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one feature row for each station with enough hours in the lookback window before ``now``."""
    measures = get_required_measures(features)
    recent = observations.filter(
        in_time_range("measured_at", as_utc(now) - SERVING_LOOKBACK, None)
    )
    hours = sort_array(collect_list(build_hour_struct(measures)), asc=False).alias(
        "hours"
    )
    return compute_latest_features(
        resample_hourly(recent, measures).groupBy(*STATION).agg(hours), zone, features
    )
