"""Exploratory analysis of weather distributions and seasonality.

Functions that take ``filled_df`` expect the output of ``cleaning.fill_gaps``. Hours, weekdays, dates
and months are local to ``zone``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    get,
    hour,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    stddev_samp,
    weekday,
    when,
)

from skyledger.functions.columns import latest_value
from skyledger.functions.stats import EPSILON
from skyledger.functions.times import (
    DAY,
    DEFAULT_ZONE,
    local_date,
    micros_between,
    to_local_time,
    count_whole_intervals,
)
from skyledger.operators.cleaning import hour_start
from skyledger.operators.distributions import Distribution
from skyledger.operators.rules import DEFAULT_RULES
from skyledger.schemas import MEASURES

CHARTED_MEASURES = (
    "temp_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_ms",
    "clouds_pct",
    "visibility_m",
)
# Wind direction is circular, so linear correlation is not meaningful for it.
CORRELATED_MEASURES = tuple(measure for measure in MEASURES if measure != "wind_deg")
BINS, POINTS = 50, 1000
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
COMPASS_POINTS = tuple("N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split())


def value_counts(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = CHARTED_MEASURES
) -> Distribution:
    """Return the frequency distribution of each measure, grouped by ``keys``."""
    wide_df = rows.selectExpr(
        *keys, *(f"double({measure}) AS {measure}" for measure in measures)
    )
    return Distribution.of(
        wide_df.unpivot(list(keys), list(measures), "measure", "value"),
        [*keys, "measure"],
    )


def _hour(zone: str) -> Column:
    return hour(to_local_time("measured_at", zone)).alias("hour")


def _weekday(zone: str) -> Column:
    return weekday(to_local_time("measured_at", zone)).alias("dayofweek")


def _month(zone: str) -> Column:
    return month(to_local_time("measured_at", zone)).alias("month")


def describe_measures(
    observations: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute exact descriptive statistics per station and measure. ``n`` is 0 if all values are null."""
    all_pairs = (
        observations.select("station_id")
        .distinct()
        .withColumn("measure", explode(lit(list(measures))))
    )
    stats = value_counts(observations, ["station_id"], measures).summary()
    return all_pairs.join(stats, ["station_id", "measure"], "left").fillna({"n": 0})


def approx_monthly_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    zone: str = DEFAULT_ZONE,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate network-wide quantiles per measure and month with mergeable sketches (rank error about 1/accuracy)."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch_template = "struct(count({0}) AS n, percentile_approx(double({0}), array({1}), {2}) AS at) AS {0}"
    sketches = (
        expr(sketch_template.format(measure, probabilities, accuracy))
        for measure in MEASURES
    )
    return (
        observations.groupBy(_month(zone))
        .agg(*sketches)
        .unpivot("month", list(MEASURES), "measure", "sketch")
        .select(
            "measure",
            "month",
            "sketch.n",
            posexplode("sketch.at").alias("place", "estimate"),
        )
        .select(
            "measure",
            "month",
            get(lit(list(percentiles)), "place").alias("pct"),
            "n",
            "estimate",
        )
    )


def compute_histograms(
    filled_df: DataFrame, measures: Sequence[str] = CHARTED_MEASURES, bins: int = BINS
) -> DataFrame:
    """Compute a histogram per station and measure."""
    return value_counts(filled_df, ["station_id"], measures).histogram(bins)


def estimate_densities(
    filled_df: DataFrame,
    measures: Sequence[str] = CHARTED_MEASURES,
    num_points: int = POINTS,
) -> DataFrame:
    """Compute a kernel density estimate per measure across all stations."""
    return value_counts(filled_df, [], measures).density(num_points)


def monthly_temperature_boxes(
    filled_df: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute temperature box plot statistics per station and month of the year."""
    by_month = filled_df.select("station_id", _month(zone), "temp_c")
    return Distribution.of(by_month, ["station_id", "month"], "temp_c").boxes()


def daily_precipitation(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sum rain and snow per station and date, zero-filling missing dates between readings."""
    daily_totals = observations.groupBy(
        "station_id", local_date("measured_at", zone).alias("reported_on")
    ).agg(
        F.sum("rain_1h_mm").alias("rain"),
        F.sum("snow_1h_mm").alias("snow"),
        count("*").alias("readings"),
    )
    next_report_date = lead("reported_on").over(
        Window.partitionBy("station_id").orderBy("reported_on")
    )
    return (
        daily_totals.withColumn(
            "silent_until", coalesce(date_sub(next_report_date, 1), "reported_on")
        )
        .withColumn("local_date", explode(sequence("reported_on", "silent_until")))
        .selectExpr(
            "station_id",
            "local_date",
            "cast(if(local_date = reported_on, coalesce(rain, 0), 0) AS decimal(16,2)) AS rain_mm",
            "cast(if(local_date = reported_on, coalesce(snow, 0), 0) AS decimal(16,2)) AS snow_mm",
            "if(local_date = reported_on, readings, 0) AS row_count",
        )
    )


def hourly_temperature_profile(
    filled_df: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute mean temperature per station and hour of day, with a band of one standard deviation either side."""
    return (
        filled_df.filter(col("temp_c").isNotNull())
        .groupBy("station_id", _hour(zone))
        .agg(
            count("*").alias("n"),
            avg("temp_c").alias("mean_temp_c"),
            stddev_samp("temp_c").alias("sd_temp_c"),
        )
        .selectExpr(
            "*",
            "mean_temp_c - sd_temp_c AS band_low",
            "mean_temp_c + sd_temp_c AS band_high",
        )
    )


def weekday_profile(filled_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate temperature and wind speed per station and day of the week (Monday = 0)."""
    return filled_df.groupBy("station_id", _weekday(zone)).agg(
        count("*").alias("row_count"),
        avg("temp_c").alias("mean_temp_c"),
        stddev_samp("temp_c").alias("sd_temp_c"),
        avg("wind_speed_ms").alias("mean_wind_ms"),
    )


def hour_weekday_pivot(filled_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Pivot mean temperature to one row per station and hour of day, and one column per weekday."""
    return (
        filled_df.filter(col("temp_c").isNotNull())
        .select("station_id", _hour(zone), _weekday(zone), "temp_c")
        .groupBy("station_id", "hour")
        .agg(
            *(
                expr(f"avg(if(dayofweek = {day}, temp_c, NULL)) AS {name}")
                for day, name in enumerate(WEEKDAYS)
            )
        )
    )


def summarise_stations(filled_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Summarise each station's time span, temperature range, diurnal cycle and precipitation frequency."""
    hourly_stats = filled_df.groupBy("station_id", _hour(zone)).agg(
        count("*").alias("readings"),
        F.min("measured_at").alias("earliest"),
        F.max("measured_at").alias("latest"),
        count("temp_c").alias("temperatures"),
        F.min("temp_c").alias("lowest"),
        avg("temp_c").alias("mean"),
        F.max("temp_c").alias("highest"),
        count_if(col("rain_1h_mm") > 0).alias("rainy"),
        count_if(col("snow_1h_mm") > 0).alias("snowy"),
    )
    window = Window.partitionBy("station_id")
    span_micros = micros_between(F.min("earliest"), F.max("latest"))
    return (
        hourly_stats.withColumns(
            {
                "coldest": F.min("mean").over(window),
                "warmest": F.max("mean").over(window),
            }
        )
        .groupBy("station_id")
        .agg(
            F.sum("readings").alias("row_count"),
            F.min("earliest").alias("first_at"),
            F.max("latest").alias("last_at"),
            count_whole_intervals(span_micros, DAY).cast("int").alias("span_days"),
            F.min("lowest").alias("temp_min"),
            expr(
                "try_divide(sum(mean * temperatures), sum(temperatures)) AS temp_mean"
            ),
            F.max("highest").alias("temp_max"),
            expr(f"min(if(mean <= coldest + {EPSILON}, hour, NULL)) AS coldest_hour"),
            expr(f"min(if(mean >= warmest - {EPSILON}, hour, NULL)) AS warmest_hour"),
            F.sum("rainy").alias("rain_rows"),
            F.sum("snowy").alias("snow_rows"),
        )
        .selectExpr(
            "*",
            "100 * rain_rows / row_count AS rain_pct",
            "100 * snow_rows / row_count AS snow_pct",
        )
    )


def wind_rose(
    observations: DataFrame, high_wind_ms: float = DEFAULT_RULES.warning_wind_ms
) -> DataFrame:
    """Compute hour counts and wind speed statistics per station and compass direction (or calm).

    Only the latest valid reading per hour is used, so high-frequency live readings do not outweigh the archive.
    """
    num_sectors = len(COMPASS_POINTS)
    speed = col("wind.wind_speed_ms")
    sector_index = expr(
        f"int(pmod(floor(wind.wind_deg * {num_sectors}L / 360 + 0.5), {num_sectors}))"
    )
    direction = when(speed == 0, "calm").otherwise(
        get(lit(list(COMPASS_POINTS)), sector_index)
    )
    return (
        observations.filter("wind_deg IS NOT NULL AND wind_speed_ms >= 0")
        .groupBy("station_id", hour_start())
        .agg(latest_value("struct(wind_deg, wind_speed_ms)")["value"].alias("wind"))
        .groupBy("station_id", direction.alias("direction"))
        .agg(
            count("*").alias("hours"),
            expr("count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share"),
            avg(speed.cast("double")).alias("mean_speed_ms"),
            F.max(speed).alias("max_speed_ms"),
            count_if(speed > high_wind_ms).alias("high_wind_hours"),
        )
    )
