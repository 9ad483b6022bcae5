"""Joins to the reading nearest in time.

Both sides are merged into one timeline and each request looks along it. That takes one shuffle and
linear work, whereas a range join would pair every request with every reading around it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    explode,
    least,
    lit,
    struct,
    when,
)

from skyledger.functions.times import HOUR, floor_time, to_micros, micros_between, shift
from skyledger.operators.keyed import TimeRanges
from skyledger.operators.series import (
    STATION,
    UnboundedWindowFunction,
    Series,
    following,
    max_before,
    next_timestamp,
)

# A search within a tolerance is split into blocks of time this many tolerances long, and at least an hour.
TOLERANCES_PER_BLOCK = 64

_TIMELINE_ORDER = ("measured_at", "is_request", "id")


def asof_join(
    requests: DataFrame,
    time: str,
    readings: DataFrame,
    keys: Sequence[str],
    lookups: Mapping[str, UnboundedWindowFunction],
    bounded: bool = False,
) -> DataFrame:
    """``requests`` with ``lookups`` added. At equal times, readings come before requests.

    Unless the keys are known to leave ``bounded`` groups, these are counted now and the long ones are sliced.
    """
    asking = requests.select(
        *keys,
        col(time).alias("measured_at"),
        "id",
        lit(True).alias("is_request"),
        struct("*").alias("request"),
    )
    timeline = readings.withColumn("is_request", lit(False)).unionByName(
        asking, allowMissingColumns=True
    )
    series = (
        Series(keys, _TIMELINE_ORDER)
        if bounded
        else Series.sliced(timeline, keys, _TIMELINE_ORDER)
    )
    return (
        series.running(timeline, lookups)
        .filter("is_request")
        .select("request.*", *lookups)
    )


def with_nearest_reading(
    requests: DataFrame,
    time: str,
    readings: DataFrame,
    value: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``nearest``: the ``id`` and ``value`` of the station's reading closest to ``time``.

    It is null if none lies within ``tolerance``. Ties go to the earlier reading and then to the
    lower id, and a reading counts even if its value is null. Building the result starts no job.
    """
    is_reading = ~col("is_request")
    found = struct("id", col(value).alias("value")).alias("found")
    # Inverting the id makes the largest candidate the lowest id of the latest time.
    candidate = when(
        is_reading, struct("measured_at", bitwise_not("id").alias("inverted_id"), found)
    )
    lookups = {"earlier": max_before(candidate), "later": following(candidate)}
    behind = micros_between("earlier.measured_at", time)
    ahead = micros_between(time, "later.measured_at")
    limit = lit(to_micros(tolerance))
    nearest = when(behind <= least(ahead, limit), col("earlier.found")).when(
        ahead <= limit, col("later.found")
    )

    # Each block of a station is searched by itself, with copies of the readings just beyond its edges.
    length = max(TOLERANCES_PER_BLOCK * tolerance, HOUR)
    blocks = array(
        *(floor_time(shift("measured_at", tolerance, side), length) for side in (-1, 1))
    )
    offered = readings.select(
        *STATION,
        "measured_at",
        "id",
        value,
        explode(array_distinct(blocks)).alias("_block"),
    )
    asking = requests.withColumn("_block", floor_time(time, length))
    return (
        asof_join(asking, time, offered, [*STATION, "_block"], lookups, bounded=True)
        .withColumn("nearest", nearest)
        .drop("_block", *lookups)
    )


def with_next_reading_time(
    requests: DataFrame, time: str, readings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``next_at``: the first time strictly after ``time`` of a reading with the same keys, or null."""
    lookups = {"next_at": next_timestamp(when(~col("is_request"), col("measured_at")))}
    in_reach = readings.filter(
        TimeRanges.of(requests, time).onwards().cover("measured_at")
    )
    return asof_join(
        requests, time, in_reach.select(*keys, "measured_at", "id"), keys, lookups
    )
