"""Skew-resistant ranking, deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros

from skyledger.functions.columns import any_of
from skyledger.functions.times import (
    DAY,
    epoch_micros,
    to_micros,
    month_from_epoch_micros,
    count_whole_intervals,
)

# Timestamps are aggregated into buckets of this size, so even years 1 to 9999 yield few enough rows to collect.
RANGE_BUCKET_SIZE = 32 * DAY
MAX_TIME_RANGES = 32
MAX_TIMESTAMP_MICROS = 1 << 62


def spread(source_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a batch source scan by ``unique_key`` if it has too few partitions for the available cores."""
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    if source_df.isStreaming or 2 * source_df.rdd.getNumPartitions() >= parallelism:
        return source_df
    return source_df.repartition(parallelism, unique_key)


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based row number in ``place``.

    Spark applies the window group limit on both sides of the shuffle, so each task shuffles at most
    ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return get_top_n_per_key(rows, keys, order_by, 1).drop("place")


def get_new_records(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key that is not already in ``existing``."""
    return deduplicate_by_key(rows, keys, order_by).join(
        existing.select(*keys).distinct(), list(keys), "left_anti"
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits skewed partitions.
    Skew handling requires both sides to come directly from a shuffle, so the join uses a struct key
    to avoid reusing the aggregate's partitioning.
    """
    join_key = struct(*keys).alias("_key")
    return (
        rows.select("*", join_key)
        .join(lookup.select("*", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``key`` is in ``members``, which must have unique keys."""
    return rows.join(
        members.select(key, lit(True).alias(flag_col)), key, "left"
    ).fillna({flag_col: False})


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive time ranges in epoch microseconds, used to build data-skipping predicates.

    Joins against a stored table use them so that cost scales with the batch size rather than the full history.
    """

    ranges: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, time_col: str) -> TimeRanges:
        """Compute a small set of ranges covering all timestamps in ``time_col``."""
        micros = unix_micros(time_col)
        buckets = rows.filter(micros.isNotNull()).groupBy(
            count_whole_intervals(micros, RANGE_BUCKET_SIZE)
        )
        ranges = sorted(
            (start, end)
            for _, start, end in buckets.agg(F.min(micros), F.max(micros)).collect()
        )
        return cls.around(ranges)

    @classmethod
    def around(cls, ranges: Sequence[tuple[int, int]]) -> TimeRanges:
        """Merge adjacent sorted ranges, falling back to one bounding range if the predicate would be too long."""
        merged: list[tuple[int, int]] = []
        for start, end in ranges:
            is_adjacent = merged and merged[-1][1] + 1 == start
            merged.append((merged.pop()[0] if is_adjacent else start, end))
        return cls(
            merged
            if len(merged) <= MAX_TIME_RANGES
            else [(merged[0][0], merged[-1][1])]
        )

    @classmethod
    def between(cls, start: datetime, end: datetime | None = None) -> TimeRanges:
        return cls(
            [
                (
                    epoch_micros(start),
                    MAX_TIMESTAMP_MICROS if end is None else epoch_micros(end),
                )
            ]
        )

    def __or__(self, other: TimeRanges) -> TimeRanges:
        return TimeRanges([*self.ranges, *other.ranges])

    def widened(self, margin: timedelta) -> TimeRanges:
        return TimeRanges(
            [
                (start - to_micros(margin), end + to_micros(margin))
                for start, end in self.ranges
            ]
        )

    def onwards(self) -> TimeRanges:
        """Return an open-ended range from the earliest start time."""
        return TimeRanges(
            [(start, MAX_TIMESTAMP_MICROS) for start, _ in sorted(self.ranges)[:1]]
        )

    def cover(self, time_col: str) -> Column:
        """Build a predicate that is true when ``time_col`` falls within any range."""
        return any_of(
            expr(
                f"{time_col} >= timestamp_micros({start}L) AND {time_col} <= timestamp_micros({end}L)"
            )
            for start, end in self.ranges
        )

    def touch(self, month_col: str) -> Column:
        """Build a predicate that is true when any range overlaps ``month_col``, a yyyyMM integer such as 202604."""
        month_ranges = sorted(
            {
                (month_from_epoch_micros(start), month_from_epoch_micros(end))
                for start, end in self.ranges
            }
        )
        return any_of(
            expr(f"{month_col} >= {start} AND {month_col} <= {end}")
            for start, end in month_ranges
        )
