"""Skew-tolerant window functions for series that may be too long for one task.

A plain window partitioned by station sends all of a station's rows to one task. ``Series``
range-partitions long series into slices at sampled boundaries, evaluates the window within each
slice, and handles cross-slice dependencies in one of two ways, both exact:

* ``Series.framed`` handles bounded row frames by copying overlap rows from neighbouring slices.
* ``Series.running`` handles unbounded frames by propagating one partial aggregate per slice.

Either way all rows are shuffled once. Only the long series are read again, filtered by key, to
shuffle a few rows per slice. Results do not depend on the slice boundaries. Short series are not
sliced, and if there are no long series the plan is a plain window.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from skyledger.functions.columns import alias_columns
from skyledger.session import materialize

STATION = ("station_id",)
READING_ORDER = ("measured_at", "id")

SLICE_ROWS_SETTING = "spark.skyledger.sliceRows"
MIN_SLICE_ROWS = 50_000
MAX_TASK_ROWS = 8_000_000
# Caps the size of every collect and broadcast in this module. Larger inputs get larger slices instead.
MAX_CUTS = 50_000
SAMPLES_PER_SLICE = 32

SLICE = "_slice"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class Reach:
    """The number of preceding and following rows in a frame, counting only rows where ``among`` is non-null."""

    before: int = 0
    after: int = 0
    among: str | None = None


@dataclass(frozen=True)
class UnboundedWindowFunction:
    """An unbounded window function that can be evaluated per slice and merged across slices.

    ``summary`` reduces a slice to a partial aggregate. ``over`` is applied both to the rows of a slice
    and to the partial aggregates of a series, and ``merge`` combines those two results. For an
    unsliced series the second is null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> UnboundedWindowFunction:
    """Return the last non-null value in the preceding rows."""
    return UnboundedWindowFunction(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda column, order: max_by(column, when(column.isNotNull(), order)),
        merge=coalesce,
    )


def following(value: Column) -> UnboundedWindowFunction:
    """Return the first non-null value in the following rows.

    Uses ``lead(...) IGNORE NULLS``, which runs in linear time, unlike ``first`` over the following rows.
    """
    return UnboundedWindowFunction(
        value,
        over=lambda column, window: call_function(
            "lead", column, lit(1), lit(None), lit(True)
        ).over(window),
        summary=lambda column, order: min_by(column, when(column.isNotNull(), order)),
        merge=coalesce,
    )


def next_timestamp(timestamp: Column) -> UnboundedWindowFunction:
    """Specialise ``following`` for the ordering timestamp, which is non-decreasing and so cheaper to aggregate."""
    return replace(following(timestamp), summary=lambda column, _: F.min(column))


def max_before(value: Column) -> UnboundedWindowFunction:
    """Return the maximum over the preceding rows."""
    return UnboundedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        merge=greatest,
    )


def sum_before(value: Column) -> UnboundedWindowFunction:
    """Return the sum over the preceding rows, or 0 for the first row."""
    return UnboundedWindowFunction(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_frame(window)), lit(0)
        ),
        summary=lambda column, _: F.sum(column),
        merge=lambda slice_sum, preceding_sum: slice_sum
        + coalesce(preceding_sum, lit(0)),
    )


def series_sum(value: Column) -> UnboundedWindowFunction:
    """Return the sum over the whole series."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return UnboundedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(window.rowsBetween(*full_frame)),
        summary=lambda column, _: F.sum(column),
        merge=lambda slice_sum, total_sum: coalesce(total_sum, slice_sum),
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted boundaries of the form ``struct(key hash, *order)``, each marking the start of a slice."""

    points: Column
    count: int
    most_in_a_series: int
    row_point: Column
    in_long_series: Column

    def _leading(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy ``predicate``, using binary search."""
        strides = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def advance(offset: Column, stride: Column) -> Column:
            return when(
                predicate(get(self.points, offset + stride - 1)), offset + stride
            ).otherwise(offset)

        return aggregate(strides, lit(0), advance)

    def own_slice(self) -> Column:
        slice_ids = transform(
            array(self.row_point),
            lambda key: self._leading(lambda boundary: boundary <= key),
        )
        return when(self.in_long_series, slice_ids[0]).otherwise(0)

    def first_slice(self) -> Column:
        return self._leading(
            lambda boundary: boundary["series"] < self.row_point["series"]
        )

    def last_slice(self) -> Column:
        return self._leading(
            lambda boundary: boundary["series"] <= self.row_point["series"]
        )


def _compute_slice_size(
    spark: SparkSession, total_rows: int, max_series_rows: int
) -> int | None:
    """Return the target rows per slice, or ``None`` if no series exceeds the skew threshold.

    The threshold defaults to half the average rows per task, within fixed limits. Slices are
    hash-partitioned across tasks, so several small ones per task balance better than one large one.
    """
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_task = min(total_rows // num_tasks, MAX_TASK_ROWS)
    skew_threshold = max(rows_per_task // 2, MIN_SLICE_ROWS)
    target_rows = max(rows_per_task // 8, MIN_SLICE_ROWS)
    if configured := spark.conf.get(SLICE_ROWS_SETTING, None):
        skew_threshold = target_rows = int(configured)
    return (
        max(target_rows, 2 * total_rows // MAX_CUTS)
        if max_series_rows > skew_threshold
        else None
    )


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    total_rows, max_series_rows = (
        rows.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    slice_rows = _compute_slice_size(
        rows.sparkSession, total_rows or 0, max_series_rows or 0
    )
    if slice_rows is None:
        return None

    types = dict(rows.dtypes)
    series_hash = f"xxhash64({', '.join(keys)})"
    order_exprs = (
        f"unix_micros({name}) AS {name}" if types[name] == "timestamp" else name
        for name in order
    )
    sort_key = expr(f"struct({series_hash} AS series, {', '.join(order_exprs)})")
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample = rows.select(*keys, sort_key.alias("point")).sample(
        fraction=samples_per_slice / slice_rows, seed=0
    )
    boundaries_json, num_boundaries, max_sample_rank, *skewed_key_values = (
        sample.withColumn(
            "place",
            row_number().over(Window.partitionBy("point.series").orderBy("point")),
        )
        .filter(col("place") % samples_per_slice == 0)
        .limit(MAX_CUTS)
        .agg(
            to_json(sort_array(collect_list("point"))),
            F.count("*"),
            F.max("place"),
            *map(collect_set, keys),
        )
        .first()
    )
    if num_boundaries == 0:
        return None
    return _SliceBoundaries(
        points=from_json(
            lit(boundaries_json),
            f"array<{sample.schema['point'].dataType.simpleString()}>",
        ),
        count=num_boundaries,
        most_in_a_series=max_sample_rank // samples_per_slice,
        row_point=sort_key,
        # Literal values allow Parquet predicate pushdown. A short series that also matches is a single slice.
        in_long_series=reduce(
            operator.and_,
            (col(key).isin(values) for key, values in zip(keys, skewed_key_values)),
        ),
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by non-null ``keys`` and sorted by ``order``, which must be unique within a series.

    ``Series(keys, order)`` does not slice, so it is only suitable for series of bounded size, such as
    one row per hour. Use ``Series.sliced`` for everything else.
    """

    keys: Sequence[str] = STATION
    order: Sequence[str] = READING_ORDER
    cuts: _SliceBoundaries | None = None

    @classmethod
    def sliced(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = STATION,
        order: Sequence[str] = READING_ORDER,
    ) -> Series:
        """Eagerly count the rows per series and compute slice boundaries for the long ones.

        The result can be reused for any DataFrame derived from ``rows`` that keeps the key and order columns.
        """
        return cls(tuple(keys), tuple(order), _find_slice_boundaries(rows, keys, order))

    def window(self, *extra_keys: Column) -> WindowSpec:
        """Return the window spec for columns passed to ``framed``, further partitioned by any ``extra_keys``."""
        return Window.partitionBy(*self._task_keys, *extra_keys).orderBy(*self.order)

    def framed(
        self, rows: DataFrame, columns: Mapping[str, Column], *bounds: Reach
    ) -> DataFrame:
        """Add ``columns`` defined over ``self.window()``, whose frames must stay within ``bounds``."""
        if self.cuts is None:
            return rows.withColumns(dict(columns))
        overlaps = [
            self._lend(rows, bound.before, bound.among, forwards=True)
            for bound in bounds
            if bound.before
        ]
        overlaps += [
            self._lend(rows, bound.after, bound.among, forwards=False)
            for bound in bounds
            if bound.after
        ]
        overlap_rows = reduce(DataFrame.unionByName, overlaps)
        if len(bounds) > 1:
            overlap_rows = overlap_rows.dropDuplicates([*self._task_keys, *self.order])
        return (
            rows.withColumns({SLICE: self.cuts.own_slice(), _IS_OVERLAP: lit(False)})
            .unionByName(overlap_rows.withColumn(_IS_OVERLAP, lit(True)))
            .withColumns(dict(columns))
            .filter(~col(_IS_OVERLAP))
            .drop(SLICE, _IS_OVERLAP)
        )

    def running(
        self, rows: DataFrame, columns: Mapping[str, UnboundedWindowFunction]
    ) -> DataFrame:
        """Add ``columns`` computed over unbounded window frames."""
        window = self.window()
        within_slice = {
            name: func.over(func.value, window) for name, func in columns.items()
        }
        if self.cuts is None:
            return rows.withColumns(within_slice)
        order = struct(*self.order)
        series_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        cross_slice_aggregates = (
            self._long_rows(rows)
            .groupBy(*self._task_keys)
            .agg(
                *alias_columns(
                    {
                        name: func.summary(func.value, order)
                        for name, func in columns.items()
                    }
                )
            )
            .select(
                *self._task_keys,
                *alias_columns(
                    {
                        f"_carried_{name}": func.over(col(name), series_window)
                        for name, func in columns.items()
                    }
                ),
            )
        )
        return (
            rows.withColumn(SLICE, self.cuts.own_slice())
            .withColumns(within_slice)
            .join(broadcast(cross_slice_aggregates), list(self._task_keys), "left")
            .withColumns(
                {
                    name: func.merge(col(name), col(f"_carried_{name}"))
                    for name, func in columns.items()
                }
            )
            .select(*rows.columns, *columns)
        )

    def between_steps(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result if the series is sliced, as the next step then reads it more than once."""
        return rows if self.cuts is None else materialize(rows)

    def layers(self, rows: DataFrame) -> list[DataFrame]:
        """Split ``rows`` by slice index: the first slice of every series, then the second, and so on."""
        if self.cuts is None:
            return [rows]
        slice_index = when(
            self.cuts.in_long_series, self.cuts.own_slice() - self.cuts.first_slice()
        ).otherwise(0)
        return [
            rows.filter(slice_index == index)
            for index in range(self.cuts.most_in_a_series + 1)
        ]

    @property
    def _task_keys(self) -> tuple[str, ...]:
        return (*self.keys, SLICE) if self.cuts else tuple(self.keys)

    def _long_rows(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.cuts.in_long_series).withColumn(
            SLICE, self.cuts.own_slice()
        )

    def _lend(
        self, rows: DataFrame, num_rows: int, non_null_col: str | None, forwards: bool
    ) -> DataFrame:
        """Copy each slice's last ``num_rows`` rows to later slices, or its first to earlier ones if not ``forwards``.

        A row is replicated up to the slice containing the row ``num_rows`` positions away, so frames can
        span slices that have few rows or only nulls.
        """
        sort_order, reverse_order, step = (
            (asc, desc, 1) if forwards else (desc, asc, -1)
        )
        edge_window = Window.partitionBy(*self._task_keys).orderBy(
            *map(reverse_order, self.order)
        )
        series_window = Window.partitionBy(*self.keys).orderBy(
            *map(sort_order, self.order)
        )
        final_slice = self.cuts.last_slice() if forwards else self.cuts.first_slice()
        return (
            self._long_rows(
                rows.filter(col(non_null_col).isNotNull()) if non_null_col else rows
            )
            .withColumn("_place", row_number().over(edge_window))
            .filter(col("_place") <= num_rows)
            .withColumn(
                "_needed_until",
                coalesce(lead(SLICE, num_rows).over(series_window), final_slice),
            )
            .filter(col("_needed_until") != col(SLICE))
            .withColumn(SLICE, explode(sequence(col(SLICE) + step, "_needed_until")))
            .drop("_place", "_needed_until")
        )
