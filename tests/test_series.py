"""Test that sliced windows match standard Spark windows and limit the number of rows per task."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lag, reverse, row_number

from skyledger.operators.series import (
    SLICE_ROWS_SETTING,
    Reach,
    Series,
    following,
    max_before,
    previous,
    series_sum,
    sum_before,
)
from skyledger.schemas import OBSERVATIONS
from tests.building import at, create_dataframe, settings
from tests.comparing import assert_tables_equal, to_sorted_records


def build_station_window():
    return Window.partitionBy("station_id").orderBy("measured_at", "id")


@pytest.fixture(scope="module")
def histories() -> list[list[dict]]:
    """Return sorted series of varying length, with runs of nulls and duplicate timestamps spanning many slices."""
    rng = Random(3)
    ids = iter(rng.sample(range(-2000, 2000), 2000))
    station_histories = [
        [
            {
                "id": next(ids),
                "station_id": station_id,
                "measured_at": at(min(step, 200) + rng.randint(0, 2)),
                "visibility_m": (
                    None
                    if step % 125 < 70 or rng.random() < 0.3
                    else rng.randint(-9, 99)
                ),
            }
            for step in range(length)
        ]
        for station_id, length in enumerate([320, 170, 40, 3, 1])
    ]
    return [
        sorted(rows, key=lambda row: (row["measured_at"], row["id"]))
        for rows in station_histories
    ]


@pytest.fixture(scope="module")
def rows(spark, histories):
    observations_df = create_dataframe(
        spark, OBSERVATIONS, [row for history in histories for row in history]
    )
    return observations_df.selectExpr(
        "id", "station_id", "measured_at", "visibility_m AS value"
    )


def test_short_series_are_not_sliced(rows):
    assert Series.sliced(rows).cuts is None


@pytest.mark.parametrize("slice_rows", ["1", "7", "100"])
def test_running_functions_match_brute_force(spark, rows, histories, slice_rows):
    expected = []
    for history in histories:
        values = [row["visibility_m"] for row in history]
        for index, row in enumerate(history):
            frames = values[:index], values[index + 1 :], values
            before, after, non_null = (
                [value for value in frame if value is not None] for frame in frames
            )
            neighbors = [None, *before][-1], [*after, None][0]
            total = sum(non_null) if non_null else None
            expected.append(
                (row["id"], *neighbors, max(before, default=None), sum(before), total)
            )

    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        series = Series.sliced(rows)
    factories = (previous, following, max_before, sum_before, series_sum)
    functions = {factory.__name__: factory(col("value")) for factory in factories}
    assert series.cuts is not None
    assert to_sorted_records(
        series.running(rows, functions), "id", *functions
    ) == sorted(expected)


@pytest.mark.parametrize("slice_rows", ["1", "7", "100"])
def test_window_frames_span_slice_boundaries(spark, rows, slice_rows):
    def build_columns(window):
        return {"around": collect_list("id").over(window.rowsBetween(-20, 9))}

    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        series = Series.sliced(rows)
    assert_tables_equal(
        series.framed(rows, build_columns(series.window()), Reach(20, 9)),
        rows.withColumns(build_columns(build_station_window())),
    )


def test_frames_over_non_null_values_span_all_null_slices(rows, tiny_slices):
    def build_columns(window):
        preceding_values = collect_list("value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            "last_five": F.slice(reverse(preceding_values), 1, 5),
            "two_back": lag("id", 2).over(window),
        }

    series = Series.sliced(rows)
    actual_df = series.framed(
        rows,
        build_columns(series.window()),
        Reach(before=5, among="value"),
        Reach(before=2),
    )
    assert_tables_equal(
        actual_df, rows.withColumns(build_columns(build_station_window()))
    )


def test_splits_skewed_station_with_identical_timestamps(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 1000) AS station_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS measured_at",
    )
    series = Series.sliced(skewed_df)
    numbered_df = series.framed(
        skewed_df,
        {"place_in_task": row_number().over(series.window())},
        Reach(before=1),
    )
    row_count, max_partition_rows = numbered_df.agg(
        count("*"), F.max("place_in_task")
    ).first()
    assert row_count == 900_000
    assert max_partition_rows < 100_000
