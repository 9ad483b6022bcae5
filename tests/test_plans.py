"""Test that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from skyledger.forecasting.station_models import fit_station_models
from skyledger.operators.keyed import TimeRanges, join_lookup
from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.queries.catalog import all_queries
from tests.building import at, readings, settings
from tests.comparing import to_sorted_records

QUERIES = all_queries()
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("wind_visibility_alerts", 0),
        ("history_alerts", 1),
        ("prediction_accuracy", 1),
        ("temperature_autocorrelation", 1),
    ],
)
def test_number_of_shuffles(spark, sample, plan_of, name, shuffles):
    plan = plan_of(QUERIES[name](spark, sample))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(QUERIES["last_24_hours"](spark, sample))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(measured_at", plan)
    assert "raw_payload" not in plan


@pytest.mark.parametrize(
    "name", ["prediction_accuracy", "actual_definitions_compared", "forecast_skill"]
)
def test_temporal_joins_push_down_prediction_time_range(spark, sample, plan_of, name):
    scans = [
        line
        for line in plan_of(QUERIES[name](spark, sample)).splitlines()
        if "observations.parquet" in line
    ]
    assert scans and all(
        re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(measured_at", line)
        for line in scans
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(QUERIES["latest_alerts"](spark, sample)),
    )


def test_batch_time_ranges_are_pushed_down_after_upserts(spark, store, plan_of):
    minutes_per_year = 525_600
    table = store.table("observations")
    table.append(
        readings(spark, [0, minutes_per_year, 2 * minutes_per_year], temp_c=[0, 1, 2])
    )
    for _ in range(2):
        table.upsert(table.read().withColumn("temp_c", col("temp_c") + 10))
    batch = readings(spark, [0, 2 * minutes_per_year], temp_c=[0, 0])
    in_range_df = table.read(during=TimeRanges.of(batch, "measured_at"))
    scans = [line for line in plan_of(in_range_df).splitlines() if "FileScan" in line]
    assert scans and all(
        re.search(r"PushedFilters: \[.*LessThanOrEqual\(measured_at", line)
        for line in scans
    )
    assert to_sorted_records(in_range_df, "temp_c") == [(20,), (22,)]


def test_read_prunes_month_partitions_and_skips_anti_join_for_unchanged_months(
    spark, store, plan_of
):
    table = store.table("observations")
    table.append(
        readings(spark, range(0, 365 * 1440, 1440), temp_c=[0] * 365).coalesce(1)
    )
    table.upsert(table.read().filter("id = 200").withColumn("temp_c", lit(9)))
    for day, temperature, month in [(100, 0, 202606), (200, 9, 202610)]:
        hour_df = table.read(
            during=TimeRanges.between(at(days=day), at(days=day, hours=1))
        )
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            assert [row.temp_c for row in hour_df.collect()] == [temperature]
        plan = plan_of(hour_df).partition("Initial Plan")[0]
        partition_filters = re.findall(r"PartitionFilters: \[([^\]]*)", plan)
        assert (
            partition_filters
            and [
                predicate
                for predicate in partition_filters
                if f">= {month}" not in predicate
            ]
            == []
        )
        assert ("LeftAnti" in plan) == (day == 200)


@pytest.mark.parametrize("name", ["history_alerts"])
def test_sliced_windows_use_one_full_scan_and_push_down_keys_for_long_series(
    spark, sample, plan_of, name
):
    with settings(spark, {SLICE_ROWS_SETTING: "200"}):
        scans = [
            line
            for line in plan_of(QUERIES[name](spark, sample)).splitlines()
            if "FileScan" in line
        ]
    key_filtered_scans = [
        line
        for line in scans
        if re.search(r"PushedFilters: \[.*(In|EqualTo)\(station_id", line)
    ]
    assert len(scans) - 1 == len(key_filtered_scans) > 0


@pytest.mark.parametrize(("name", "first_step"), [("strongest_lags", "last(")])
def test_chained_sliced_windows_do_not_recompute_first_window(
    spark, sample, plan_of, name, first_step
):
    assert first_step in plan_of(QUERIES[name](spark, sample))
    with settings(spark, {SLICE_ROWS_SETTING: "200"}):
        plan = plan_of(QUERIES[name](spark, sample))
    assert first_step not in plan and "FileScan" not in plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)
