from __future__ import annotations

from skyledger.functions.times import DAY
from skyledger.plans.dashboard import refresh_dashboard
from skyledger.plans.exploring import drop_sparse_columns, explore_history
from skyledger.queries import accuracy_sql, alerts_sql, exploration_sql, reports_sql
from skyledger.queries.shared_sql import LAST_WEEK
from skyledger.queries.snapshot import ARRIVAL_TIME_COLUMNS, AS_OF, Workspace, read
from skyledger.schemas import ALERTS
from skyledger.sources.report import ReportFolder
from tests.building import at, readings
from tests.comparing import assert_tables_equal, to_sorted_records, run_sql


def test_dashboard_refresh_overwrites_panels_and_registers_views(
    spark, awkward, tmp_path
):
    workspace = Workspace(spark, awkward)
    tables = [workspace.read("stations"), *map(workspace.source, ARRIVAL_TIME_COLUMNS)]
    panels = ReportFolder(spark, tmp_path)
    refresh_dashboard(*tables, panels, AS_OF, AS_OF - 999 * DAY, AS_OF + DAY)
    assert_tables_equal(
        panels.read("bucket_series"), run_sql(reports_sql.BUCKET_SERIES, awkward)
    )
    assert_tables_equal(
        panels.read("mae_by_horizon"), run_sql(accuracy_sql.MAE_BY_HORIZON, awkward)
    )

    refresh_dashboard(*tables, panels, AS_OF)
    last_week_sql = f"FROM ({accuracy_sql.PREDICTED_VS_ACTUAL_SERIES}) WHERE predicted_for {LAST_WEEK}"
    assert_tables_equal(
        panels.read("predicted_vs_actual_series"), run_sql(last_week_sql, awkward)
    )
    assert_tables_equal(
        panels.read("alert_annotations"), run_sql(alerts_sql.ALERT_ANNOTATIONS, awkward)
    )
    assert_tables_equal(
        spark.table("last_24_hours"), run_sql(reports_sql.LAST_24_HOURS, awkward)
    )
    assert_tables_equal(
        spark.table("prediction_accuracy"),
        run_sql(accuracy_sql.PREDICTION_ACCURACY, awkward),
    )


def test_exploratory_report_contains_all_sections(spark, awkward, tmp_path):
    report = ReportFolder(spark, tmp_path)
    explore_history(read(spark, awkward, "observations"), report)
    sql_by_section = {
        "nulls_before_filling": exploration_sql.NULL_PROFILE,
        "statistics": exploration_sql.DESCRIBE_MEASURES,
        "histograms": exploration_sql.MEASURE_HISTOGRAMS,
        "monthly_temperature_boxes": exploration_sql.MONTHLY_TEMPERATURE_BOXES,
        "daily_precipitation": exploration_sql.DAILY_PRECIPITATION,
        "hourly_temperature_profile": exploration_sql.HOURLY_TEMPERATURE_PROFILE,
        "weekday_profile": exploration_sql.WEEKDAY_PROFILE,
        "hour_weekday_pivot": exploration_sql.HOUR_WEEKDAY_PIVOT,
        "correlations": exploration_sql.CORRELATION_MATRIX,
        "temperature_autocorrelation": exploration_sql.TEMPERATURE_AUTOCORRELATION,
    }
    for name, sql in sql_by_section.items():
        assert_tables_equal(report.read(name), run_sql(sql, awkward))
    assert report.read("densities").count() == 6000
    assert (
        0
        < report.read("nulls_after_filling").count()
        < report.read("nulls_before_filling").count()
    )


def test_drops_only_columns_more_than_half_null_after_filling(spark, tmp_path):
    output = ReportFolder(spark, tmp_path)
    drop_sparse_columns(
        readings(
            spark, temp_c=[None, None, 1, None], visibility_m=[None, None, None, 1]
        ),
        output,
    )
    assert output.read("rows").columns == [
        "id",
        "station_id",
        "measured_at",
        "temp_c",
        "rain_1h_mm",
        "snow_1h_mm",
    ]
    assert to_sorted_records(output.read("rows"), "id", "temp_c") == [
        (0, None),
        (1, None),
        (2, 1),
        (3, 1),
    ]
