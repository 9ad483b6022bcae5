"""Test that approximate queries match the exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from skyledger.queries import accuracy, accuracy_sql, exploration, exploration_sql
from tests.comparing import assert_tables_equal, to_sorted_records, run_sql


@pytest.fixture(params=["medium_sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_densities(spark, folder):
    estimated = exploration.measure_densities(spark, folder).toArrow()
    exact = run_sql(exploration_sql.EXACT_DENSITIES, folder)
    assert_tables_equal(estimated, exact, ignoring=("density",))
    peak_densities = dict(
        to_sorted_records(exact.group_by("measure").aggregate([("density", "max")]))
    )
    for actual, expected in zip(to_sorted_records(estimated), to_sorted_records(exact)):
        assert actual[-1] >= 0
        assert abs(actual[-1] - expected[-1]) <= 0.001 * peak_densities[actual[0]]


def test_monthly_quantiles(spark, folder):
    exact = {
        row[:2]: row[2]
        for row in to_sorted_records(
            run_sql(exploration_sql.SORTED_MONTHLY_VALUES, folder)
        )
    }
    estimates = to_sorted_records(exploration.approx_measure_quantiles(spark, folder))
    assert len(estimates) == 5 * len(exact)
    for measure, month, percentile, count, estimate in estimates:
        assert count == len(exact[measure, month])
        assert_within_rank_error(
            estimate, exact[measure, month], percentile / 100, 0.001
        )


def test_error_bands(spark, folder):
    exact = to_sorted_records(run_sql(accuracy_sql.SORTED_ERRORS, folder))
    estimates = to_sorted_records(accuracy.approx_error_bands(spark, folder))
    for (horizon, count, *offsets), (expected_horizon, errors) in zip(
        estimates, exact, strict=True
    ):
        assert (horizon, count) == (expected_horizon, len(errors))
        for offset, quantile in zip(offsets, (0.05, 0.5, 0.95)):
            assert_within_rank_error(offset, errors, quantile, 0.002)


def test_coverage(spark, folder):
    exact = to_sorted_records(run_sql(exploration_sql.EXACT_NETWORK_COVERAGE, folder))
    for actual, expected in zip(
        to_sorted_records(exploration.approx_network_coverage(spark, folder)),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
