"""Compare every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from skyledger.operators.series import SLICE_ROWS_SETTING
from skyledger.queries import alerts_sql
from skyledger.queries.catalog import all_queries
from tests.building import settings, write_snapshot
from tests.comparing import assert_tables_equal, run_sql

QUERIES = all_queries()

# Queries with a free-text column, mapped to (reference SQL for the other columns, column to ignore).
PARTIAL_REFERENCE_SQL = {
    "publish_alert_messages": (alerts_sql.PUBLISHED_ALERT_FIELDS, "payload"),
    "detect_alerts_stream": (alerts_sql.DETECTED_ALERTS, "message"),
    "history_alerts": (alerts_sql.HISTORY_HITS, "message"),
    "scan_history_alerts": (alerts_sql.UNLOGGED_HITS, "message"),
}
REFERENCE_SQL = PARTIAL_REFERENCE_SQL | {
    name: (sql,)
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def run_queries_concurrently(spark, names, data_dir):
    """Run the named queries in a thread pool, since Spark is mostly idle on inputs this small."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark):
    """Run the queries on the sample with default settings, or on the edge-case snapshot with long series sliced."""
    data_dir = request.getfixturevalue(request.param)
    with settings(
        spark, {SLICE_ROWS_SETTING: "15"} if request.param == "awkward" else {}
    ):
        return data_dir, run_queries_concurrently(spark, REFERENCE_SQL, data_dir)


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark, QUERIES, write_snapshot(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    sql, *free_text_columns = REFERENCE_SQL[name]
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(futures[name].result(), expected, ignoring=free_text_columns)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(results_without_rows, name):
    assert results_without_rows[name].result().num_rows == (
        12 if name == "sparse_columns" else 0
    )
