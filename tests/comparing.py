"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.queries.snapshot import SNAPSHOT_TABLES


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_TABLES:
            path = Path(snapshot_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_records(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples with UTC timestamps, sorted by non-float columns first and float columns last."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = [
        [_normalize_timezone(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    is_float = [any(isinstance(value, float) for value in column) for column in values]
    sort_order = sorted(range(len(values)), key=is_float.__getitem__)
    return sorted(
        zip(*values),
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: tuple[str, ...] = (),
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual = actual.select(
        [name for name in actual.column_names if name not in ignoring]
    )
    expected = expected.select(
        [name for name in expected.column_names if name not in ignoring]
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_records(actual), to_sorted_records(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} is not {expected_row}"


def assert_matches_sql(rows: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that the SQL result is non-empty and matches ``rows`` on the columns the query selects."""
    expected = run_sql(sql, snapshot_dir)
    assert expected.num_rows > 0
    assert_tables_equal(rows.select(expected.column_names), expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting the display time zone of timestamps."""
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _normalize_timezone(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
