"""Helpers for comparing Spark results with each other and with reference SQL."""

import duckdb
import pytest

from lastleg.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(query, data_dir):
    """Run a DuckDB query over a data directory and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(query)
        column_types = [
            (name, str(sql_type).lower()) for name, sql_type, *_ in result.description
        ]
        return [
            (name, _SPARK_TYPES.get(sql_type, sql_type))
            for name, sql_type in column_types
        ], result.fetchall()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal, within a small floating-point tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-12)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
