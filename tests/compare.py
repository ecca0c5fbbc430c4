"""Helpers for comparing Spark results with DuckDB reference results and with each other."""

import importlib
import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from trailmark.plans import Plan
from trailmark.sources.inputs import INPUT_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for table in INPUT_TABLES:
        path = f"{data_dir}/{table}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
    return connection


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL from its companion ``_sql`` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding errors don't affect the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            -math.inf if row[index] is None else row[index]
            for index in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the result matches the SQL query's columns, types and rows. Return the row count."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(duckdb_type)))
        for name, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert_same_rows(result, expected_rows)
    return len(expected_rows)
