"""Assertions for comparing a job's result with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_floats), [value for value in row if isinstance(value, float)]]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two collections of rows are equal, within floating-point tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, query: str, folder, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the result of running the query in DuckDB."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        type_names = [str(sql_type).lower() for sql_type in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, type_names)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall(), ordered)
