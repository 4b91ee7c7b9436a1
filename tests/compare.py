"""Helpers for comparing a query result against its reference SQL statement."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(pattern)).create_view(path.stem)
    return conn


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as conn:
        relation = conn.sql(statement)
        sql_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (n, _SPARK_TYPES.get(t, t)) for n, t in zip(relation.columns, sql_types)
        ]
        expected = relation.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_rows(result_df, expected)
    return len(expected)


def assert_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-9)
    return got == want
