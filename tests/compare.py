"""Helpers for querying a book with DuckDB and comparing the result with a DataFrame."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(book: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in the book."""
    connection = duckdb.connect()
    for path in Path(book).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def query(book: str, sql: str) -> list[tuple]:
    with connect(book) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, book: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect(book) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, expected_types)
        ), f"{df.dtypes} != {result.description}"
        expected = result.fetchall()
    assert_same_rows(rows(df), expected)
    return len(expected)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in row)
