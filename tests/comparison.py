"""Helpers for comparing a Spark result with a DuckDB or Spark result as multisets of rows."""

import math
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import get_table_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def rows_of(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    if not isinstance(result, DataFrame):
        return result.fetchall()
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column
        ]
        for column in (column.to_pylist() for column in result.toArrow().columns)
    ]
    return list(zip(*columns))


def _column_types(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    if isinstance(result, DataFrame):
        return result.dtypes
    type_names = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    return list(zip(result.columns, type_names))


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(rows_of(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), (
        f"{len(extra)} unexpected rows such as {extra[:2]}, "
        f"{len(missing)} missing rows such as {missing[:2]}"
    )
    for left, right in zip(extra, missing):
        assert all(map(_values_match, left, right)), f"{left} != {right}"
