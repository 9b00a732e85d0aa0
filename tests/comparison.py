"""Helpers to compare results ignoring row order, with a tolerance for floating-point columns."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickrank.sources.tables import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(query))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values and then by float values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order. `expected` is a DataFrame, Arrow table or list of tuples."""
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = rows_of(expected)
    actual_rows = rows_of(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            _is_close(value, expected_value, tolerance)
            for value, expected_value in zip(row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, primitive types and rows match the SQL query's result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(query, data_dir)
    assert actual_table.column_names == expected_table.column_names
    for field, expected_field in zip(actual_table.schema, expected_table.schema):
        if pa.types.is_primitive(expected_field.type):
            assert field.type == expected_field.type, field.name
    assert_rows(actual_table, expected_table)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 7) for value in row if isinstance(value, float)
    ]
