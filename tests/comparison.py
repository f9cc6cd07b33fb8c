"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_folder: str) -> pa.Table:
    """Run SQL in DuckDB with each table in the data folder registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_folder).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that compares floats last, so rounding error cannot reorder keyed rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key + [(value,) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_folder: str) -> None:
    """Assert that column names, types and rows match the SQL result.

    Row order is checked only if the last line of the SQL starts with ``ORDER BY``.
    """
    actual = result.toArrow()
    expected = run_sql(sql, data_folder)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _to_rows(actual)
    expected_rows = _to_rows(expected)
    if not sql.splitlines()[-1].startswith("ORDER BY"):
        actual_rows.sort(key=_row_sort_key)
        expected_rows.sort(key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)
