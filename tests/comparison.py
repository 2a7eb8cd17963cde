"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forecourt.queries.statements import load_query_sql, with_shared_views


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return its rows. The statement may reference the shared views."""
    with connect(data_dir) as connection:
        return connection.execute(with_shared_views(statement)).fetchall()


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as sorted tuples."""
    table = (result.select(*columns) if columns else result).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order. Doubles use a tolerance because summation order can vary."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} in place of {expected_row}"


def assert_matches_reference_sql(
    query: Callable, result: DataFrame, data_dir: str
) -> None:
    """Assert that the result matches the output of the query's reference SQL."""
    full_sql = load_query_sql(query)
    with connect(data_dir) as connection:
        cursor = connection.execute(full_sql or load_query_sql(query, "_fixed_columns"))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    if full_sql:
        assert result.columns == columns
    assert_same_rows(rows_of(result, *columns), expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    # Sort by exact values before doubles so that floating-point error cannot misalign the rows.
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [value for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
