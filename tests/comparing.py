"""Assertion helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection and register each Parquet table in `data_dir` as a view."""
    connection = duckdb.connect()
    # Parquet min/max statistics exclude NaN, so DuckDB must not rely on them.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connection.sql(query)
    types = [
        SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types)), (
        actual_df.dtypes,
        list(zip(expected.columns, types)),
    )
    assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, cell in enumerate(row) if isinstance(cell, float)
    }

    def sort_key(row: tuple) -> list[str]:
        exact_values = [
            repr(cell) for i, cell in enumerate(row) if i not in float_indices
        ]
        return exact_values + [
            "" if row[i] is None else f"{row[i] + 0.0:.9g}"
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(cell: object, other: object) -> bool:
    if isinstance(cell, float) and isinstance(other, float):
        return math.isclose(cell, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(cell) and math.isnan(other)
        )
    return cell == other
