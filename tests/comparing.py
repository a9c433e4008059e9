"""Helpers for comparing rows regardless of order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from baitwise.plans.definitions import definition
from baitwise.sources.tables import SCHEMAS, table_path


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in a data directory and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def run_reference_query(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, definition(name))[1]


def _is_close(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return False


def _rounded_sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_rounded_sort_key(item) for item in value]
    return value is not None, (
        float(f"{value:.8g}") if isinstance(value, float) else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_rounded_sort_key,
    )
    expected = sorted(expected, key=_rounded_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference(df: DataFrame, data_dir: str, name: str) -> None:
    columns, expected = run_sql(data_dir, definition(name))
    assert df.columns == columns
    assert_same_rows(df, expected)
