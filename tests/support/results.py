"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from peerlens.sources.datasets import SCHEMAS, dataset_path
from peerlens.sources.xlsx import Workbook

Result = DataFrame | duckdb.DuckDBPyRelation | Iterable[dict]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each dataset registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
    return connection


def collect_rows(result: Result) -> list[dict]:
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    if isinstance(result, duckdb.DuckDBPyRelation):
        return result.to_arrow_table().to_pylist()
    return list(result)


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list: scalars for a single column, tuples otherwise."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_sheet_rows(content: bytes, sheet_name: str) -> list[list[str | None]]:
    """Return a worksheet's non-empty rows as lists of strings, with None for missing cells."""
    workbook = Workbook(content)
    rows = [
        dict(zip(row.columns, row.values))
        for row in workbook.rows(workbook.sheet_names.index(sheet_name))
    ]
    return [[cells.get(column) for column in range(max(cells) + 1)] for cells in rows]


def assert_same_rows(actual: Result, expected: Result) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_row_key) for result in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_equal(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n got    {mismatches[0][0]}\n wanted {mismatches[0][1]}"
    assert len(actual) == len(expected)


def _row_key(row: dict) -> list:
    """Build a sort key that compares floats and lists last, since float rounding may differ between engines."""
    return _sort_key(
        sorted(row.values(), key=lambda value: isinstance(value, float | list))
    )


def _sort_key(values: Iterable) -> list:
    return [
        (type(value).__name__, str(value) if isinstance(value, list) else value)
        for value in values
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-13)
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_equal(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right
