"""Helpers for comparing DataFrames with DuckDB query results over the same tables."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from logloom.sources.landing import SCHEMAS


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the landing tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return [
            _normalize_value(row)
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        ]


def collect_rows(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return [_normalize_value(row) for row in frame.toArrow().to_pylist()]


def plan_of(frame: DataFrame) -> str:
    """Return a DataFrame's physical plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(frame: DataFrame, metric: str) -> int:
    """Execute a DataFrame and return the given scan metric. The plan must have one file scan and no shuffle."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return (
        [_normalize_value(element) for element in value]
        if isinstance(value, list)
        else value
    )


def _order(row: dict) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    non_float_values = [value for value in values if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value:.9g}" for value in values if isinstance(value, float)]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert set(actual_row) == set(expected_row), set(actual_row) ^ set(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
