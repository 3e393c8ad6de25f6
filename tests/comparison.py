"""Helpers for comparing a job's output with expected rows or with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyloom.jobs import load_check_sql


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        result = connection.execute(query)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the named reference SQL query."""
    assert_same_rows(
        records(df), run_duckdb_query(load_check_sql(query_name), data_dir)
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict) -> tuple[str, str]:
    float_values = [
        value for value in row.values() if isinstance(value, float) or value is None
    ]
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    return repr(exact_values), repr(
        [None if value is None else round(value, 6) + 0.0 for value in float_values]
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_is_close, found.values(), wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
