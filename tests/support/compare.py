"""Helpers for comparing DataFrames with expected results."""

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-10."""
    actual_rows = _sort_rows(collect_rows(actual))
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-10, abs=1e-10) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(actual: DataFrame, query: str, lake: str) -> None:
    """Assert that the columns and rows match the result of running `query` on the lake's tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in Path(lake).glob("*.parquet"):
            connection.read_parquet(
                f"{table}/*.parquet" if table.is_dir() else str(table)
            ).create_view(table.stem)
        expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_rows(expected))
