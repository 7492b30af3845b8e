"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(folder: Path | str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    with connect(folder) as connection:
        expected = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
        ]
        assert actual_df.dtypes == columns, f"{actual_df.dtypes} != {columns}"
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{tuple(row)} != {tuple(expected_row)}"
        assert len(row) == len(expected_row)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.8g}" if isinstance(value, float) else str(value)
        for value in row
    ]
