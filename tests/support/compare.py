"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from rentroll.sources.catalog import INPUT_SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``.

    Some queries compare all pairs of rows. Spilling is disabled so that they fail on an oversized
    dataset instead of filling the disk.
    """
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_sql_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        ]
        assert df.dtypes == list(
            zip(result.columns, types, strict=True)
        ), f"{df.dtypes} != {result.description}"
        assert_same_rows(df, result.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
