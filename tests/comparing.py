"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from innledger.schemas import RAW_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use ``rel_tol=1e-9``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=get_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def reference_connected_components(edges: Iterable[tuple]) -> list[frozenset]:
    """Compute connected components with a naive reference implementation."""
    component_by_node: dict[object, frozenset] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return list(set(component_by_node.values()))
