"""Helpers for comparing tables as multisets of rows, with a floating-point tolerance."""

import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.sources.readers import table_path
from linkloom.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to sorted tuples of Python values."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, tolerance)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_is_quantile(value, population: list, quantile: float, error: float) -> None:
    assert value in population
    assert sum(x <= value for x in population) >= (quantile - error) * len(population)
    assert sum(x < value for x in population) <= (quantile + error) * len(population)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    exact_values = [None if isinstance(value, float) else value for value in row]
    float_keys = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return repr(exact_values), [value is None for value in row], float_keys


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-5
        )
    return actual == expected
