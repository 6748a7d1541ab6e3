"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from motormart.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats only break ties, since they may have rounding differences."""

    def sort_key(row: tuple) -> tuple:
        column_keys = [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return [
            (True, 0) if isinstance(value, float) else key
            for key, value in zip(column_keys, row)
        ], column_keys

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (column.name, column.dataType.simpleString()) for column in schema
    ]
    assert_rows(to_tuples(actual.toArrow()), to_tuples(expected))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
