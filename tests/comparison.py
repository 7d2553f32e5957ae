"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from touchpath import plain_sql
from touchpath.sources.schemas import TABLE_SCHEMAS
from touchpath.sources.tables import table_location


def query_arrow_table(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the tables in a data directory, expanding ``{name}`` to the named subquery."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_location(data_dir, name)).create_view(name)
        return conn.sql(plain_sql.inline_subqueries(sql)).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    return query_arrow_table(data_dir, sql).to_pylist()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return query_arrow_table(data_dir, sql).to_pandas()


def expected_result(data_dir: str, name: str) -> pa.Table:
    """Return the named job's expected output by running its reference SQL."""
    return query_arrow_table(data_dir, plain_sql.definitions()[name])


def list_data_files(directory: str | Path, pattern: str = "*.parquet") -> set[str]:
    """Recursively list data files, including hidden ones, as paths relative to the directory."""
    return {str(file.relative_to(directory)) for file in Path(directory).rglob(pattern)}


def read_raw_parquet(directory: str | Path, columns: list[str]) -> pa.Table:
    """Read all Parquet files under a directory as an external reader would, bypassing this library."""
    with duckdb.connect(config={"threads": 2}) as conn:
        return (
            conn.read_parquet(f"{directory}/**/*.parquet", hive_partitioning=True)
            .select(*columns)
            .to_arrow_table()
        )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, nulls first, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(
        *(
            [_ensure_timezone(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        records,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _ensure_timezone(value):
    return (
        value.replace(tzinfo=timezone.utc)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
