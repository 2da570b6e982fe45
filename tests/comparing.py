"""Helpers for comparing Spark results with expected rows or DuckDB queries, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "cities",
    "api_readings",
    "history_uploads",
    "weather_messages",
    "observations",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in _strip_timezones(table).columns),
            strict=True,
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            as_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same schema and rows."""
    actual = _strip_timezones(result_df.toArrow())
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    assert_rows_equal(as_tuples(actual), as_tuples(expected))


def list_data_files(directory: str | Path, level: str = "") -> set[Path]:
    """List Parquet files recursively, optionally only those under the partition path ``level``.

    File names are never reused, so equal sets mean that no file was rewritten.
    """
    return {
        file for file in Path(directory).rglob("*.parquet") if f"{level}/" in str(file)
    }


def count_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)
