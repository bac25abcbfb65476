"""Helpers for comparing query results against DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples."""
    return list(
        zip(
            *(column.to_pylist() for column in _normalize_result(result).columns),
            strict=True,
        )
    )


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``run_sql`` as tuples."""
    return collect_rows(run_sql(data_dir, sql))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_is_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    actual = _normalize_result(actual_df)
    expected = _normalize_result(run_sql(data_dir, sql))
    assert (
        actual.schema == expected.schema
    ), f"found\n{actual.schema}\nexpected\n{expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))
