"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    types = {field.name: str(field.type) for field in actual.schema}
    expected_types = {field.name: str(field.type) for field in expected.schema}
    assert types == expected_types, set(types.items()) ^ set(expected_types.items())
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    columns = sorted(types, key=lambda name: types[name] == "double")
    for row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        mismatches = [
            cell
            for cell in zip(columns, row, expected_row)
            if not _values_match(*cell[1:])
        ]
        assert not mismatches, f"{mismatches} in {row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))
