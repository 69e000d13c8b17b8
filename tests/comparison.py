"""Helpers to compare a job's result with expected rows or with its reference SQL run in DuckDB."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopline.check_sql import check_sql
from hoopline.schemas import INPUT_TABLES
from hoopline.sources.tables import input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in any order."""
    actual_rows = sorted_rows(actual)
    expected_rows = (
        sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the job's reference SQL run on the same tables."""
    assert_matches_statement(result, check_sql(job_name), data_dir)


def assert_matches_statement(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the output of ``sql`` run on the same tables."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]
