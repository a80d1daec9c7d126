"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.specification import prepend_dependency_ctes, get_specification


def run_sql(location: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query over the Parquet tables at ``location``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(location).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def run_sql_with_specifications(location: str, query: str) -> pa.Table:
    """Run a DuckDB query that may also reference the library's SQL specifications by name."""
    return run_sql(location, prepend_dependency_ctes(query))


def as_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for left, right in zip(as_tuples(actual_table), as_tuples(expected_table)):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"


def assert_meets_specification(job, spark, location: str, **options) -> None:
    """Run a job and assert that its output matches that of its SQL specification."""
    assert_same_rows(
        job(spark, location, **options), run_sql(location, get_specification(job))
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
