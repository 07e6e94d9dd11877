"""Helpers for comparing job output with expected rows, ignoring row order and rounding error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.schema import TABLES
from loanlens.sql_checks import load_check_sql


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, within: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    # Sort by non-float columns first so that rounding errors do not misalign the rows.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.select(columns).to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _is_close(*pair, within)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(actual: DataFrame, job_name: str, folder: str | Path) -> None:
    """Assert that the rows match the job's reference query run on the tables in ``folder``."""
    assert_same_rows(actual, run_sql(folder, load_check_sql(job_name)))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a plan with one scan and no shuffle, and return the scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (3, [_sort_key(item) for item in value])
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (2, value)


def _is_close(value, expected, within: float) -> bool:
    if isinstance(value, list) and isinstance(expected, list):
        return len(value) == len(expected) and all(
            _is_close(*pair, within) for pair in zip(value, expected)
        )
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=within)
    return value == expected
