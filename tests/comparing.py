"""Test helpers for reading results and comparing them as multisets of rows."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicates, within floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = _sort_for_comparison(actual_rows - expected_rows)
    missing = _sort_for_comparison(expected_rows - actual_rows)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra rows: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(map(_is_close, left, right)), f"{left} != {right}"


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _sort_for_comparison(row_counts: Counter) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted(row_counts.elements(), key=get_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_rows(data_dir: str, statement: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(statement).to_arrow_table().to_pylist()


def assert_rows_are(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows. Missing keys mean null; extra keys are ignored."""
    table = actual.toArrow()
    assert_same_rows(table, pa.Table.from_pylist(expected, table.schema))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_data_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))
