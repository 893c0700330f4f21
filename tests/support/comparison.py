"""Helpers for comparing a DataFrame with DuckDB query results or explicit expected rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each input table as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    if actual.equals(expected):
        return
    for row, expected_row in zip(actual.to_pylist(), expected.to_pylist(), strict=True):
        assert row == {
            name: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for name, v in expected_row.items()
        }


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted with nulls last. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = table.sort_by(
        [(name, "ascending") for name in table.column_names]
    ).to_pylist()
    return [
        tuple(row.values()) if len(row) > 1 else next(iter(row.values()))
        for row in rows
    ]


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
