"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}") + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(query).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match those of the DuckDB query."""
    expected_schema = [row[:2] for row in run_sql(data_dir, f"DESCRIBE {query}")]
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ] == expected_schema
    actual = to_multiset(result)
    expected = to_multiset(run_sql(data_dir, query))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
