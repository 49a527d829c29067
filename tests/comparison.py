"""Helpers for comparing Spark results with DuckDB reference queries over the same input tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    return str(data_type).replace("large_", "").replace("string_view", "string")


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with float columns last because their values may differ by rounding error."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Empty results fail, since they prove nothing."""
    actual, expected = df.toArrow(), pa.table(connect(input_dir).sql(sql))
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows > 0
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(nullable_schema))
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_match(
                    *values
                ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
