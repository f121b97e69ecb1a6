"""Helpers for converting rows between Python and Spark and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    expected_approx = [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(rows) == expected_approx


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normalized = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, schema: str
) -> list:
    """Evaluate a column expression for each input (a single value or a tuple of values)."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in frame(spark, rows, schema).select(expression).collect()]


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
