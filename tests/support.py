"""Helpers for writing small source tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.frames import create_literal_df
from starmart.sources.files import Location
from starmart.sources.schemas import SCHEMAS
from starmart.specifications import load_specification

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<string>": pa.list_(pa.string()),
}


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame, preserving row order. Decimals, dates and timestamps may be passed as strings."""
    struct_type = StructType.fromDDL(schema)
    return create_literal_df(
        spark,
        (dict(zip(struct_type.names, row, strict=True)) for row in rows),
        struct_type,
    )


def build_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_sources(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write source tables to Parquet from tuples in schema column order. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, using Arrow to avoid time zone conversion of timestamps."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 4) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """The same rows, each as often, in any order. Only floating-point values may differ slightly."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    result = connect_duckdb(source_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def assert_matches_specification(df: DataFrame, name: str, source_dir: str) -> None:
    assert_matches_sql(df, load_specification(name), source_dir)


def cents_to_decimal(cents: int) -> Decimal:
    return Decimal(cents).scaleb(-2)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table_name: str, after: int = 0):
    """Fail the wrapped job after it writes data to the named table or zone, but before it publishes the commit."""
    original_add_file = Location.add_file
    commit_attempts = []

    def commit_or_fail(location: Location, name: str, text: str) -> None:
        if location.path.endswith(f"/{table_name}/_commits"):
            commit_attempts.append(name)
            if len(commit_attempts) > after:
                raise SimulatedJobFailure("stopped on purpose")
        original_add_file(location, name, text)

    with mock.patch.object(Location, "add_file", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
