"""Read and write full tables as CSV with a header row, preserving string values on a round trip."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.columns import quoted
from starmart.functions.text import DAY_PATTERN, TIME_PATTERN
from starmart.sources.files import Location
from starmart.sources.store import MissingTableError

# Escape quotes by doubling them, treat backslashes literally, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
_RECORDS_PER_FILE = 1_000_000

# Numbers with leading zeros are treated as codes and remain strings.
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"
_DATETIME_PATTERN = rf"\A{DAY_PATTERN}(?:[ T]{TIME_PATTERN})?\z"

_MAX_DECIMAL_DIGITS = 38
_COMPACT_DECIMAL_DIGITS = 18


class _ValueKind(IntFlag):
    NUMBER = auto()
    MOMENT = auto()
    BOOLEAN = auto()
    TEXT = auto()


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV to a directory that must not already exist. Nulls are written as empty strings."""
    string_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, df.columns))
    )
    string_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(output_dir)


def find_export(spark: SparkSession, export_dir: str, table: str) -> str:
    """Return the path of a table's export: a directory or ``.csv`` file, with or without the ``raw_`` prefix."""
    for stem in (table, table.removeprefix("raw_")):
        for candidate in (stem, f"{stem}.csv"):
            location = Location(spark, f"{export_dir}/{candidate}")
            if location.names() if location.is_folder() else location.exists():
                return location.path
    raise MissingTableError(f"the CSV export of {table} is missing from {export_dir}")


def read_csv_text(
    spark: SparkSession, path: str, one_record_per_line: bool = False
) -> DataFrame:
    """Read every column as a string, taking column names from the header. Empty fields become null.

    A file is splittable across tasks only when ``one_record_per_line`` is set. Otherwise the line
    separator is taken from the header, because Spark's auto-detection would also normalize line
    breaks inside values.
    """
    header = spark.read.option("lineSep", "\n").text(path).first()
    if header is None:
        raise MissingTableError(f"the CSV export {path} has no header")
    schema = StructType(
        [StructField(name, StringType()) for name in next(csv.reader([header.value]))]
    )
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    line_options = (
        {} if one_record_per_line else {"multiLine": True, "lineSep": line_sep}
    )
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **line_options, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest lossless type for each string column in a single scan.

    Spark's schema inference would read monetary amounts as doubles, convert timestamps to the
    session time zone and strip leading zeros from codes such as ``007``.
    """
    column_stats = df.selectExpr(
        *(_type_stats_sql(quoted(name)) for name in df.columns)
    ).first()
    return {
        name: _infer_type_from_stats(stats)
        for name, stats in zip(df.columns, column_stats)
    }


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and cast the columns in ``types`` by name. A value that cannot be cast raises an error.

    Missing columns are filled with their default, or null. Existing nulls are preserved.
    """

    def cast_column(name: str, data_type: str) -> Column:
        if name not in df.columns:
            return F.lit((defaults or {}).get(name)).cast(data_type)
        column = quoted(name)
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a valid {data_type}: "), column)
        )
        return F.coalesce(
            F.expr(f"try_cast({column} AS {data_type})"),
            F.when(F.isnotnull(column), cast_error),
        )

    return df.select(
        *(cast_column(name, data_type) for name, data_type in types.items())
    ).toDF(*types)


def _type_stats_sql(column: str) -> str:
    """Build a SQL aggregate of a column's value kinds and maximum lengths before and after the decimal point."""
    value_kind = f"""CASE
        WHEN {column} IS NULL THEN 0
        WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN {_ValueKind.NUMBER}
        WHEN {column} RLIKE r'{_DATETIME_PATTERN}' AND try_cast({column} AS TIMESTAMP_NTZ) IS NOT NULL THEN {_ValueKind.MOMENT}
        WHEN {column} IN ('true', 'false') THEN {_ValueKind.BOOLEAN}
        ELSE {_ValueKind.TEXT} END"""
    decimal_pos = f"instr({column}, '.')"
    length = f"octet_length({column})"
    return f"""struct(
        bit_or({value_kind}) AS shapes,
        max(if({decimal_pos} > 0, {decimal_pos} - 1, {length})) AS digits,
        max(if({decimal_pos} > 0, {length} - {decimal_pos}, 0)) AS scale)"""


def _infer_type_from_stats(stats: Row) -> str:
    if stats.shapes == _ValueKind.BOOLEAN:
        return "boolean"
    if stats.shapes == _ValueKind.MOMENT:
        return "date" if stats.digits == len("YYYY-MM-DD") else "timestamp_ntz"
    if (
        stats.shapes != _ValueKind.NUMBER
        or stats.digits + stats.scale > _MAX_DECIMAL_DIGITS
    ):
        return "string"
    precision = max(stats.digits + stats.scale, _COMPACT_DECIMAL_DIGITS)
    is_integer = stats.scale == 0 and precision == _COMPACT_DECIMAL_DIGITS
    return "bigint" if is_integer else f"decimal({precision},{stats.scale})"
