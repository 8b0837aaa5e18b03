"""Data profiling and control totals, computed in a single scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from starmart.operators.frames import union_all


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column, returning one row per ``table_name`` and ``column_name``.

    Each row has the column's ``data_type`` and ``null_count`` and the table's ``row_count``.
    ``total`` is the sum for decimal columns and ``is_`` flags, and null for all other columns.
    """
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    fields = {f"c{position}": field for position, field in enumerate(df.schema.fields)}
    null_counts_sql = ", ".join(f"count(*) - count({column})" for column in fields)
    totals_sql = ", ".join(
        _control_total_sql(column, field) for column, field in fields.items()
    )
    stats = df.toDF(*fields).agg(
        F.count("*").alias("row_count"),
        F.lit(df.columns).alias("column_name"),
        F.lit([data_type for _, data_type in df.dtypes]).alias("data_type"),
        F.expr(f"array({null_counts_sql}) AS null_count"),
        F.expr(f"array({totals_sql}) AS total"),
    )
    column_stats = F.arrays_zip("column_name", "data_type", "null_count", "total")
    return stats.select(
        F.lit(table_name).alias("table_name"), "row_count", F.inline(column_stats)
    )


def _control_total_sql(column: str, field: StructField) -> str:
    if isinstance(field.dataType, DecimalType):
        total = f"coalesce(sum({column}), 0)"
    elif field.name.startswith("is_"):
        total = f"coalesce(sum(try_cast({column} AS INT)), 0)"
    else:
        total = "NULL"
    return f"CAST({total} AS DECIMAL(28,4))"
