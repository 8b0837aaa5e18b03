"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a code list or run report. Missing fields are null.

    Unlike ``createDataFrame`` on a list, this starts no Python worker and its size is known to the optimizer.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = F.lit(json.dumps(list(rows), default=str))
    parsed = F.from_json(rows_json, ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree keeps plan analysis near linear; chained unions would reanalyse all earlier inputs at each step.
    midpoint = len(dfs) // 2
    left, right = (
        union_all(half, fill_missing) for half in (dfs[:midpoint], dfs[midpoint:])
    )
    return left.unionByName(right, allowMissingColumns=fill_missing)


def with_unknown_member(
    dimension: DataFrame, member: Mapping[str, object]
) -> DataFrame:
    """Append the unknown member row, which facts reference when a dimension lookup finds no match."""
    return dimension.unionByName(
        create_literal_df(dimension.sparkSession, [member], dimension.schema)
    )


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify these rows after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")
