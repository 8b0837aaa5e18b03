"""Row numbering and ranking without shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.columns import ColumnOrName
from starmart.session import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def add_sequential_key(
    df: DataFrame, order_by: Sequence[str], key_column: str
) -> DataFrame:
    """Prepend ``key_column``, numbering the rows consecutively from 1 in ascending ``order_by`` order.

    The rows are range-partitioned, and each partition is offset by the row count of all preceding
    partitions. Range bounds are sampled, so the sorted rows are checkpointed to ensure that both passes
    and any retried task see the same partitions. One count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS range_position",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    return sorted_df.select(
        F.expr(f"{offset_sql} + range_position").alias(key_column), *df.columns
    )


def add_unique_key(df: DataFrame, grain: Sequence[str], key_column: str) -> DataFrame:
    """Prepend a unique but non-consecutive ``key_column`` without a shuffle.

    A single integer ``grain`` column is reused as the key. Otherwise rows are sorted and then
    numbered within each partition, so that a retried task assigns the same keys.
    """
    if len(grain) == 1 and isinstance(df.schema[grain[0]].dataType, IntegralType):
        return df.selectExpr(f"bigint({grain[0]}) AS {key_column}", "*")
    return df.sortWithinPartitions(*grain).selectExpr(
        f"monotonically_increasing_id() + 1 AS {key_column}", "*"
    )


def top_one_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value in each group. End ``order_by`` with a tie-breaker.

    Uses an aggregate rather than a window, so skewed groups are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    top_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("best")
    )
    return top_rows.select(
        *(name if name in keys else f"best.{name}" for name in df.columns)
    )


def rank_top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, with their rank as the first column.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are combined and ranked.
    """
    entry = F.struct(
        F.struct(*order_by).alias("place"), F.struct(*df.columns).alias("row")
    )
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_k.select(F.posexplode("entries")).selectExpr(
        f"pos + 1 AS {rank_column}", "col.row.*"
    )
