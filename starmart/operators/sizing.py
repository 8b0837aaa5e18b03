"""Partition sizing for large tables, based on row counts.

Adaptive query execution sizes partitions by compressed shuffle bytes and never creates more than the
session's shuffle partition count. Narrow rows take many times that size in each sort and hash table,
so stages that chain several of these get their partition count from here. Sizing never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all

ROWS_PER_TASK = 400_000

SALT_COLUMN = "key_piece"

_NUM_BUCKETS = 1024
# A hash join's build side cannot spill, but its task holds nothing else, so allow this multiple of ROWS_PER_TASK.
_HASHED_SHARES = 8


def fits_one_task(rows: DataFrame) -> bool:
    return rows.count() <= ROWS_PER_TASK


def estimate_partition_count(key: str, *tables: DataFrame) -> int | None:
    """Return the partition count that gives about ``ROWS_PER_TASK`` rows each when partitioning by ``key``.

    Returns None if the tables fit in one task or a skewed key is too large for one. Those cases are best left
    to Spark, which pre-aggregates skewed groups before the shuffle and splits skewed joins. Only ``key`` is read.
    """
    keys = union_all(table.select(key) for table in tables)
    if keys.isStreaming or (row_count := keys.count()) <= ROWS_PER_TASK:
        return None
    (max_bucket_size,) = (
        keys.groupBy(F.pmod(F.xxhash64(key), _NUM_BUCKETS))
        .count()
        .agg(F.max("count"))
        .first()
    )
    if max_bucket_size - row_count / _NUM_BUCKETS > ROWS_PER_TASK:
        return None
    return max(
        ceil(row_count / ROWS_PER_TASK),
        keys.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, or return them unchanged if ``tasks`` is None."""
    return rows.repartition(tasks, *keys) if tasks else rows


def apply_join_strategy(members: DataFrame) -> DataFrame:
    """Add a hint to ``members`` for a join with a large table, choosing the strategy by row count.

    Based on compressed size, Spark would either broadcast millions of narrow rows or sort the large table
    with all rows of a skewed key in one task. A shuffle hash join holds only one partition of ``members`` per task.
    """
    row_count = members.count()
    conf = members.sparkSession.conf
    if row_count <= ROWS_PER_TASK and not conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return F.broadcast(members)
    rows_per_partition = row_count / int(conf.get("spark.sql.shuffle.partitions"))
    return members.hint(
        "shuffle_hash"
        if rows_per_partition <= _HASHED_SHARES * ROWS_PER_TASK
        else "merge"
    )


def salt_skewed_keys(
    rows: DataFrame, lookups: Sequence[DataFrame], join_key: str, by: str
) -> list[DataFrame]:
    """Add ``SALT_COLUMN`` to ``rows`` and each lookup. Joining on it as well as ``join_key`` gives the same result.

    Keys with more than ``ROWS_PER_TASK`` rows are salted with a hash of the ``by`` column, and their lookup
    rows are replicated for each salt value. Only skewed keys are collected, which is at most one per task.
    """
    skewed_key_counts = dict(
        rows.groupBy(join_key).count().filter(F.col("count") > ROWS_PER_TASK).collect()
    )
    max_salts = ceil(max(skewed_key_counts.values(), default=1) / ROWS_PER_TASK)
    num_salts = F.when(
        F.isnull(join_key) | F.col(join_key).isin(list(skewed_key_counts)), max_salts
    ).otherwise(1)
    salted_lookups = (
        lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        for lookup in lookups
    )
    return [
        rows.withColumn(SALT_COLUMN, F.pmod(F.hash(by), num_salts)),
        *salted_lookups,
    ]
