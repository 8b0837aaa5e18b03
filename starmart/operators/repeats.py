"""Exact duplicate key counts for large tables, using partitions of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import sizing
from starmart.session import materialize

# The hash range is sized so that about this many rows collide by chance.
_CHANCE_MATCHES = 1000


def count_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return one row with the number of distinct keys that occur more than once. Nulls compare equal.

    Duplicates are rare, so map-side aggregation would hold a whole file in memory without shrinking the shuffle.
    Keys are repartitioned first, unless they are skewed. String keys are shuffled only if their hash is duplicated.
    """
    keys = keys.toDF(*(f"part_{i}" for i in range(len(keys.columns))))
    key_hash = F.xxhash64(*keys.columns)
    tasks = sizing.estimate_partition_count("mark", keys.select(key_hash.alias("mark")))
    if tasks and "string" in dict(keys.dtypes).values():
        hash_range = min(
            (tasks * sizing.ROWS_PER_TASK) ** 2 // _CHANCE_MATCHES + 1, 2**63 - 1
        )
        hashed_keys = keys.withColumn("mark", F.pmod(key_hash, F.lit(hash_range)))
        duplicate_hashes = materialize(
            _find_duplicates(hashed_keys.select("mark"), tasks)
        )
        if sizing.fits_one_task(duplicate_hashes):
            keys, tasks = (
                hashed_keys.join(
                    F.broadcast(duplicate_hashes), "mark", "left_semi"
                ).drop("mark"),
                None,
            )
    return _find_duplicates(keys, tasks).selectExpr("count(*) AS repeated_keys")


def _find_duplicates(keys: DataFrame, tasks: int | None) -> DataFrame:
    key_counts = (
        sizing.repartition_by_keys(keys, tasks, *keys.columns)
        .groupBy(*keys.columns)
        .count()
    )
    return key_counts.filter(F.col("count") > 1).drop("count")
