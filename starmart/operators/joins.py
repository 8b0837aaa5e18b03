"""Skew-tolerant joins that guard against accidental row loss and fan-out.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only when both sides
read directly from a shuffle, and never on the right side of a left join. These operators arrange
their inputs so that AQE can always split. None of them forces a broadcast: Spark decides from
runtime statistics.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN_HASH_KEY
from starmart.functions.columns import sql_exprs, fill_null
from starmart.operators.frames import union_all
from starmart.operators.sizing import repartition_by_keys

_PLACEHOLDER_ROW_COUNT = 4096


def prepare_for_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame that was just grouped or joined by ``key`` for a potentially skewed join.

    Spark would otherwise reuse its partitioning and run the join in the same stage, where AQE cannot split
    partitions. Replacing the key with an equivalent expression forces a new shuffle on this side.
    """
    return df.withColumn(key, F.greatest(key, key))


def select_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key``, prepared for a skew join."""
    return prepare_for_skew_join(df.select(key).distinct(), key)


def named_by(table: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``batch`` and return its distinct rows, prepared for a skew join.

    When the batch is small, Spark broadcasts its keys, and the table is scanned but not shuffled.
    """
    return prepare_for_skew_join(
        table.join(
            select_distinct_keys(batch, join_key), join_key, "left_semi"
        ).distinct(),
        join_key,
    )


def find_orphan_keys(parent: DataFrame, children: Sequence[DataFrame]) -> DataFrame:
    """Return each non-null ``value`` missing from ``parent``, with an ``n_records`` array of row counts per child.

    All inputs must have one column. Values are pre-aggregated before a single shuffle, with no sort or join.
    """
    tagged = (
        df.toDF("value").withColumn("side", F.lit(index))
        for index, df in enumerate([*children, parent])
    )
    child_counts = [
        F.count_if(F.col("side") == index) for index in range(len(children))
    ]
    grouped = union_all(tagged).filter("value IS NOT NULL").groupBy("value")
    value_counts = grouped.agg(
        F.array(*child_counts).alias("n_records"), F.max("side").alias("last_side")
    )
    return value_counts.filter(F.col("last_side") < len(children)).drop("last_side")


def flag_members(
    df: DataFrame, keys: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether ``join_key`` is in ``keys``, which must be unique."""
    members = keys.select(join_key, F.lit(True).alias(flag_column))
    flagged = df.join(members, join_key, "left")
    return flagged.select(*df.columns, fill_null(flag_column, False).alias(flag_column))


def lookup_key(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    surrogate_key: str,
    current_only: bool = False,
    missing: object = UNKNOWN_HASH_KEY,
) -> DataFrame:
    """Look up the dimension's ``surrogate_key``. Unmatched rows are kept and assigned ``missing``."""
    if current_only:
        dimension = dimension.filter("CAST(is_current AS BOOLEAN)")
    return df.join(
        dimension.select(join_key, surrogate_key), join_key, "left"
    ).withColumn(surrogate_key, fill_null(surrogate_key, missing))


def join_deduplicated(
    df: DataFrame,
    parents: DataFrame,
    join_key: str,
    columns: Collection[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join ``df`` to ``parents``, dropping exact duplicates on both sides.

    ``columns`` must include the key of ``df``; no other columns are read or shuffled. ``df`` is
    deduplicated after the join, reusing its partitioning to save a shuffle. Given ``num_partitions``
    (from ``estimate_partition_count``), ``df`` is instead repartitioned once for both steps.
    """
    required_columns = {join_key, *columns}
    parents = parents.select(
        *(name for name in parents.columns if name in required_columns)
    ).distinct()
    df = df.select(*(name for name in df.columns if name in required_columns))
    if num_partitions:
        return (
            repartition_by_keys(df, num_partitions, join_key)
            .distinct()
            .join(prepare_for_skew_join(parents, join_key), join_key)
        )
    return df.join(prepare_for_skew_join(parents, join_key), join_key).distinct()


def skewed_left_join(
    left: DataFrame, right: DataFrame, join_key: str, num_partitions: int | None = None
) -> DataFrame:
    """Left join two DataFrames where ``right`` may be heavily skewed on the join key.

    Runs as an inner join, which AQE can split on both sides. Unmatched rows join to null placeholder rows,
    salted by a hash of the key to distribute them too. An ``estimate_partition_count`` result for both sides
    indicates that no key is skewed, so passing it as ``num_partitions`` skips the extra shuffle.
    """
    if num_partitions:
        return repartition_by_keys(left, num_partitions, join_key).join(
            repartition_by_keys(right, num_partitions, join_key), join_key, "left"
        )
    flagged = flag_members(
        left, right.select(join_key).distinct(), join_key, "is_matched"
    )
    salt_sql = (
        f"if(is_matched, NULL, pmod(xxhash64({join_key}), {_PLACEHOLDER_ROW_COUNT}))"
    )
    salted_left = flagged.selectExpr(
        "*",
        f"struct(if(is_matched, {join_key}, NULL) AS value, {salt_sql} AS blank) AS sought",
    )
    right_parts = [
        right.dropna(subset=join_key).withColumnRenamed(join_key, "sought"),
        left.sparkSession.range(_PLACEHOLDER_ROW_COUNT, numPartitions=1).toDF("blank"),
    ]
    padded_right = union_all(right_parts, fill_missing=True).withColumn(
        "sought", F.expr("struct(sought AS value, blank)")
    )
    return salted_left.join(padded_right, "sought").select(
        *dict.fromkeys([join_key, *left.columns, *right.columns])
    )


def point_in_time_join(
    df: DataFrame, history: DataFrame, key: str | Sequence[str], date_column: str
) -> DataFrame:
    """Join each row to the SCD Type 2 version effective on ``date_column``, or to nulls if there is none.

    ``history`` has a half-open ``valid_from`` to ``valid_to`` date range and an ``is_current`` flag. This is
    an equi-join on ``key``, so a row is compared only with its own key's versions, at most one per extract.
    """
    key_aliases = {
        name: f"version_of_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    keys_match = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    join_condition = F.expr(
        f"{keys_match} AND {date_column} >= valid_from AND (is_current OR {date_column} < valid_to)"
    )
    return df.join(
        history.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def drill_across(
    spine: DataFrame, facts: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join facts that are already aggregated to ``keys`` onto ``spine``.

    A fact's measures default to 0 where it has no matching row.
    """
    for fact in facts:
        measures = [name for name in fact.columns if name not in keys]
        spine = spine.join(fact, list(keys), "left").fillna(0, measures)
    return spine


def merge_aggregates(
    aggregates: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge aggregates into one row per key found in any of them. Missing measures are null.

    Key matching is null-safe. With no keys, this combines single-row totals without a join.
    """
    if len(aggregates) == 1:
        return aggregates[0]
    unioned = union_all(aggregates, fill_missing=True)
    measures = [
        f"max(`{name}`) AS `{name}`" for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sql_exprs(*measures))
