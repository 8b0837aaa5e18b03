"""Validate the raw tables against source constraints, splitting them into accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import add_label_columns, union_all
from starmart.operators.joins import flag_members, find_orphan_keys
from starmart.quality.checks import TableLoader
from starmart.quality.constraints import CONSTRAINTS, PARENT_TABLES, Constraints
from starmart.session import map_concurrently, spool
from starmart.sources.reader import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import ZoneTransaction, Warehouse

ACCEPTED = "accepted"

# Parent tables are validated first so that rejections cascade to child rows.
_VALIDATION_ORDER = (
    ("raw_users", "raw_merchants"),
    ("raw_products", "raw_carts"),
    ("raw_orders",),
    ("raw_cart_items", "raw_order_items", "raw_transactions"),
)


def classify_rows(
    df: DataFrame,
    constraints: Constraints,
    load_accepted: TableLoader,
    key: Sequence[str] = (),
) -> DataFrame:
    """Label each row with the first matching ``outcome``.

    In order: ``repeat`` for every duplicate after the first occurrence, then ``not_null``, ``check``,
    ``unique``, ``reference`` against the parent tables from ``load_accepted``, and otherwise ``accepted``.
    Duplicates are counted before the shuffle and returned as a single row with their ``row_count``.
    Rows that share the table's key are assumed to be duplicates; ``find_repeated_keys`` shows if they aren't.

    Violating values are computed from their column alone and materialized, so Spark knows their
    size. Small sets are broadcast, in which case only rows with a duplicate ``key`` are shuffled.
    """
    flagged = deduplicated = _deduplicate_with_counts(df, key or df.columns)
    violations = {}
    for name in constraints.unique:
        violations[name, f"{name}_is_shared"] = _find_duplicate_keys(
            deduplicated, [name]
        )
    for name in constraints.foreign_keys:
        orphan_keys = find_orphan_keys(
            load_accepted(PARENT_TABLES[name]).select(name), [df.select(name)]
        )
        violations[name, f"{name}_is_missing"] = orphan_keys.select(
            F.col("value").alias(name)
        )
    for (name, flag), values in zip(
        violations, map_concurrently(df.sparkSession, spool, violations.values())
    ):
        flagged = flag_members(flagged, values, name, flag)

    required_columns = [name for name in df.columns if name not in constraints.nullable]
    outcome = (
        F.when(_any_of("{0} IS NULL", required_columns), "not_null")
        .when(_any_of("NOT ({0})", constraints.value_rules.values()), "check")
        .when(_any_of("{0}_is_shared", constraints.unique), "unique")
        .when(_any_of("{0}_is_missing", constraints.foreign_keys), "reference")
        .otherwise(ACCEPTED)
    )
    stack_expr = "stack(2, verdict, 1L, 'repeat', copies - 1) AS (outcome, row_count)"
    return (
        flagged.withColumn("verdict", outcome)
        .selectExpr(*df.columns, stack_expr)
        .filter("row_count > 0")
    )


def validate_sources(sources: Sources, warehouse: Warehouse) -> Warehouse:
    """Replace ``accepted/<table>`` and ``quarantine/<table>`` for all eight raw tables.

    Returns the accepted zone, which can be used as the source directory of any other job.
    """
    accepted_txn = ZoneTransaction(warehouse.zone(ACCEPTED))
    quarantine_txn = ZoneTransaction(warehouse.zone("quarantine"))
    rejected: dict[str, DataFrame] = {}

    def validate_table(name: str) -> None:
        df = sources.read(name)
        classified = classify_rows(
            df, CONSTRAINTS[name], accepted_txn.read, RAW_TABLES[name].key
        )
        is_accepted = F.col("outcome") == ACCEPTED
        version, rejected[name] = accepted_txn.zone.table(name).stage_passing(
            classified, is_accepted, df.columns
        )
        accepted_txn.add(name, version)

    for tables in _VALIDATION_ORDER:
        map_concurrently(sources.spark, validate_table, tables)
    map_concurrently(
        sources.spark, lambda name: quarantine_txn.stage(name, rejected[name]), rejected
    )
    quarantine_txn.publish()
    accepted_txn.publish()
    return accepted_txn.zone


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count rows per table and outcome in the stored results of ``validate_sources``."""
    table_outcomes = []
    for name in CONSTRAINTS:
        accepted = (
            warehouse.zone(ACCEPTED)
            .read(name)
            .selectExpr(f"'{ACCEPTED}' AS outcome", "1L AS row_count")
        )
        rejected = (
            warehouse.zone("quarantine").read(name).select("outcome", "row_count")
        )
        table_outcomes.append(
            add_label_columns(accepted.unionByName(rejected), table_name=name)
        )
    return (
        union_all(table_outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).count().filter("count > 1").drop("count")


def _deduplicate_with_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct rows with their count in ``copies``. A key hash collision only costs a full-row comparison."""
    key_hash = F.xxhash64(*key).alias("key_hash")
    duplicate_hashes = spool(_find_duplicate_keys(df, key).select(key_hash).distinct())
    flagged = flag_members(
        df.select("*", key_hash), duplicate_hashes, "key_hash", "may_repeat"
    )
    counted = (
        flagged.filter("may_repeat")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        flagged.filter("NOT may_repeat")
        .selectExpr(*df.columns, "1L AS copies")
        .unionByName(counted)
    )


def _any_of(template: str, operands: Iterable[str]) -> Column:
    return F.expr(
        " OR ".join(["false", *(template.format(operand) for operand in operands)])
    )
