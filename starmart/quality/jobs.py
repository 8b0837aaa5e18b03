"""Jobs that check or audit the sources and the warehouse.

Jobs given a ``warehouse_dir`` inspect the tables stored there as is. Without it,
they inspect the tables that a build from the sources would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.builds import layered as layered_build
from starmart.builds.conformed import stage_dimensions_and_facts
from starmart.codes import (
    CART_STATUSES,
    MERCHANT_TIERS,
    PAYMENT_METHODS,
    TRANSACTION_STATUSES,
    UNKNOWN,
)
from starmart.functions.columns import translate
from starmart.operators.frames import add_label_columns, union_all
from starmart.operators.sizing import estimate_partition_count
from starmart.plans.activity import line_tasks
from starmart.plans.conformed.facts import SALES
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.intermediate import aggregate_payments_by_order
from starmart.plans.layered.star import LayeredStar
from starmart.plans.staging import Staging
from starmart.quality import assertions, audits, suite
from starmart.quality.checks import Relationship
from starmart.quality.constraints import CONSTRAINTS, PARENT_TABLES
from starmart.quality.runner import build_check_report, find_failing_values
from starmart.settings import DEFAULTS, Settings
from starmart.sources.reader import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import Warehouse

# The coded source columns and their declared values, if any.
CODED_COLUMNS = {
    "raw_merchants": {"tier": MERCHANT_TIERS},
    "raw_products": {"status": None},
    "raw_carts": {"status": CART_STATUSES},
    "raw_orders": {"status": None},
    "raw_transactions": {
        "status": TRANSACTION_STATUSES,
        "payment_method": [method.code for method in PAYMENT_METHODS],
        "decline_reason": None,
    },
}

# These tables are loaded by appending, so a retried load produces duplicate keys.
_APPEND_ONLY_TABLES = (
    "raw_carts",
    "raw_cart_items",
    "raw_orders",
    "raw_order_items",
    "raw_transactions",
)

_SOURCE_CONSTRAINTS = [
    check for table in RAW_TABLES for check in suite.build_source_checks(table)
]


def check_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 19 key and referential integrity checks on the raw tables."""
    return build_check_report(
        spark, Sources(spark, source_dir).read, suite.SOURCE_CHECKS
    )


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations per source constraint, to show what validation would reject and why."""
    return build_check_report(
        spark, Sources(spark, source_dir).read, _SOURCE_CONSTRAINTS
    )


def check_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 25 key, accepted value and range checks on the staging views."""
    return build_check_report(
        spark, Staging(spark, source_dir).table, suite.STAGING_CHECKS
    )


def list_check_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the failing values of every source and staging check, for troubleshooting."""
    return find_failing_values(
        Staging(spark, source_dir).table, [*suite.SOURCE_CHECKS, *suite.STAGING_CHECKS]
    )


def check_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the 25 checks on the six layered dimensions."""
    return build_check_report(
        spark,
        LayeredStar(spark, source_dir, warehouse_dir, settings).table,
        suite.DIMENSION_CHECKS,
    )


def check_facts_and_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the 26 grain, null and referential integrity checks on the layered facts and marts."""
    star = LayeredStar(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, settings
    )
    if warehouse_dir is None:
        layered_build.build(star)
    return build_check_report(spark, star.table, suite.FACT_AND_MART_CHECKS)


def check_conformed_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the 66 key, null, flag and referential integrity checks on the three conformed facts."""
    star = ConformedStar(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, settings
    )
    if warehouse_dir is None:
        stage_dimensions_and_facts(star)
    return build_check_report(spark, star.table, suite.CONFORMED_CHECKS)


def check_source_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that the sales fact reconciles with the source to the cent, and count mismatched orders."""
    star = LayeredStar(spark, source_dir, warehouse_dir, settings)
    return assertions.source_reconciliation(star.sales(), star.table("raw_order_items"))


def check_unknown_member_share(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that at most 1% of sales reference an unknown merchant, product or user."""
    fact_name = "fct_order_items"
    fact = LayeredStar(spark, source_dir, warehouse_dir, settings).table(fact_name)
    return add_label_columns(
        assertions.unknown_member_share(fact, suite.SALES_MEMBER_KEYS),
        fact_name=fact_name,
    )


def check_mart_agreement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that the merchant mart reconciles with the settled revenue of the sales fact."""
    star = LayeredStar(spark, source_dir, warehouse_dir, settings)
    sales, mart = star.sales_and_revenue_mart()
    return assertions.mart_agreement(mart, sales)


def check_no_fan_out(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that joining per-order payments preserves revenue, and measure how much raw attempts would inflate it."""
    star = LayeredStar(spark, source_dir, warehouse_dir, settings)
    attempts = star.staging.transactions
    return assertions.measure_join_fan_out(
        star.sales(),
        {"per_order": aggregate_payments_by_order(attempts), "per_attempt": attempts},
    )


def check_conversion_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the carts that are marked converted without an order, or vice versa."""
    staging = Staging(spark, source_dir)
    return assertions.find_conversion_flag_mismatches(
        assertions.with_reported_conversion(staging.carts, staging.orders)
    )


def find_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicates in source keys and unique columns, distinguishing retried loads from conflicting records."""
    sources = Sources(spark, source_dir)
    unique_keys = [(table, RAW_TABLES[table].key) for table in _APPEND_ONLY_TABLES]
    unique_keys += [
        (table, (column,))
        for table, constraints in CONSTRAINTS.items()
        for column in constraints.unique
    ]
    return union_all(
        add_label_columns(
            audits.find_duplicate_keys(sources.read(table), key),
            table_name=table,
            key_name=",".join(key),
        )
        for table, key in unique_keys
    )


def find_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source foreign key values that have no parent row, with the row count for each."""
    relationship_checks = [
        check for check in _SOURCE_CONSTRAINTS if isinstance(check, Relationship)
    ]
    return find_failing_values(
        Sources(spark, source_dir).read, relationship_checks
    ).select(
        F.col("table_name").alias("child_table"),
        "column_name",
        translate("column_name", PARENT_TABLES, UNKNOWN).alias("parent_table"),
        F.col("failing_value").alias("missing_value"),
        F.col("n_records").alias("orphan_rows"),
    )


def find_bad_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source quantities, prices, costs and discounts that are null or out of range."""
    sources = Sources(spark, source_dir)
    return union_all(
        add_label_columns(
            audits.find_invalid_measures(
                sources.read(table),
                RAW_TABLES[table].key,
                constraints.positive,
                constraints.non_negative,
            ),
            table_name=table,
        )
        for table, constraints in CONSTRAINTS.items()
        if constraints.measures
    )


def audit_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows per value of every coded source column, flagging undeclared values."""
    sources = Sources(spark, source_dir)
    return union_all(
        add_label_columns(
            audits.value_counts(sources.read(table), accepted_values), table_name=table
        )
        for table, accepted_values in CODED_COLUMNS.items()
    )


def audit_fact_health(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the sales fact's duplicates, null amounts, unresolved keys and revenue drift in one row."""
    star = LayeredStar(spark, source_dir, warehouse_dir, settings)
    fact, mart = star.sales_and_revenue_mart(
        "order_id", "line_no", "user_sk", "product_sk", "date_key"
    )
    return audits.summarize_fact_health(fact, mart, star.staging.order_items)


def reconcile_builds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the sales facts of the two builds by day, and break down any difference by cause."""
    layered = LayeredStar(spark, source_dir, warehouse_dir, settings)
    conformed = ConformedStar(spark, source_dir, warehouse_dir, settings)
    columns = ("activity_date", "order_id", "line_no", "is_settled", "net_amount")
    num_partitions = (
        estimate_partition_count("order_id", conformed.table(SALES.table))
        if warehouse_dir
        else line_tasks(conformed.staging)
    )
    return audits.compare_build_revenue(
        layered.sales(),
        conformed.flat(SALES, *columns),
        settings.calendar,
        num_partitions,
    )
