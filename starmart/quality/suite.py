"""Data quality check definitions: 100 for the layered warehouse, plus source and conformed fact constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from starmart.codes import (
    CART_STATUSES,
    MERCHANT_TIERS,
    PAYMENT_METHODS,
    TRANSACTION_STATUSES,
    UNKNOWN,
)
from starmart.functions.bands import DAYPARTS, PRICE_TIERS, TENURE_BUCKETS
from starmart.plans.conformed.facts import FACTS, Fact
from starmart.plans.layered.intermediate import aggregate_payments_by_order
from starmart.quality import assertions
from starmart.quality.checks import (
    AcceptedValues,
    Assertion,
    Check,
    BinaryFlag,
    NotNull,
    PositiveValue,
    PrimaryKey,
    Relationship,
    RowAssertion,
    Satisfies,
    TableLoader,
    Unique,
    UniqueCombination,
    unique_not_null_checks,
)
from starmart.quality.constraints import CONSTRAINTS, PARENT_TABLES
from starmart.sources.schemas import RAW_TABLES

# These keys should always resolve. date_key is excluded because the date dimension is bounded by design.
SALES_MEMBER_KEYS = ("merchant_sk", "product_sk", "user_sk")

_METHOD_FAMILIES = (
    *dict.fromkeys(method.family for method in PAYMENT_METHODS),
    UNKNOWN,
)

SOURCE_CHECKS = (
    *unique_not_null_checks("raw_users", "user_id", "email"),
    *unique_not_null_checks("raw_merchants", "merchant_id"),
    *unique_not_null_checks("raw_products", "product_id"),
    NotNull("raw_products", "merchant_id"),
    Relationship("raw_products", "merchant_id", "raw_merchants"),
    *unique_not_null_checks("raw_carts", "cart_id"),
    *unique_not_null_checks("raw_orders", "order_id"),
    NotNull("raw_orders", "user_id"),
    Relationship("raw_orders", "user_id", "raw_users"),
    *unique_not_null_checks("raw_transactions", "txn_id"),
    Unique("raw_transactions", "psp_ref"),
)

STAGING_CHECKS = (
    *unique_not_null_checks("stg_users", "user_id", copied_from="raw_users"),
    NotNull("stg_users", "user_country"),
    *unique_not_null_checks(
        "stg_merchants", "merchant_id", copied_from="raw_merchants"
    ),
    NotNull("stg_merchants", "merchant_tier"),
    AcceptedValues("stg_merchants", "merchant_tier", MERCHANT_TIERS),
    *unique_not_null_checks("stg_products", "product_id", copied_from="raw_products"),
    AcceptedValues("stg_products", "price_tier", PRICE_TIERS.labels),
    PositiveValue("stg_products", "list_price"),
    *unique_not_null_checks("stg_carts", "cart_id", copied_from="raw_carts"),
    AcceptedValues("stg_carts", "cart_status", CART_STATUSES),
    UniqueCombination("stg_cart_items", "cart_id,product_id"),
    PositiveValue("stg_cart_items", "quantity"),
    *unique_not_null_checks("stg_orders", "order_id", copied_from="raw_orders"),
    NotNull("stg_orders", "ordered_at"),
    UniqueCombination("stg_order_items", "order_id,line_no"),
    Relationship("stg_order_items", "order_id", "stg_orders"),
    PositiveValue("stg_order_items", "quantity"),
    *unique_not_null_checks(
        "stg_transactions", "txn_id", copied_from="raw_transactions"
    ),
    AcceptedValues("stg_transactions", "txn_status", TRANSACTION_STATUSES),
)

DIMENSION_CHECKS = (
    *unique_not_null_checks("dim_dates", "date_key", "date_day"),
    *unique_not_null_checks("dim_time_of_day", "time_key"),
    AcceptedValues("dim_time_of_day", "daypart", DAYPARTS.labels),
    *unique_not_null_checks("dim_users", "user_sk", "user_id"),
    AcceptedValues("dim_users", "tenure_bucket", TENURE_BUCKETS.labels),
    *unique_not_null_checks("dim_merchants", "merchant_sk", "merchant_id"),
    NotNull("dim_merchants", "commission_pct"),
    *unique_not_null_checks("dim_products", "product_sk", "product_id"),
    AcceptedValues("dim_products", "price_tier", PRICE_TIERS.labels),
    *unique_not_null_checks("dim_payment_methods", "payment_method_sk"),
    AcceptedValues("dim_payment_methods", "method_family", _METHOD_FAMILIES),
)

FACT_AND_MART_CHECKS = (
    UniqueCombination("fct_order_items", "order_id,line_no"),
    *unique_not_null_checks("fct_order_items", "order_item_sk"),
    NotNull("fct_order_items", "date_key"),
    NotNull("fct_order_items", "net_amount"),
    PositiveValue("fct_order_items", "units"),
    Relationship("fct_order_items", "date_key", "dim_dates"),
    Relationship("fct_order_items", "merchant_sk", "dim_merchants"),
    Relationship("fct_order_items", "product_sk", "dim_products"),
    Relationship("fct_order_items", "user_sk", "dim_users"),
    *unique_not_null_checks("fct_transactions", "txn_sk", "txn_id"),
    NotNull("fct_transactions", "decline_reason"),
    Relationship("fct_transactions", "payment_method_sk", "dim_payment_methods"),
    *unique_not_null_checks("fct_carts", "cart_sk", "cart_id"),
    Relationship("fct_carts", "merchant_sk", "dim_merchants"),
    UniqueCombination("mart_merchant_daily", "activity_date,merchant_id"),
    NotNull("mart_merchant_daily", "net_revenue"),
    UniqueCombination("mart_hourly_transactions", "activity_date,hour_24"),
    *unique_not_null_checks("mart_funnel_daily", "activity_date"),
)

_SALES_TABLE = "fct_order_items"


def _find_source_mismatches(tables: TableLoader) -> DataFrame:
    return assertions.source_reconciliation(
        tables(_SALES_TABLE), tables("raw_order_items")
    ).filter("NOT passed")


def _find_identity_violations(tables: TableLoader) -> DataFrame:
    return assertions.find_measure_identity_violations(tables(_SALES_TABLE))


def _has_unknown_sales_member() -> Column:
    return assertions.has_unknown_member(SALES_MEMBER_KEYS)


def _find_unknown_share_violations(tables: TableLoader) -> DataFrame:
    return assertions.unknown_member_share(
        tables(_SALES_TABLE), SALES_MEMBER_KEYS
    ).filter("NOT passed")


def _find_mart_mismatches(tables: TableLoader) -> DataFrame:
    return assertions.mart_agreement(
        tables("mart_merchant_daily"), tables(_SALES_TABLE)
    ).filter("NOT passed")


def _find_payment_fan_out(tables: TableLoader) -> DataFrame:
    payments = {"per_order": aggregate_payments_by_order(tables("stg_transactions"))}
    return assertions.measure_join_fan_out(tables(_SALES_TABLE), payments).filter(
        "NOT passed"
    )


ASSERTIONS = (
    Assertion(_SALES_TABLE, "", "source_reconciliation", _find_source_mismatches),
    RowAssertion(
        _SALES_TABLE,
        "",
        "measure_identity",
        _find_identity_violations,
        assertions.breaks_measure_identity,
    ),
    RowAssertion(
        _SALES_TABLE,
        "",
        "unknown_member_share",
        _find_unknown_share_violations,
        _has_unknown_sales_member,
        assertions.MAX_UNKNOWN_SHARE,
    ),
    Assertion(_SALES_TABLE, "", "mart_agreement", _find_mart_mismatches),
    Assertion(_SALES_TABLE, "", "no_fan_out", _find_payment_fan_out),
)

GENERIC_CHECKS = (
    *SOURCE_CHECKS,
    *STAGING_CHECKS,
    *DIMENSION_CHECKS,
    *FACT_AND_MART_CHECKS,
)
ALL_CHECKS = (*GENERIC_CHECKS, *ASSERTIONS)


def get_publish_checks(table: str) -> list[Check]:
    """Return the checks that gate publishing a layered table."""
    return [
        check
        for check in (*DIMENSION_CHECKS, *FACT_AND_MART_CHECKS)
        if check.table == table
    ]


def build_source_checks(table: str) -> list[Check]:
    """Build one check for each constraint that the source system declares on a raw table."""
    schema = RAW_TABLES[table]
    constraints = CONSTRAINTS[table]
    return [
        UniqueCombination(table, ",".join(schema.key)),
        *(Unique(table, name) for name in constraints.unique),
        *(
            NotNull(table, name)
            for name in schema.columns
            if name not in constraints.nullable
        ),
        *(
            Satisfies(table, name, rule)
            for name, rule in constraints.value_rules.items()
        ),
        *(
            Relationship(table, name, PARENT_TABLES[name])
            for name in constraints.foreign_keys
        ),
    ]


def build_fact_checks(fact: Fact) -> list[Check]:
    """Build the primary key, grain, not-null, flag and foreign key checks for a conformed fact."""
    columns = (fact.key, *fact.dimension_keys, *fact.columns.values())
    return [
        PrimaryKey(fact.table, fact.key),
        Unique(fact.table, ",".join(fact.grain)),
        *(NotNull(fact.table, name) for name in columns if name not in fact.optional),
        *(BinaryFlag(fact.table, name) for name in fact.flags),
        *(
            Relationship(fact.table, dimension.key, dimension.table)
            for dimension in fact.dimensions
        ),
    ]


CONFORMED_CHECKS = tuple(check for fact in FACTS for check in build_fact_checks(fact))
