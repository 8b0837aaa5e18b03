"""Jobs that each build one layered model directly from the sources.

Table jobs create or replace their table in ``warehouse_dir``, then read it back and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.layered import intermediate
from starmart.plans.layered.star import LayeredStar
from starmart.plans.staging import Staging
from starmart.settings import DEFAULTS, Settings


def int_order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with their user, order time, commission, cost and margin, using business keys."""
    staging = Staging(spark, source_dir)
    lines = intermediate.order_lines(
        staging.order_items, staging.orders, staging.products, staging.merchants
    )
    return lines.select(
        "order_id",
        "line_no",
        "user_id",
        "merchant_id",
        "product_id",
        "ordered_at",
        "is_settled",
        "units",
        "unit_price",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "commission_amount",
        "cost_amount",
        "margin_amount",
    )


def int_cart_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size, list value and dominant merchant of each cart containing a known product."""
    staging = Staging(spark, source_dir)
    return intermediate.build_cart_contents(
        staging.cart_items, staging.products, staging.tasks("raw_cart_items", "cart_id")
    )


def int_payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payment attempts by order, so they can be joined to sales without fan-out."""
    return intermediate.aggregate_payments_by_order(
        Staging(spark, source_dir).transactions
    )


def dim_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the user dimension, including tenure buckets and excluding email."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "dim_users", warehouse_dir
    )


def dim_merchants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the current merchant snapshot as a dimension with validity dates."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "dim_merchants", warehouse_dir
    )


def dim_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the product dimension, with each product's merchant name and price tier."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "dim_products", warehouse_dir
    )


def dim_payment_methods(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the payment method dimension, derived from attempts so that new methods get their own rows."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "dim_payment_methods", warehouse_dir
    )


def fct_order_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the sales fact: every order line with its keys, commission, cost and margin."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "fct_order_items", warehouse_dir
    )


def fct_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the payments fact: every attempt with its keys, outcome flags and amounts."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "fct_transactions", warehouse_dir
    )


def fct_carts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the carts fact: every non-empty cart with its value, merchant and conversion."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "fct_carts", warehouse_dir
    )


def mart_merchant_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the merchant scorecard: settled orders, revenue, commission and margin per day."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "mart_merchant_daily", warehouse_dir
    )


def mart_hourly_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write payment attempts and outcomes per date and hour, for peak load and staffing analysis."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "mart_hourly_transactions", warehouse_dir
    )


def mart_funnel_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the funnel mart: carts, settled sales and declines per day."""
    return LayeredStar(spark, source_dir, settings=settings).store(
        "mart_funnel_daily", warehouse_dir
    )
