"""Jobs that build one conformed table directly from the sources, or return one view.

A table job creates or replaces its table in the ``conformed_tables`` zone of ``warehouse_dir``, then
reads it back and returns it. Sequential keys shift when a member is added or removed, so these jobs
never modify the star written by ``build_conformed_warehouse``. A view reads that star, or the
sources if no warehouse is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.conformed import views
from starmart.plans.conformed.star import ConformedStar
from starmart.settings import DEFAULTS, Settings


def conformed_dim_user(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the shopper dimension, with surrogate keys in shopper id order and no null attributes."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "dim_user", warehouse_dir
    )


def conformed_dim_merchant(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the merchant dimension, with validity dates and surrogate keys in merchant id order."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "dim_merchant", warehouse_dir
    )


def conformed_dim_product(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the products of known merchants, with price tiers and surrogate keys in product id order."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "dim_product", warehouse_dir
    )


def conformed_fact_order_item(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the revenue fact at one row per order line, mapping unmatched keys to unknown members."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "fact_order_item", warehouse_dir
    )


def conformed_fact_transaction(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the payments fact at one row per attempt, mapping unmatched methods to the unknown member."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "fact_transaction", warehouse_dir
    )


def conformed_fact_cart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cart fact at exactly one row per non-empty cart."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "fact_cart", warehouse_dir
    )


def conformed_mart_merchant_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the daily merchant scorecard, including sales with an unknown merchant or date."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "mart_merchant_daily", warehouse_dir
    )


def conformed_mart_hourly_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write payment totals per date and hour, from deduplicated attempts."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "mart_hourly_transactions", warehouse_dir
    )


def conformed_mart_funnel_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the daily funnel, from deduplicated carts, order lines and payment attempts."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "mart_funnel_daily", warehouse_dir
    )


def mart_payment_health_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each payment method's daily outcomes with its most common decline reason."""
    return ConformedStar(spark, source_dir, settings=settings).store(
        "mart_payment_health_daily", warehouse_dir
    )


def v_sales_line(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every order line, paid or not, with its date, hour, merchant, product and shopper."""
    return views.SALES_LINE.read(
        ConformedStar(spark, source_dir, warehouse_dir, settings)
    )


def v_payment_attempt(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every payment attempt with its date, hour, method and shopper."""
    return views.PAYMENT_ATTEMPT.read(
        ConformedStar(spark, source_dir, warehouse_dir, settings)
    )


def v_cart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every non-empty cart with its date, hour, dominant merchant and acquisition channel."""
    return views.CART.read(ConformedStar(spark, source_dir, warehouse_dir, settings))


def v_merchant_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return settled orders, revenue, commission and margin per merchant and day."""
    return views.MERCHANT_DAY.read(
        ConformedStar(spark, source_dir, warehouse_dir, settings)
    )


def v_hour_of_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return payment volume per hour of day, for weekdays and weekends."""
    return views.HOUR_OF_DAY.read(
        ConformedStar(spark, source_dir, warehouse_dir, settings)
    )
