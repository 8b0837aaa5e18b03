"""Jobs that answer one business question each.

Jobs that take ``warehouse_dir`` read the facts and marts stored there. If it is omitted, they
compute only the tables they need from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analysis import adhoc, payments, sales, shoppers
from starmart.history.jobs import snapshot_merchants
from starmart.plans.activity import paid_lines
from starmart.plans.conformed.facts import PAYMENTS
from starmart.plans.conformed.star import PAYMENT_MEASURES, ConformedStar
from starmart.plans.layered.star import LayeredStar
from starmart.plans.staging import Staging
from starmart.quality.checks import UniqueCombination
from starmart.quality.publish import validate_staged_tables
from starmart.settings import DEFAULTS, Settings
from starmart.sources.warehouse import ZoneTransaction, Warehouse


def revenue_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row of settled net revenue, order count and average order value from the layered warehouse."""
    return sales.compute_sales_kpis(
        LayeredStar(spark, source_dir, warehouse_dir, settings).sales()
    )


def merchant_drop(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the five merchants with the largest settled revenue drop from the prior to the recent period."""
    mart = LayeredStar(spark, source_dir, warehouse_dir, settings).table(
        "mart_merchant_daily"
    )
    return sales.get_top_revenue_drops(mart, settings.prior, settings.recent)


def sales_decomposition(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare carts, conversion and average order value across both periods to explain the change in sales."""
    funnel = LayeredStar(spark, source_dir, warehouse_dir, settings).funnel(
        settings.compared
    )
    return sales.decompose_sales(funnel, settings.prior, settings.recent)


def stockout_revenue_drop(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much of each merchant's fortnightly revenue change comes from products now out of stock."""
    staging = Staging(spark, source_dir)
    order_lines = paid_lines(
        staging, "activity_date", "merchant_id", "product_id", "net_amount"
    )
    return sales.compute_stockout_impact(
        order_lines, staging.products, settings.prior, settings.recent_to_date
    )


def peak_hours(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the six hours of the day with the most payment attempts."""
    mart = LayeredStar(spark, source_dir, warehouse_dir, settings).table(
        "mart_hourly_transactions"
    )
    return payments.get_peak_hours(mart)


def payment_incident_triage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each payment method's declines and top decline reason on the incident day with other days."""
    star = ConformedStar(spark, source_dir, warehouse_dir, settings)
    attempts = star.flat(
        PAYMENTS, "activity_date", "payment_method", "decline_reason", *PAYMENT_MEASURES
    )
    return payments.compare_incident_declines(
        attempts, settings.incident_day, settings.min_attempts
    )


def payment_retry_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count initially declined orders recovered by a retry, by payment method and decline reason."""
    return payments.compute_retry_recovery(Staging(spark, source_dir).transactions)


def revenue_cash_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's booked revenue with its cash movements, distinguishing refunds from mismatches."""
    staging = Staging(spark, source_dir)
    return payments.reconcile_revenue_with_cash(
        staging.orders, staging.order_items, staging.transactions
    )


def mart_refunds_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the daily mart of settled sales, refunds and time to refund, validate its grain and publish it."""
    staging = Staging(spark, source_dir)
    table_name = "mart_refunds_daily"
    mart = payments.aggregate_daily_refunds(
        staging.orders, staging.order_items, staging.transactions, settings.calendar
    )
    transaction = ZoneTransaction(
        Warehouse(spark, warehouse_dir).zone(ConformedStar.zone_name)
    )
    transaction.stage(table_name, mart)
    validate_staged_tables(
        transaction, [UniqueCombination(table_name, "order_date,ship_country")]
    )
    transaction.publish()
    return transaction.read(table_name)


def returning_shopper_cohorts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each weekly cohort of registered users that orders again in later weeks."""
    staging = Staging(spark, source_dir)
    return shoppers.compute_weekly_cohort_retention(
        staging.orders, staging.users, settings.calendar
    )


def sql_over_views(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    script: str = adhoc.SALES_MIX_SQL,
) -> DataFrame:
    """Run SQL on views of the layered models and stored history tables (default: monthly sales mix)."""
    adhoc.register_model_views(LayeredStar(spark, source_dir, warehouse_dir, settings))
    if warehouse_dir:
        adhoc.register_history_views(Warehouse(spark, warehouse_dir))
    return adhoc.run_script(spark, script)


def sql_over_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    script: str = adhoc.TIER_MOVES_SQL,
) -> DataFrame:
    """Run SQL on ``merchants_snapshot`` and the layered models (default: revenue before and after tier changes).

    Stored history is never modified. Without ``warehouse_dir``, a temporary history is built from the extracts first.
    """
    if warehouse_dir is None:
        temp_warehouse = Warehouse(spark)
        snapshot_merchants(spark, source_dir, temp_warehouse.folder)
        adhoc.register_history_views(temp_warehouse)
    return sql_over_views(spark, source_dir, warehouse_dir, settings, script)
