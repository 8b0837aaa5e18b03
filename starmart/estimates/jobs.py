"""Jobs for approximate counts and quantiles, revenue trends, and cart and payment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.estimates import sketches
from starmart.estimates.models import CART_CONVERSION, DECLINE_RISK
from starmart.estimates.trend import fit_revenue_trends
from starmart.plans.activity import paid_lines
from starmart.plans.staging import Staging
from starmart.settings import DEFAULTS, Settings
from starmart.sources.warehouse import Warehouse

# Allowing for sketch error, this finds every product with at least 0.2% of lines and none below 0.1%.
_HOT_PRODUCT_SHARE = 0.0015


def approx_distinct_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store daily order and buyer sketches, and merge them to estimate distinct counts without double counting."""
    staging = Staging(spark, source_dir)
    lines_df = paid_lines(staging, "activity_date", "merchant_id", "user_id")
    sketches_df = sketches.build_daily_sketches(
        lines_df.filter(settings.calendar.contains("activity_date")), staging.merchants
    )
    return sketches.roll_up_sketches(
        Warehouse(spark, warehouse_dir)
        .zone("estimates")
        .store("daily_order_sketches", sketches_df)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean and the approximate median and upper quantiles of settled order value per shipping country."""
    return sketches.estimate_order_value_quantiles(
        paid_lines(Staging(spark, source_dir), "ship_country", "net_amount")
    )


def approx_hot_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the most frequent products in cart lines using a fixed-size sketch."""
    frequent_df = sketches.find_frequent_values(
        Staging(spark, source_dir).cart_items, "product_id", _HOT_PRODUCT_SHARE
    )
    return frequent_df.toDF("product_id", "approx_lines", "total_lines")


def merchant_revenue_trend(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each merchant's daily revenue trend and compute the shortfall against it over the last two weeks."""
    lines_df = paid_lines(
        Staging(spark, source_dir), "activity_date", "merchant_id", "net_amount"
    )
    return fit_revenue_trends(lines_df, settings.baseline, settings.recent_to_date)


def cart_conversion_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a conversion model on historical carts, save it, and score recent carts."""
    staging = Staging(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return CART_CONVERSION.train_and_score(staging, warehouse, settings.recent_start)


def decline_risk_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a baseline decline risk model, save it, and score recent payment attempts.

    The incident day is excluded from training so that it can be compared against the baseline.
    """
    staging = Staging(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return DECLINE_RISK.train_and_score(
        staging, warehouse, settings.recent_start, left_out=[settings.incident_day]
    )
