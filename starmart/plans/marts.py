"""Mart aggregations shared by the layered and conformed builds.

Marts hold sums and counts, never ratios, so that they can be rolled up further. Facts are grouped
on their narrow keys; names and labels are joined to the much smaller result. Flags may be
booleans or 0/1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import NO_DECLINE_REASON
from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.money import money_sum
from starmart.operators.joins import drill_across

MERCHANT_ATTRIBUTES = (
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "merchant_tier",
)
MERCHANT_MEASURES = (
    "orders",
    "units",
    "gross_revenue",
    "discounts",
    "net_revenue",
    "commission",
    "margin",
    "aov_numerator",
    "aov_denominator",
)
HOURLY_COLUMNS = (
    "activity_date",
    "day_name",
    "is_weekend",
    "hour_24",
    "hour_label",
    "daypart",
    "attempts",
    "approvals",
    "declines",
    "approved_amount",
    "declined_amount",
    "orders_touched",
)


def aggregate_settled_sales(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str] = MERCHANT_MEASURES
) -> DataFrame:
    """Aggregate settled order lines into scorecard measures. An order counts in every group it has a line in."""
    order_count = F.count_distinct("order_id")
    net_revenue = money_sum("net_amount")
    agg_exprs = {
        "orders": order_count,
        "units": F.sum("units"),
        "gross_revenue": money_sum("gross_amount"),
        "discounts": money_sum("discount_amount"),
        "net_revenue": net_revenue,
        "commission": money_sum("commission_amount"),
        "margin": money_sum("margin_amount"),
        "aov_numerator": net_revenue,
        "aov_denominator": order_count,
    }
    return (
        sales.filter("boolean(is_settled)")
        .groupBy(*keys)
        .agg(*(agg_exprs[name].alias(name) for name in measures))
    )


def aggregate_payments(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate payment attempts, outcomes, amounts and distinct orders by ``keys``."""
    return payments.groupBy(*keys).agg(
        *sql_exprs(
            "count(*) AS attempts",
            "sum(is_approved) AS approvals",
            "sum(is_declined) AS declines",
        ),
        money_sum("approved_amount").alias("approved_amount"),
        money_sum("declined_amount").alias("declined_amount"),
        F.expr("count(DISTINCT order_id) AS orders_touched"),
    )


def aggregate_payment_health(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate attempts, outcomes and amounts with the most common decline reason, breaking ties lexicographically.

    Reasons are free text, so they are counted as separate rows instead of in a per-group map.
    """
    amount_exprs = [
        money_sum(name).alias(name) for name in ("approved_amount", "declined_amount")
    ]
    totals_by_reason = payments.groupBy(*keys, "decline_reason").agg(
        *sql_exprs(
            "count(*) AS attempts",
            "sum(is_approved) AS approvals",
            "sum(is_declined) AS declines",
            "sum(is_refund) AS refunds",
        ),
        *amount_exprs,
    )
    top_reason = F.expr(
        "min_by(decline_reason, struct(-declines, decline_reason)) FILTER (WHERE declines > 0)"
    )
    return totals_by_reason.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "approvals", "declines", "refunds")
        ),
        *amount_exprs,
        fill_null(top_reason, NO_DECLINE_REASON).alias("top_decline_reason"),
    )


def build_daily_funnel(
    carts: DataFrame, sales: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate carts, settled sales and declines per day. Days with no carts are omitted."""
    daily_carts = carts.groupBy("activity_date").agg(
        *sql_exprs(
            "count(*) AS carts_created", "sum(int(is_converted)) AS carts_converted"
        ),
        money_sum("cart_value").alias("cart_value"),
        money_sum("abandoned_value").alias("abandoned_value"),
    )
    daily_sales = (
        sales.filter("boolean(is_settled)")
        .groupBy("activity_date")
        .agg(
            F.expr("count(DISTINCT order_id) AS paid_orders"),
            money_sum("net_amount").alias("net_revenue"),
            F.expr("sum(units) AS units"),
        )
    )
    daily_payments = payments.groupBy("activity_date").agg(
        *sql_exprs("count(*) AS payment_attempts", "sum(is_declined) AS declines"),
        money_sum("declined_amount").alias("declined_amount"),
    )
    return drill_across(daily_carts, [daily_sales, daily_payments], ["activity_date"])
