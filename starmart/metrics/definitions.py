"""Metric definitions. The same SQL expression is used for evaluation and published in the definitions table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import money_sum_sql
from starmart.operators.frames import create_literal_df
from starmart.plans.conformed.views import (
    CART,
    HOUR_OF_DAY,
    PAYMENT_ATTEMPT,
    SALES_LINE,
    View,
)

DEFINITIONS_TABLE = "v_metric_definitions"

# Row filter applied to all metrics on a view. Views not listed here are unfiltered.
POPULATION_FILTERS = {SALES_LINE.name: "is_paid = 1"}


@dataclass(frozen=True)
class Metric:
    """A SQL aggregate over one serving view.

    For a group with no rows in that view, totals (``is_total``) are 0 and all other metrics are null.
    """

    name: str
    view: View
    expression: str
    definition: str
    caveat: str = ""
    is_total: bool = True


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), {denominator})"


METRICS = (
    Metric(
        "net_revenue",
        SALES_LINE,
        money_sum_sql("net_revenue"),
        "What settled orders were charged, after discounts.",
        "A refunded order still counts in full; settled_amount subtracts refunds.",
    ),
    Metric(
        "gross_revenue",
        SALES_LINE,
        money_sum_sql("gross_revenue"),
        "Quantity times price on settled orders, with no discount taken off.",
        "Nobody paid this amount. Unqualified revenue means net_revenue.",
    ),
    Metric(
        "orders",
        SALES_LINE,
        "count(DISTINCT order_id)",
        "Settled orders that have at least one line.",
        "An order can span merchants and products, so groups may add up to more than the total.",
    ),
    Metric(
        "aov",
        SALES_LINE,
        _ratio_sql(money_sum_sql("net_revenue"), "count(DISTINCT order_id)"),
        "net_revenue per order.",
        "The mean of several groups' values is not their joint value; request the coarser grouping.",
        is_total=False,
    ),
    Metric(
        "units",
        SALES_LINE,
        "sum(units)",
        "Items on settled orders.",
        "Zero and negative quantities count as the source has them.",
    ),
    Metric(
        "margin",
        SALES_LINE,
        money_sum_sql("margin"),
        "net_revenue less the cost of the goods.",
        "It uses today's unit cost, and no cost at all where the product or its cost is unknown.",
    ),
    Metric(
        "commission",
        SALES_LINE,
        money_sum_sql("commission"),
        "The marketplace's share of net_revenue, in whole cents per line.",
        "It uses today's rate. The job commission_at_time_of_sale uses the rate of the day.",
    ),
    Metric(
        "decline_rate",
        PAYMENT_ATTEMPT,
        _ratio_sql("sum(is_declined)", "count(*)"),
        "Declines per payment attempt.",
        "Refunds count as attempts. Read it with attempts, as a handful of them proves little.",
        is_total=False,
    ),
    Metric(
        "approval_rate",
        PAYMENT_ATTEMPT,
        _ratio_sql("sum(is_approved)", "count(*)"),
        "Approvals per payment attempt.",
        "It is not 1 - decline_rate, because refunds count as attempts too.",
        is_total=False,
    ),
    Metric(
        "settled_amount",
        PAYMENT_ATTEMPT,
        money_sum_sql("if(is_approved + is_refund = 1, attempt_amount, 0)"),
        "Approved payments less refunds.",
        "It is dated by the payment, so it will not match net_revenue day by day.",
    ),
    Metric(
        "cart_conversion_rate",
        CART,
        _ratio_sql("sum(is_converted)", "count(*)"),
        "Non-empty carts that an order names, per non-empty cart.",
        "An order that later failed or was cancelled converts its cart too.",
        is_total=False,
    ),
    Metric(
        "abandoned_value",
        CART,
        money_sum_sql("abandoned_value"),
        "The contents of carts without an order, at today's list prices.",
        "It is a ceiling on lost sales, not an estimate of them.",
    ),
    Metric(
        "peak_hour",
        HOUR_OF_DAY,
        "min_by(hour_24, struct(-attempts, hour_24))",
        "The busiest hour of the day by payment attempts; the earliest, if several tie.",
        "Hours are UTC. Group by is_weekend to see both daily patterns.",
        is_total=False,
    ),
)

# Sample sizes that can be requested alongside the metrics.
SUPPORTING_COUNTS = (
    Metric(
        "attempts", PAYMENT_ATTEMPT, "count(*)", "Payment attempts, refunds included."
    ),
    Metric("carts", CART, "count(*)", "Non-empty carts."),
    Metric(
        "converted_carts",
        CART,
        "sum(is_converted)",
        "Non-empty carts that an order names.",
    ),
    Metric(
        "peak_attempts",
        HOUR_OF_DAY,
        "max(attempts)",
        "Payment attempts in the peak hour.",
    ),
    Metric(
        "total_attempts", HOUR_OF_DAY, "sum(attempts)", "Payment attempts in all hours."
    ),
)


def build_definitions_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with one row per metric, so definitions can be queried alongside the data."""
    rows = [
        {
            "metric_name": metric.name,
            "definition": metric.definition,
            "sql_expression": " WHERE ".join(
                filter(
                    None, [metric.expression, POPULATION_FILTERS.get(metric.view.name)]
                )
            ),
            "source_view": metric.view.name,
            "grain": metric.view.grain,
            "caveat": metric.caveat,
        }
        for metric in METRICS
    ]
    return create_literal_df(
        spark, rows, ", ".join(f"{name} string" for name in rows[0])
    )
