"""Sales KPIs and drivers of revenue change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.functions.money import (
    to_money,
    money_difference,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from starmart.operators.frames import create_literal_df
from starmart.operators.joins import drill_across, flag_members
from starmart.operators.ranking import rank_top_k
from starmart.settings import DateRange


def compute_sales_kpis(sales: DataFrame) -> DataFrame:
    """Aggregate settled lines into one KPI row. Orders are counted here because the mart's counts are non-additive."""
    totals = sales.filter("is_settled").agg(
        money_sum("net_amount").alias("net_revenue"),
        *sql_exprs(
            "count(DISTINCT order_id) AS settled_orders", "count(*) AS fact_rows"
        ),
    )
    aov = to_money(F.try_divide("net_revenue", "settled_orders"))
    return totals.select("net_revenue", "settled_orders", aov.alias("aov"), "fact_rows")


def get_top_revenue_drops(
    merchant_daily: DataFrame, prior: DateRange, recent: DateRange, k: int = 5
) -> DataFrame:
    """Return the ``k`` merchants with the largest revenue drop between the periods, in whole currency units."""
    revenue_aggs = (
        money_sum_or_zero("net_revenue", where=period.contains("activity_date"))
        .cast("decimal(18,0)")
        .alias(name)
        for name, period in (("recent_14d", recent), ("prior_14d", prior))
    )
    merchant_totals = merchant_daily.groupBy("merchant_id", "merchant_name").agg(
        *revenue_aggs
    )
    changes = merchant_totals.selectExpr(
        "*", "CAST(recent_14d - prior_14d AS DECIMAL(18,0)) AS revenue_change"
    )
    return rank_top_k(changes, ["revenue_change", "merchant_id"], k, "drop_rank")


def decompose_sales(
    funnel: DataFrame, prior: DateRange, recent: DateRange
) -> DataFrame:
    """Decompose each period's revenue into carts * conversion * average order value.

    Conversion is paid orders per cart rather than converted carts per cart, so the product equals revenue.
    """
    period = F.when(prior.contains("activity_date"), "prior").when(
        recent.contains("activity_date"), "recent"
    )
    funnel_in_range = funnel.filter(
        DateRange(prior.first, recent.last).contains("activity_date")
    )
    totals = funnel_in_range.groupBy(period.alias("period")).agg(
        *sql_exprs("sum(carts_created) AS carts", "sum(paid_orders) AS paid_orders"),
        money_sum("net_revenue").alias("net_revenue"),
    )
    periods = create_literal_df(
        funnel.sparkSession,
        [{"period": "prior"}, {"period": "recent"}],
        "period string",
    )
    return drill_across(periods, [totals], ["period"]).withColumns(
        {
            "conversion": safe_divide("paid_orders", "carts"),
            "aov": safe_divide("net_revenue", "paid_orders"),
        }
    )


def compute_stockout_impact(
    paid_lines: DataFrame, products: DataFrame, prior: DateRange, recent: DateRange
) -> DataFrame:
    """Split each merchant's revenue change between currently out-of-stock products and all others."""
    in_prior = prior.contains("activity_date")
    in_recent = recent.contains("activity_date")
    out_of_stock = products.filter("product_status = 'out_of_stock'")
    flagged_lines = flag_members(
        paid_lines.filter(in_prior | in_recent),
        out_of_stock,
        "product_id",
        "is_sold_out",
    )
    signed_amount = F.when(in_recent, F.col("net_amount")).otherwise(
        -F.col("net_amount")
    )
    merchant_totals = flagged_lines.groupBy("merchant_id").agg(
        money_sum_or_zero("net_amount", where=in_prior).alias("prior_revenue"),
        money_sum_or_zero("net_amount", where=in_recent).alias("recent_revenue"),
        money_sum_or_zero(signed_amount, where="is_sold_out").alias("stockout_change"),
        money_sum_or_zero(signed_amount, where=~F.col("is_sold_out")).alias(
            "other_change"
        ),
        F.expr(
            "count(DISTINCT if(is_sold_out, product_id, NULL)) AS stockout_products"
        ),
    )
    total_change = money_difference("recent_revenue", "prior_revenue")
    return merchant_totals.withColumn(
        "stockout_share",
        F.when(total_change < 0, safe_divide(-F.col("stockout_change"), -total_change)),
    )
