"""Intermediate joins and aggregations between staging and the facts. They are never written to storage.

Joined columns pass through, so a caller can attach keys to the smaller inputs first. Unused
columns are pruned from the scans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.functions.money import money_difference, money_product, money_sum
from starmart.functions.times import as_date
from starmart.operators.joins import skewed_left_join
from starmart.operators.sizing import repartition_by_keys
from starmart.plans import activity
from starmart.plans.staging import stage_order_items


def order_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    merchants: DataFrame,
    few_orders: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Enrich order lines with commission, cost and margin.

    The merchant is the seller recorded on the line, not the product's current owner.
    Orders are joined last, leaving the lines partitioned by ``order_id`` for order counts, or first
    if ``few_orders`` indicates a selective filter. The staged amounts are derived after the joins
    to reduce shuffle size. If given, ``tasks`` sets the partition count when orders are joined last.
    """
    cost = money_product("quantity", "unit_cost")
    joined = lines.join(orders, "order_id") if few_orders else lines
    joined = joined.join(products.drop("merchant_id"), "product_id").join(
        merchants, "merchant_id"
    )
    joined = (
        joined
        if few_orders
        else repartition_by_keys(joined, tasks, "order_id").join(
            repartition_by_keys(orders, tasks, "order_id"), "order_id"
        )
    )
    return _with_date_and_hour(stage_order_items(joined), "ordered_at").withColumns(
        {
            "units": F.col("quantity"),
            "discount_amount": F.col("discount_amt"),
            "commission_amount": money_product("net_amount", "commission_pct"),
            "cost_amount": cost,
            "margin_amount": money_difference("net_amount", cost),
        }
    )


def build_payment_attempts(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join payment attempts to orders, taking the date and hour from the attempt rather than the order."""
    joined = transactions.join(orders.drop("currency"), "order_id")
    return _with_date_and_hour(joined, "attempted_at").withColumnRenamed(
        "amount", "attempt_amount"
    )


def build_cart_contents(
    items: DataFrame, products: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Compute the size, list value and dominant merchant of each cart containing a known product."""
    return activity.aggregate_cart_items(activity.with_products(items, products, tasks))


def build_cart_outcomes(
    carts: DataFrame, contents: DataFrame, orders: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Left join non-empty carts to orders, returning one row per matching order or one row if there is none."""
    non_empty_carts = repartition_by_keys(carts, tasks, "cart_id").join(
        contents, "cart_id"
    )
    outcomes = skewed_left_join(
        non_empty_carts,
        orders.select("cart_id", "order_id", "ordered_at"),
        "cart_id",
        tasks,
    )
    return activity.with_conversion(
        _with_date_and_hour(outcomes, "created_at"), whole_seconds=True
    )


def aggregate_payments_by_order(transactions: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order, so joining to sales does not fan out revenue."""
    return transactions.groupBy("order_id").agg(
        *sql_exprs(
            "count(*) AS payment_attempts",
            "sum(is_approved) AS approvals",
            "sum(is_declined) AS declines",
            "sum(is_refund) AS refunds",
        ),
        money_sum("approved_amount").alias("approved_amount"),
        money_sum("declined_amount").alias("declined_amount"),
        *sql_exprs(
            "min(attempted_at) AS first_attempt_at",
            "max(attempted_at) AS last_attempt_at",
        ),
    )


def _with_date_and_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns(
        {"activity_date": as_date(timestamp_col), "time_key": F.hour(timestamp_col)}
    )
