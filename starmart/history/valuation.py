"""Point-in-time valuation of sales and carts using historical commission rates and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN
from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.money import money_difference, money_product, money_sum_or_zero
from starmart.functions.times import as_date
from starmart.operators.joins import point_in_time_join, prepare_for_skew_join
from starmart.operators.sizing import (
    SALT_COLUMN,
    repartition_by_keys,
    salt_skewed_keys,
    estimate_partition_count,
)


def with_terms_at_sale(paid_lines: DataFrame, merchant_history: DataFrame) -> DataFrame:
    """Add the merchant's tier, rate and resulting commission as of the sale date, or nulls if unmatched."""
    terms = merchant_history.selectExpr(
        "merchant_id",
        "valid_from",
        "valid_to",
        "is_current",
        "merchant_tier AS tier_at_sale",
        "commission_pct AS rate_at_sale",
    )
    lines = point_in_time_join(
        paid_lines,
        prepare_for_skew_join(terms, "merchant_id"),
        "merchant_id",
        "activity_date",
    )
    return lines.withColumn(
        "commission_at_sale", money_product("net_amount", "rate_at_sale")
    )


def compute_tier_migration(
    lines_with_terms: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by historical and current tier, with the commission misstated by current rates."""
    monthly_totals = (
        lines_with_terms.join(merchants, "merchant_id", "left")
        .groupBy(
            F.trunc("activity_date", "month").alias("sale_month"),
            fill_null("tier_at_sale", UNKNOWN).alias("tier_at_sale"),
            fill_null("merchant_tier", UNKNOWN).alias("tier_today"),
        )
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money_sum_or_zero("net_amount").alias("net_revenue"),
            money_sum_or_zero("commission_at_sale").alias("commission_at_sale"),
            money_sum_or_zero(money_product("net_amount", "commission_pct")).alias(
                "commission_today"
            ),
        )
    )
    return monthly_totals.withColumn(
        "misstated", money_difference("commission_today", "commission_at_sale")
    )


def compute_cart_values(
    cart_items: DataFrame, product_history: DataFrame, products: DataFrame
) -> DataFrame:
    """Value each cart at the prices in effect when its items were added, and at current prices.

    Both lookups join on ``product_id``, so they share one shuffle of the cart lines.
    Large inputs are split into partitions of bounded size, with skewed products salted, and are
    repartitioned by cart before aggregating: partial aggregation on data partitioned by product
    would fill hash tables without reducing the row count.
    """
    items = cart_items.select(
        "cart_id", "product_id", "quantity", as_date("added_at").alias("added_on")
    )
    price_history = prepare_for_skew_join(product_history, "product_id")
    current_prices = products.selectExpr("product_id", "list_price AS price_today")
    join_keys = ["product_id"]
    num_partitions = estimate_partition_count("cart_id", items)
    if num_partitions:
        items, price_history, current_prices = salt_skewed_keys(
            items, [price_history, current_prices], "product_id", by="cart_id"
        )
        join_keys.append(SALT_COLUMN)
    priced = point_in_time_join(
        repartition_by_keys(items, num_partitions, *join_keys),
        price_history,
        join_keys,
        "added_on",
    ).join(current_prices, join_keys, "left")
    lines = priced.selectExpr(
        "cart_id",
        "product_id",
        "quantity",
        "list_price",
        "price_today",
        "status = 'out_of_stock' AS was_sold_out",
    )
    lines = repartition_by_keys(lines, num_partitions, "cart_id").distinct()
    return lines.groupBy("cart_id").agg(
        *sql_exprs(
            "count(*) AS line_count",
            "count_if(list_price IS NULL) AS unpriced_lines",
            "count_if(was_sold_out) AS out_of_stock_lines",
        ),
        money_sum_or_zero(money_product("quantity", "list_price")).alias(
            "value_when_added"
        ),
        money_sum_or_zero(money_product("quantity", "price_today")).alias(
            "value_today"
        ),
    )
