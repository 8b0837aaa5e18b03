"""Order lines, payment attempts and carts, with duplicates from retried loads removed.

Deduplication shuffles every selected column, and the optimiser cannot prune columns through it, so
each function takes the columns its caller needs. A null discount or list price is treated as 0,
and flags are 0 or 1.

The optional ``described`` callback enriches a source while its rows are still narrow. The columns
it adds can then be requested like any other source column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.money import money_product, money_sum
from starmart.functions.times import as_date, minutes_between
from starmart.operators.joins import join_deduplicated
from starmart.operators.sizing import (
    SALT_COLUMN,
    apply_join_strategy,
    repartition_by_keys,
    salt_skewed_keys,
    estimate_partition_count,
)
from starmart.plans.staging import Staging, stage_order_items

Enricher = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def order_lines(
    staging: Staging, *columns: str, described: Enricher = _identity
) -> DataFrame:
    """Return one row per line of a known order, with its key and the requested line or order ``columns``."""
    lines = stage_order_items(described(staging.table("raw_order_items")))
    return join_lines_to_orders(
        lines, described(staging.orders), *columns, tasks=line_tasks(staging)
    )


def paid_lines(staging: Staging, *columns: str) -> DataFrame:
    """Return ``order_lines`` for settled orders only."""
    return join_lines_to_orders(
        staging.order_items,
        staging.orders.filter("is_settled"),
        *columns,
        tasks=line_tasks(staging),
    )


def line_tasks(staging: Staging) -> int | None:
    """Return the partition count for order lines."""
    return staging.tasks("raw_order_items", "order_id")


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Join and deduplicate the given staged lines and orders, as in ``order_lines``."""
    output_columns = list(dict.fromkeys(["order_id", "line_no", *columns]))
    lines = lines.withColumns(
        {
            "units": F.col("quantity"),
            "discount_amount": fill_null("discount_amt", 0),
            "net_amount": F.coalesce("net_amount", "gross_amount"),
        }
    )
    orders = _with_date_and_hour(orders, "ordered_at").withColumn(
        "is_settled", F.expr("int(is_settled)")
    )
    return join_deduplicated(lines, orders, "order_id", output_columns, tasks).select(
        *output_columns
    )


def payment_attempts(
    staging: Staging, *columns: str, described: Enricher = _identity
) -> DataFrame:
    """Return one row per attempt on a known order, with its id and the requested attempt or payer ``columns``."""
    output_columns = list(dict.fromkeys(["txn_id", *columns]))
    attempts = _with_date_and_hour(staging.transactions, "attempted_at")
    attempts = attempts.withColumnRenamed("amount", "attempt_amount")
    payers = described(staging.orders.select("order_id", "user_id"))
    return join_deduplicated(
        attempts, payers, "order_id", output_columns, attempt_tasks(staging)
    ).select(*output_columns)


def attempt_tasks(staging: Staging) -> int | None:
    """Return the partition count for payment attempts."""
    return staging.tasks("raw_transactions", "order_id")


def filled_carts(
    staging: Staging, *columns: str, described: Enricher = _identity
) -> DataFrame:
    """Return one row per cart containing a known product, with the lowest order id that references it."""
    tasks = cart_tasks(staging)
    priced_items = with_products(staging.cart_items, staging.products, tasks).select(
        "cart_id",
        "product_id",
        "quantity",
        "merchant_id",
        fill_null("list_price", 0).alias("list_price"),
    )
    orders = repartition_by_keys(
        staging.orders.dropna(subset="cart_id"), tasks, "cart_id"
    )
    first_orders = orders.groupBy("cart_id").agg(
        *sql_exprs(
            "min(order_id) AS order_id", "min_by(ordered_at, order_id) AS ordered_at"
        )
    )
    headers = repartition_by_keys(
        staging.carts.select("cart_id", "user_id", "created_at"), tasks, "cart_id"
    )
    carts = (
        repartition_by_keys(
            described(headers.dropDuplicates(["cart_id"])), tasks, "cart_id"
        )
        .join(aggregate_cart_items(priced_items.distinct()), "cart_id")
        .join(first_orders, "cart_id", "left")
    )
    carts = with_conversion(
        _with_date_and_hour(carts, "created_at"), whole_seconds=False
    )
    carts = carts.withColumn("is_converted", F.expr("int(is_converted)"))
    return carts.select(*dict.fromkeys(["cart_id", *columns]))


def cart_tasks(staging: Staging) -> int | None:
    """Return the partition count for carts together with their lines and orders."""
    return estimate_partition_count(
        "cart_id",
        staging.carts,
        staging.cart_items,
        staging.orders.dropna(subset="cart_id"),
    )


def with_products(
    items: DataFrame, products: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Inner join cart lines to products. If ``tasks`` is given, salt the join and repartition by cart."""
    if not tasks:
        return items.join(products, "product_id")
    items, products = salt_skewed_keys(items, [products], "product_id", by="cart_id")
    return repartition_by_keys(
        items.join(apply_join_strategy(products), ["product_id", SALT_COLUMN]).drop(
            SALT_COLUMN
        ),
        tasks,
        "cart_id",
    )


def aggregate_cart_items(priced_items: DataFrame) -> DataFrame:
    """Aggregate cart lines to one row per cart.

    The dominant merchant is the one with the highest-value single line, not the largest total. Ties go to
    the lowest id, and a null value or merchant ranks last.
    """
    top_line_expr = (
        "min(struct(isnull(worth), -worth, isnull(merchant_id), merchant_id))"
    )
    return (
        priced_items.withColumn("worth", money_product("quantity", "list_price"))
        .groupBy("cart_id")
        .agg(
            *sql_exprs("count(*) AS distinct_products", "sum(quantity) AS units"),
            money_sum("worth").alias("cart_value"),
            F.expr(f"{top_line_expr}.merchant_id AS dominant_merchant_id"),
        )
    )


def with_conversion(carts: DataFrame, whole_seconds: bool) -> DataFrame:
    """Add conversion columns to carts joined with their orders. Any cart with an order counts as converted."""
    return carts.withColumns(
        {
            "merchant_id": F.col("dominant_merchant_id"),
            "is_converted": F.isnotnull("order_id"),
            "abandoned_value": F.expr("if(order_id IS NULL, cart_value, 0)"),
            "minutes_to_order": minutes_between(
                "created_at", "ordered_at", whole_seconds
            ),
        }
    )


def _with_date_and_hour(rows: DataFrame, timestamp_column: str) -> DataFrame:
    return rows.withColumns(
        {
            "activity_date": as_date(timestamp_column),
            "time_key": fill_null(F.hour(timestamp_column), 0),
        }
    )
