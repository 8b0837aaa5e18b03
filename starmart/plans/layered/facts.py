"""Layered fact tables. Foreign keys with no matching dimension row default to ``'-1'``.

Each builder takes ``load_dimension``, which returns a layered dimension by name. A hashed ``date_key``
does not support date range pruning, so each fact also includes its month as a partition column.

Hashed keys compress poorly and are as large as the rest of the row. They are therefore shortened with
``compress_key``, carried through the joins with their business keys, and expanded after the last shuffle.
That shuffle bounds the partition size, so the wide rows can be sorted by month without spilling.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN_HASH_KEY
from starmart.functions.columns import fill_null
from starmart.functions.keys import compress_key, decompress_key, surrogate_key
from starmart.operators.joins import lookup_key, prepare_for_skew_join
from starmart.operators.sizing import apply_join_strategy, repartition_by_keys
from starmart.plans.activity import attempt_tasks, cart_tasks, line_tasks
from starmart.plans.layered import intermediate
from starmart.plans.staging import Staging, stage_transactions
from starmart.sources.store import HIDDEN_PARTITION

DimensionLoader = Callable[[str], DataFrame]


def build_sales_fact(staging: Staging, load_dimension: DimensionLoader) -> DataFrame:
    """Build the sales fact with one row per order line, including unsettled orders.

    Surrogate keys are added to orders, products and merchants before they are joined to the lines,
    so the lines are shuffled at most three times instead of six.
    """
    num_partitions = line_tasks(staging)
    products = _with_short_key(
        staging.products, load_dimension("dim_products"), "product_id", "product_sk"
    )
    lines = intermediate.order_lines(
        staging.order_items,
        _with_user_key(staging.orders, load_dimension),
        _prepare_lookup(prepare_for_skew_join(products, "product_id"), num_partitions),
        _prepare_lookup(
            prepare_for_skew_join(
                _with_merchant_key(staging.merchants, load_dimension), "merchant_id"
            ),
            num_partitions,
        ),
        tasks=num_partitions,
    )
    return _with_date_key(lines, load_dimension).select(
        surrogate_key("order_id", "line_no").alias("order_item_sk"),
        "date_key",
        "time_key",
        _expand_short_key("user_sk", "user_id"),
        _expand_short_key("merchant_sk", "merchant_id"),
        _expand_short_key("product_sk", "product_id"),
        "order_id",
        "line_no",
        "units",
        "unit_price",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "commission_amount",
        "cost_amount",
        "margin_amount",
        "is_settled",
        HIDDEN_PARTITION,
    )


def build_payments_fact(staging: Staging, load_dimension: DimensionLoader) -> DataFrame:
    """Build the payments fact with one row per payment attempt that has a matching order.

    Every payment method used has a dimension row, so its key needs no lookup. The staged flags
    and amounts are derived after repartitioning to reduce shuffle size.
    """
    num_partitions = attempt_tasks(staging)
    join_inputs = staging.table("raw_transactions"), _with_user_key(
        staging.orders, load_dimension
    )
    transactions, orders = (
        repartition_by_keys(df, num_partitions, "order_id") for df in join_inputs
    )
    attempts = intermediate.build_payment_attempts(
        stage_transactions(transactions), orders
    )
    method_key = F.when(F.isnull("payment_method"), UNKNOWN_HASH_KEY).otherwise(
        surrogate_key("payment_method")
    )
    return _with_date_key(attempts, load_dimension).select(
        surrogate_key("txn_id").alias("txn_sk"),
        "date_key",
        "time_key",
        _expand_short_key("user_sk", "user_id"),
        method_key.alias("payment_method_sk"),
        "txn_id",
        "order_id",
        "attempt_amount",
        "approved_amount",
        "declined_amount",
        "is_approved",
        "is_declined",
        "is_refund",
        "decline_reason",
        HIDDEN_PARTITION,
    )


def build_carts_fact(staging: Staging, load_dimension: DimensionLoader) -> DataFrame:
    """Build one row per non-empty cart and linked order, if any. The user key is joined while rows are still narrow."""
    num_partitions = cart_tasks(staging)
    contents = intermediate.build_cart_contents(
        staging.cart_items, staging.products, num_partitions
    )
    outcomes = intermediate.build_cart_outcomes(
        _with_user_key(staging.carts, load_dimension),
        contents,
        staging.orders,
        num_partitions,
    )
    keyed_outcomes = _with_merchant_key(outcomes, load_dimension, num_partitions)
    return _with_date_key(keyed_outcomes, load_dimension).select(
        surrogate_key("cart_id").alias("cart_sk"),
        "date_key",
        "time_key",
        _expand_short_key("user_sk", "user_id"),
        _expand_short_key("merchant_sk", "merchant_id"),
        "cart_id",
        "order_id",
        "distinct_products",
        "units",
        "cart_value",
        "is_converted",
        "abandoned_value",
        "minutes_to_order",
        HIDDEN_PARTITION,
    )


def _prepare_lookup(lookup_df: DataFrame, num_partitions: int | None) -> DataFrame:
    return apply_join_strategy(lookup_df) if num_partitions else lookup_df


def _with_short_key(
    df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    key: str,
    current_only: bool = False,
) -> DataFrame:
    return lookup_key(
        df,
        dim_df.withColumn(key, compress_key(key, join_key)),
        join_key,
        key,
        current_only,
        missing=None,
    )


def _expand_short_key(key: str, business_key: str) -> Column:
    return fill_null(decompress_key(key, business_key), UNKNOWN_HASH_KEY).alias(key)


def _with_user_key(df: DataFrame, load_dimension: DimensionLoader) -> DataFrame:
    return _with_short_key(df, load_dimension("dim_users"), "user_id", "user_sk")


def _with_merchant_key(
    df: DataFrame, load_dimension: DimensionLoader, num_partitions: int | None = None
) -> DataFrame:
    merchants = _prepare_lookup(load_dimension("dim_merchants"), num_partitions)
    return _with_short_key(
        df, merchants, "merchant_id", "merchant_sk", current_only=True
    )


def _with_date_key(df: DataFrame, load_dimension: DimensionLoader) -> DataFrame:
    dates = load_dimension("dim_dates").withColumnRenamed("date_day", "activity_date")
    month = F.when(
        F.col("date_key") != UNKNOWN_HASH_KEY, F.trunc("activity_date", "month")
    )
    return lookup_key(df, F.broadcast(dates), "activity_date", "date_key").withColumn(
        HIDDEN_PARTITION, month
    )
