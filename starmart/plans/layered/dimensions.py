"""Layered dimensions built from staging. The date and time dimensions are in ``plans.calendar``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import OPEN_END_DATE, PAYMENT_METHODS, UNKNOWN
from starmart.functions.bands import TENURE_BUCKETS
from starmart.functions.columns import translate
from starmart.functions.keys import surrogate_key
from starmart.functions.times import as_date


def build_user_dimension(users: DataFrame, as_of: date) -> DataFrame:
    """Build the user dimension, measuring tenure in calendar days. Email is excluded from the warehouse."""
    signed_up_on = as_date("signed_up_at")
    return users.select(
        surrogate_key("user_id").alias("user_sk"),
        "user_id",
        "user_country",
        "user_city",
        "acquisition_channel",
        signed_up_on.alias("signed_up_on"),
        TENURE_BUCKETS.of(F.datediff(F.lit(as_of), signed_up_on)).alias(
            "tenure_bucket"
        ),
        "is_guest",
    )


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Build the current merchant snapshot with SCD Type 2 columns, so adding history won't break consumers."""
    return merchants.select(
        surrogate_key("merchant_id").alias("merchant_sk"),
        *merchants.columns,
        F.expr("joined_on AS valid_from"),
        F.lit(OPEN_END_DATE).alias("valid_to"),
        F.expr("true AS is_current"),
    )


def build_product_dimension(products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the product dimension with a denormalized merchant name, dropping products of unknown merchants."""
    return products.join(merchants, "merchant_id").select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "sku",
        "product_name",
        "product_category",
        "merchant_id",
        "merchant_name",
        "list_price",
        "unit_cost",
        "price_tier",
        "product_status",
        "launched_on",
    )


def build_payment_method_dimension(transactions: DataFrame) -> DataFrame:
    """Build one row per payment method used. Card brands with no label yet are still classified as cards."""
    labels = {method.code: method.label for method in PAYMENT_METHODS}
    families = {method.code: method.family for method in PAYMENT_METHODS}
    # The underscore is a single-character LIKE wildcard, so "cardless" counts as a card.
    is_card = F.col("payment_method").like("card_%")
    family = F.when(is_card, "card").otherwise(
        translate("payment_method", families, UNKNOWN)
    )
    return (
        transactions.select("payment_method")
        .distinct()
        .select(
            surrogate_key("payment_method").alias("payment_method_sk"),
            "payment_method",
            translate("payment_method", labels, UNKNOWN).alias("method_label"),
            family.alias("method_family"),
            is_card.alias("is_card"),
        )
    )
