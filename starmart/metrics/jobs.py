"""Predefined metric reports. Each reads the conformed star from ``warehouse_dir``, falling back to the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.metrics.query import (
    evaluate_metrics,
    evaluate_by_time,
    evaluate_by_grains,
)
from starmart.plans.conformed.star import ConformedStar
from starmart.settings import DEFAULTS, Settings

_CROSS_FACT_METRICS = (
    *("net_revenue", "orders", "aov"),
    *("attempts", "decline_rate", "settled_amount"),
    *("carts", "cart_conversion_rate", "abandoned_value"),
)


def metric_sales_by_grain(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the seven sales metrics overall and by merchant tier, product category and user country."""
    return evaluate_by_grains(
        ConformedStar(spark, source_dir, warehouse_dir, settings),
        metrics=[
            "net_revenue",
            "gross_revenue",
            "orders",
            "aov",
            "units",
            "margin",
            "commission",
        ],
        grains=["merchant_tier", "product_category", "user_country"],
    )


def metric_payment_rates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute decline and approval rates and settled amount by day, method family and country; flag small samples."""
    rates = evaluate_metrics(
        ConformedStar(spark, source_dir, warehouse_dir, settings),
        metrics=["attempts", "decline_rate", "approval_rate", "settled_amount"],
        by=["attempt_date", "payment_method_family", "user_country"],
    )
    rates = rates.withColumnRenamed("payment_method_family", "method_family")
    return rates.withColumn(
        "is_small_sample", F.col("attempts") < settings.min_attempts
    )


def metric_cart_conversion(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute cart conversion and abandoned value by dominant merchant and acquisition channel."""
    return evaluate_metrics(
        ConformedStar(spark, source_dir, warehouse_dir, settings),
        metrics=["carts", "converted_carts", "cart_conversion_rate", "abandoned_value"],
        by=["dominant_merchant_id", "user_acquisition_channel"],
    ).withColumnRenamed("user_acquisition_channel", "acquisition_channel")


def metric_peak_hour(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the hour with the most payment attempts overall, on weekdays and on weekends."""
    metrics = ["peak_hour", "peak_attempts", "total_attempts"]
    peaks = evaluate_by_grains(
        ConformedStar(spark, source_dir, warehouse_dir, settings),
        metrics,
        ["is_weekend"],
    )
    day_type_sql = "CASE member WHEN '0' THEN 'weekday' WHEN '1' THEN 'weekend' ELSE member END AS day_type"
    return peaks.selectExpr(day_type_sql, *metrics)


def metric_query_by_user(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute sales, payment and cart metrics per user. Unknown users are grouped under ID -1."""
    return evaluate_metrics(
        ConformedStar(spark, source_dir, warehouse_dir, settings),
        _CROSS_FACT_METRICS,
        by=["user_id"],
    )


def metric_query_by_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute hourly and daily sales, payment and cart metrics; flag small payment samples."""
    metrics_df = evaluate_by_time(
        ConformedStar(spark, source_dir, warehouse_dir, settings), _CROSS_FACT_METRICS
    )
    columns = metrics_df.columns
    columns.insert(
        columns.index("decline_rate") + 1,
        f"attempts < {settings.min_attempts} AS is_small_sample",
    )
    return metrics_df.selectExpr(*columns)
