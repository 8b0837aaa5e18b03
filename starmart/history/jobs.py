"""Jobs that build SCD Type 2 history from dated extracts and run point-in-time reports on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.history import valuation
from starmart.history.snapshots import (
    MERCHANT_TRACKED_COLUMNS,
    PRODUCT_TRACKED_COLUMNS,
    InvalidExtractError,
    apply_extracts,
    validate_extract_date,
)
from starmart.operators.versions import build_history_from_extracts
from starmart.plans.activity import paid_lines
from starmart.plans.staging import Staging, stage_merchants
from starmart.settings import DEFAULTS, Settings
from starmart.sources.warehouse import Warehouse


def snapshot_merchants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    extracted_on: date | None = None,
    from_current: bool = False,
) -> DataFrame:
    """Merge merchant extracts into the history table, preserving the tier and rate in effect for past sales.

    Applies only the extract for ``extracted_on`` if given, otherwise all unapplied extracts.
    An out-of-order extract raises ``InvalidExtractError`` instead of being silently skipped.
    For sources without extracts, ``from_current`` uses ``raw_merchants`` as that date's extract (default: today).
    """
    staging = Staging(spark, source_dir)
    history = Warehouse(spark, warehouse_dir).zone("history").table("merchants")
    if from_current:
        extracted_on = extracted_on or date.today()
        extracts_df = staging.merchants.withColumn("extracted_on", F.lit(extracted_on))
    else:
        extracts_df = _load_merchant_extracts(staging)
    if extracted_on is not None:
        extracts_df = extracts_df.filter(F.col("extracted_on") == extracted_on)
        if extracts_df.isEmpty():
            raise InvalidExtractError(f"there is no extract of {extracted_on}")
        validate_extract_date(history, extracted_on)
    apply_extracts(history, extracts_df, "merchant_id", MERCHANT_TRACKED_COLUMNS)
    return history.read()


def snapshot_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill product price and status history in one pass, with an inclusive ``valid_to``."""
    extracts_df = Staging(spark, source_dir).table("product_extracts")
    history_df = build_history_from_extracts(
        extracts_df, "product_id", PRODUCT_TRACKED_COLUMNS, ["merchant_id", "unit_cost"]
    )
    inclusive_history_df = history_df.withColumns(
        {
            "valid_to": F.expr("if(is_current, valid_to, date_sub(valid_to, 1))"),
            "is_current": F.expr("int(is_current)"),
        }
    )
    return (
        Warehouse(spark, warehouse_dir)
        .zone("history")
        .store("products", inclusive_history_df)
    )


def commission_at_time_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each paid line with the merchant version in effect at the time of sale and the resulting commission."""
    return _load_sales_with_terms(Staging(spark, source_dir)).selectExpr(
        "order_id",
        "line_no",
        "merchant_id",
        "valid_from AS version_from",
        "tier_at_sale",
        "rate_at_sale",
        "net_amount",
        "commission_at_sale",
    )


def revenue_by_tier_at_sale(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue by merchant tier at the time of sale, and the error from applying current rates instead."""
    staging = Staging(spark, source_dir)
    lines_df = _load_sales_with_terms(staging).filter(
        settings.calendar.contains("activity_date")
    )
    return valuation.compute_tier_migration(lines_df, staging.merchants)


def cart_value_when_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each cart at the prices in effect when its items were added, and at current prices."""
    staging = Staging(spark, source_dir)
    history_df = build_history_from_extracts(
        staging.table("product_extracts"), "product_id", PRODUCT_TRACKED_COLUMNS
    )
    return valuation.compute_cart_values(
        staging.cart_items, history_df, staging.products
    )


def _load_merchant_extracts(staging: Staging) -> DataFrame:
    return stage_merchants(staging.table("merchant_extracts"))


def _load_sales_with_terms(staging: Staging) -> DataFrame:
    history_df = build_history_from_extracts(
        _load_merchant_extracts(staging), "merchant_id", MERCHANT_TRACKED_COLUMNS
    )
    return valuation.with_terms_at_sale(
        paid_lines(staging, "merchant_id", "activity_date", "net_amount"), history_df
    )
