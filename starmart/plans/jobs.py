"""Jobs for the staging layer and the generated dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import as_date
from starmart.operators.joins import drill_across
from starmart.operators.profile import profile_columns
from starmart.plans.calendar import (
    build_calendar,
    build_hours_of_day,
    with_conformed_numbering,
)
from starmart.plans.staging import STAGING_VIEWS, Staging
from starmart.settings import DEFAULTS, Settings


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eight staging views as temp views and return control totals for every column."""
    staging = Staging(spark, source_dir)
    staging.expose()
    return profile_columns(
        {name: staging.table(name) for name in STAGING_VIEWS}
    ).selectExpr(
        "table_name AS view_name", "column_name", "row_count", "null_count", "total"
    )


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with a boolean guest flag, defaulting a null city or channel to unknown."""
    return Staging(spark, source_dir).users


def stg_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return merchants with columns prefixed to avoid name collisions with products and users."""
    return Staging(spark, source_dir).merchants


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with their price tier."""
    return Staging(spark, source_dir).products


def stg_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cart headers with standardized column names."""
    return Staging(spark, source_dir).carts


def stg_cart_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cart lines with standardized column names."""
    return Staging(spark, source_dir).cart_items


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order headers with the canonical ``is_settled`` flag."""
    return Staging(spark, source_dir).orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with their gross and net amounts."""
    return Staging(spark, source_dir).order_items


def stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment attempts with additive outcome flags and amounts."""
    return Staging(spark, source_dir).transactions


def dim_dates_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the calendar used by both builds with daily order counts, to reveal days with no orders."""
    dates = with_conformed_numbering(build_calendar(spark, settings.calendar))
    order_date = as_date("ordered_at").alias("date_day")
    order_counts = _count_distinct_by(
        Staging(spark, source_dir).orders, order_date, "order_id", "orders"
    )
    return drill_across(dates, [order_counts], ["date_day"])


def dim_time_of_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cart, order and payment attempt counts for each of the 24 hours of the day."""
    staging = Staging(spark, source_dir)
    counts = [
        _count_distinct_by(df, F.hour(timestamp_col).alias("time_key"), key, name)
        for df, timestamp_col, key, name in (
            (staging.carts, "created_at", "cart_id", "carts"),
            (staging.orders, "ordered_at", "order_id", "orders"),
            (staging.transactions, "attempted_at", "txn_id", "attempts"),
        )
    ]
    return drill_across(build_hours_of_day(spark), counts, ["time_key"])


def _count_distinct_by(
    rows: DataFrame, group_col: Column, key: str, name: str
) -> DataFrame:
    return rows.groupBy(group_col).agg(F.count_distinct(key).alias(name))
