"""Streaming jobs. Each processes all available data, stops, and returns the table it maintains.

The default feed replays the source table in several micro-batches. To ingest a landing folder
incrementally, pass ``feed=FollowFeed()`` and rerun the job against the same warehouse as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.staging import Staging, stage_order_items, stage_transactions
from starmart.settings import DEFAULTS, Settings
from starmart.sources.reader import Sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming import totals
from starmart.streaming.conversion import match_carts
from starmart.streaming.feeds import REPLAY_FEED, Feed
from starmart.streaming.landing import ingest_payments


def stream_land_payments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Ingest each payment attempt exactly once, adding its user ID and quarantining invalid attempts."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return ingest_payments(
        feed.open(sources, "raw_transactions", warehouse),
        sources.read("raw_orders"),
        warehouse,
    )


def stream_hourly_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Update hourly payment attempts, outcomes and exact order counts."""
    return _aggregate_payment_stream(
        totals.hourly_payments(), spark, source_dir, warehouse_dir, feed
    )


def stream_order_payment_state(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Update each order's payment state, handling out-of-order declines, retries and refunds."""
    return _aggregate_payment_stream(
        totals.order_payment_states(), spark, source_dir, warehouse_dir, feed
    ).drop("last_txn_id")


def stream_decline_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Update each payment method's decline rate over sliding day windows, flagging alert threshold breaches."""
    alerts = totals.decline_alerts(settings.min_attempts, settings.alert_decline_rate)
    return _aggregate_payment_stream(alerts, spark, source_dir, warehouse_dir, feed)


def stream_merchant_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Update each merchant's running settled revenue and commission from incoming order lines."""
    staging = Staging(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    order_lines = stage_order_items(
        feed.open(staging.sources, "raw_order_items", warehouse)
    )
    revenue = totals.merchant_revenue(
        staging.orders, staging.merchants, settings.recent_start
    )
    return revenue.keep_current(order_lines, warehouse)


def stream_cart_conversion(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Match the cart and order streams to identify carts that convert within 24 hours."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    carts, orders = (
        feed.open(sources, name, warehouse) for name in ("raw_carts", "raw_orders")
    )
    return match_carts(carts, orders, warehouse)


def _aggregate_payment_stream(
    table: totals.RunningTotals,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    attempts = feed.open(Sources(spark, source_dir), "raw_transactions", warehouse)
    return table.keep_current(stage_transactions(attempts), warehouse)
