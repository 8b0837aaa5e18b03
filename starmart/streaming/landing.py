"""Ingest payment attempts exactly once and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import TRANSACTION_STATUSES
from starmart.operators.frames import union_all
from starmart.sources.warehouse import Warehouse
from starmart.streaming.lookup import RangeLookup
from starmart.streaming.runner import consume_deduplicated, is_batch_pending

_DETAIL_COLUMNS = ("txn_ts", "amount", "payment_method", "status")


def classify_attempts(attempts: DataFrame, order_lookup: RangeLookup) -> DataFrame:
    """Add the order's ``user_id`` and the first matching validation ``outcome`` to each raw attempt."""
    matched_orders = order_lookup.named_by(attempts).withColumn(
        "has_order", F.lit(True)
    )
    outcome = (
        F.when(F.isnull("payment_method"), "no_method")
        .when(
            ~F.col("status").isin(*TRANSACTION_STATUSES).eqNullSafe(True), "bad_status"
        )
        .when(F.isnull("has_order"), "no_order")
        .otherwise("accepted")
    )
    joined_df = attempts.join(matched_orders, "order_id", "left")
    return joined_df.select(
        "txn_id", "order_id", "user_id", *_DETAIL_COLUMNS, outcome.alias("outcome")
    )


def ingest_payments(
    raw_attempts: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Route attempts to ``streams/payments`` or ``quarantine/streamed_payments``; return the union of both."""
    destinations = {
        "outcome = 'accepted'": warehouse.zone("streams").table("payments"),
        "outcome != 'accepted'": warehouse.zone("quarantine").table(
            "streamed_payments"
        ),
    }
    order_lookup = RangeLookup(orders.select("order_id", "user_id"), "order_id")

    def append_batch(attempts: DataFrame, batch_id: int) -> None:
        classified_df = classify_attempts(attempts, order_lookup).persist()
        try:
            for condition, table in destinations.items():
                if is_batch_pending(table, batch_id):
                    table.append(classified_df.filter(condition), mark=batch_id)
        finally:
            classified_df.unpersist()

    consume_deduplicated(
        raw_attempts.select("txn_id", "order_id", *_DETAIL_COLUMNS),
        warehouse,
        "payments",
        append_batch,
    )
    return union_all(table.read() for table in destinations.values())
