"""Match a stream of carts to a stream of orders.

Either side may arrive first, and arbitrarily late. A stream-stream join would need unbounded state
for both streams, with all of a hot cart's orders under one key. Instead, each batch is appended to
an event log partitioned by week and joined only to the weeks within its match window.
"""

from pyspark.sql import DataFrame

from starmart.functions.times import as_date, week_start
from starmart.operators.frames import union_all
from starmart.operators.joins import select_distinct_keys, prepare_for_skew_join
from starmart.sources.store import Table, weekly_partition_expr
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import consume, is_batch_pending

_MATCH_WINDOW = "INTERVAL 24 HOURS"

# The merge is idempotent, so a valid match may be repeated. Keep the earliest order, breaking ties by lowest ID.
_EARLIEST_ORDER_EXPR = "min(if(order_id IS NULL, NULL, struct(order_ts, order_id)))"
_MERGE_EXPRS = {
    "user_id": "max(user_id)",
    "created_ts": "max(created_ts)",
    "order_id": f"{_EARLIEST_ORDER_EXPR}.order_id",
    "order_ts": f"{_EARLIEST_ORDER_EXPR}.order_ts",
    "is_converted": "count(order_id) > 0",
}


def match_carts(
    raw_carts: DataFrame, raw_orders: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return ``streams/cart_outcomes``: one row per cart with its first order within 24 hours."""
    zone = warehouse.zone("streams")
    event_log = zone.table("cart_events")
    outcomes = zone.table("cart_outcomes")
    # Cart events are identified by a null order_id.
    streams = [
        raw_carts.selectExpr("cart_id", "created_ts AS happened_at", "user_id"),
        raw_orders.selectExpr(
            "cart_id", "order_ts AS happened_at", "order_id"
        ).dropna(),
    ]
    events = union_all(streams, fill_missing=True).withColumn(
        "week", week_start(as_date("happened_at"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(event_log, batch_id):
            event_log.append(batch_df.distinct(), partition_by="week", mark=batch_id)
        if is_batch_pending(outcomes, batch_id):
            matches = _compute_outcomes(
                batch_df, _read_candidate_events(batch_df, event_log)
            )
            outcomes.upsert(
                matches,
                ["cart_id"],
                _MERGE_EXPRS,
                weekly_partition_expr("created_ts"),
                mark=batch_id,
            )

    consume(events, warehouse, "cart_outcomes", process_batch)
    return outcomes.read()


def _read_candidate_events(batch_df: DataFrame, event_log: Table) -> DataFrame:
    """Read stored events for the batch's carts, pruned to the weeks within a day of any batch event."""
    window_bounds = batch_df.selectExpr(
        f"explode(array(happened_at - {_MATCH_WINDOW}, happened_at + {_MATCH_WINDOW})) AS moment"
    )
    weeks = {
        row[0]
        for row in window_bounds.select(week_start(as_date("moment")).cast("string"))
        .distinct()
        .collect()
    }
    return event_log.read(event_log.current().only(weeks)).join(
        select_distinct_keys(batch_df, "cart_id"), "cart_id", "left_semi"
    )


def _compute_outcomes(batch_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all cart-order matches in ``candidates``, plus the batch's carts with null order columns."""
    orders = candidates.filter("order_id IS NOT NULL").selectExpr(
        "cart_id", "order_id", "happened_at AS order_ts"
    )
    pairs = prepare_for_skew_join(
        _select_cart_events(candidates).distinct(), "cart_id"
    ).join(prepare_for_skew_join(orders, "cart_id"), "cart_id")
    matches = pairs.filter(
        f"order_ts BETWEEN created_ts AND created_ts + {_MATCH_WINDOW}"
    )
    return union_all([matches, _select_cart_events(batch_df)], fill_missing=True)


def _select_cart_events(events: DataFrame) -> DataFrame:
    return events.filter("order_id IS NULL").selectExpr(
        "cart_id", "user_id", "happened_at AS created_ts"
    )
