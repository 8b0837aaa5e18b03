"""Running totals maintained incrementally from a stream.

Each total defines a new row's contribution and how contributions are aggregated. A micro-batch is
reduced to one row per changed key and upserted, so cost scales with batch size, not table size. Every
aggregate is commutative and associative, so results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN, UNKNOWN_CODE
from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.money import money_product, money_sum_sql
from starmart.functions.times import as_date
from starmart.sources.store import weekly_partition_expr
from starmart.sources.warehouse import Warehouse
from starmart.streaming.lookup import RangeLookup
from starmart.streaming.runner import consume_deduplicated, is_batch_pending


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally aggregated table in the ``streams`` zone.

    Attributes:
        name: Name of the table and of its stream's checkpoint.
        key: Columns that uniquely identify a row.
        events: Selects the events from the staged stream that must each be counted exactly once.
        contributions: Maps a batch of new events to rows with the table's columns.
        combine: SQL aggregate that merges contributions, for each non-key column.
        partition_by: Partition expression for a table that grows with the stream, to avoid rewriting old partitions.
    """

    name: str
    key: tuple[str, ...]
    events: Callable[[DataFrame], DataFrame]
    contributions: Callable[[DataFrame], DataFrame]
    combine: Mapping[str, str]
    partition_by: str | None = None

    def keep_current(self, stream: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Process all available events and return the updated table."""
        table = warehouse.zone("streams").table(self.name)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_pending(table, batch_id):
                table.upsert(
                    self.contributions(batch_df),
                    self.key,
                    self.combine,
                    self.partition_by,
                    mark=batch_id,
                )

        consume_deduplicated(self.events(stream), warehouse, self.name, upsert_batch)
        return table.read()


def _count_sum_exprs(*names: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in names}


def _money_sum_exprs(*names: str) -> dict[str, str]:
    return {name: money_sum_sql(name) for name in names}


def hourly_payments() -> RunningTotals:
    """Track payment attempts, outcomes and distinct orders per hour.

    Distinct counts are not additive across batches, so each attempt emits two events: one for the
    attempt and one for its (order, hour) pair. Both are deduplicated, so only the first occurrence counts.
    """

    def select_events(attempts: DataFrame) -> DataFrame:
        return attempts.selectExpr(
            "date(attempted_at) AS activity_date",
            "hour(attempted_at) AS hour_24",
            """stack(2, 1, txn_id, is_approved, is_declined, amount,
                        0, order_id, 0, 0, NULL) AS (attempts, id, approvals, declines, amount)""",
        )

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "*",
            "if(approvals = 1, amount, 0) AS approved_amount",
            "if(declines = 1, amount, 0) AS declined_amount",
            "1 - attempts AS orders_touched",
        )

    agg_exprs = {
        **_count_sum_exprs("attempts", "approvals", "declines"),
        **_money_sum_exprs("approved_amount", "declined_amount"),
        **_count_sum_exprs("orders_touched"),
    }
    return RunningTotals(
        "hourly_transactions",
        ("activity_date", "hour_24"),
        select_events,
        compute_contributions,
        agg_exprs,
    )


def order_payment_states() -> RunningTotals:
    """Track each order's attempts, settled amount and latest status (by event time, then transaction id)."""

    def select_events(attempts: DataFrame) -> DataFrame:
        return attempts.select(
            "txn_id", "order_id", "attempted_at", "txn_status", "amount"
        )

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "order_id",
            "1 AS payment_attempts",
            "if(txn_status = 'declined', 1, 0) AS declines",
            "if(txn_status IN ('approved', 'refunded'), amount, 0) AS settled_amount",
            "attempted_at AS first_attempt_at",
            "attempted_at AS last_attempt_at",
            "txn_status AS last_status",
            "txn_id AS last_txn_id",
        )

    latest_attempt = "max(struct(last_attempt_at, last_txn_id, last_status))"
    agg_exprs = {
        **_count_sum_exprs("payment_attempts", "declines"),
        **_money_sum_exprs("settled_amount"),
        "first_attempt_at": "min(first_attempt_at)",
        **{
            name: f"{latest_attempt}.{name}"
            for name in ("last_attempt_at", "last_status", "last_txn_id")
        },
    }
    partition_expr = weekly_partition_expr("first_attempt_at")
    return RunningTotals(
        "order_payment_state",
        ("order_id",),
        select_events,
        compute_contributions,
        agg_exprs,
        partition_expr,
    )


def decline_alerts(min_attempts: int, alert_rate: float) -> RunningTotals:
    """Track each payment method's decline rate over 24-hour windows that slide every six hours."""

    def select_events(attempts: DataFrame) -> DataFrame:
        return attempts.select(
            "txn_id", "attempted_at", "payment_method", "is_declined"
        )

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "*", F.window("attempted_at", "24 hours", "6 hours").alias("period")
        ).select(
            *sql_exprs("period.start AS period_start", "period.end AS period_end"),
            fill_null("payment_method", UNKNOWN).alias("payment_method"),
            *sql_exprs("1 AS attempts", "is_declined AS declines"),
        )

    decline_rate = "sum(declines) / sum(attempts)"
    agg_exprs = {
        **_count_sum_exprs("attempts", "declines"),
        "decline_rate": decline_rate,
        "is_alert": f"sum(attempts) >= {min_attempts} AND {decline_rate} >= {alert_rate}",
    }
    key = ("period_start", "period_end", "payment_method")
    return RunningTotals(
        "decline_alerts", key, select_events, compute_contributions, agg_exprs
    )


def merchant_revenue(
    orders: DataFrame, merchants: DataFrame, recent_start: date
) -> RunningTotals:
    """Track each merchant's settled revenue and commission. Unknown merchants are grouped into one row."""
    settled_orders = RangeLookup(
        orders.filter("is_settled").select("order_id", "ordered_at"), "order_id"
    )
    commission_rates = merchants.selectExpr(
        "merchant_id", "merchant_id AS known_merchant_id", "commission_pct"
    )

    def select_events(order_lines: DataFrame) -> DataFrame:
        net_revenue_expr = "coalesce(net_amount, gross_amount) AS net_revenue"
        return order_lines.selectExpr(
            "order_id", "line_no", "merchant_id", "quantity AS units", net_revenue_expr
        )

    def compute_contributions(batch_df: DataFrame) -> DataFrame:
        is_recent = as_date("ordered_at") >= recent_start
        return (
            batch_df.join(settled_orders.named_by(batch_df), "order_id")
            .join(commission_rates, "merchant_id", "left")
            .select(
                fill_null("known_merchant_id", UNKNOWN_CODE).alias("merchant_id"),
                *sql_exprs(
                    "1 AS line_count",
                    "units",
                    "net_revenue",
                    "ordered_at AS last_sale_at",
                ),
                money_product("net_revenue", fill_null("commission_pct", 0)).alias(
                    "commission"
                ),
                F.when(is_recent, F.col("net_revenue"))
                .otherwise(0)
                .alias("recent_revenue"),
            )
        )

    agg_exprs = {
        **_count_sum_exprs("line_count", "units"),
        **_money_sum_exprs("net_revenue", "commission", "recent_revenue"),
        "last_sale_at": "max(last_sale_at)",
    }
    return RunningTotals(
        "merchant_revenue",
        ("merchant_id",),
        select_events,
        compute_contributions,
        agg_exprs,
    )
