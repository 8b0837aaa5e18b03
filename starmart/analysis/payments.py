"""Payment analysis: peak hours, declines, retries, refunds and revenue reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN
from starmart.functions.columns import sql_exprs
from starmart.functions.money import (
    CENT,
    to_money,
    money_difference,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from starmart.functions.times import as_date
from starmart.operators.frames import union_all
from starmart.operators.joins import prepare_for_skew_join
from starmart.operators.ranking import rank_top_k
from starmart.plans.marts import aggregate_payment_health
from starmart.settings import DateRange


def get_peak_hours(hourly_transactions: DataFrame, k: int = 6) -> DataFrame:
    """Return the ``k`` hours of the day with the most attempts; ties go to the earlier hour."""
    hourly_totals = hourly_transactions.groupBy("hour_label", "daypart").agg(
        *sql_exprs("sum(attempts) AS attempts", "sum(approvals) AS approvals")
    )
    return rank_top_k(hourly_totals, [-F.col("attempts"), "hour_label"], k, "peak_rank")


def compare_incident_declines(
    payments: DataFrame, incident_day: date, min_attempts: int
) -> DataFrame:
    """Compare each payment method's declines and top decline reason on the incident day with all other days."""
    period = F.when(F.col("activity_date") == incident_day, "incident").otherwise(
        "other"
    )
    return aggregate_payment_health(
        payments.withColumn("period", period), ["payment_method", "period"]
    ).select(
        "payment_method",
        "period",
        "attempts",
        "declines",
        "declined_amount",
        safe_divide("declines", "attempts").alias("decline_rate"),
        (F.col("attempts") < min_attempts).alias("is_small_sample"),
        "top_decline_reason",
    )


def compute_retry_recovery(transactions: DataFrame) -> DataFrame:
    """Summarize retry outcomes of initially declined orders, by the first attempt's method and decline reason.

    Attempts are never collected or sorted per order, so a skewed order with millions of them is safe.
    The first attempt and first approval are ``min`` aggregates, which duplicates do not affect.
    Declines are then counted up to that approval, if there is one.
    """
    attempts = transactions.filter("is_approved = 1 OR is_declined = 1").fillna(
        {"payment_method": UNKNOWN}
    )
    orders = attempts.groupBy("order_id").agg(
        *sql_exprs(
            "min(struct(attempted_at, txn_id, is_declined, payment_method, decline_reason)) AS opening",
            "min(struct(attempted_at, txn_id, payment_method, amount)) FILTER (WHERE is_approved = 1) AS recovery",
        )
    )
    declined_orders = orders.filter("opening.is_declined = 1").select(
        "order_id", "opening.payment_method", "opening.decline_reason", "recovery"
    )
    is_before_recovery = "recovery IS NULL OR (attempted_at, txn_id) < (recovery.attempted_at, recovery.txn_id)"
    outcomes = (
        attempts.filter("is_declined = 1")
        .select("order_id", "attempted_at", "txn_id")
        .join(prepare_for_skew_join(declined_orders, "order_id"), "order_id")
        .filter(is_before_recovery)
        .groupBy(*declined_orders.columns)
        .agg(F.expr("count(DISTINCT txn_id) AS declines"))
    )
    return outcomes.groupBy("payment_method", "decline_reason").agg(
        *sql_exprs(
            "count(*) AS declined_orders",
            "count_if(declines > 1 OR recovery IS NOT NULL) AS retried_orders",
            "count(recovery) AS recovered_orders",
            "count_if(recovery.payment_method != payment_method) AS switched_orders",
        ),
        money_sum_or_zero("recovery.amount").alias("recovered_amount"),
        F.expr("max(declines) AS most_declines"),
    )


def reconcile_revenue_with_cash(
    orders: DataFrame, order_lines: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile booked revenue with cash and assign a ``verdict`` to every order id in any of the three tables."""
    headers = orders.select("order_id", F.lit(True).alias("has_header"), "is_settled")
    ledger = union_all(
        [
            headers,
            _select_line_amounts(order_lines),
            _select_cash_movements(transactions),
        ],
        fill_missing=True,
    )
    totals = ledger.groupBy("order_id").agg(
        F.expr("count(has_header) > 0 AS has_header"),
        F.when(F.bool_or("is_settled"), money_sum_or_zero("net_amount"))
        .otherwise(0)
        .alias("booked_revenue"),
        money_sum_or_zero("approved_amount").alias("approved_amount"),
        money_sum_or_zero("refunded_amount").alias("refunded_amount"),
    )
    overpayment = money_difference("approved_amount", "booked_revenue")
    settled_amount = to_money(F.expr("approved_amount + refunded_amount"))
    verdict = (
        F.when(~F.col("has_header"), "no_order")
        .when(overpayment > CENT, "overpaid")
        .when(overpayment < -CENT, "underpaid")
        .when(F.expr("refunded_amount != 0"), "refunded")
        .otherwise("matched")
    )
    derived_columns = {
        "settled_amount": settled_amount,
        "difference": money_difference(settled_amount, "booked_revenue"),
        "verdict": verdict,
    }
    return totals.withColumns(derived_columns).drop("has_header")


def aggregate_daily_refunds(
    orders: DataFrame,
    order_lines: DataFrame,
    transactions: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Aggregate settled sales and their refunds by order date and country, regardless of refund date.

    ``refund_days`` is additive; divide it by ``refunded_orders`` to get the average at any grain.
    """
    settled_orders = (
        orders.filter("is_settled")
        .select("order_id", as_date("ordered_at").alias("order_date"), "ship_country")
        .filter(calendar.contains("order_date"))
        .distinct()
    )
    refunds = _select_cash_movements(transactions.filter("is_refund = 1"))
    order_totals = (
        union_all([_select_line_amounts(order_lines), refunds], fill_missing=True)
        .groupBy("order_id")
        .agg(
            money_sum("net_amount").alias("net"),
            (-money_sum("refunded_amount")).alias("refund"),
            F.min("moved_on").alias("refunded_on"),
        )
    )
    return (
        settled_orders.join(order_totals, "order_id", "left")
        .groupBy("order_date", "ship_country")
        .agg(
            F.expr("count(*) AS settled_orders"),
            money_sum_or_zero("net").alias("net_revenue"),
            F.expr("count(refunded_on) AS refunded_orders"),
            money_sum_or_zero("refund").alias("refund_amount"),
            F.expr(
                "coalesce(sum(datediff(refunded_on, order_date)), 0) AS refund_days"
            ),
        )
    )


def _select_line_amounts(order_lines: DataFrame) -> DataFrame:
    return order_lines.selectExpr(
        "order_id", "line_no", "coalesce(net_amount, gross_amount) AS net_amount"
    ).distinct()


def _select_cash_movements(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "order_id",
        "txn_id",
        "date(attempted_at) AS moved_on",
        "approved_amount",
        "if(is_refund = 1, amount, 0) AS refunded_amount",
    ).distinct()
