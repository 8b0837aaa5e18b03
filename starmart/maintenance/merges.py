"""Load delivered files into the stored raw tables.

Each delivery is applied in one atomic commit marked with its name, so readers never see a partial
load and a restart resumes from the next delivery. Late-arriving files are applied by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.codes import SETTLED_STATUSES
from starmart.functions.columns import sql_exprs
from starmart.functions.money import money_difference, money_sum_or_zero
from starmart.functions.times import calendar_date_or_unknown, as_date
from starmart.maintenance.inbox import Inbox, day_of_delivery
from starmart.operators.joins import join_deduplicated, merge_aggregates
from starmart.operators.ranking import top_one_per_group
from starmart.settings import DateRange
from starmart.sources.deliveries import ORIGIN
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import Warehouse


def upsert_deliveries(warehouse: Warehouse, table_name: str, lines: DataFrame) -> None:
    """Upsert the latest record for each key, replacing the whole row. No rows are deleted.

    Records are ordered by export date, file name and line, so a late-arriving file never overwrites newer data.
    """
    table = warehouse.zone("raw").table(table_name)
    inbox = Inbox(warehouse, table_name)
    schema = RAW_TABLES[table_name]
    inbox.receive(lines, required=schema.key)
    deliveries = inbox.deliveries()
    for delivery in inbox.pending(table):
        export_date = day_of_delivery(delivery)
        candidates = [
            other
            for other in deliveries
            if other <= delivery and day_of_delivery(other) >= export_date
        ]
        latest = top_one_per_group(
            inbox.accepted(candidates), schema.key, ORIGIN
        ).filter(F.col("delivery") == delivery)
        table.upsert(latest.select(*schema.columns), schema.key, mark=delivery)


def append_deliveries(warehouse: Warehouse, table_name: str, lines: DataFrame) -> None:
    """Append every parseable record exactly once, even if its key is null or already exists."""
    table = warehouse.zone("raw").table(table_name)
    inbox = Inbox(warehouse, table_name)
    inbox.receive(lines)
    for delivery in inbox.pending(table):
        table.append(
            inbox.accepted([delivery]).select(*RAW_TABLES[table_name].columns),
            mark=delivery,
        )


def with_change_type(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Classify each row of ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    previous = before.select(key, F.struct(*after.columns).alias("earlier"))
    change_type = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.struct(*after.columns).eqNullSafe(F.col("earlier")), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, key, "left").select(
        *after.columns, change_type.alias("change_type")
    )


def aggregate_daily_settled_orders(
    raw_orders: DataFrame, raw_lines: DataFrame, calendar: DateRange
) -> DataFrame:
    """Aggregate settled ``orders`` and ``revenue`` per day. Null components of a line amount count as 0."""
    orders = raw_orders.filter(F.col("status").isin(*SETTLED_STATUSES))
    orders = orders.withColumn(
        "activity_date", calendar_date_or_unknown(as_date("order_ts"), calendar)
    )
    lines = raw_lines.selectExpr(
        "*", "coalesce(quantity * unit_price, 0) - coalesce(discount_amt, 0) AS net"
    )
    paid_lines = join_deduplicated(
        lines, orders, "order_id", ["line_no", "activity_date", "net"]
    )
    return paid_lines.groupBy("activity_date").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum_or_zero("net").alias("revenue"),
    )


def build_restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``aggregate_daily_settled_orders`` results and compute the change in revenue per day."""
    snapshots = [
        daily_totals.toDF("activity_date", f"orders_{suffix}", f"revenue_{suffix}")
        for suffix, daily_totals in (("before", before), ("after", after))
    ]
    return (
        merge_aggregates(snapshots, ["activity_date"])
        .fillna(0)
        .select(
            "activity_date",
            "orders_before",
            "orders_after",
            "revenue_before",
            "revenue_after",
        )
        .withColumn("restated", money_difference("revenue_after", "revenue_before"))
    )


def build_landing_report(raw_transactions: DataFrame) -> DataFrame:
    """Summarize transactions per landing date, including the count of rows whose ID landed on an earlier date.

    Rows are pre-aggregated by ID and date, which bounds each window partition by the number of days loaded.
    """
    daily_txns = raw_transactions.groupBy("txn_id", "landed_on").agg(
        F.count("*").alias("copies"), money_sum_or_zero("amount").alias("amount")
    )
    daily_txns = daily_txns.withColumn(
        "first_landed_on", F.min("landed_on").over(Window.partitionBy("txn_id"))
    )
    return daily_txns.groupBy("landed_on").agg(
        *sql_exprs(
            "sum(copies) AS row_count",
            "count(txn_id) AS distinct_txns",
            "sum(if(txn_id IS NOT NULL AND landed_on > first_landed_on, copies, 0)) AS resent_rows",
        ),
        money_sum_or_zero("amount").alias("amount_total"),
    )
