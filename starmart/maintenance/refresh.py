"""Incremental refresh of the daily merchant mart, applying late-arriving order lines without a full rebuild.

Distinct order counts are not additive across batches, so a ledger partitioned by week stores every paid
line. Only lines missing from the ledger are applied, and only the affected merchant-days are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.functions.money import money_sum
from starmart.functions.times import calendar_date_or_unknown
from starmart.operators.joins import prepare_for_skew_join
from starmart.plans.activity import join_lines_to_orders
from starmart.session import materialize
from starmart.settings import DateRange
from starmart.sources.store import weekly_partition_expr, get_partition_values
from starmart.sources.warehouse import Warehouse

_GRAIN = ["activity_date", "merchant_id"]
_WEEKLY_PARTITIONING = weekly_partition_expr("activity_date")


def split_by_landing_date(lines: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split lines into batches by ``landed_on``. Each cutoff is the first day of the next batch."""
    batches = []
    for cutoff in sorted(cutoffs):
        batches.append(lines.filter(F.col("landed_on") < cutoff))
        lines = lines.filter(F.col("landed_on") >= cutoff)
    return [*batches, lines]


class MerchantDailyMart:
    """The daily merchant mart table and its ledger of applied order lines."""

    def __init__(self, warehouse: Warehouse, calendar: DateRange) -> None:
        zone = warehouse.zone("incremental")
        self.mart = zone.table("merchant_days")
        self.ledger = zone.table("merchant_lines")
        self._calendar = calendar

    def apply(self, batch_no: int, lines: DataFrame, orders: DataFrame) -> None:
        """Apply a batch's new staged lines. A batch can safely be replayed, even with additional lines.

        The mart is committed first. If the run fails before the ledger commit, a retry recomputes the same rows.
        """
        incoming = materialize(self._entries(batch_no, lines, orders))
        existing, new = incoming.filter("false"), incoming
        if (snapshot := self.ledger.current()) is not None:
            existing = self.ledger.read(
                snapshot.only(get_partition_values(incoming, _WEEKLY_PARTITIONING))
            )
            new = materialize(
                incoming.join(existing, ["order_id", "line_no"], "left_anti")
            )
            if new.isEmpty():
                return
        affected = existing.join(
            prepare_for_skew_join(new.select(*_GRAIN).distinct(), "merchant_id"),
            _GRAIN,
            "left_semi",
        )
        self.mart.upsert(
            _aggregate_totals(affected.unionByName(new)),
            _GRAIN,
            partition_by=_WEEKLY_PARTITIONING,
        )
        self.ledger.append(new, _WEEKLY_PARTITIONING)

    def _entries(self, batch_no: int, lines: DataFrame, orders: DataFrame) -> DataFrame:
        paid_lines = join_lines_to_orders(
            lines, orders.filter("is_settled"), *_GRAIN, "units", "net_amount"
        )
        activity_date = calendar_date_or_unknown("activity_date", self._calendar)
        return paid_lines.withColumns(
            {"activity_date": activity_date, "batch_no": F.lit(batch_no)}
        )


def _aggregate_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_GRAIN).agg(
        *sql_exprs("count(DISTINCT order_id) AS orders", "sum(units) AS units"),
        money_sum("net_amount").alias("net_revenue"),
        F.expr("max(batch_no) AS last_batch"),
    )
