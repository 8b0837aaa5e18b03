"""Business rule assertions: totals that must reconcile even when all column-level checks pass.

An empty sum is treated as 0, so an accidentally emptied table fails instead of passing on null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN_HASH_KEY
from starmart.functions.columns import ColumnOrName, sql_exprs, fill_null
from starmart.functions.money import (
    CENT,
    money_difference,
    money_sum_or_zero,
    safe_divide,
)
from starmart.operators.frames import union_all

MAX_UNKNOWN_SHARE = 0.01


def source_reconciliation(
    sales: DataFrame, source_lines: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return one row comparing the fact's revenue, settled or not, with the raw order lines.

    ``differing_orders`` also exposes errors that cancel out in the total.
    """
    amount_dfs = [
        sales.selectExpr("order_id", "net_amount AS fact_amount"),
        source_lines.selectExpr(
            "order_id", "quantity * unit_price - discount_amt AS source_amount"
        ),
    ]
    sum_exprs = [
        money_sum_or_zero(name).alias(name) for name in ("fact_amount", "source_amount")
    ]
    difference = money_difference("fact_amount", "source_amount")
    return (
        union_all(amount_dfs, fill_missing=True)
        .groupBy("order_id")
        .agg(*sum_exprs)
        .agg(
            *sum_exprs,
            F.count_if(~_is_within_tolerance(difference, tolerance)).alias(
                "differing_orders"
            ),
        )
        .select(
            "fact_amount",
            "source_amount",
            difference.alias("difference"),
            "differing_orders",
            _is_within_tolerance(difference, tolerance).alias("passed"),
        )
    )


def breaks_measure_identity(tolerance: Decimal = CENT) -> Column:
    """Return a predicate for lines where net is not gross minus discount. A line with a null amount passes."""
    return ~_is_within_tolerance(_measure_identity_difference(), tolerance)


def find_measure_identity_violations(
    sales: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return the lines where net is not gross minus discount, with the difference as ``gap``."""
    columns = (
        "order_id",
        "line_no",
        "gross_amount",
        "discount_amount",
        "net_amount",
        _measure_identity_difference().alias("gap"),
    )
    return sales.filter(breaks_measure_identity(tolerance)).select(*columns)


def has_unknown_member(keys: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{key} = '{UNKNOWN_HASH_KEY}'" for key in keys))


def unknown_member_share(
    fact: DataFrame, keys: Sequence[str], max_share: float = MAX_UNKNOWN_SHARE
) -> DataFrame:
    """Return one row with the share of fact rows where any of ``keys`` references the unknown member."""
    share = safe_divide("unknown_rows", "total_rows")
    counts = fact.agg(
        F.count("*").alias("total_rows"),
        F.count_if(has_unknown_member(keys)).alias("unknown_rows"),
    )
    return counts.withColumns(
        {"unknown_share": share, "passed": fill_null(share <= max_share, True)}
    )


def mart_agreement(
    mart: DataFrame, sales: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return one row comparing the merchant mart's revenue with the fact's settled revenue."""
    amount_dfs = [
        mart.selectExpr("net_revenue AS mart_amount"),
        sales.filter("is_settled").selectExpr("net_amount AS fact_amount"),
    ]
    difference = money_difference("mart_amount", "fact_amount")
    return (
        union_all(amount_dfs, fill_missing=True)
        .agg(
            *(
                money_sum_or_zero(name).alias(name)
                for name in ("mart_amount", "fact_amount")
            )
        )
        .withColumns(
            {
                "difference": difference,
                "passed": _is_within_tolerance(difference, tolerance),
            }
        )
    )


def measure_join_fan_out(
    sales: DataFrame,
    payments_by_grain: Mapping[str, DataFrame],
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Measure how a left join on ``order_id`` to each payments table would affect revenue.

    The joined rows are never materialized: each order's totals are multiplied by its match count.
    """
    orders = sales.groupBy("order_id").agg(
        money_sum_or_zero("net_amount").alias("amount"), F.count("*").alias("lines")
    )
    grain_metrics = []
    for i, (grain, payments) in enumerate(payments_by_grain.items()):
        match_counts = payments.groupBy("order_id").agg(
            F.count("*").alias(f"matches_{i}")
        )
        orders = orders.join(match_counts, "order_id", "left")
        fan_out_factor = fill_null(f"matches_{i}", 1)
        grain_metrics.append(
            F.struct(
                F.lit(grain).alias("payments_grain"),
                money_sum_or_zero("amount").alias("plain_amount"),
                money_sum_or_zero(F.col("amount") * fan_out_factor).alias(
                    "joined_amount"
                ),
                fill_null(F.sum(F.col("lines") * fan_out_factor), 0).alias(
                    "joined_rows"
                ),
            )
        )
    is_unchanged = _is_within_tolerance(
        money_difference("joined_amount", "plain_amount"), tolerance
    )
    return (
        orders.agg(F.array(*grain_metrics).alias("grains"))
        .select(F.inline("grains"))
        .withColumn("passed", is_unchanged)
    )


def find_conversion_flag_mismatches(carts: DataFrame) -> DataFrame:
    """Return the carts whose ``is_converted`` flag does not match the presence of an ``order_id``."""
    return carts.filter("is_converted != (order_id IS NOT NULL)")


def with_reported_conversion(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate staged carts, adding a status-derived conversion flag and the lowest matching ``order_id``."""
    first_orders = orders.groupBy("cart_id").agg(
        *sql_exprs("min(order_id) AS order_id")
    )
    return (
        carts.select("cart_id", "cart_status")
        .distinct()
        .join(first_orders, "cart_id", "left")
        .selectExpr(
            "cart_id",
            "order_id",
            "cart_status <=> 'converted' AS is_converted",
            "cart_status",
        )
    )


def _measure_identity_difference() -> Column:
    return money_difference(
        "net_amount", money_difference("gross_amount", "discount_amount")
    )


def _is_within_tolerance(difference: ColumnOrName, tolerance: Decimal) -> Column:
    return F.abs(difference) <= tolerance
