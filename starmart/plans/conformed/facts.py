"""The three conformed fact tables: their grain, dimensions and stored columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from starmart.functions.money import money_difference, money_product
from starmart.plans import activity
from starmart.plans.conformed.dimensions import (
    DATE,
    HOUR,
    MERCHANT,
    PAYMENT_METHOD,
    PRODUCT,
    USER,
    Dimension,
)
from starmart.plans.staging import Staging

# Facts are partitioned by month, as YYYYMM. The unknown date maps to partition 0.
MONTH_PARTITION_EXPR = "int(date_key DIV 100)"


@dataclass(frozen=True)
class Fact:
    """Definition of a conformed fact table, stored as its surrogate key, dimension keys, then ``columns``.

    Attributes:
        table: The stored table name.
        key: The name of the unique integer surrogate key.
        grain: The business key columns that identify a row.
        dimensions: The dimensions it references.
        named_by_sources: The dimensions that grow with the data and that source rows reference directly.
        rows: Builds the requested columns from staging, with business keys for the dimensions.
        columns: Maps the column names used by ``rows`` and the marts to their stored names.
        flags: The stored columns that must be 0 or 1.
        tasks: Computes from staging the partition count for key assignment and writing. None defers to Spark.
        dealt_by: The column that ``rows`` repartitions by.
        optional: The stored columns that are nullable.
    """

    table: str
    key: str
    grain: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    named_by_sources: tuple[Dimension, ...]
    rows: Callable[..., DataFrame]
    columns: Mapping[str, str]
    flags: tuple[str, ...]
    tasks: Callable[[Staging], int | None]
    dealt_by: str
    optional: tuple[str, ...] = ()

    @property
    def dimension_keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def stored_columns(self) -> list[str]:
        """SQL expressions for every stored column after the fact's surrogate key."""
        return [
            *self.dimension_keys,
            *(f"{name} AS {column}" for name, column in self.columns.items()),
        ]


@dataclass(frozen=True)
class PricedMeasure:
    """A derived measure that needs a rate or a cost from a dimension."""

    inputs: tuple[str, ...]
    formula: Callable[..., Column]


def _margin(net: str, units: str, unit_cost: str) -> Column:
    return money_difference(net, money_product(units, unit_cost))


PRICED_MEASURES = {
    "commission_amount": PricedMeasure(("net_amount", "commission_pct"), money_product),
    "cost_amount": PricedMeasure(("units", "unit_cost"), money_product),
    "margin_amount": PricedMeasure(("net_amount", "units", "unit_cost"), _margin),
}

SALES = Fact(
    table="fact_order_item",
    key="order_item_sk",
    grain=("order_id", "line_no"),
    dimensions=(DATE, HOUR, USER, MERCHANT, PRODUCT),
    named_by_sources=(USER, MERCHANT, PRODUCT),
    rows=activity.order_lines,
    columns={
        "order_id": "order_id",
        "line_no": "line_no",
        "units": "quantity",
        "unit_price": "unit_price",
        "gross_amount": "gross_amount",
        "discount_amount": "discount_amount",
        "net_amount": "net_amount",
        "commission_amount": "commission_amount",
        "cost_amount": "cost_amount",
        "margin_amount": "margin_amount",
        "is_settled": "is_paid",
    },
    flags=("is_paid",),
    tasks=activity.line_tasks,
    dealt_by="order_id",
)

PAYMENTS = Fact(
    table="fact_transaction",
    key="txn_sk",
    grain=("txn_id",),
    dimensions=(DATE, HOUR, USER, PAYMENT_METHOD),
    named_by_sources=(USER,),
    rows=activity.payment_attempts,
    columns={
        "txn_id": "txn_id",
        "order_id": "order_id",
        "attempt_amount": "amount",
        "is_approved": "is_approved",
        "is_declined": "is_declined",
        "is_refund": "is_refund",
        "approved_amount": "approved_amount",
        "declined_amount": "declined_amount",
        "decline_reason": "decline_reason",
    },
    flags=("is_approved", "is_declined", "is_refund"),
    tasks=activity.attempt_tasks,
    dealt_by="order_id",
)

CARTS = Fact(
    table="fact_cart",
    key="cart_sk",
    grain=("cart_id",),
    dimensions=(DATE, HOUR, USER, MERCHANT),
    named_by_sources=(USER,),
    rows=activity.filled_carts,
    columns={
        "cart_id": "cart_id",
        "order_id": "order_id",
        "distinct_products": "items_count",
        "units": "units_count",
        "cart_value": "cart_value",
        "is_converted": "converted_flag",
        "abandoned_value": "abandoned_value",
        "minutes_to_order": "minutes_to_order",
    },
    flags=("converted_flag",),
    tasks=activity.cart_tasks,
    dealt_by="cart_id",
    optional=("order_id", "minutes_to_order"),
)

FACTS = (SALES, PAYMENTS, CARTS)
