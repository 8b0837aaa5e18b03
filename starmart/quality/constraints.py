"""Constraints declared by the source system, which Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from starmart.codes import CART_STATUSES, MERCHANT_TIERS, TRANSACTION_STATUSES

# Maps each foreign key column to the table it references.
PARENT_TABLES = {
    "user_id": "raw_users",
    "merchant_id": "raw_merchants",
    "product_id": "raw_products",
    "cart_id": "raw_carts",
    "order_id": "raw_orders",
}


@dataclass(frozen=True)
class Constraints:
    """The constraints on one raw table.

    Attributes:
        nullable: The only columns that may be null.
        positive: Measures that must be greater than 0.
        non_negative: Measures that must be at least 0.
        codes: The allowed values of coded text columns.
        ranges: Inclusive lower and upper bounds for other numeric columns.
        unique: Non-key columns whose values must be unique across distinct rows.
        foreign_keys: Columns that must reference a row in their parent table.
    """

    nullable: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        return (*self.positive, *self.non_negative)

    @property
    def value_rules(self) -> dict[str, str]:
        """The SQL predicate that each column with a range or a code list must satisfy."""
        return {
            **{name: f"{name} > 0" for name in self.positive},
            **{name: f"{name} >= 0" for name in self.non_negative},
            **{
                name: f"{name} IN ({', '.join(map(repr, values))})"
                for name, values in self.codes.items()
            },
            **{
                name: f"{name} BETWEEN {low} AND {high}"
                for name, (low, high) in self.ranges.items()
            },
        }


CONSTRAINTS = {
    "raw_users": Constraints(
        nullable=("city", "acquisition_channel"),
        ranges={"is_guest": (0, 1)},
        unique=("email",),
    ),
    "raw_merchants": Constraints(
        codes={"tier": MERCHANT_TIERS}, ranges={"commission_pct": (0, 1)}
    ),
    "raw_products": Constraints(
        positive=("list_price",),
        non_negative=("unit_cost",),
        unique=("sku",),
        foreign_keys=("merchant_id",),
    ),
    "raw_carts": Constraints(
        codes={"status": CART_STATUSES}, foreign_keys=("user_id",)
    ),
    "raw_cart_items": Constraints(
        positive=("quantity",), foreign_keys=("product_id", "cart_id")
    ),
    "raw_orders": Constraints(
        nullable=("cart_id",), foreign_keys=("user_id", "cart_id")
    ),
    "raw_order_items": Constraints(
        positive=("quantity",),
        non_negative=("unit_price", "discount_amt"),
        foreign_keys=("merchant_id", "product_id", "order_id"),
    ),
    "raw_transactions": Constraints(
        nullable=("decline_reason",),
        codes={"status": TRANSACTION_STATUSES},
        unique=("psp_ref",),
        foreign_keys=("order_id",),
    ),
}
