"""Schema definitions for the input tables: columns, primary keys and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from starmart.functions.money import MONEY_TYPE
from starmart.sources.store import weekly_partition_expr

RATE = "decimal(5,4)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class SourceSchema:
    """A source table's ordered column types, primary key and defaults for missing columns.

    Tables that receive upserts are partitioned by the week of their ``dated_by`` column.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partition_by(self) -> str | None:
        return weekly_partition_expr(self.dated_by) if self.dated_by else None

    @property
    def exported(self) -> dict[str, str]:
        """The columns in incoming files. Excludes ``landed_on``, which the loader adds."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != "landed_on"
        }


RAW_TABLES = {
    "raw_users": SourceSchema(
        {
            "user_id": "bigint",
            "email": "string",
            "signup_ts": TIMESTAMP,
            "country": "string",
            "city": "string",
            "acquisition_channel": "string",
            "is_guest": "int",
        },
        key=("user_id",),
        defaults={"is_guest": 0},
    ),
    "raw_merchants": SourceSchema(
        {
            "merchant_id": "string",
            "merchant_name": "string",
            "category": "string",
            "country": "string",
            "tier": "string",
            "commission_pct": RATE,
            "joined_date": "date",
        },
        key=("merchant_id",),
    ),
    "raw_products": SourceSchema(
        {
            "product_id": "bigint",
            "merchant_id": "string",
            "sku": "string",
            "product_name": "string",
            "category": "string",
            "list_price": MONEY_TYPE,
            "unit_cost": MONEY_TYPE,
            "launched_date": "date",
            "status": "string",
        },
        key=("product_id",),
        defaults={"status": "active"},
    ),
    "raw_carts": SourceSchema(
        {
            "cart_id": "bigint",
            "user_id": "bigint",
            "created_ts": TIMESTAMP,
            "status": "string",
        },
        key=("cart_id",),
    ),
    "raw_cart_items": SourceSchema(
        {
            "cart_id": "bigint",
            "product_id": "bigint",
            "quantity": "int",
            "added_ts": TIMESTAMP,
        },
        key=("cart_id", "product_id"),
    ),
    "raw_orders": SourceSchema(
        {
            "order_id": "bigint",
            "user_id": "bigint",
            "cart_id": "bigint",
            "order_ts": TIMESTAMP,
            "status": "string",
            "ship_country": "string",
            "currency": "string",
        },
        key=("order_id",),
        defaults={"currency": "SGD"},
        dated_by="order_ts",
    ),
    "raw_order_items": SourceSchema(
        {
            "order_id": "bigint",
            "line_no": "int",
            "product_id": "bigint",
            "merchant_id": "string",
            "quantity": "int",
            "unit_price": MONEY_TYPE,
            "discount_amt": MONEY_TYPE,
            "landed_on": "date",
        },
        key=("order_id", "line_no"),
        defaults={"discount_amt": 0},
        dated_by="landed_on",
    ),
    "raw_transactions": SourceSchema(
        {
            "txn_id": "bigint",
            "order_id": "bigint",
            "txn_ts": TIMESTAMP,
            "amount": MONEY_TYPE,
            "currency": "string",
            "payment_method": "string",
            "status": "string",
            "decline_reason": "string",
            "psp_ref": "string",
            "landed_on": "date",
        },
        key=("txn_id",),
        defaults={"currency": "SGD"},
        dated_by="landed_on",
    ),
}

SCHEMAS = {
    **RAW_TABLES,
    "merchant_extracts": SourceSchema(
        {
            "merchant_id": "string",
            "extracted_on": "date",
            **RAW_TABLES["raw_merchants"].columns,
        },
        key=("merchant_id", "extracted_on"),
    ),
    "product_extracts": SourceSchema(
        {
            "product_id": "bigint",
            "extracted_on": "date",
            "merchant_id": "string",
            "list_price": MONEY_TYPE,
            "unit_cost": MONEY_TYPE,
            "status": "string",
        },
        key=("product_id", "extracted_on"),
    ),
    "export_lines": SourceSchema(
        {
            "file_name": "string",
            "line_no": "bigint",
            "table_name": "string",
            "exported_on": "date",
            "line_text": "string",
        },
        key=("file_name", "line_no"),
    ),
    "lineage_nodes": SourceSchema(
        {
            "node_id": "string",
            "node_type": "string",
            "layer": "string",
            "materialized_as": "string",
            "is_modified": "boolean",
            "parents": "array<string>",
        },
        key=("node_id",),
    ),
}
