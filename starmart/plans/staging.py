"""The staging layer: column renames and light cleaning of each raw table, with no rows added or removed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.codes import NO_DECLINE_REASON, SETTLED_STATUSES, UNKNOWN
from starmart.functions.bands import PRICE_TIERS
from starmart.functions.columns import fill_null
from starmart.functions.money import money_difference, money_product
from starmart.operators.sizing import estimate_partition_count
from starmart.sources.reader import Sources

# These column names mean different things in different tables, so they are prefixed to avoid ambiguity.
_COLUMNS_TO_PREFIX = ("country", "city", "category", "tier", "status")

# Timestamps end in _at and dates in _on.
_TIMESTAMP_RENAMES = {
    "signup_ts": "signed_up_at",
    "created_ts": "created_at",
    "added_ts": "added_at",
    "order_ts": "ordered_at",
    "txn_ts": "attempted_at",
    "joined_date": "joined_on",
    "launched_date": "launched_on",
}


def with_staged_names(raw: DataFrame, prefix: str) -> DataFrame:
    renames = {
        **_TIMESTAMP_RENAMES,
        **{name: f"{prefix}_{name}" for name in _COLUMNS_TO_PREFIX},
    }
    return raw.toDF(*(renames.get(name, name) for name in raw.columns))


def stage_users(raw: DataFrame) -> DataFrame:
    return with_staged_names(raw, "user").withColumns(
        {
            "user_city": fill_null("user_city", UNKNOWN),
            "acquisition_channel": fill_null("acquisition_channel", UNKNOWN),
            "is_guest": F.expr("is_guest != 0"),
        }
    )


def stage_merchants(raw: DataFrame) -> DataFrame:
    return with_staged_names(raw, "merchant")


def stage_products(raw: DataFrame) -> DataFrame:
    return with_staged_names(raw, "product").withColumn(
        "price_tier", PRICE_TIERS.of("list_price")
    )


def stage_carts(raw: DataFrame) -> DataFrame:
    return with_staged_names(raw, "cart")


def stage_cart_items(raw: DataFrame) -> DataFrame:
    return with_staged_names(raw, "cart_item")


def stage_orders(raw: DataFrame) -> DataFrame:
    is_settled = F.col("order_status").isin(*SETTLED_STATUSES)
    return with_staged_names(raw, "order").withColumn("is_settled", is_settled)


def stage_order_items(raw: DataFrame) -> DataFrame:
    gross = money_product("quantity", "unit_price")
    net = money_difference(gross, "discount_amt")
    return raw.withColumns({"gross_amount": gross, "net_amount": net})


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Derive 0/1 outcome flags and per-outcome amounts, so that every measure is additive."""
    return with_staged_names(raw, "txn").withColumns(
        {
            "decline_reason": fill_null("decline_reason", NO_DECLINE_REASON),
            "is_approved": F.expr("if(txn_status = 'approved', 1, 0)"),
            "is_declined": F.expr("if(txn_status = 'declined', 1, 0)"),
            "is_refund": F.expr("if(txn_status = 'refunded', 1, 0)"),
            "approved_amount": F.expr("if(txn_status = 'approved', amount, 0)"),
            "declined_amount": F.expr("if(txn_status = 'declined', amount, 0)"),
        }
    )


_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "stg_users": stage_users,
    "stg_merchants": stage_merchants,
    "stg_products": stage_products,
    "stg_carts": stage_carts,
    "stg_cart_items": stage_cart_items,
    "stg_orders": stage_orders,
    "stg_order_items": stage_order_items,
    "stg_transactions": stage_transactions,
}

STAGING_VIEWS = tuple(_MODELS)


def _view_property(name: str) -> property:
    return property(lambda staging: staging.table(name), doc=f"The view {name}.")


class Staging:
    """Staging views over one source directory. Sources are loaded lazily on first access."""

    users = _view_property("stg_users")
    merchants = _view_property("stg_merchants")
    products = _view_property("stg_products")
    carts = _view_property("stg_carts")
    cart_items = _view_property("stg_cart_items")
    orders = _view_property("stg_orders")
    order_items = _view_property("stg_order_items")
    transactions = _view_property("stg_transactions")

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self._tables: dict[str, DataFrame] = {}
        self._tasks: dict[tuple[str, str], int | None] = {}

    def table(self, name: str) -> DataFrame:
        """Return a staging view or source table by name."""
        if name not in self._tables:
            raw_name = name.replace("stg_", "raw_", 1)
            self._tables[name] = (
                _MODELS[name](self.table(raw_name))
                if name in _MODELS
                else self.sources.read(name)
            )
        return self._tables[name]

    def tasks(self, name: str, key: str) -> int | None:
        """Return the memoized ``estimate_partition_count`` for a table shuffled by ``key``."""
        if (name, key) not in self._tasks:
            self._tasks[name, key] = estimate_partition_count(key, self.table(name))
        return self._tasks[name, key]

    def over(self, **raw_tables: DataFrame) -> Staging:
        """Return a new ``Staging`` with the named source tables overridden by the given DataFrames."""
        staging = Staging(self.spark, self.sources.folder)
        staging._tables.update(raw_tables)
        return staging

    def expose(self) -> None:
        """Register the eight staging views as temp views in this session."""
        for name in STAGING_VIEWS:
            self.table(name).createOrReplaceTempView(name)
