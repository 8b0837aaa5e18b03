"""Access to the twelve layered tables by name, derived from the sources or read from a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import binary_key_sql
from starmart.operators.sizing import repartition_by_keys, estimate_partition_count
from starmart.plans import calendar, marts
from starmart.plans.activity import cart_tasks
from starmart.plans.layered import dimensions, facts, intermediate
from starmart.plans.star import Star
from starmart.session import materialize
from starmart.settings import DateRange

DIMENSIONS = (
    "dim_dates",
    "dim_time_of_day",
    "dim_users",
    "dim_merchants",
    "dim_products",
    "dim_payment_methods",
)
FACTS = ("fct_order_items", "fct_transactions", "fct_carts")
MARTS = ("mart_merchant_daily", "mart_hourly_transactions", "mart_funnel_daily")

LAYERS = (DIMENSIONS, FACTS, MARTS)
TABLES = (*DIMENSIONS, *FACTS, *MARTS)

# Facts depend on the dimensions they reference by surrogate key; marts depend on the tables they aggregate.
DEPENDS_ON = {
    "fct_order_items": ("dim_dates", "dim_users", "dim_merchants", "dim_products"),
    "fct_transactions": ("dim_dates", "dim_users", "dim_payment_methods"),
    "fct_carts": ("dim_dates", "dim_users", "dim_merchants"),
    "mart_merchant_daily": ("fct_order_items",),
    "mart_hourly_transactions": ("fct_transactions", "dim_time_of_day"),
    "mart_funnel_daily": FACTS,
}


class LayeredStar(Star):
    """The layered star schema, backed by a source directory and optionally a warehouse built from it."""

    zone_name = single_table_zone = "layered"

    def definitions(self) -> dict[str, Callable[[], DataFrame]]:
        staging = self.staging
        return {
            "dim_dates": lambda: calendar.build_calendar(
                self.spark, self.settings.calendar
            ),
            "dim_time_of_day": lambda: calendar.build_hours_of_day(self.spark),
            "dim_users": lambda: dimensions.build_user_dimension(
                staging.users, self.settings.as_of
            ),
            "dim_merchants": lambda: dimensions.build_merchant_dimension(
                staging.merchants
            ),
            "dim_products": lambda: dimensions.build_product_dimension(
                staging.products, staging.merchants
            ),
            "dim_payment_methods": lambda: dimensions.build_payment_method_dimension(
                staging.transactions
            ),
            "fct_order_items": lambda: facts.build_sales_fact(staging, self.table),
            "fct_transactions": lambda: facts.build_payments_fact(staging, self.table),
            "fct_carts": lambda: facts.build_carts_fact(staging, self.table),
            "mart_merchant_daily": lambda: self._merchant_days(self.sales()),
            "mart_hourly_transactions": self._hourly_transactions,
            "mart_funnel_daily": lambda: self._funnel_days(
                self.sales(), self.settings.calendar
            ),
        }

    def sales(self, period: DateRange | None = None) -> DataFrame:
        """Return ``fct_order_items`` rows and measures via ``_dated_fact``, optionally filtered to ``period``."""

        def build_without_keys() -> DataFrame:
            inputs = (
                self.staging.order_items,
                self.staging.orders,
                self.staging.products,
                self.staging.merchants,
            )
            return intermediate.order_lines(*inputs, few_orders=period is not None)

        sales = self._dated_fact("fct_order_items", build_without_keys, period)
        return sales.filter(period.contains("activity_date")) if period else sales

    def payments(self) -> DataFrame:
        """Return ``fct_transactions`` rows and measures with ``activity_date``."""
        return self._dated_fact(
            "fct_transactions",
            lambda: intermediate.build_payment_attempts(
                self.staging.transactions, self.staging.orders
            ),
        )

    def carts(self) -> DataFrame:
        """Return ``fct_carts`` rows and measures with ``activity_date``."""
        return self._dated_fact("fct_carts", self._cart_outcomes)

    def funnel(self, period: DateRange) -> DataFrame:
        """Return ``mart_funnel_daily`` for a period of the calendar, reading only input within that period."""
        if self.stored is None:
            return self._funnel_days(self.sales(period), period)
        return self.table("mart_funnel_daily").filter(period.contains("activity_date"))

    def sales_and_revenue_mart(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the sales fact (``is_settled``, ``net_amount``, ``columns``) and merchant mart (``net_revenue``).

        Without a warehouse, this projection of the fact is materialized once and the mart is derived from it.
        """
        if self.stored is not None:
            return self.table("fct_order_items"), self.table("mart_merchant_daily")
        sales = (
            self._with_days(self.table("fct_order_items")) if columns else self.sales()
        )
        sales = materialize(
            sales.select(
                "activity_date",
                _get_merchant_key_column(sales),
                "is_settled",
                "net_amount",
                *columns,
            )
        )
        return sales, self._merchant_days(sales, ["net_revenue"])

    def _dated_fact(
        self,
        name: str,
        build_without_keys: Callable[[], DataFrame],
        period: DateRange | None = None,
    ) -> DataFrame:
        """Return a fact with ``activity_date``, which may be null for rows outside the calendar.

        Without a warehouse, the surrogate key lookups are skipped: each costs a join and affects neither
        rows nor measures. For a stored fact, only the month partitions covering ``period`` are read.
        """
        if self.stored is None:
            return build_without_keys()
        return self._with_days(
            self.stored.read_at_least(name, period.months)
            if period
            else self.table(name)
        )

    def _with_days(self, fact: DataFrame) -> DataFrame:
        dates = self.table("dim_dates").selectExpr(
            "date_key", "date_day AS activity_date"
        )
        return fact.join(F.broadcast(dates), "date_key", "left")

    def _cart_outcomes(self) -> DataFrame:
        num_partitions = cart_tasks(self.staging)
        contents = intermediate.build_cart_contents(
            self.staging.cart_items, self.staging.products, num_partitions
        )
        return intermediate.build_cart_outcomes(
            self.staging.carts, contents, self.staging.orders, num_partitions
        )

    def _merchant_days(
        self, sales: DataFrame, measures: Sequence[str] = marts.MERCHANT_MEASURES
    ) -> DataFrame:
        join_key, merchants = _get_merchant_key_column(sales), self.table(
            "dim_merchants"
        )
        if join_key == "merchant_sk":
            sales, merchants = (
                df.withColumn(join_key, F.expr(binary_key_sql(join_key)))
                for df in (sales, merchants)
            )
        sales, grain = self._in_calendar(sales), ["activity_date", join_key]
        if self.stored is not None:
            # Counting distinct orders takes two shuffles, and neither reduces much unless a merchant-day is a hot key.
            sales = repartition_by_keys(
                sales,
                estimate_partition_count(
                    "day", sales.select(F.xxhash64(*grain).alias("day"))
                ),
                *grain,
            )
        totals = marts.aggregate_settled_sales(sales, grain, measures)
        enriched = totals.join(merchants, join_key)
        return enriched.select("activity_date", *marts.MERCHANT_ATTRIBUTES, *measures)

    def _hourly_transactions(self) -> DataFrame:
        dates = self.table("dim_dates").withColumnRenamed("date_day", "activity_date")
        return (
            marts.aggregate_payments(
                self._in_calendar(self.payments()), ["activity_date", "time_key"]
            )
            .join(F.broadcast(dates), "activity_date")
            .join(F.broadcast(self.table("dim_time_of_day")), "time_key")
            .select(*marts.HOURLY_COLUMNS)
        )

    def _funnel_days(self, sales: DataFrame, period: DateRange) -> DataFrame:
        filtered_facts = (
            df.filter(period.contains("activity_date"))
            for df in (self.carts(), sales, self.payments())
        )
        return marts.build_daily_funnel(*filtered_facts)

    def _in_calendar(self, df: DataFrame) -> DataFrame:
        return df.filter(self.settings.calendar.contains("activity_date"))


def _get_merchant_key_column(sales: DataFrame) -> str:
    return "merchant_sk" if "merchant_sk" in sales.columns else "merchant_id"
