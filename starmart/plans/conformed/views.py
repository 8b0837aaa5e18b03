"""Serving views, each exposing one denormalized fact or mart with business-friendly column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.plans.conformed.facts import CARTS, PAYMENTS, SALES
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.marts import MERCHANT_ATTRIBUTES, MERCHANT_MEASURES


@dataclass(frozen=True)
class View:
    """Definition of a serving view.

    ``columns`` maps each business name to a column available from ``source``. ``shared`` maps
    additional names that are common to several views and are only returned when requested.
    """

    name: str
    grain: str
    source: Callable[[ConformedStar, Sequence[str]], DataFrame]
    columns: Mapping[str, str]
    shared: Mapping[str, str] = field(default_factory=dict)

    @property
    def offered(self) -> dict[str, str]:
        return {**self.columns, **self.shared}

    def read(
        self, star: ConformedStar, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the view. Selecting a subset of ``columns`` skips joins that only the other columns need."""
        column_mapping = {
            name: self.offered[name]
            for name in (self.columns if columns is None else columns)
        }
        df = self.source(star, list(dict.fromkeys(column_mapping.values())))
        return df.selectExpr(
            *(f"{column} AS {name}" for name, column in column_mapping.items())
        )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_SHARED_TIME_COLUMNS = {"activity_date": "activity_date", "hour_24": "time_key"}
_HOUR_GRAIN = ("hour_24", "hour_label", "daypart", "is_weekend")
_HOUR_COUNTS = ("attempts", "approvals", "declines")


def _aggregate_hourly_payments(star: ConformedStar, _: Sequence[str]) -> DataFrame:
    count_exprs = (F.sum(name).alias(name) for name in _HOUR_COUNTS)
    grouped = star.table("mart_hourly_transactions").groupBy(*_HOUR_GRAIN)
    return grouped.agg(
        *count_exprs, money_sum("approved_amount").alias("approved_amount")
    )


SALES_LINE = View(
    name="v_sales_line",
    grain="order line",
    source=lambda star, columns: star.flat(SALES, *columns),
    shared=_SHARED_TIME_COLUMNS,
    columns={
        "order_date": "activity_date",
        "order_year": "year",
        "order_month_name": "month_name",
        "order_day_name": "day_name",
        "is_weekend": "is_weekend",
        "order_hour": "time_key",
        "order_hour_label": "hour_label",
        "order_daypart": "daypart",
        **_identity_mapping(
            *MERCHANT_ATTRIBUTES, "product_id", "product_name", "product_category"
        ),
        "product_price_tier": "price_tier",
        **_identity_mapping("product_status", "user_id", "user_country", "user_city"),
        "user_acquisition_channel": "acquisition_channel",
        "user_tenure_bucket": "tenure_bucket",
        **_identity_mapping("order_id", "line_no", "units"),
        "gross_revenue": "gross_amount",
        "discount": "discount_amount",
        "net_revenue": "net_amount",
        "commission": "commission_amount",
        "margin": "margin_amount",
        "is_paid": "is_settled",
    },
)

PAYMENT_ATTEMPT = View(
    name="v_payment_attempt",
    grain="payment attempt",
    source=lambda star, columns: star.flat(PAYMENTS, *columns),
    shared=_SHARED_TIME_COLUMNS,
    columns={
        "attempt_date": "activity_date",
        "attempt_day_name": "day_name",
        "is_weekend": "is_weekend",
        "attempt_hour": "time_key",
        "attempt_hour_label": "hour_label",
        "attempt_daypart": "daypart",
        "payment_method": "payment_method",
        "payment_method_label": "method_label",
        "payment_method_family": "method_family",
        **_identity_mapping("user_id", "user_country", "order_id", "txn_id"),
        **_identity_mapping("attempt_amount", "approved_amount", "declined_amount"),
        **_identity_mapping(
            "is_approved", "is_declined", "is_refund", "decline_reason"
        ),
    },
)

CART = View(
    name="v_cart",
    grain="cart",
    source=lambda star, columns: star.flat(CARTS, *columns),
    shared=_SHARED_TIME_COLUMNS,
    columns={
        "cart_date": "activity_date",
        "cart_day_name": "day_name",
        "cart_hour": "time_key",
        "cart_daypart": "daypart",
        "dominant_merchant_id": "merchant_id",
        "dominant_merchant_name": "merchant_name",
        "user_id": "user_id",
        "user_acquisition_channel": "acquisition_channel",
        **_identity_mapping(
            "cart_id", "order_id", "distinct_products", "units", "cart_value"
        ),
        **_identity_mapping("is_converted", "abandoned_value", "minutes_to_order"),
    },
)

MERCHANT_DAY = View(
    name="v_merchant_day",
    grain="merchant and day",
    source=lambda star, _: star.table("mart_merchant_daily"),
    columns=_identity_mapping(
        "activity_date",
        *MERCHANT_ATTRIBUTES,
        *(
            name
            for name in MERCHANT_MEASURES
            if name not in ("gross_revenue", "discounts")
        ),
    ),
)

HOUR_OF_DAY = View(
    name="v_hour_of_day",
    grain="hour of day",
    source=_aggregate_hourly_payments,
    columns=_identity_mapping(*_HOUR_GRAIN, *_HOUR_COUNTS, "approved_amount"),
)

VIEWS = (SALES_LINE, PAYMENT_ATTEMPT, CART, MERCHANT_DAY, HOUR_OF_DAY)
