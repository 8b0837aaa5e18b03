"""The six conformed dimensions: their members, keys, unknown members and denormalized column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.codes import (
    OPEN_END_DATE,
    PAYMENT_METHODS,
    UNKNOWN,
    UNKNOWN_CODE,
    UNKNOWN_DATE,
    UNKNOWN_KEY,
)
from starmart.functions.bands import TENURE_BUCKETS
from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.times import as_date, ceil_to_date
from starmart.operators.frames import create_literal_df, with_unknown_member
from starmart.operators.ranking import add_sequential_key
from starmart.plans import calendar
from starmart.plans.staging import Staging
from starmart.settings import Settings


@dataclass(frozen=True)
class Dimension:
    """Definition of a conformed dimension.

    Attributes:
        table: The stored table name.
        key: The surrogate key that facts reference.
        business_key: The entry in ``attributes`` that source rows use as the natural key.
        attributes: Maps attribute names, which are unique across the star, to columns of the table.
        members: Builds the known members. If they lack ``key``, it is assigned in business key order.
        unknown: The unknown member row, used when a lookup has no match.
        fixed_size: Whether its size is independent of the data, making it safe to broadcast.
    """

    table: str
    key: str
    business_key: str
    attributes: Mapping[str, str]
    members: Callable[[Staging, Settings], DataFrame]
    unknown: Mapping[str, object]
    fixed_size: bool = False

    def keyed(self, members: DataFrame) -> DataFrame:
        if self.key in members.columns:
            return members
        return add_sequential_key(
            members, [self.attributes[self.business_key]], self.key
        )

    def build(self, staging: Staging, settings: Settings) -> DataFrame:
        """Build the dimension table with its surrogate keys and its unknown member, if it has one."""
        keyed_members = self.keyed(self.members(staging, settings))
        return (
            with_unknown_member(keyed_members, self.unknown)
            if self.unknown
            else keyed_members
        )


def _build_dates(staging: Staging, settings: Settings) -> DataFrame:
    days = calendar.build_calendar(staging.spark, settings.calendar)
    return calendar.with_conformed_numbering(days).selectExpr(
        "conformed_date_key AS date_key",
        "date_day AS full_date",
        "year_number AS year",
        "quarter_number AS quarter",
        "month_number AS month",
        "month_name",
        "day_of_month",
        "day_of_week",
        "day_name",
        "conformed_week AS week_of_year",
        "CAST(is_weekend AS INT) AS is_weekend",
    )


def _build_hours(staging: Staging, _: Settings) -> DataFrame:
    hours = calendar.build_hours_of_day(staging.spark)
    return hours.withColumn("is_business_hour", F.expr("CAST(is_business_hour AS INT)"))


def _build_payment_methods(staging: Staging, _: Settings) -> DataFrame:
    rows = (
        {
            "payment_method_key": key,
            "payment_method": method.code,
            "method_label": method.label,
            "method_family": method.family,
            "is_card": int(method.family == "card"),
        }
        for key, method in enumerate(PAYMENT_METHODS, start=1)
    )
    schema = "payment_method_key int, payment_method string, method_label string, method_family string, is_card int"
    return create_literal_df(staging.spark, rows, schema)


def _build_users(staging: Staging, settings: Settings) -> DataFrame:
    """Build the user members. Tenure counts full 24-hour periods up to the start of ``as_of``, not calendar days."""
    tenure_days = F.datediff(F.lit(settings.as_of), ceil_to_date("signup_ts"))
    return staging.table("raw_users").select(
        "user_id",
        *(
            fill_null(name, UNKNOWN).alias(name)
            for name in ("country", "city", "acquisition_channel")
        ),
        as_date("signup_ts").alias("signup_date"),
        TENURE_BUCKETS.of(tenure_days).alias("tenure_bucket"),
        "is_guest",
    )


def _build_merchants(staging: Staging, _: Settings) -> DataFrame:
    merchants = staging.table("raw_merchants").fillna(
        {"tier": UNKNOWN, "commission_pct": 0}
    )
    return merchants.select("*", *_validity_columns("joined_date"))


def _build_products(staging: Staging, _: Settings) -> DataFrame:
    return staging.products.join(staging.merchants, "merchant_id").select(
        *sql_exprs(
            "product_id",
            "sku",
            "product_name",
            "product_category AS category",
            "merchant_id",
            "merchant_name",
            "coalesce(list_price, 0) AS list_price",
            "coalesce(unit_cost, 0) AS unit_cost",
            "price_tier",
            "product_status AS status",
            "launched_on AS launched_date",
        ),
        *_validity_columns("launched_on"),
    )


def _validity_columns(start_date_column: str) -> list[Column]:
    return sql_exprs(
        f"{start_date_column} AS valid_from",
        f"DATE '{OPEN_END_DATE}' AS valid_to",
        "1 AS is_current",
    )


_UNBOUNDED_VALIDITY = {
    "valid_from": UNKNOWN_DATE,
    "valid_to": OPEN_END_DATE,
    "is_current": 1,
}

DATE = Dimension(
    table="dim_date",
    key="date_key",
    business_key="activity_date",
    attributes={
        "activity_date": "full_date",
        "year": "year",
        "month_name": "month_name",
        "day_name": "day_name",
        "is_weekend": "is_weekend",
    },
    members=_build_dates,
    unknown={
        "date_key": UNKNOWN_KEY,
        "full_date": UNKNOWN_DATE,
        "year": 1900,
        "quarter": 1,
        "month": 1,
        "month_name": UNKNOWN,
        "day_of_month": 1,
        "day_of_week": 0,
        "day_name": UNKNOWN,
        "week_of_year": 1,
        "is_weekend": 0,
    },
    fixed_size=True,
)

HOUR = Dimension(
    table="dim_time_of_day",
    key="time_key",
    business_key="time_key",
    attributes={
        "time_key": "time_key",
        "hour_24": "hour_24",
        "hour_label": "hour_label",
        "daypart": "daypart",
    },
    members=_build_hours,
    unknown={},
    fixed_size=True,
)

PAYMENT_METHOD = Dimension(
    table="dim_payment_method",
    key="payment_method_key",
    business_key="payment_method",
    attributes={
        "payment_method": "payment_method",
        "method_label": "method_label",
        "method_family": "method_family",
    },
    members=_build_payment_methods,
    unknown={
        "payment_method_key": UNKNOWN_KEY,
        "payment_method": UNKNOWN,
        "method_label": "Unknown",
        "method_family": UNKNOWN,
        "is_card": 0,
    },
    fixed_size=True,
)

USER = Dimension(
    table="dim_user",
    key="user_sk",
    business_key="user_id",
    attributes={
        "user_id": "user_id",
        "user_country": "country",
        "user_city": "city",
        "acquisition_channel": "acquisition_channel",
        "tenure_bucket": "tenure_bucket",
    },
    members=_build_users,
    unknown={
        "user_sk": UNKNOWN_KEY,
        "user_id": UNKNOWN_KEY,
        "country": UNKNOWN,
        "city": UNKNOWN,
        "acquisition_channel": UNKNOWN,
        "tenure_bucket": UNKNOWN,
        "is_guest": 0,
    },
)

MERCHANT = Dimension(
    table="dim_merchant",
    key="merchant_sk",
    business_key="merchant_id",
    attributes={
        "merchant_id": "merchant_id",
        "merchant_name": "merchant_name",
        "merchant_category": "category",
        "merchant_tier": "tier",
        "commission_pct": "commission_pct",
    },
    members=_build_merchants,
    unknown={
        "merchant_sk": UNKNOWN_KEY,
        "merchant_id": UNKNOWN_CODE,
        "merchant_name": UNKNOWN,
        "category": UNKNOWN,
        "country": UNKNOWN,
        "tier": UNKNOWN,
        "commission_pct": 0,
        **_UNBOUNDED_VALIDITY,
    },
)

PRODUCT = Dimension(
    table="dim_product",
    key="product_sk",
    business_key="product_id",
    attributes={
        "product_id": "product_id",
        "product_name": "product_name",
        "product_category": "category",
        "price_tier": "price_tier",
        "product_status": "status",
        "unit_cost": "unit_cost",
    },
    members=_build_products,
    unknown={
        "product_sk": UNKNOWN_KEY,
        "product_id": UNKNOWN_KEY,
        "sku": UNKNOWN_CODE,
        "product_name": UNKNOWN,
        "category": UNKNOWN,
        "merchant_id": UNKNOWN_CODE,
        "merchant_name": UNKNOWN,
        "list_price": 0,
        "unit_cost": 0,
        "price_tier": UNKNOWN,
        "status": UNKNOWN,
        **_UNBOUNDED_VALIDITY,
    },
)

DIMENSIONS = (DATE, HOUR, PAYMENT_METHOD, USER, MERCHANT, PRODUCT)
