"""Boundary-value tests for column expressions."""

import csv
import hashlib
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from starmart.functions.bands import DAYPARTS, PRICE_TIERS
from starmart.functions.keys import surrogate_key
from starmart.functions.money import (
    money_product,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from starmart.functions.times import ceil_to_date, minutes_between
from starmart.plans.calendar import build_calendar, with_conformed_numbering
from starmart.settings import DateRange, Settings
from tests.support import table, collect_sorted_rows


def evaluate_expression(spark, expression, schema, *rows):
    return (
        table(spark, schema, *rows).select(expression).toArrow().column(0).to_pylist()
    )


def test_surrogate_key_rejects_floating_point_columns(spark):
    with pytest.raises(Exception, match="floating-point"):
        evaluate_expression(
            spark, surrogate_key("a", "b"), "a bigint, b double", (1, 1.5)
        )


def test_surrogate_key_hashes_concatenated_values(spark):
    keys = evaluate_expression(
        spark,
        surrogate_key("a", "b"),
        "a bigint, b date",
        (1, date(2026, 3, 1)),
        (None, None),
    )
    assert keys == [
        hashlib.md5(text).hexdigest() for text in (b"1|2026-03-01", b"_null_|_null_")
    ]


def test_bands_have_exclusive_upper_bounds_and_map_null_to_last_band(spark):
    prices = [(price,) for price in ("24.99", "25", "79.99", "80", None)]
    tiers = evaluate_expression(
        spark, PRICE_TIERS.of("price"), "price decimal(18,2)", *prices
    )
    assert tiers == ["budget", "mid", "mid", "premium", "premium"]
    assert evaluate_expression(
        spark, DAYPARTS.of("hour"), "hour int", (5,), (18,), (23,)
    ) == ["overnight", "evening", "late"]


def test_money_product_rounds_half_away_from_zero(spark):
    rows = [("1.00", "0.1250"), ("-1.00", "0.1250"), ("1.00", "0.1249"), ("1.00", None)]
    amounts = evaluate_expression(
        spark,
        money_product("net", "rate"),
        "net decimal(18,2), rate decimal(5,4)",
        *rows
    )
    assert amounts == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), None]


def test_money_sum_is_exact_at_max_precision_and_handles_nulls(spark):
    rows = [("9999999999999999.98",), ("0.01",), (None,)]
    assert evaluate_expression(spark, money_sum("a"), "a decimal(18,2)", *rows) == [
        Decimal("9999999999999999.99")
    ]
    assert evaluate_expression(spark, money_sum("a"), "a decimal(18,2)", (None,)) == [
        None
    ]
    assert evaluate_expression(
        spark, money_sum_or_zero("a"), "a decimal(18,2)", (None,)
    ) == [0]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, safe_divide("a", "b"), "a int, b int", (1, 4), (1, 0)
    ) == [0.25, None]


def test_minutes_between_ignores_dst_and_optionally_truncates_to_seconds(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    rows = [
        ("2026-03-08 01:30:00", "2026-03-08 03:30:00"),
        ("2026-06-01 00:00:00.9", "2026-06-01 00:00:03.1"),
    ]
    assert evaluate_expression(spark, minutes_between("a", "b"), schema, *rows) == [
        120,
        0,
    ]
    assert evaluate_expression(
        spark, minutes_between("a", "b", whole_seconds=True), schema, *rows
    ) == [120, Decimal("0.1")]


def test_ceil_to_date_rounds_up_after_midnight(spark):
    rows = [("2026-03-31 00:00:00",), ("2026-03-31 00:00:00.000001",)]
    assert evaluate_expression(spark, ceil_to_date("t"), "t timestamp_ntz", *rows) == [
        date(2026, 3, 31),
        date(2026, 4, 1),
    ]


def test_iso_and_conformed_week_numbers_across_year_boundaries(spark):
    calendar_df = with_conformed_numbering(
        build_calendar(spark, DateRange(date(2023, 12, 1), date(2029, 1, 31)))
    )
    for day, iso_week, monday_week in collect_sorted_rows(
        calendar_df.select("date_day", "week_of_year", "conformed_week")
    ):
        assert (iso_week, monday_week) == (
            day.isocalendar().week,
            int(day.strftime("%W")),
        )


def test_settings_reject_reversed_date_ranges():
    with pytest.raises(ValueError, match="prior_start"):
        Settings(prior_start=date(2026, 7, 1))
