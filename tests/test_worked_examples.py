"""Verify tie-breaking and rounding against hand-calculated results."""

from datetime import date
from decimal import Decimal

from starmart.analysis.payments import get_peak_hours
from starmart.analysis.sales import get_top_revenue_drops
from starmart.operators.graph import find_cyclic_core, find_cycle_nodes
from starmart.plans.activity import aggregate_cart_items
from starmart.plans.marts import aggregate_payment_health
from starmart.settings import DEFAULTS
from tests.support import assert_rows_equal, table


def test_revenue_drops_round_each_period_half_away_from_zero_and_break_ties_by_lowest_id(
    spark,
):
    excluded_date = date(2026, 6, 1)
    prior_date = date(2026, 6, 15)
    recent_date = date(2026, 6, 16)
    daily_revenue = [
        *(
            ("B", prior_date, "10.50"),
            ("B", recent_date, "0.49"),
            ("B", excluded_date, "500.00"),
        ),
        *(
            ("A", prior_date, "11.49"),
            ("C", recent_date, "-2.50"),
            ("D", recent_date, "7.00"),
        ),
    ]
    mart_df = table(
        spark,
        "merchant_id string, activity_date date, net_revenue decimal(18,2)",
        *daily_revenue,
    )
    revenue_drops_df = get_top_revenue_drops(
        mart_df.selectExpr("*", "'Shop' AS merchant_name"),
        DEFAULTS.prior,
        DEFAULTS.recent,
        k=3,
    )
    assert_rows_equal(
        revenue_drops_df.drop("merchant_name"),
        [(1, "A", 0, 11, -11), (2, "B", 0, 11, -11), (3, "C", -3, 0, -3)],
    )


def test_peak_hours_sum_across_days_and_break_ties_by_earliest_hour(spark):
    hourly_df = table(
        spark,
        "hour_24 int, attempts bigint, approvals bigint",
        (21, 5, 5),
        (9, 2, 1),
        (9, 3, 0),
        (13, 5, 2),
    )
    mart_df = hourly_df.selectExpr(
        "*", "format_string('%02d:00', hour_24) AS hour_label", "'any' AS daypart"
    )
    peak_hours_df = get_peak_hours(mart_df, k=2).drop("hour_24", "daypart")
    assert_rows_equal(peak_hours_df, [(1, "09:00", 5, 1), (2, "13:00", 5, 2)])


def test_dominant_merchant_uses_highest_value_line_and_breaks_ties_by_lowest_id(spark):
    items = [
        *((1, "A", 1, "6.00"), (1, "A", 1, "6.00"), (1, "B", 2, "3.50")),
        *((2, "B", 1, "4.00"), (2, "A", 2, "2.00"), (2, None, 1, "4.00")),
        *((3, "A", 1, None), (3, "B", -1, "1.00")),
    ]
    schema = "cart_id int, merchant_id string, quantity int, list_price decimal(18,2)"
    cart_summary_df = aggregate_cart_items(table(spark, schema, *items))
    assert_rows_equal(
        cart_summary_df,
        [
            (1, 3, 4, Decimal(19), "B"),
            (2, 3, 4, Decimal(12), "A"),
            (3, 2, 0, Decimal(-1), "B"),
        ],
    )


def test_top_decline_reason_counts_only_declines_and_breaks_ties_alphabetically(spark):
    attempts = [
        (1, "limit", 1),
        (1, "expired", 1),
        (1, "fraud", 0),
        (1, "fraud", 0),
        (2, "fraud", 0),
    ]
    placeholder_exprs = (
        f"0 AS {column}"
        for column in ("is_approved", "is_refund", "approved_amount", "declined_amount")
    )
    payments_df = table(
        spark, "day int, decline_reason string, is_declined int", *attempts
    ).selectExpr("*", *placeholder_exprs)
    assert_rows_equal(
        aggregate_payment_health(payments_df, ["day"]).select(
            "day", "top_decline_reason"
        ),
        [(1, "expired"), (2, "none")],
    )


def test_cycle_detection_prunes_incoming_and_outgoing_chains(spark):
    core_edges = [(40, 41), (41, 40), (41, 42), (42, 43), (43, 43)]
    chain_edges = [(node, node + 1) for node in (*range(40), *range(43, 80))]
    edges_df = table(spark, "src int, dst int", *core_edges, *chain_edges)
    assert_rows_equal(find_cyclic_core(edges_df).select("src", "dst"), core_edges)
    assert_rows_equal(find_cycle_nodes(edges_df), [(40,), (41,), (43,)])
