"""Tests for ad hoc metric queries not covered by the predefined reports."""

import pytest

from starmart.metrics.definitions import METRICS, build_definitions_df
from starmart.metrics.query import MetricRequestError, evaluate_metrics
from starmart.plans.conformed.star import ConformedStar
from starmart.specifications import inline_dependencies
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def star(spark, awkward_dir):
    return ConformedStar(spark, awkward_dir)


def test_grouping_and_filter_apply_across_views(star, awkward_dir):
    expected_sql = """
-- uses: v_sales_line, v_payment_attempt
SELECT is_weekend, decline_rate, coalesce(orders, 0) AS orders
FROM (SELECT is_weekend, avg(is_declined) AS decline_rate FROM v_payment_attempt WHERE user_country = 'XA' GROUP BY 1)
FULL JOIN (SELECT is_weekend, count(DISTINCT order_id) AS orders
           FROM v_sales_line WHERE user_country = 'XA' AND is_paid = 1 GROUP BY 1) USING (is_weekend)
"""
    result_df = evaluate_metrics(
        star, ["decline_rate", "orders"], by=["is_weekend"], where="USER_COUNTRY = 'XA'"
    )
    assert_matches_sql(result_df, inline_dependencies(expected_sql), awkward_dir)


def test_revenue_and_decline_rate_share_date_and_hour_dimensions(star, awkward_dir):
    expected_sql = """
-- uses: metric_query_by_time
SELECT activity_date, net_revenue, decline_rate FROM metric_query_by_time WHERE hour_24 = 0 AND orders + attempts > 0
"""
    result_df = evaluate_metrics(
        star, ["net_revenue", "decline_rate"], by=["activity_date"], where="hour_24 = 0"
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, inline_dependencies(expected_sql), awkward_dir)


def test_row_count_metric_requires_no_input_columns(star, awkward_dir):
    expected_sql = inline_dependencies(
        "-- uses: v_payment_attempt\nSELECT count(*) AS attempts FROM v_payment_attempt"
    )
    assert_matches_sql(evaluate_metrics(star, ["attempts"]), expected_sql, awkward_dir)


def test_empty_input_returns_zero_for_totals_and_null_for_other_metrics(
    spark, empty_dir
):
    result_df = evaluate_metrics(
        ConformedStar(spark, empty_dir), [metric.name for metric in METRICS]
    )
    assert_rows_equal(
        result_df, [(0, 0, 0, None, 0, 0, 0, None, None, 0, None, 0, None)]
    )
    assert [
        row.metric_name for row in build_definitions_df(spark).collect()
    ] == result_df.columns


@pytest.mark.parametrize(
    ("metrics", "by", "where", "message"),
    [
        (["profit"], [], None, "unknown metric profit"),
        (
            ["net_revenue", "decline_rate"],
            ["merchant_id"],
            None,
            "decline_rate cannot be grouped by merchant_id",
        ),
        (["decline_rate"], [], "merchant_id = 'M1'", "cannot filter v_payment_attempt"),
        (["units"], ["units"], None, "twice"),
        ([], [], None, "at least one"),
    ],
)
def test_rejects_invalid_metric_requests(star, metrics, by, where, message):
    with pytest.raises(MetricRequestError, match=message):
        evaluate_metrics(star, metrics, by, where)
