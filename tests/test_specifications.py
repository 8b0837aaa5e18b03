"""Every job with an exact result matches its SQL specification."""

from datetime import date

import pytest

from starmart.builds.jobs import build_conformed_warehouse, build_layered_warehouse
from starmart.catalog import JOBS
from starmart.plans.conformed.jobs import conformed_fact_order_item
from starmart.plans.jobs import stage_sources
from starmart.plans.staging import STAGING_VIEWS
from starmart.sources.warehouse import Warehouse
from starmart.specifications import has_specification, load_specification
from tests.support import (
    assert_matches_specification,
    assert_rows_equal,
    connect_duckdb,
)

JOBS_WITH_SPECIFICATION = [name for name in JOBS if has_specification(name)]

JOBS_READING_STORED_TABLES = [
    "v_sales_line",
    "v_payment_attempt",
    "v_cart",
    "v_merchant_day",
    "v_hour_of_day",
    "metric_sales_by_grain",
    "metric_payment_rates",
    "metric_cart_conversion",
    "metric_peak_hour",
    "metric_query_by_user",
    "metric_query_by_time",
    "revenue_summary",
    "merchant_drop",
    "peak_hours",
    "sales_decomposition",
    "payment_incident_triage",
    "sql_over_views",
    "check_source_reconciliation",
    "check_mart_agreement",
    "check_no_fan_out",
    "audit_fact_health",
    "reconcile_builds",
]

STORED_TABLES = {
    "layered/dim_time_of_day": "dim_time_of_day",
    "layered/fct_order_items": "fct_order_items",
    "layered/fct_transactions": "fct_transactions",
    "layered/fct_carts": "fct_carts",
    "layered/mart_merchant_daily": "mart_merchant_daily",
    "layered/mart_hourly_transactions": "mart_hourly_transactions",
    "layered/mart_funnel_daily": "mart_funnel_daily",
    "conformed/fact_transaction": "conformed_fact_transaction",
    "conformed/fact_cart": "conformed_fact_cart",
    "conformed/mart_merchant_daily": "conformed_mart_merchant_daily",
    "conformed/mart_hourly_transactions": "conformed_mart_hourly_transactions",
    "conformed/mart_funnel_daily": "conformed_mart_funnel_daily",
    "conformed/mart_payment_health_daily": "mart_payment_health_daily",
}


@pytest.fixture(scope="module")
def built_warehouse(spark, awkward_dir, tmp_path_factory):
    """Run the layered and conformed builds and return the warehouse path."""
    warehouse_path = str(tmp_path_factory.mktemp("built"))
    build_layered_warehouse(spark, awkward_dir, warehouse_path)
    build_conformed_warehouse(spark, awkward_dir, warehouse_path)
    return warehouse_path


def compare(spark, job_name, source_dir):
    assert_matches_specification(
        JOBS[job_name](spark, source_dir), job_name, source_dir
    )


@pytest.mark.parametrize("sources", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATION)
def test_job(started, name, sources):
    started[name, sources].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SPECIFICATION]
)
def test_jobs_without_specification_count_only_generated_rows_for_empty_sources(
    spark, empty_dir, name
):
    generated_row_counts = {"dim_dates": 214, "dim_time_of_day": 24}
    for row in JOBS[name](spark, empty_dir).collect():
        assert row[
            "failing_rows" if "failing_rows" in row else "row_count"
        ] == generated_row_counts.get(row[0], 0)


@pytest.mark.parametrize("name", JOBS_READING_STORED_TABLES)
def test_job_matches_specification_on_stored_warehouse(
    spark, awkward_dir, built_warehouse, name
):
    assert_matches_specification(
        JOBS[name](spark, awkward_dir, built_warehouse), name, awkward_dir
    )


@pytest.mark.parametrize("table", STORED_TABLES)
def test_table_matches_specification_after_full_build(
    spark, awkward_dir, built_warehouse, table
):
    assert_matches_specification(
        Warehouse(spark, built_warehouse).read(table), STORED_TABLES[table], awkward_dir
    )


def test_static_conformed_dimensions_contain_expected_rows(spark, built_warehouse):
    zone = Warehouse(spark, built_warehouse).zone("conformed")
    assert_rows_equal(
        zone.read("dim_date").filter("date_key IN (-1, 20260301, 20260302, 20260930)"),
        [
            (-1, date(1900, 1, 1), 1900, 1, 1, "unknown", 1, 0, "unknown", 1, 0),
            (20260301, date(2026, 3, 1), 2026, 1, 3, "March", 1, 0, "Sunday", 8, 1),
            (20260302, date(2026, 3, 2), 2026, 1, 3, "March", 2, 1, "Monday", 9, 0),
            (
                20260930,
                date(2026, 9, 30),
                2026,
                3,
                9,
                "September",
                30,
                3,
                "Wednesday",
                39,
                0,
            ),
        ],
    )
    assert_rows_equal(
        zone.read("dim_time_of_day").filter(
            "time_key IN (5, 6, 9, 11, 14, 18, 19, 23)"
        ),
        [
            (5, 5, "05:00-05:59", "overnight", 0),
            (6, 6, "06:00-06:59", "morning", 0),
            (9, 9, "09:00-09:59", "morning", 1),
            (11, 11, "11:00-11:59", "lunch", 1),
            (14, 14, "14:00-14:59", "afternoon", 1),
            (18, 18, "18:00-18:59", "evening", 1),
            (19, 19, "19:00-19:59", "evening", 0),
            (23, 23, "23:00-23:59", "late", 0),
        ],
    )
    assert_rows_equal(
        zone.read("dim_payment_method"),
        [
            (-1, "unknown", "Unknown", "unknown", 0),
            (1, "card_visa", "Visa", "card", 1),
            (2, "card_mastercard", "Mastercard", "card", 1),
            (3, "card_amex", "Amex", "card", 1),
            (4, "paynow", "PayNow", "bank", 0),
            (5, "grabpay", "GrabPay", "wallet", 0),
            (6, "bank_transfer", "Bank transfer", "bank", 0),
        ],
    )


@pytest.mark.parametrize("sources", ["awkward_dir", "small_dir"])
def test_conformed_sales_fact_has_unique_surrogate_keys(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    fact_df = conformed_fact_order_item(spark, source_dir)
    assert_matches_specification(
        fact_df.drop("order_item_sk"), "conformed_sales", source_dir
    )
    assert (
        fact_df.select("order_item_sk").dropna().distinct().count() == fact_df.count()
    )


def test_staging_totals_match_registered_views(spark, awkward_dir):
    expected = []
    for view in STAGING_VIEWS:
        result = connect_duckdb(awkward_dir).execute(load_specification(view))
        for (column, data_type, *_), values in zip(
            result.description, zip(*result.fetchall())
        ):
            should_sum = str(data_type).startswith("DECIMAL") or column.startswith(
                "is_"
            )
            total = (
                sum(value for value in values if value is not None)
                if should_sum
                else None
            )
            expected.append((view, column, len(values), values.count(None), total))

    assert_rows_equal(stage_sources(spark, awkward_dir), expected)
    assert_matches_specification(spark.table("stg_orders"), "stg_orders", awkward_dir)
