"""End-to-end build tests: table selection, failure recovery and data quality gates."""

import dataclasses
from datetime import date, datetime

import pytest

from starmart.analysis.jobs import sql_over_history
from starmart.builds import conformed
from starmart.builds.jobs import (
    build_conformed_warehouse,
    build_gated_warehouse,
    build_layered_warehouse,
    build_snapshot_and_check,
)
from starmart.builds.layered import select_tables
from starmart.history.snapshots import InvalidExtractError
from starmart.plans.conformed.jobs import conformed_dim_user, v_sales_line
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.conformed.views import VIEWS
from starmart.plans.layered.star import DIMENSIONS, FACTS, TABLES
from starmart.quality.publish import RefusedTableError
from starmart.settings import DEFAULTS
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import Warehouse
from starmart.specifications import load_specification
from tests import tidy
from tests.support import (
    assert_matches_specification,
    assert_rows_equal,
    cents_to_decimal,
    connect_duckdb,
    stopping_before_commit,
    collect_sorted_rows,
    write_sources,
)


def get_table_versions(spark, warehouse_dir):
    zone = Warehouse(spark, warehouse_dir).zone("layered")
    return {name: zone.table(name).current().number for name in TABLES}


def test_select_tables_traverses_upstream_and_downstream_independently():
    assert select_tables(["dim_products"], downstream=True) == [
        "dim_products",
        "fct_order_items",
        "mart_merchant_daily",
        "mart_funnel_daily",
    ]
    assert select_tables(["fct_carts"], upstream=True, downstream=True) == [
        "dim_dates",
        "dim_users",
        "dim_merchants",
        "fct_carts",
        "mart_funnel_daily",
    ]
    with pytest.raises(ValueError, match="no such table"):
        select_tables(["fct_returns"])


def test_interrupted_build_recovers_and_partial_build_updates_only_selected_tables(
    spark, tidy_dir, warehouse_dir
):
    with stopping_before_commit("fct_carts"):
        build_layered_warehouse(spark, tidy_dir, warehouse_dir)
    assert not Warehouse(spark, warehouse_dir).table("layered/fct_carts").exists()

    assert_matches_specification(
        build_layered_warehouse(spark, tidy_dir, warehouse_dir),
        "build_layered_warehouse",
        tidy_dir,
    )
    assert Warehouse(spark, warehouse_dir).table_names() == sorted(
        f"layered/{name}" for name in TABLES
    )

    previous_versions = get_table_versions(spark, warehouse_dir)
    selected = select_tables(["fct_carts"], downstream=True)
    build_layered_warehouse(spark, tidy_dir, warehouse_dir, tables=selected)
    assert get_table_versions(spark, warehouse_dir) == {
        name: previous_versions[name] + (name in selected) for name in TABLES
    }


def test_calendar_range_is_configurable(spark, tidy_dir):
    settings = dataclasses.replace(
        DEFAULTS, calendar_start=date(2026, 6, 1), calendar_end=date(2026, 6, 3)
    )
    report_df = build_layered_warehouse(spark, tidy_dir, settings=settings)
    counts = {row.table_name: row.row_count for row in report_df.collect()}
    assert (counts["dim_dates"], counts["mart_funnel_daily"], counts["fct_carts"]) == (
        3,
        3,
        30,
    )


def test_failed_table_and_downstream_tables_keep_previous_version(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    first_report_df = build_gated_warehouse(spark, tidy_dir, warehouse_dir)
    assert_rows_equal(
        first_report_df.drop("row_count"), [(name, "published", 0) for name in TABLES]
    )

    tables = tidy.build_marketplace_tables()
    tables["raw_orders"][0] = (1, 1, 1, datetime(2027, 1, 1), "paid", "XA", "SGD")
    second_report_df = build_gated_warehouse(
        spark, write_sources(tmp_path, tables), warehouse_dir
    )

    unpublished = {
        "fct_order_items": ("failed", 1, 40),
        "mart_merchant_daily": ("skipped", None, None),
        "mart_funnel_daily": ("skipped", None, None),
    }
    assert_rows_equal(
        second_report_df,
        [
            (name, *unpublished.get(name, rest))
            for name, *rest in first_report_df.collect()
        ],
    )
    assert get_table_versions(spark, warehouse_dir) == {
        name: 1 if name in unpublished else 2 for name in TABLES
    }
    failures_df = (
        Warehouse(spark, warehouse_dir)
        .read("reports/gated_checks")
        .filter("status = 'fail'")
    )
    assert_rows_equal(
        failures_df.select("column_name", "check_type", "failing_rows"),
        [("date_key", "relationships", 2)],
    )


@pytest.mark.parametrize("sources", ["awkward_dir", "medium_dir"])
def test_quality_gates_validate_tables_built_from_accepted_rows(
    spark, request, tmp_path, warehouse_dir, sources
):
    report_df = build_gated_warehouse(
        spark, request.getfixturevalue(sources), warehouse_dir
    )

    accepted_zone = Warehouse(spark, warehouse_dir).zone("accepted")
    connection = connect_duckdb(
        write_sources(
            tmp_path,
            {
                name: collect_sorted_rows(accepted_zone.read(name))
                for name in RAW_TABLES
            },
        )
    )
    row_counts = {
        name: count
        for name, count, _ in connection.execute(
            load_specification("build_layered_warehouse")
        ).fetchall()
    }
    checks = connection.execute(load_specification("run_check_suite")).fetchall()
    failed_tables = [
        name
        for name, _, _, kind, _, status in checks
        if (kind, status) == ("generic", "fail")
    ]
    dependencies = {
        "mart_merchant_daily": ["fct_order_items"],
        "mart_hourly_transactions": ["fct_transactions"],
        "mart_funnel_daily": FACTS,
    }

    def build_expected_row(name):
        if set(dependencies.get(name, ())) & set(failed_tables):
            return name, "skipped", None, None
        return (
            name,
            "failed" if name in failed_tables else "published",
            failed_tables.count(name),
            row_counts[name],
        )

    assert not set(DIMENSIONS) & set(failed_tables)
    assert_rows_equal(report_df, map(build_expected_row, TABLES))


def test_interrupted_conformed_build_recovers_and_registers_views(
    spark, tidy_dir, warehouse_dir
):
    with stopping_before_commit("conformed"):
        build_conformed_warehouse(spark, tidy_dir, warehouse_dir)
    report_df = build_conformed_warehouse(spark, tidy_dir, warehouse_dir)
    assert_matches_specification(report_df, "build_conformed_warehouse", tidy_dir)
    assert_matches_specification(spark.table("v_cart"), "v_cart", tidy_dir)
    assert all(all(row) for row in spark.table("v_metric_definitions").collect())


def test_conformed_star_stays_consistent_after_validation_failure(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    build_conformed_warehouse(spark, tidy_dir, warehouse_dir)
    tables = tidy.build_marketplace_tables()
    # Add a user that sorts first, shifting every user surrogate key, and a conflicting row for an existing order line.
    tables["raw_users"].append((-5, *tables["raw_users"][0][1:]))
    tables["raw_order_items"].append((1, 1, *tables["raw_order_items"][5][2:]))

    with pytest.raises(RefusedTableError, match="fact_order_item.order_id,line_no"):
        build_conformed_warehouse(spark, write_sources(tmp_path, tables), warehouse_dir)

    assert_matches_specification(
        v_sales_line(spark, tidy_dir, warehouse_dir), "v_sales_line", tidy_dir
    )


def test_views_read_consistent_snapshot_when_surrogate_keys_change(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    def assert_views(star, source_dir):
        for view in VIEWS:
            assert_matches_specification(view.read(star), view.name, source_dir)

    build_conformed_warehouse(spark, tidy_dir, warehouse_dir)
    tables = tidy.build_marketplace_tables()
    tables["raw_users"].append((-5, *tables["raw_users"][0][1:]))
    del tables["raw_transactions"][0], tables["raw_order_items"][0]
    updated_dir = write_sources(tmp_path, tables)

    conformed_dim_user(spark, updated_dir, warehouse_dir)
    with stopping_before_commit("conformed"):
        build_conformed_warehouse(spark, updated_dir, warehouse_dir)
    pinned_reader = ConformedStar(spark, updated_dir, warehouse_dir)
    pinned_reader.table("fact_order_item")
    build_conformed_warehouse(spark, updated_dir, warehouse_dir)

    assert Warehouse(spark, warehouse_dir).zone("conformed").release().number == 2
    assert_views(pinned_reader, tidy_dir)
    assert_views(ConformedStar(spark, updated_dir, warehouse_dir), updated_dir)


def test_duplicate_fact_key_and_invalid_flag_fail_before_marts_are_written(
    spark, tidy_dir, tmp_path
):
    class InvalidStar(ConformedStar):
        def definitions(self):
            plans = super().definitions()
            invalid_exprs = (
                "* EXCEPT (order_item_sk, is_paid)",
                "1L AS order_item_sk",
                "2 AS is_paid",
            )
            return {
                **plans,
                "fact_order_item": lambda: plans["fact_order_item"]().selectExpr(
                    *invalid_exprs
                ),
            }

    with pytest.raises(
        RefusedTableError,
        match="order_item_sk.primary_key, fact_order_item.is_paid.flag$",
    ):
        conformed.build(InvalidStar(spark, tidy_dir, str(tmp_path)))
    assert (
        not list(tmp_path.glob("conformed/mart_*"))
        and Warehouse(spark, tmp_path).table_names() == []
    )


def test_scheduled_runs_record_queryable_tier_history(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    build_snapshot_and_check(
        spark, tidy_dir, warehouse_dir, run_date=date(2026, 6, 1), checks=[]
    )
    tables = tidy.build_marketplace_tables()
    tables["raw_merchants"][0] = (
        *tables["raw_merchants"][0][:4],
        "silver",
        *tables["raw_merchants"][0][5:],
    )
    updated_dir = write_sources(tmp_path, tables)
    change_date = date(2026, 6, 3)

    report_df = build_snapshot_and_check(
        spark, updated_dir, warehouse_dir, run_date=change_date, checks=[]
    )
    with pytest.raises(
        InvalidExtractError, match="2026-06-02 is older than the history"
    ):
        build_snapshot_and_check(
            spark, tidy_dir, warehouse_dir, run_date=date(2026, 6, 2)
        )

    assert_rows_equal(
        report_df.filter("step_type = 'snapshot'"),
        [("snapshot", "merchants_snapshot", 4, "success", 1, 1)],
    )
    assert set(get_table_versions(spark, warehouse_dir).values()) == {2}
    tier_changes_df = sql_over_history(spark, updated_dir, warehouse_dir).drop(
        "revenue_after"
    )
    assert_rows_equal(
        tier_changes_df,
        [(change_date, "gold", "silver", 1, 1, cents_to_decimal(13_990))],
    )
