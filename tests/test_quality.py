"""Tests that data quality checks detect the faults they target and pass on valid data."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.builds import layered
from starmart.plans.layered.star import LayeredStar
from starmart.plans.staging import Staging
from starmart.quality import assertions, audits, suite
from starmart.quality.checks import (
    WARN,
    AcceptedValues,
    Assertion,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from starmart.quality.jobs import check_constraints, list_check_failures
from starmart.quality.publish import publish_payments
from starmart.quality.runner import get_blocking_failures, run_checks
from starmart.quality.tally import count_violations
from starmart.sources.warehouse import Warehouse
from starmart.specifications import load_specification
from tests import tidy
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    stopping_before_commit,
    table,
    write_sources,
)

SALES_TABLE = "fct_order_items"


def make_column_update(column, value, condition):
    return lambda df: df.withColumn(
        column, F.when(F.expr(condition), F.expr(value)).otherwise(F.col(column))
    )


# Each fault corrupts one table after the build and must fail exactly the listed check types.
FAULTS = {
    "none": (SALES_TABLE, lambda df: df, set()),
    "line loaded twice": (
        SALES_TABLE,
        lambda df: df.union(df.filter("order_id = 1 AND line_no = 1")),
        {"unique", "unique_combination", "source_reconciliation", "mart_agreement"},
    ),
    "measure goes null": (
        SALES_TABLE,
        make_column_update("net_amount", "NULL", "order_id = 1"),
        {"not_null", "source_reconciliation", "mart_agreement"},
    ),
    "key stops resolving": (
        SALES_TABLE,
        make_column_update("merchant_sk", "'lost'", "order_id = 1"),
        {"relationships"},
    ),
    "undeclared band": (
        "dim_products",
        make_column_update("price_tier", "'low'", "price_tier = 'budget'"),
        {"accepted_values"},
    ),
    "revenue redefined": (
        "mart_merchant_daily",
        make_column_update("net_revenue", "gross_revenue", "true"),
        {"mart_agreement"},
    ),
    "source edited later": (
        "raw_order_items",
        lambda df: df.filter("order_id != 5"),
        {"source_reconciliation"},
    ),
    "no units": (
        SALES_TABLE,
        make_column_update("units", "0", "order_id = 1"),
        {"positive_value"},
    ),
    "gross off by two cents": (
        SALES_TABLE,
        make_column_update("gross_amount", "gross_amount + 0.02", "true"),
        {"measure_identity"},
    ),
    "gross off by one cent": (
        SALES_TABLE,
        make_column_update("gross_amount", "gross_amount + 0.01", "true"),
        set(),
    ),
    "shopper unknown": (
        SALES_TABLE,
        make_column_update("user_sk", "'-1'", "order_id = 1"),
        {"relationships", "unknown_member_share"},
    ),
}


@pytest.fixture(scope="module")
def sound_star(spark, tidy_dir, tmp_path_factory):
    star = LayeredStar(spark, tidy_dir, str(tmp_path_factory.mktemp("sound")))
    layered.build(star)
    return star


def test_suite_has_100_distinct_checks():
    assert (
        len({check.name for check in suite.ALL_CHECKS}) == len(suite.ALL_CHECKS) == 100
    )
    assert len(layered.select_checks(generic_only=True)) == 95


@pytest.mark.parametrize(("damaged", "damage", "tripped"), FAULTS.values(), ids=FAULTS)
def test_injected_fault_fails_only_expected_checks(
    spark, sound_star, damaged, damage, tripped
):
    def get_table(name):
        return (
            damage(sound_star.table(name))
            if name == damaged
            else sound_star.table(name)
        )

    failures = get_blocking_failures(run_checks(spark, get_table, suite.ALL_CHECKS))
    assert {result.check.check_type for result in failures} == tripped
    assert not any(result.error for result in failures)


def test_runner_failure_counts_match_violation_rows(spark, awkward_dir):
    get_table = Staging(spark, awkward_dir).table
    failures = get_blocking_failures(run_checks(spark, get_table, suite.STAGING_CHECKS))
    assert len({result.check.check_type for result in failures}) == 6
    for result in failures:
        assert result.check.violations(get_table).count() == result.failing_rows


def test_checks_sharing_value_columns_count_violations_independently(spark):
    large_id = 2**53
    rows = [
        (large_id, 1, 2, "a"),
        (large_id + 1, 2, 1, "1"),
        (1, 2, 1, "a"),
        (2, None, 3, None),
        (3, None, 3, "b"),
    ]
    tables = {
        "child": table(spark, "id long, x long, y long, code string", *rows),
        "whole": table(spark, "x long", (1,), (3,)),
        "floating": table(spark, "y double", (2.0,), (3.0,)),
    }
    expected = {
        Unique("child", "id"): 0,
        Unique("child", "x"): 1,
        UniqueCombination("child", "x,y"): 2,
        AcceptedValues("child", "y", (1, 2)): 1,
        AcceptedValues("child", "code", ("a",)): 2,
        Relationship("child", "x", "whole"): 2,
        Relationship("child", "y", "floating"): 2,
    }
    assert list(count_violations(tables.get, list(expected)).first()) == list(
        expected.values()
    )


def test_listed_failures_match_report_totals(spark, awkward_dir):
    failure_counts = Counter()
    for *check, _, n_records in list_check_failures(spark, awkward_dir).collect():
        failure_counts[tuple(check)] += (
            n_records
            if check[2] in ("not_null", "positive_value", "relationships")
            else 1
        )
    reports = [
        connect_duckdb(awkward_dir).execute(load_specification(name)).fetchall()
        for name in ("check_sources", "check_staging")
    ]
    assert failure_counts == Counter(
        {row[:3]: row[3] for report in reports for row in report}
    )


def test_source_constraint_violations_are_reported_separately(spark, tmp_path):
    tables = tidy.build_marketplace_tables()
    user_id, email, signup_ts, *_ = tables["raw_users"][0]
    tables["raw_users"].append((user_id, email, signup_ts, None, None, None, 2))
    tables["raw_merchants"].append(
        ("M9", "Shop 9", "toys", "XA", "Gold", None, tidy.INGESTION_DATE)
    )
    tables["raw_cart_items"] += [(999, 1, 0, signup_ts)] * 2

    failures_df = (
        check_constraints(spark, write_sources(tmp_path, tables))
        .filter("status != 'pass'")
        .drop("status")
    )

    assert_rows_equal(
        failures_df,
        [
            ("raw_users", "user_id", "unique_combination", 1),
            ("raw_users", "email", "unique", 1),
            ("raw_users", "country", "not_null", 1),
            ("raw_users", "is_guest", "check", 1),
            ("raw_merchants", "tier", "check", 1),
            ("raw_merchants", "commission_pct", "not_null", 1),
            ("raw_cart_items", "cart_id,product_id", "unique_combination", 1),
            ("raw_cart_items", "quantity", "check", 2),
            ("raw_cart_items", "cart_id", "relationships", 2),
        ],
    )


def test_nulls_compare_equal_in_composite_keys_but_pass_unique_and_relationship_checks(
    spark,
):
    pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("a|b ", "c"),
        ("_null_", "x"),
        (None, "x"),
        (None, None),
        (None, None),
    ]
    get_table = {"t": table(spark, "a string, b string", *pairs)}.__getitem__
    checks = [
        UniqueCombination("t", "a,b"),
        Unique("t", "a"),
        Relationship("t", "b", "t", parent_column="a"),
    ]
    assert [result.failing_rows for result in run_checks(spark, get_table, checks)] == [
        1,
        0,
        5,
    ]


def test_check_errors_are_isolated_and_warnings_are_non_blocking(spark):
    df = spark.range(3).selectExpr(
        "id", "nullif(id, 1) AS gappy", "string(raise_error('unreadable')) AS broken"
    )
    checks = [
        Unique("t", "id"),
        NotNull("t", "absent"),
        Unique("t", "broken"),
        NotNull("t", "gappy", severity=WARN),
        Assertion(
            "t", "", "misspelt", lambda get_table: get_table("t").filter("idd < 0")
        ),
    ]
    results = run_checks(spark, {"t": df}.__getitem__, checks)
    assert [result.status for result in results] == [
        "pass",
        "fail",
        "fail",
        "warn",
        "fail",
    ]
    assert [result.failing_rows for result in results] == [0, None, None, 1, None]
    assert "unreadable" in results[2].error


def test_tolerances_are_inclusive_and_empty_fact_fails_reconciliation(spark):
    def passes_unknown_share(unknown_count):
        fact_df = spark.range(100).selectExpr(
            f"if(id < {unknown_count}, '-1', 'k') AS sk"
        )
        return assertions.unknown_member_share(fact_df, ["sk"]).first().passed

    def passes_reconciliation(*amounts):
        mart_df = table(spark, "net_revenue decimal(18,2)", ("1.00",))
        sales_df = table(
            spark,
            "net_amount decimal(18,2), is_settled boolean",
            *((amount, True) for amount in amounts),
        )
        return assertions.mart_agreement(mart_df, sales_df).first().passed

    assert passes_unknown_share(1) and not passes_unknown_share(2)
    assert (
        passes_reconciliation("1.01")
        and not passes_reconciliation("1.02")
        and not passes_reconciliation()
    )


def test_duplicate_key_audit_distinguishes_conflicts_from_exact_duplicates(spark):
    df = table(
        spark, "id int, note string", (1, None), (1, None), (2, "a"), (2, "b"), (3, "c")
    )
    assert_rows_equal(
        audits.find_duplicate_keys(df, ["id"]), [("1", 2, 1), ("2", 2, 2)]
    )


def test_failed_or_interrupted_publish_preserves_last_valid_payments(
    spark, warehouse_dir
):
    def make_payments(*rows):
        return table(spark, "txn_id bigint, status string, amount decimal(18,2)", *rows)

    warehouse = Warehouse(spark, warehouse_dir)
    duplicates_df = make_payments((1, "approved", 1), (1, "approved", 1))
    unknown_status_df = make_payments((2, "on hold", "2.50"))
    assert_rows_equal(
        publish_payments(warehouse, [duplicates_df, unknown_status_df, duplicates_df]),
        [
            (1, 2, 1, 0, False, 0, 0),
            (2, 1, 0, 1, True, 1, Decimal("2.5")),
            (3, 2, 1, 0, False, 1, Decimal("2.5")),
        ],
    )
    with stopping_before_commit("payments"):
        publish_payments(warehouse, [make_payments((3, "approved", 3))])

    assert_rows_equal(warehouse.read("published/payments"), unknown_status_df.collect())
    audit_log_df = warehouse.read("reports/payment_offers").filter("status != 'pass'")
    assert_rows_equal(
        audit_log_df.select("offer_no", "status"),
        [(1, "fail"), (2, "warn"), (3, "fail")],
    )
