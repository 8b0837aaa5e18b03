"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.builds import layered
from starmart.catalog import JOBS, accepts_parameter
from starmart.metrics.query import evaluate_metrics
from starmart.operators import joins
from starmart.plans.conformed.facts import SALES
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.star import LayeredStar
from starmart.quality.runner import group_checks_by_query, count_group_violations
from starmart.quality.suite import ALL_CHECKS, build_fact_checks
from starmart.session import configured, enable_skew_splitting
from starmart.settings import DateRange

_REPORT_PACKAGES = ("analysis", "metrics", "quality")
_EAGER_JOB_PATTERN = re.compile(
    "check_(sources|constraints|staging|dimensions|facts|conformed)|mart_refunds|lineage"
)

# Jobs that return a lazy plan over the sources rather than a materialized result.
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if (
        job.__module__.split(".")[1] in _REPORT_PACKAGES
        or not accepts_parameter(job, "warehouse_dir")
    )
    and not _EAGER_JOB_PATTERN.match(name)
]

# Simulate cluster-scale data: disable automatic broadcast joins and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with configured(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored_star(spark, small_dir, tmp_path_factory):
    star = LayeredStar(spark, small_dir, str(tmp_path_factory.mktemp("stored")))
    layered.build(star)
    return star


def assert_scalable(plan):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            first_leaf = next(
                node for node in lines[i:] if re.search(r"Scan |Range \(", node)
            )
            assert (
                "Range (" in first_leaf
            ), "only generated tables of fixed size may be broadcast"
        if "partial_collect_" in line:
            assert (
                "TakeOrderedAndProject" in lines[i + 1]
            ), "only a top-k result may be gathered"
        if "Exchange SinglePartition" in line:
            assert (
                "Aggregate(key" in lines[i + 1]
            ), "only partial totals may meet in one task"


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_report_plan_scales(spark, small_dir, plan_of, name):
    assert_scalable(plan_of(JOBS[name](spark, small_dir)))


@pytest.mark.parametrize("kind", [LayeredStar, ConformedStar])
def test_table_plans_scale(spark, small_dir, plan_of, kind):
    star = kind(spark, small_dir)
    for name in star.definitions():
        assert_scalable(plan_of(star.define(name)))


def test_check_plans_scale(spark, small_dir, plan_of):
    get_table = LayeredStar(spark, small_dir).table
    for check in ALL_CHECKS:
        assert_scalable(plan_of(check.violations(get_table)))


def test_revenue_summary_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["revenue_summary"](spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan
    assert "ReadSchema: struct<product_id:bigint>" in plan
    assert "In(status, [paid,refunded])" in plan
    assert "raw_users" not in plan


def test_unused_facts_and_dimensions_are_not_joined(spark, small_dir, plan_of):
    by_country_df = evaluate_metrics(
        ConformedStar(spark, small_dir), ["net_revenue"], by=["user_country"]
    )
    assert set(re.findall(r"raw_\w+", plan_of(by_country_df))) == {
        "raw_order_items",
        "raw_orders",
        "raw_users",
    }
    assert "raw_transactions" not in plan_of(
        JOBS["sales_decomposition"](spark, small_dir)
    )


def test_date_range_prunes_monthly_fact_partitions(stored_star):
    date_range = DateRange(date(2026, 5, 30), date(2026, 5, 31))
    sales_df = stored_star.sales(date_range)
    assert (
        sales_df.count()
        == stored_star.sales().filter(date_range.contains("activity_date")).count()
        > 0
    )
    assert {
        path.split("/")[-2][-10:] for path in sales_df.inputFiles() if "fct_" in path
    } == {"2026-05-01"}


def test_comparison_period_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(JOBS["sales_decomposition"](spark, small_dir))
    assert (
        "GreaterThanOrEqual(order_ts,2026-06-02" in plan
        and "GreaterThanOrEqual(created_ts,2026-06-02" in plan
    )


def test_cart_join_limits_shuffles_and_scans_carts_once(spark, small_dir, plan_of):
    plan = plan_of(LayeredStar(spark, small_dir).carts())
    assert plan.count("Exchange") <= 7 and plan.count("raw_carts.parquet") == 1


def test_suite_scans_sales_fact_four_times_and_counts_orphans_without_joins(
    stored_star, plan_of
):
    plans = {
        group[-1].name: plan_of(count_group_violations(stored_star.table, group))
        for group in group_checks_by_query(ALL_CHECKS)
    }
    assert (
        sum(
            "/fct_order_items/" in line
            for plan in plans.values()
            for line in plan.splitlines()
        )
        == 4
    )
    sales_plan = plans["fct_order_items.unknown_member_share"]
    assert (
        "Join" not in sales_plan and sales_plan.count("Exchange hashpartitioning") == 1
    )
    assert_scalable(sales_plan)


def test_eight_checked_columns_share_three_shuffle_columns(spark, small_dir, plan_of):
    counts_df = count_group_violations(
        ConformedStar(spark, small_dir).table, build_fact_checks(SALES)
    )
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((_check#.*?)\)", plan_of(counts_df)
    )
    assert shuffle_keys.count("_value_") == 3


@pytest.mark.parametrize(
    ("name", "scans"), [("check_mart_agreement", 0), ("audit_fact_health", 1)]
)
def test_audits_reuse_materialized_sales_join(spark, small_dir, plan_of, name, scans):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert "raw_orders" not in plan and plan.count("raw_order_items") == scans


@pytest.mark.parametrize("name", ["fct_order_items", "fct_carts"])
def test_fact_joins_split_skewed_product_partition(spark, small_dir, plan_of, name):
    star = LayeredStar(spark, small_dir)
    product_id_expr = (
        f"if(copy <= 3, {star.table('dim_products').first().product_id}, xxhash64(*))"
    )

    def add_skew(source):
        df = (
            star.table(source)
            .repartition(8)
            .selectExpr("*", "explode(sequence(1, 30)) AS copy")
        )
        return df.withColumn("product_id", F.expr(product_id_expr)).drop("copy")

    star.staging = star.staging.over(
        raw_order_items=add_skew("raw_order_items"),
        raw_cart_items=add_skew("raw_cart_items"),
    )
    options = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with configured(spark, options):
        fact_df = star.define(name)
        fact_df.collect()
    assert re.search(r"Join\(skew=true\) \[product_id", plan_of(fact_df))


def test_opening_source_warns_about_missing_skew_config_without_setting_it(
    spark, small_dir
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(conf_key)
    with pytest.warns(UserWarning, match=conf_key):
        LayeredStar(session, small_dir)
    assert session.conf.get(conf_key, None) is None
    enable_skew_splitting(session)
    assert session.conf.get(conf_key) == "true"


SKEWED_JOINS = {
    "lookup": lambda skewed_df, keys_df: joins.lookup_key(
        skewed_df, keys_df, "key", "name"
    ),
    "join once": lambda skewed_df, keys_df: joins.join_deduplicated(
        skewed_df, keys_df, "key", ["detail"]
    ),
    "many matches": lambda skewed_df, keys_df: joins.skewed_left_join(
        keys_df.groupBy("key").count(), skewed_df, "key"
    ),
    "rows of a batch": lambda skewed_df, keys_df: skewed_df.join(
        joins.named_by(keys_df, skewed_df, "key"), "key"
    ),
    "key set": lambda skewed_df, keys_df: joins.flag_members(
        skewed_df, joins.select_distinct_keys(keys_df, "key"), "key", "is_known"
    ),
}


@pytest.mark.parametrize("join", SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_join_splits_hot_key_partition(spark, plan_of, join):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "md5(string(id)) AS detail"
    )
    joined_df = join(
        skewed_df, spark.range(30_000).selectExpr("id AS key", "string(id) AS name")
    )
    assert sum(row.key == 1 for row in joined_df.collect()) == 10_001
    assert "skew=true" in plan_of(joined_df)
