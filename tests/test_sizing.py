"""Large tables are split into partitions of bounded size and produce the same results as small tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.builds.conformed import stage_dimensions_and_facts
from starmart.catalog import JOBS
from starmart.operators import sizing
from starmart.plans import activity
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.star import LayeredStar
from starmart.plans.staging import Staging
from starmart.session import configured
from tests.support import assert_matches_specification, assert_rows_equal


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)


def max_rows_per_partition(df):
    return max(df.rdd.glom().map(len).collect())


def max_rows_written_per_task(stored_df):
    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+-[\w-]+)", 1)
    return (
        stored_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_partition_count_scales_with_rows_unless_input_is_small_or_skewed(spark):
    assert [
        sizing.estimate_partition_count("id", spark.range(row_count))
        for row_count in (0, 300, 90_000, 180_000)
    ] == [None, None, 300, 600]
    assert (
        sizing.estimate_partition_count(
            "id", spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
        )
        is None
    )


def test_salting_splits_skewed_keys_and_preserves_join_results(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id DIV 2, 0) AS key", "id AS name")
    salted_df, replicated_lookup_df = sizing.salt_skewed_keys(
        skewed_df, [lookup_df], "key", by="id"
    )
    assert (
        salted_df.groupBy("key", sizing.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )
    joined_df = salted_df.join(
        replicated_lookup_df, ["key", sizing.SALT_COLUMN], "left"
    ).drop(sizing.SALT_COLUMN)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left").collect())


def test_cart_valuation_limits_partition_size(spark, small_dir):
    cart_values_df = JOBS["cart_value_when_added"](spark, small_dir)
    assert max_rows_per_partition(cart_values_df) < 300
    assert_matches_specification(cart_values_df, "cart_value_when_added", small_dir)


@pytest.mark.parametrize(
    "rows_of", [activity.order_lines, activity.paid_lines, activity.payment_attempts]
)
def test_deduplication_limits_partition_size(spark, small_dir, monkeypatch, rows_of):
    deduplicated_df = rows_of(Staging(spark, small_dir), "user_id")
    assert max_rows_per_partition(deduplicated_df) < 300
    monkeypatch.undo()
    assert_rows_equal(
        deduplicated_df, rows_of(Staging(spark, small_dir), "user_id").collect()
    )


def test_build_reconciliation_repartitions_by_order_line(spark, small_dir, capsys):
    reconciliation_df = JOBS["reconcile_builds"](spark, small_dir)
    reconciliation_df.explain()
    assert re.search(
        r"hashpartitioning\(order_id#\w+, line_no#\w+, \d+\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert_matches_specification(reconciliation_df, "reconcile_builds", small_dir)


@pytest.mark.parametrize("name", ["conformed_fact_cart", "conformed_fact_transaction"])
def test_conformed_facts_limit_rows_written_per_task(spark, small_dir, name):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        fact_df = JOBS[name](spark, small_dir)
    assert max_rows_written_per_task(fact_df) < 300
    assert_matches_specification(fact_df, name, small_dir)


def test_facts_pass_constraints_when_surrogate_keys_are_assigned_across_tasks(
    spark, small_dir, warehouse_dir
):
    star = ConformedStar(spark, small_dir, warehouse_dir)
    stage_dimensions_and_facts(star)
    star.stored.publish()
    assert max_rows_written_per_task(star.table("fact_order_item")) < 300
    assert_rows_equal(
        JOBS["check_conformed_star"](spark, small_dir, warehouse_dir).select("status"),
        [("pass",)] * 66,
    )


@pytest.mark.parametrize("name", ["fct_order_items", "fct_transactions", "fct_carts"])
def test_layered_facts_limit_partition_size(spark, small_dir, name):
    fact_df = LayeredStar(spark, small_dir).define(name)
    assert max_rows_per_partition(fact_df) < 300
    assert_matches_specification(fact_df, name, small_dir)


def test_standalone_sales_fact_has_unique_surrogate_keys_and_limits_rows_per_task(
    spark, small_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = JOBS["conformed_fact_order_item"](spark, small_dir)
    assert max_rows_written_per_task(fact_df) < 300
    assert_matches_specification(
        fact_df.drop("order_item_sk"), "conformed_sales", small_dir
    )
    assert (
        fact_df.select("order_item_sk").dropna().distinct().count() == fact_df.count()
    )
