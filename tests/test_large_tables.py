"""Tests that joins and quality checks on large tables avoid unnecessary memory use and shuffles."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.builds import layered
from starmart.operators import repeats, sizing
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.star import LayeredStar
from starmart.quality.checks import NotNull, Relationship, Unique, UniqueCombination
from starmart.quality.tally import count_violations
from starmart.session import configured
from tests.support import (
    assert_matches_specification,
    assert_rows_equal,
    cents_to_decimal,
    collect_sorted_rows,
    write_sources,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("tasks", [70, 140])
def test_key_checks_scale_partition_count_with_table_size(spark, plan_of, tasks):
    child_df = spark.range(300 * tasks).selectExpr(
        "CASE WHEN id > 9 THEN id WHEN id > 2 THEN id % 2 END AS id", "1 AS no"
    )
    tables = {"child": child_df, "parent": spark.range(2, 300 * tasks)}
    checks = [
        NotNull("child", "id"),
        Unique("child", "id"),
        Relationship("child", "id", "parent"),
    ]
    counts_df = count_violations(
        tables.get,
        [*checks, UniqueCombination("child", "id,no"), Unique("child", "no")],
    )
    assert plan_of(counts_df).count(f", {tasks}), REPARTITION_BY_NUM") == 2
    assert_rows_equal(counts_df, [(3, 2, 7, 3, 1)])


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic marketplace data with a hot product key, unmatched and null foreign keys, and duplicates."""
    day = date(2026, 3, 1)
    price = cents_to_decimal(999)
    timestamps = [datetime(2026, 3, 20) + timedelta(hours=i) for i in range(900)]
    user_ids = [i % 520 or None for i in range(900)]
    product_ids = [i % 420 if i % 3 else 7 for i in range(1800)]
    tables = {
        "raw_users": [
            (i, f"{i}@example.com", timestamps[0], "DE", "Bonn", "ads", 0)
            for i in range(500)
        ],
        "raw_merchants": [
            (f"M{i}", "Shop", "toys", "DE", "gold", cents_to_decimal(i), day)
            for i in range(20)
        ],
        "raw_products": [
            (
                i,
                f"M{i % 21}",
                "S",
                "Toy",
                "toys",
                price,
                cents_to_decimal(i),
                day,
                "active",
            )
            for i in range(400)
        ],
        "raw_carts": [
            (i, user_ids[i] or 0, timestamps[i], "converted") for i in range(900)
        ],
        "raw_cart_items": [
            (i // 2, product_ids[i], 1 + i % 4, timestamps[i // 2]) for i in range(1800)
        ],
        "raw_orders": [
            (i, user_ids[i], i, timestamps[i], "paid", "DE", "EUR") for i in range(880)
        ],
        "raw_order_items": [
            (i // 2, i % 2, product_ids[i], f"M{i % 23}", 2, price, None, day)
            for i in range(1800)
        ],
        "raw_transactions": [
            (i, i, timestamps[i], price, "EUR", "card", "approved", None, "R", day)
            for i in range(900)
        ],
    }
    for name in (
        "raw_users",
        "raw_carts",
        "raw_cart_items",
        "raw_orders",
        "raw_order_items",
        "raw_transactions",
    ):
        tables[name] += tables[name][:5]
    return write_sources(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize("name", ["fact_transaction", "fact_cart"])
def test_large_user_dimension_is_not_broadcast_regardless_of_compression(
    spark, busy_dir, warehouse_dir, plan_of, monkeypatch, name
):
    star = ConformedStar(spark, busy_dir, warehouse_dir)
    star.stage(
        "dim_date", "dim_time_of_day", "dim_user", "dim_merchant", "dim_payment_method"
    )
    star.stored.publish()
    fact_df = star.define(name)
    assert re.search(r"ShuffledHashJoin \[user_id", plan_of(fact_df))
    monkeypatch.undo()
    assert_rows_equal(
        fact_df,
        collect_sorted_rows(ConformedStar(spark, busy_dir, warehouse_dir).define(name)),
    )


@pytest.mark.parametrize(
    ("members", "join"),
    [(300, "BroadcastHash"), (301, "ShuffledHash"), (99_000, "SortMerge")],
)
def test_join_strategy_depends_on_lookup_row_count(spark, plan_of, members, join):
    assert f"{join}Join" in plan_of(
        spark.range(9000).join(
            sizing.apply_join_strategy(spark.range(members)), "id", "left"
        )
    )


def test_string_keys_are_shuffled_only_when_their_hash_is_duplicated(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(repeats, "_CHANCE_MATCHES", 200)
    keys_df = spark.range(3000).select(
        F.md5(F.expr("string(nullif(id % 2990, 0))")).alias("sk")
    )
    counts_df = count_violations(
        {"keys": keys_df}.get, [Unique("keys", "sk"), UniqueCombination("keys", "sk")]
    )
    assert "LeftSemi" in plan_of(counts_df) and "REPARTITION_BY_NUM" not in plan_of(
        counts_df
    )
    assert_rows_equal(counts_df, [(9, 10)])
    assert_rows_equal(repeats.count_duplicate_keys(keys_df.union(keys_df)), [(2990,)])


def test_merchant_mart_shuffles_sales_once(
    spark, busy_dir, warehouse_dir, plan_of, monkeypatch
):
    star = LayeredStar(spark, busy_dir, warehouse_dir)
    layered.build(star, layered.select_tables(["fct_order_items"], upstream=True))
    mart_df = star.define("mart_merchant_daily")
    assert plan_of(mart_df).count("Exchange hashpartitioning") == 1
    monkeypatch.undo()
    assert_rows_equal(mart_df, collect_sorted_rows(star.define("mart_merchant_daily")))


def test_payments_are_shuffled_without_derived_measures(spark, busy_dir, plan_of):
    fact_df = LayeredStar(spark, busy_dir).define("fct_transactions")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", plan_of(fact_df, "formatted"))
    )
    assert "txn_id" in shuffle_inputs and "approved" not in shuffle_inputs
    assert_matches_specification(fact_df, "fct_transactions", busy_dir)


def test_order_lines_are_not_sorted_for_dimension_joins(
    spark, busy_dir, plan_of, monkeypatch
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = ConformedStar(spark, busy_dir).define("fact_order_item")
        assert set(re.findall(r"Sort \[(\w+)#", plan_of(fact_df))) == {"order_id"}
        assert set(re.findall(r"ShuffledHashJoin \[(\w+)#", plan_of(fact_df))) == {
            "user_id",
            "merchant_id",
            "product_id",
        }
        rows = collect_sorted_rows(fact_df)
    assert len({row[0] for row in rows}) == len(rows)
    monkeypatch.undo()
    single_task_df = ConformedStar(spark, busy_dir).define("fact_order_item")
    assert_rows_equal(single_task_df.drop("order_item_sk"), [row[1:] for row in rows])
