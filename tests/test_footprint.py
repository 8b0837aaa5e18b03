"""Tests that builds and checks apply shuffle and storage optimizations without changing results."""

import re

import pytest

from starmart.builds import layered
from starmart.catalog import JOBS
from starmart.functions.keys import compress_key, decompress_key, surrogate_key
from starmart.ingest.validation import classify_rows
from starmart.plans.layered.star import LayeredStar
from starmart.quality.checks import Relationship, Unique
from starmart.quality.constraints import Constraints
from starmart.quality.tally import count_violations
from starmart.session import configured
from starmart.sources.warehouse import Warehouse
from tests.support import assert_matches_specification, assert_rows_equal, table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_validation_shuffles_only_rows_with_duplicate_keys(spark, plan_of):
    duplicate_key_rows = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 1, "b"),
        (None, 1, "c"),
        (None, 1, "c"),
        (None, 1, "c"),
    ]
    unique_key_rows = [(2, 9, "d"), (3, None, "e"), (4, 1, "f"), (5, 1, "f")]
    input_df = table(
        spark, "id int, user_id int, code string", *duplicate_key_rows, *unique_key_rows
    )
    constraints = Constraints(
        nullable=("user_id",), unique=("code",), foreign_keys=("user_id",)
    )
    classified_df = classify_rows(
        input_df, constraints, lambda _: table(spark, "user_id int", (1,)), ["id"]
    )

    first_branch = plan_of(classified_df).partition("Range (")[0]
    assert "Union" in first_branch and not re.search(
        "Exchange hashpartitioning", first_branch
    )
    duplicates = [(1, "a", "repeat", 1), (None, "c", "repeat", 2)]
    accepted = [
        (1, "a", "accepted", 1),
        (1, "b", "accepted", 1),
        (3, "e", "accepted", 1),
    ]
    rejected = [
        (None, "c", "not_null", 1),
        (2, "d", "reference", 1),
        (4, "f", "unique", 1),
        (5, "f", "unique", 1),
    ]
    assert_rows_equal(
        classified_df.drop("user_id"), [*duplicates, *accepted, *rejected]
    )


def test_hashed_keys_are_compared_as_binary_without_false_matches(spark, plan_of):
    key = "61" * 16
    edge_case_keys = ["a" * 16, "ab" * 16, "AB" * 16, "zz" * 16, f"{key}\n", "-1", ""]
    child_df = table(
        spark,
        "sk string",
        *((value,) for value in (key, key, None, None, *edge_case_keys)),
    )
    tables = {
        "child": child_df,
        "parent": table(spark, "sk string", (key,), ("ab" * 16,)),
    }
    counts_df = count_violations(
        tables.get, [Unique("child", "sk"), Relationship("child", "sk", "parent")]
    )
    assert "unhex(sk" in plan_of(counts_df)
    assert_rows_equal(counts_df, [(1, 6)])


def test_find_orphan_keys_avoids_joins_and_scans_each_parent_once(
    spark, small_dir, plan_of
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = plan_of(JOBS["find_orphan_keys"](spark, small_dir))
    assert not re.search("Join|Sort", plan) and plan.count("raw_users.parquet") == 1


@pytest.fixture(scope="module")
def stored_star(spark, small_dir, tmp_path_factory):
    star = LayeredStar(spark, small_dir, str(tmp_path_factory.mktemp("stored")))
    layered.build(star, layered.select_tables(["fct_order_items"], upstream=True))
    return star


def test_merchant_mart_groups_by_binary_keys(stored_star, small_dir, plan_of):
    mart_df = stored_star.define("mart_merchant_daily")
    assert "unhex(merchant_sk" in plan_of(mart_df)
    assert_matches_specification(mart_df, "mart_merchant_daily", small_dir)


def test_key_compression_round_trips(spark):
    hashed_key = "c4ca4238a0b923820dcc509a6f75849b"
    rows = [
        (1, hashed_key),
        (2, hashed_key),
        (3, ""),
        (4, "=x"),
        (5, None),
        (None, "-1"),
    ]
    compressed_df = table(spark, "id int, sk string", *rows).withColumn(
        "sk", compress_key("sk", "id")
    )
    assert_rows_equal(compressed_df.filter("sk = ''"), [(1, "")])
    assert_rows_equal(compressed_df.withColumn("sk", decompress_key("sk", "id")), rows)


def test_hashed_key_storage_size_is_close_to_16_byte_digest(spark, warehouse_dir):
    keys_table = Warehouse(spark, warehouse_dir).table("zone/keys")
    keys_table.replace(
        spark.range(20_000, numPartitions=1).select(surrogate_key("id").alias("sk"))
    )
    assert keys_table.size_in_bytes() < 20_000 * 22
